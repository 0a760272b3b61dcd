"""Removal of long passages that occur more than once, by suffix arrays.

A passage of ``length`` bytes is assigned to the smallest hash of the short strings in
it.  Equal passages have the same smallest hash, wherever they stand, so texts can be cut
into pieces by it and each shard of hashes can be searched on its own.  Pieces that are
equal as a whole need no search.  Of the others each shard builds one suffix array by
induced sorting; a passage repeats if it shares ``length`` bytes with a neighbour there.
Where more pieces have one smallest hash than a shard can take, as around a passage that
many texts quote, their passages are counted one by one, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure

GRAM = 128  # bytes of the strings whose hashes are compared
SHARD_BYTES = 2 << 20
BROADCAST_ROWS = 1_000_000  # rows of one number; a larger table is shuffled
BASE = 0x9E3779B97F4A7C15
SYMBOL_CODES = np.random.default_rng(6).integers(1, 1 << 63, 258, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _prefix_hashes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``down``: ``(sums[b] - sums[a]) * down[a]`` is the hash of symbols a to b - 1."""
    n = len(symbols)
    if len(_powers[0]) <= n:
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            row = np.full(2 * n, factor, dtype=np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(SYMBOL_CODES[symbols] * _powers[0][:n], out=sums[1:])
    return sums, _powers[1]


def passage_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash for each string of ``length`` bytes in ``data``, which has at least one."""
    sums, down = _prefix_hashes(np.frombuffer(data, dtype=np.uint8))
    return _mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1]).view(np.int64)


def pieces(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cuts a text's passages of ``length`` bytes into runs with the same smallest hash.

    Returns for each run that hash, a hash of all bytes its passages cover, the first
    passage's position, the number of passages, and whether (1 or 0) the string with that
    hash comes again in the run, without which no two of its passages are equal.
    """
    n = len(data)
    if n < length:
        return (np.empty(0, dtype=np.int64),) * 5
    sums, down = _prefix_hashes(np.frombuffer(data, dtype=np.uint8))
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1])
    # The minimum over a window is that of a block's end and the next block's beginning.
    width, passages = length - GRAM + 1, n - length + 1
    blocks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, width)
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tails[:passages], heads[width - 1 : width - 1 + passages])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, passages))
    whole = _mixed((sums[starts + counts + length - 1] - sums[starts]) * down[starts])
    passed = grams[:passages] == least  # the string leaves the window with the next passage
    passed[starts + counts - 1] = False
    again = np.add.reduceat(passed.astype(np.int64), starts) > 0
    return least[starts].view(np.int64), whole.view(np.int64), starts, counts, again.astype(np.int64)


def _induce(text: np.ndarray, rises: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from ``leftmost``, the ordered leftmost-smaller ones.

    One pass over the symbols upwards places every suffix that is larger than its
    successor just as the successor is met, one downwards the others.  All suffixes of a
    symbol are handled at once.
    """
    sizes = np.bincount(text, minlength=258)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.empty(len(text), dtype=np.int64)

    def place(successors: np.ndarray, rising: bool, free: np.ndarray, step: int) -> None:
        before = successors[successors > 0] - 1
        before = before[rises[before] == rising]
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=258)
        symbols = symbols[by_symbol]
        rank = np.arange(len(before)) - (np.cumsum(counts) - counts)[symbols]
        order[free[symbols] + step * rank] = before[by_symbol]
        free += step * counts

    grouped = leftmost[np.argsort(text[leftmost], kind="stable")]
    borders = np.searchsorted(text[grouped], np.arange(259))
    free = heads.copy()
    for symbol in np.flatnonzero(sizes):
        done = heads[symbol]
        while done < free[symbol]:
            some, done = order[done : free[symbol]].copy(), free[symbol]
            place(some, False, free, 1)
        place(grouped[borders[symbol] : borders[symbol + 1]], False, free, 1)
    falling_end, free = free, ends - 1
    order[0] = len(text) - 1  # the end mark
    free[0] -= 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol] - 1
        while done > free[symbol]:
            some, done = order[free[symbol] + 1 : done + 1][::-1].copy(), free[symbol]
            place(some, True, free, -1)
        place(order[heads[symbol] : falling_end[symbol]][::-1], True, free, -1)
    return order


def repeats(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the ``length`` symbols from it on start elsewhere too.

    ``text`` holds symbols from 1 to 257, and 0 as its last one only.  The suffix array is
    sorted by the first ``length`` symbols at least, which is all that counts here.
    """
    n = len(text)
    step = np.diff(text.astype(np.int32))
    places = np.where(step != 0, np.arange(n - 1), n)
    following = np.minimum.accumulate(places[::-1])[::-1]  # where the next differing symbol comes
    rises = np.append(step[following] > 0, True)
    leftmost = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1

    sums, down = _prefix_hashes(text)
    stretch = np.append(leftmost[1:] + 1, n) - leftmost
    hashes = (sums[leftmost + stretch] - sums[leftmost]) * down[leftmost]
    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[_induce(text, rises, leftmost)]
    order = order[order >= 0]
    new = hashes[order][1:] != hashes[order][:-1]
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    covered = 1  # substrings, of two symbols at least, that a rank stands for
    while 2 * covered < length and rank.max() < len(rank):
        later = np.concatenate([rank[covered:], np.zeros(min(covered, len(rank)), dtype=np.int64)])
        rank = np.unique(rank << 32 | later, return_inverse=True)[1] + 1
        covered *= 2
    order = _induce(text, rises, leftmost[np.argsort(rank, kind="stable")])

    order = order[order <= n - length]
    prefix = (sums[order + length] - sums[order]) * down[order]
    same = prefix[1:] == prefix[:-1]
    found = np.zeros(n, dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _spans(found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by the passages that start where ``found``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] + length - 1


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Stretches of ``docs(doc_id, text)`` covered by passages that start elsewhere too.

    Returns ``(doc_id, spans)``: per text with such a stretch its list of ``start`` and
    ``end``, in bytes of UTF-8; they may overlap.  A passage has ``length`` bytes and lies
    within one text; the other place may be in the same text and overlap it.  Null texts
    are empty; rows with a null id are passed over; other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at : at + 1000]
                found = [pieces((t or "").encode(), length) for t in some["text"]]
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                ids = some["doc_id"].to_numpy().repeat([len(f[0]) for f in found])
                yield pd.DataFrame(dict(zip(("least", "whole", "start", "n", "again"), columns, strict=True))).assign(doc_id=ids)

    runs = docs.mapInPandas(cut, f"least long, whole long, start long, n long, again long, doc_id {id_type}").checkpoint()
    distinct = runs.groupBy("least", "whole", "n").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"), F.max("again").alias("again")
    ).checkpoint()
    shared = distinct.groupBy("least").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + length).alias("bytes"))
    searched = distinct.join(shared, "least").where("kinds > 1 or again > 0")
    fits = F.col("bytes") <= SHARD_BYTES
    searched = searched.select("least", "n", "copies", "first.doc_id", "first.start", fits.alias("fits")).checkpoint()
    size = searched.where("fits").agg(F.sum(F.col("n") + length)).first()[0] or 0
    shard = F.when(F.col("fits"), F.pmod(F.xxhash64("least"), F.lit(size // SHARD_BYTES + 1)))
    wanted = searched.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct(shard.alias("shard"), "start", "n", "copies")).alias("wanted")
    )
    data = F.col("text").cast("binary")
    texts = docs.join(wanted, docs["doc_id"] == wanted["id"]).select("doc_id", data.alias("data"), F.explode("wanted").alias("w"))
    texts = texts.select(
        "doc_id", "w.*", F.substring("data", F.col("w.start") + 1, F.col("w.n") + length - 1).alias("piece")
    )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(p, dtype=np.uint8).astype(np.uint16) + 2 for p in shard["piece"]]
        text = np.concatenate([x for p in parts for x in (p, [1])] + [[0]]).astype(np.uint16)
        found, at, out = repeats(text, length), 0, []
        for part, doc_id, start, n, copies in zip(parts, shard["doc_id"], shard["start"], shard["n"], shard["copies"], strict=True):
            if copies == 1:
                out += [(doc_id, start + a, start + b) for a, b in zip(*_spans(found[at : at + n], length), strict=True)]
            at += len(part) + 1
        return pd.DataFrame(out, columns=["doc_id", "start", "end"])

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at : at + 1000]
                found = [passage_hashes(p, length) for p in some["piece"]]
                rows = np.repeat(np.arange(len(some)), [len(f) for f in found])
                starts = np.concatenate([start + np.arange(len(f)) for start, f in zip(some["start"], found, strict=True)])
                yield some[["doc_id", "copies"]].iloc[rows].assign(start=starts, passage=np.concatenate(found))

    schema = f"doc_id {id_type}, start long, end long"
    partial = texts.where("shard is not null").groupBy("shard").applyInPandas(search, schema)
    if not searched.where("not fits").isEmpty():
        passages = texts.where("shard is null").select("doc_id", "copies", "start", "piece")
        passages = passages.mapInPandas(spell_out, f"doc_id {id_type}, copies long, start long, passage long")
        repeated = passages.groupBy("passage").count().where("count > 1").select("passage").checkpoint()
        if repeated.count() <= BROADCAST_ROWS:
            repeated = F.broadcast(repeated)
        found = passages.where("copies = 1").join(repeated, "passage")
        partial = partial.union(found.select("doc_id", "start", F.col("start") + length))
    copied = distinct.where("copies > 1").select("least", "whole", "n")
    whole = runs.join(copied, ["least", "whole", "n"]).select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    return partial.union(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes of its text outside repeated passages.

    All occurrences go, the first one too.  Rows with a null id lose nothing.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_passages(docs, length).withColumnRenamed("doc_id", "id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text, found in batch.itertuples(index=False):
                data, kept, at, removed, stretches = (text or "").encode(), [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                    if start > at or not stretches:
                        kept.append(data[at:start])
                        stretches += 1
                    removed += max(0, end - max(at, start))
                    at = max(at, end)
                kept.append(data[at:])
                rows.append((doc_id, len(data), removed, stretches, b"".join(kept)))
                size += len(data)
                if size > 4 << 20:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all ``documents`` lose to passages of 400 bytes that occur more than once."""
    docs = configure(spark).read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
