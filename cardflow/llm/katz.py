"""A Katz backoff language model over words, and the probability it gives each text.

A word pair seen in training has its Good-Turing discounted relative frequency.  After a
word whose pair with the next was never seen, the next word's own probability counts,
times a backoff weight that makes the probabilities after that word sum to one exactly.
The counts of all words and all pairs are stored tables.  Their most frequent entries go
to the workers and are applied where the text is.  All other pairs of frequent words travel
as packed blocks, one for each bucket of pairs, and pairs with a rare word are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.session import configure
from cardflow.storage import TableStore, new_run_dir

SHIPPED_WORDS = 1_000_000  # the most frequent words and pairs, scored without a join
SHIPPED_PAIRS = 1_000_000
BUCKETS = 24  # of pairs, and one more for every BUCKET_TOKENS words of training text
BUCKET_TOKENS = 20_000_000
PORTION = 2_000_000  # characters that a worker takes up at once
DISCOUNTED = 5  # counts up to this are discounted
END, START = 1, 2  # hashes of the marks at the end and the start of a text
PAIR_BITS = 21  # enough for the place of a frequent word
PAIR_MASK = (1 << 63) - 1  # pair keys are never negative, hashes of words always are
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [*b" \t\n\x0b\f\r"])
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for at least n places."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            row = np.full(2 * n, factor, dtype=np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """A negative hash for each word, lower-cased (A-Z only), then END."""
    data = np.frombuffer((text or "").encode().lower() + b" ", dtype=np.uint8)
    up, down = _up_to(len(data))
    space = np.concatenate([[True], IS_SPACE[data]])
    borders = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = borders[::2], borders[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found |= np.uint64(1 << 63)
    return np.append(found.view(np.int64), END)


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's discount factor for counts 0 to DISCOUNTED + 1, from Good-Turing estimates.

    Where the counts are too few or too uneven for a factor between 0 and 1, half a count
    is taken off instead.
    """
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0
        factor = (turing - rest) / (1 - rest) if rest < 1 else 0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Places:
    """Finds the places of many numbers in a fixed array of distinct ones.

    The numbers are scrambled, and a table with twice as many slots has them in ascending
    order, each at the slot of its leading bits or soon after.  A free slot repeats the next
    number, so a search goes on only while it meets smaller ones.  Only the numbers are sent to
    the workers; each makes the table at its first search.
    """

    def __init__(self, numbers: np.ndarray):
        self.numbers, self.bits = numbers, 0

    def _fill(self) -> None:
        numbers = self.numbers
        self.bits = max(len(numbers), 1).bit_length() + 1
        scrambled = self._scramble(numbers)
        order = np.argsort(scrambled)
        scrambled, i = scrambled[order], np.arange(len(numbers))
        slots = np.maximum.accumulate(self._slots(scrambled) - i) + i
        size = max(1 << self.bits, slots[-1] + 1 if len(slots) else 0) + 1
        following = np.searchsorted(slots, np.arange(size))
        self.held = np.append(scrambled, np.uint64((1 << 64) - 1))[following]
        self.place = np.append(order, -1)[following].astype(np.int32)

    def _scramble(self, numbers: np.ndarray) -> np.ndarray:
        return numbers.view(np.uint64) * np.uint64(BASE)

    def _slots(self, scrambled: np.ndarray) -> np.ndarray:
        return (scrambled >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        if not self.bits:
            self._fill()
        wanted = self._scramble(numbers)
        slots = self._slots(wanted)
        smaller = np.flatnonzero(self.held[slots] < wanted)
        while len(smaller):
            slots[smaller] += 1
            smaller = smaller[self.held[slots[smaller]] < wanted[smaller]]
        return np.where(self.held[slots] == wanted, self.place[slots], -1)


@dataclass
class Frequent:
    """What every worker holds of the frequent words and the frequent pairs."""

    words: Places
    counts: np.ndarray
    word_score: np.ndarray
    spread: np.ndarray  # is the word so frequent that its pairs are dealt over all buckets?
    buckets: int
    context_weight: np.ndarray
    context_count: np.ndarray  # log10, less what is taken off where no count is discounted
    pairs: Places
    pair_gain: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the frequent words, or the (negative) hash itself."""
        at = self.words.find(hashes)
        return np.where(at >= 0, at, hashes)

    def by_bucket(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The buckets of sorted pair keys, each with the places of its keys in order."""
        before, after = keys >> PAIR_BITS, keys & ((1 << PAIR_BITS) - 1)
        bucket = (before + np.where(self.spread[before], after, 0)) % self.buckets
        bucket = bucket.astype(np.min_scalar_type(self.buckets))  # short numbers are sorted by digits
        order = np.argsort(bucket, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(places):
                yield int(bucket[places[0]]), places

    def gains(self, keys: np.ndarray, weighted: np.ndarray) -> np.ndarray:
        """What pairs with these discounted counts (log10) add to the scores of their words."""
        before, after = keys >> PAIR_BITS, keys & ((1 << PAIR_BITS) - 1)
        return weighted - self.context_count[before] - self.context_weight[before] - self.word_score[after]


def _pack(numbers: np.ndarray) -> bytes:
    """How many bytes the largest number (none is negative) needs, then the lowest bytes of all
    numbers, the next ones, and so on: small numbers take little memory and compress well."""
    width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    found = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((found.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = found.T
    return numbers.view("<i8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return _unpack(data).cumsum()


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, sorted, with the sum of its numbers."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))  # keys are never negative
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in portions of about PORTION characters, or one longer text."""
    for batch in batches:
        ends = batch["text"].str.len().fillna(0).astype("int64").cumsum()
        for _, portion in batch.groupby((ends // PORTION).to_numpy(), sort=False):
            yield portion


def _rows_and_hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the number of each word's text."""
    found = [word_hashes(t) for t in texts]
    return np.repeat(np.arange(len(found)), [*map(len, found)]), np.concatenate(found)


def _contexts(rows: np.ndarray, codes: np.ndarray, start: int) -> np.ndarray:
    """The code before each word; the mark at the start comes before the first of a text."""
    return np.where(np.diff(rows, prepend=-1) > 0, start, np.roll(codes, 1))


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for a pair of codes; ``_pair_key`` computes the same from columns.

    For two frequent words it is one place after the other, so both can be read from it.
    """
    turned = before.view(np.uint64)
    turned = turned << np.uint64(PAIR_BITS) | turned >> np.uint64(64 - PAIR_BITS)
    return (turned.view(np.int64) ^ after) & PAIR_MASK


def _pair_key(before: Column, after: Column) -> Column:
    turned = F.shiftleft(before, PAIR_BITS).bitwiseOR(F.shiftrightunsigned(before, 64 - PAIR_BITS))
    return turned.bitwiseXOR(after).bitwiseAND(F.lit(PAIR_MASK))


def _least_count(types: DataFrame, limit: int) -> int:
    """The smallest count that at most ``limit`` entries reach, by ``types(n, types)``, how many have each count."""
    reaching = types.select("n", F.sum("types").over(Window.orderBy(F.desc("n"))).alias("reaching"))
    return reaching.where(F.col("reaching") <= limit).agg(F.coalesce(F.min("n"), F.lit((1 << 63) - 1))).first()[0]


def _of_frequent(model: Broadcast[Frequent], values: str) -> Callable[[Column], Column]:
    """A function from the codes of frequent words to what the workers hold of them."""

    @F.pandas_udf("double")
    def found(codes: pd.Series) -> pd.Series:
        return pd.Series(getattr(model.value, values)[codes.to_numpy()], dtype="float64")

    return found


def _count_pairs(texts: DataFrame, lookup: Broadcast[Frequent], start: int) -> DataFrame:
    """How often each word follows another in ``texts(text)``.

    Pairs of frequent words are packed: one row for each bucket, with ``keys`` and ``n``.
    All others have a row each: ``before``, ``after`` and ``times``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            m = lookup.value
            rows, hashes = _rows_and_hashes(batch["text"])
            after = m.codes(hashes)
            before = _contexts(rows, after, start)
            frequent = (before >= 0) & (after >= 0)
            keys, n = np.unique(_pair_keys(before[frequent], after[frequent]), return_counts=True)
            blocks = [(b, _pack_sorted(keys[at]), _pack(n[at]), False) for b, at in m.by_bucket(keys)]
            before, after = before[~frequent], after[~frequent]
            bucket = (before ^ after) % m.buckets
            order = np.argsort(bucket, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(at):
                    blocks.append((int(bucket[at[0]]), before[at].tobytes(), after[at].tobytes(), True))
            yield pd.DataFrame(blocks, columns=["bucket", "keys", "n", "rare"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rare = group[group["rare"]]
        pairs = pd.DataFrame({c: np.frombuffer(b"".join(rare[d]), np.int64) for c, d in (("before", "keys"), ("after", "n"))})
        rows = pairs.groupby(["before", "after"]).size().reset_index(name="times")
        packed = group[~group["rare"]]
        if len(packed):
            keys, n = _summed(*(np.concatenate([*map(f, packed[c])]) for f, c in ((_unpack_sorted, "keys"), (_unpack, "n"))))
            rows = pd.concat([rows.astype("Int64"), pd.DataFrame({"keys": [_pack_sorted(keys)], "n": [_pack(n)]})])
        return rows.assign(bucket=group["bucket"].iloc[0]).reindex(columns=["bucket", "keys", "n", "before", "after", "times"])

    blocks = texts.mapInPandas(count, "bucket int, keys binary, n binary, rare boolean")
    return blocks.groupBy("bucket").applyInPandas(
        merge, "bucket int, keys binary, n binary, before long, after long, times long"
    )


def _score_packed_pairs(docs: DataFrame, packed: DataFrame, model: Broadcast[Frequent], start: int, log_counts) -> DataFrame:
    """What seen pairs of frequent words that the workers don't hold add to each document's score.

    Each portion of texts sends one block to every bucket of pairs, which holds the pairs' keys
    and the rows they are from; the bucket returns one sum for each document.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            m = model.value
            rows, hashes = _rows_and_hashes(batch["text"])
            codes = m.codes(hashes)
            before = _contexts(rows, codes, start)
            frequent = (before >= 0) & (codes >= 0)
            rows, keys = rows[frequent], _pair_keys(before[frequent], codes[frequent])
            joined = m.pairs.find(keys) < 0
            rows, keys = rows[joined], keys[joined]
            order = np.argsort(keys, kind="stable")
            rows, keys, ids = rows[order], keys[order], batch["doc_id"].to_numpy()
            blocks = []
            for bucket, at in m.by_bucket(keys):
                here, row = np.unique(rows[at], return_inverse=True)
                blocks.append((bucket, _pack_sorted(keys[at]), _pack(row), ids[here]))
            yield pd.DataFrame(blocks, columns=["bucket", "keys", "n", "ids"])

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        known, found, sums = group[group["ids"].isna()], [np.empty(0, object)], [np.empty(0)]
        if len(known):
            m, keys = model.value, _unpack_sorted(known["keys"].iloc[0])
            gain = m.gains(keys, log_counts(_unpack(known["n"].iloc[0])))
            for wanted, rows, ids in group.loc[group["ids"].notna(), ["keys", "n", "ids"]].itertuples(index=False):
                wanted = _unpack_sorted(wanted)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                total = np.bincount(_unpack(rows), np.where(keys[at] == wanted, gain[at], 0), len(ids))
                found.append(ids[total != 0])
                sums.append(total[total != 0])
        return pd.DataFrame({"doc_id": pd.Series(np.concatenate(found), dtype=object), "score": np.concatenate(sums)})

    blocks = docs.mapInPandas(place, "bucket int, keys binary, n binary, ids array<string>")
    both = blocks.unionByName(packed.select("bucket", "keys", "n"), allowMissingColumns=True)
    return both.groupBy("bucket").applyInPandas(look_up, "doc_id string, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text)`` under a model of ``training(text)``.

    Returns ``doc_id``, ``n_tokens`` (words and an end mark), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (words alone, half a count added to each)
    and ``score``.  All words that training lacks are one outcome.  Null texts are empty:
    an end mark only.  Rows that share a doc_id are summed up as one document.

    Where every pair after a word is too frequent to be discounted, half a count is taken off
    all of them together and left to words never seen there.
    """
    spark = docs.sparkSession
    tables = TableStore(spark, new_run_dir(spark, "backoff-model"))
    texts, id_type = training.select("text"), docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").cast("string"), "text")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            found = [np.append(word_hashes(t), START) for t in batch["text"]]
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"key": keys, "n": n})

    words = texts.mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    words = tables.write("words", words)
    seen = words.where(F.col("key") != START)
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    by_count = dict(seen.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())
    factors = discounts(by_count)
    least_word = _least_count(words.where("key < 0").groupBy("n").agg(F.count("*").alias("types")), SHIPPED_WORDS)
    head = words.where((F.col("key") > 0) | (F.col("n") >= least_word)).toArrow().to_pandas()
    lacking = pd.DataFrame({"key": [k for k in (END, START) if not (head["key"] == k).any()], "n": 0}, dtype="int64")
    head = pd.concat([head.astype("int64"), lacking]).sort_values("key", ignore_index=True)  # floats would blur hashes

    taken_off = sum(n * (1 - factors[n]) * types for n, types in by_count.items() if n <= DISCOUNTED)
    mass = total + 0.5 * (taken_off == 0)  # without rare words, unknown ones get half a count
    unknown = (taken_off or 0.5) / mass
    smoothed = total + 0.5 * (distinct + 1)
    unknown_base, unknown_score = float(np.log10(0.5 / smoothed)), float(np.log10(unknown))
    counts = head["n"].to_numpy()
    start = int(np.flatnonzero(head["key"] == START)[0])
    own = np.where(counts > 0, counts * factors[np.minimum(counts, DISCOUNTED + 1)] / mass, unknown)
    buckets = BUCKETS + total // BUCKET_TOKENS
    frequent = Frequent(
        Places(head["key"].to_numpy()), counts.astype(np.min_scalar_type(total)), np.log10(own),
        counts * 10 * buckets > total, buckets, np.empty(0), np.empty(0), Places(np.empty(0, np.int64)), np.empty(0),
    )
    lookup = spark.sparkContext.broadcast(frequent)
    pairs = tables.write("pairs", _count_pairs(texts, lookup, start))
    packed = pairs.where("keys is not null").select("bucket", "keys", "n")
    single = pairs.where("keys is null").select("before", "after", F.col("times").alias("n"))

    def count_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["n"]:
                n, types = np.unique(_unpack(block), return_counts=True)
                yield pd.DataFrame({"n": n, "types": types})

    shown = packed.select("n").mapInPandas(count_counts, "n long, types long")
    shown = shown.groupBy("n").agg(F.sum("types").alias("types")).checkpoint()
    few = shown.union(single.groupBy("n").count()).where(F.col("n") <= DISCOUNTED + 1)
    pair_factors = discounts(dict(few.groupBy("n").agg(F.sum("types")).collect()))
    least_pair = _least_count(shown, SHIPPED_PAIRS)

    def left(n: np.ndarray) -> np.ndarray:
        return n * pair_factors[np.minimum(n, DISCOUNTED + 1)]

    def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["n"]):
                keys, n = _unpack_sorted(keys), _unpack(n)
                before, first = np.unique(keys >> PAIR_BITS, return_index=True)
                after = 10 ** lookup.value.word_score[keys & ((1 << PAIR_BITS) - 1)]
                yield pd.DataFrame({"before": before, "off": np.add.reduceat(n - left(n), first), "own": np.add.reduceat(after, first)})

    def factor(found: np.ndarray) -> Column:
        return F.element_at(F.array(*map(F.lit, map(float, found))), F.least("n", F.lit(DISCOUNTED + 1)).cast("int") + 1)

    rare = words.where((F.col("key") < 0) & (F.col("n") < least_word))
    rare = rare.select(F.col("key").alias("code"), "n", (F.col("n") * factor(factors) / mass).alias("own"))
    weighted = (F.col("n") * factor(pair_factors)).alias("weighted")
    near = single.where("after >= 0").select("before", "after", "n", weighted, F.pow(F.lit(10.0), _of_frequent(lookup, "word_score")("after")).alias("own"))
    far = single.where("after < 0").select("before", "after", "n", weighted)
    single = near.union(far.join(rare.select(F.col("code").alias("after"), "own"), "after").select(near.columns))
    single = tables.write("single_pairs", single)

    # After frequent words: their weights go to the workers.
    sums = packed.select("keys", "n").mapInPandas(sum_contexts, "before long, off double, own double")
    after_frequent = single.where("before >= 0")
    sums = sums.union(after_frequent.select("before", F.col("n") - F.col("weighted"), "own"))
    sums = sums.groupBy("before").agg(F.sum("off").alias("off"), F.sum("own").alias("own")).toArrow().to_pandas()
    at, off = sums["before"].to_numpy(dtype=np.int64), np.where(sums["off"] > 1e-9, sums["off"], 0.5)
    times = counts[at]
    frequent.context_weight, frequent.context_count = np.zeros(len(head)), np.zeros(len(head))
    frequent.context_weight[at] = np.log10(off / times) - np.log10(np.maximum(1 - sums["own"], unknown))
    frequent.context_count[at] = np.log10(times) - np.where(sums["off"] > 1e-9, 0, np.log10((times - 0.5) / times))

    def log_counts(n: np.ndarray) -> np.ndarray:
        return np.log10(left(n))

    def most_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["n"]):
                keys, n = _unpack_sorted(keys), _unpack(n)
                yield pd.DataFrame({"key": keys, "n": n})[n >= least_pair]

    top = packed.select("keys", "n").mapInPandas(most_frequent, "key long, n long").toArrow().to_pandas().astype("int64")
    frequent.pairs = Places(top["key"].to_numpy())
    frequent.pair_gain = frequent.gains(top["key"].to_numpy(), log_counts(top["n"].to_numpy()))
    model = spark.sparkContext.broadcast(frequent)

    # After all other words: none of them has many pairs.
    same = Window.partitionBy("before")
    off, times = F.sum(F.col("n") - F.col("weighted")).over(same), F.sum("n").over(same)
    after_rare = single.where("before < 0").withColumns({"off": off, "times": times, "others": F.sum("own").over(same)})
    some = F.col("off") > 1e-9
    after_rare = after_rare.select(
        "before", "after", "own", "weighted",
        (F.log10("times") - F.when(some, 0).otherwise(F.log10((F.col("times") - 0.5) / F.col("times")))).alias("count"),
        (F.log10(F.when(some, F.col("off")).otherwise(0.5) / F.col("times"))
         - F.log10(F.greatest(1 - F.col("others"), F.lit(unknown)))).alias("weight"),
    )
    of_context = lambda name: _of_frequent(model, f"context_{name}")("before").alias(name)
    after_frequent = after_frequent.select("before", "after", "own", "weighted", of_context("count"), of_context("weight"))
    gain = F.log10("weighted") - F.col("count") - F.col("weight") - F.log10("own")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = model.value
        for batch in _portions(batches):
            rows, hashes = _rows_and_hashes(batch["text"])
            codes = m.codes(hashes)
            before = _contexts(rows, codes, start)
            known, follows = codes >= 0, before >= 0
            both, pair = known & follows, _pair_keys(before, codes)
            total_of = lambda chosen, values=None: np.bincount(rows[chosen], values, len(batch))
            lacking, held = total_of(~known), codes[known]
            at = m.pairs.find(pair[both])
            gain = np.zeros(len(at))
            gain[at >= 0] = m.pair_gain[at[at >= 0]]
            whole = pd.DataFrame({
                "n_tokens": total_of(slice(None)), "n_known": total_of(known, m.counts[held] > 0).astype("int64"),
                "base": total_of(known, np.log10((m.counts[held] + 0.5) / smoothed)) + lacking * unknown_base,
                "score": total_of(known, m.word_score[held]) + lacking * unknown_score
                + total_of(follows, m.context_weight[before[follows]]) + total_of(both, gain),
            })
            wanted = pd.DataFrame({
                "row": np.concatenate([rows[~both], rows[~known]]), "key": np.concatenate([pair[~both], hashes[~known]]),
            }).groupby(["row", "key"]).size().reset_index(name="times")
            out = wanted[["key", "times"]]
            out.insert(0, "doc_id", batch["doc_id"].to_numpy()[wanted["row"]])
            yield out.assign(n_tokens=0, n_known=0, base=0.0, score=0.0)
            spread = (1 << 50) + np.arange(len(batch))  # so that these rows, which need no join, are dealt evenly
            yield whole.assign(doc_id=batch["doc_id"].to_numpy(), key=spread, times=0)[[*out.columns, *whole.columns]]

    schema = "doc_id string, key long, times long, n_tokens long, n_known long, base double, score double"
    found = docs.mapInPandas(apply, schema)
    no_word = (F.lit(0).alias("known"), F.lit(0.0).alias("more_base"))
    key = _pair_key(F.col("before"), F.col("after"))
    table = (
        rare.select("code", F.lit(1), F.log10((F.col("n") + 0.5) / smoothed) - unknown_base, F.log10("own") - unknown_score)
        .union(after_rare.groupBy("before").agg(*no_word, F.first("weight")))  # a rare word's score has its weight as a context
        .union(after_frequent.select(key, *no_word, gain)).union(after_rare.select(key, *no_word, gain))
    ).toDF("key", "known", "more_base", "more")
    joined = found.join(table, "key", "left").where("times = 0 or more is not null")
    extra = lambda column, more: (F.col(column) + F.coalesce(F.col(more) * F.col("times"), F.lit(0))).alias(column)
    parts = joined.select("doc_id", "n_tokens", extra("n_known", "known"), extra("base", "more_base"), extra("score", "more"))
    others = _score_packed_pairs(docs, packed, model, start, log_counts)
    parts = parts.union(others.select("doc_id", F.lit(0), F.lit(0), F.lit(0.0), "score"))
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    ).withColumn("doc_id", F.col("doc_id").cast(id_type))


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all ``documents``, learning from four fifths of them (by a checksum of the id)."""
    docs = configure(spark).read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
