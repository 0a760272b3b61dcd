"""Ranked search of documents by their words, exact although most documents are passed over.

Every task indexes its documents shard by shard.  A term's posting list is split into blocks
of similar documents, and each block has a summary: the greatest impact that any of its
documents has, term by term.  The summary bounds the score of all documents of the block, so
a block is opened only if that bound reaches the lowest of the best scores found so far.

Impacts and term weights are whole numbers, as in the BM25 ranking with k1 = 0.8, b = 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.session import configure
from cardflow.storage import TableStore, new_run_dir

MAX_TERMS = 8192  # distinct terms of the queries that are searched in one pass
CELLS = 16_000_000  # documents times terms in a shard
BLOCK = 32  # documents that a block has on average
DIRECTIONS = 16  # of the random projection that tells which documents are similar
STEP = 16  # summaries are rounded up to multiples of this
PIECE = 1 << 20  # bytes of a text that are split into words at once
TO_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()  # others become spaces


def _words(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece: runs of digits, letters and all beyond ASCII; A-Z in lower case."""
    data, start = (text or "").encode().translate(TO_TERMS), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _passes(queries: DataFrame) -> Iterator[dict]:
    """Terms of each query, in groups of queries that have at most MAX_TERMS terms together
    (or a single query that has more)."""
    group, terms = {}, set()
    for item_id, text in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        found = {w for words in _words(text) for w in words}
        if group and item_id not in group and len(terms | found) > MAX_TERMS:
            yield group
            group, terms = {}, set()
        group[item_id] = group.get(item_id, set()) | found
        terms |= found
    if terms:
        yield group


def _count_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and which of ``places`` it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                length, counts = 0, np.zeros(len(places), np.int32)
                for words in _words(text):
                    length += len(words)
                    np.add.at(counts, [places[w] for w in words if w in places], 1)
                held = np.flatnonzero(counts)
                rows.append((length, held.astype("<i4").tobytes(), counts[held].astype("<i4").tobytes()))
            found = pd.DataFrame(rows, columns=["length", "terms", "counts"])
            yield found.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "length long, terms binary, counts binary, doc_id long"
    )


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=size)
        yield pd.DataFrame({"term": np.arange(size), "df": total})

    rows = counted.select("terms").mapInPandas(add_up, "term int, df long").groupBy("term").agg(F.sum("df")).collect()
    found = np.zeros(size, np.int64)
    for term, df in rows:
        found[term] = df
    return found


Best = tuple[np.ndarray, np.ndarray]


class Shard:
    """An index of some documents: ``impacts`` with a row for each document and a column for
    each term, and the blocks of every term's posting list with their summaries."""

    def __init__(self, impacts: np.ndarray, weights: np.ndarray):
        self.impacts, self.opened = impacts, 0  # opened: documents scored so far
        steps = -(-impacts.astype(np.int32) // STEP).astype(np.uint16)
        random = np.random.default_rng(0).standard_normal((impacts.shape[1], DIRECTIONS), dtype=np.float32)
        sketch = impacts @ (random * weights[:, None].astype(np.float32))
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        terms, holders = np.nonzero(impacts.T)
        lists = np.split(holders, np.searchsorted(terms, np.arange(1, impacts.shape[1])))
        self.blocks, self.first = [], [0]
        for postings in lists:
            self.blocks += self._similar(postings, sketch)
            self.first.append(len(self.blocks))
        self.summaries = np.empty((len(self.blocks), impacts.shape[1]), np.uint16)
        for summary, block in zip(self.summaries, self.blocks, strict=True):
            np.max(steps[block], axis=0, out=summary)

    @staticmethod
    def _similar(postings: np.ndarray, sketch: np.ndarray) -> list[np.ndarray]:
        """The posting list in blocks: every document joins the pivot document most like it."""
        if len(postings) <= BLOCK:
            return [postings] if len(postings) else []
        pivots = sketch[postings[:: BLOCK]]
        nearest = np.argmax(sketch[postings] @ pivots.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return np.split(postings[order], np.flatnonzero(np.diff(nearest[order])) + 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best, top: int) -> Best:
        """``best`` (ids and scores) with the documents of this shard that belong there.

        ``terms`` come in a fixed order.  A document is looked for in the list of the first
        term that it holds, so the bound of a block counts its own term and later ones only.
        Blocks are opened from the highest bound down until none reaches the scores found.
        """
        sizes = [self.first[t + 1] - self.first[t] for t in terms]
        blocks = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        counted = np.arange(len(terms)) >= np.repeat(np.arange(len(terms)), sizes)[:, None]
        bounds = (self.summaries[np.ix_(blocks, terms)] * counted) @ (weights * float(STEP))
        order = np.argsort(-bounds)
        blocks, bounds = blocks[order], bounds[order]
        is_new, start, portion = np.ones(len(ids), bool), 0, 8
        while start < len(blocks):
            least = best[1][-1] if len(best[1]) == top else 1
            reaching = np.searchsorted(-bounds[start : start + portion], -least, side="right")
            if not reaching:
                break
            rows = np.unique(np.concatenate([self.blocks[b] for b in blocks[start : start + reaching]]))
            rows = rows[is_new[rows]]
            is_new[rows] = False
            # whole numbers far below 2**53, so doubles are exact
            scores = self.impacts[np.ix_(rows, terms)].astype(np.float64) @ weights
            best = _best(np.append(best[0], ids[rows]), np.append(best[1], scores), top)
            start, portion = start + portion, 2 * portion
        self.opened += len(ids) - is_new.sum()
        return best


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> Best:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(docs: DataFrame, group: dict, top: int, tables: TableStore, name: str) -> DataFrame:
    """The best documents of every task for each query of ``group``."""
    vocabulary = sorted(set().union(*group.values()))
    places = {term: i for i, term in enumerate(vocabulary)}
    counted = tables.write(name, _count_terms(docs, places))
    with_terms = counted.where("length > 0")
    total, lengths = with_terms.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    df = _document_frequencies(with_terms, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * df + 1)))
    queries = []
    for item_id, terms in group.items():
        held = np.array(sorted(places[t] for t in terms), dtype=np.int64)
        held = held[(weights[held] > 0) & (df[held] > 0)]
        held = held[np.argsort(-weights[held], kind="stable")]  # rare terms first
        if len(held):
            queries.append((item_id, held, weights[held]))
    in_shard = max(CELLS // len(vocabulary), 1)

    def index(batch: pd.DataFrame) -> Shard:
        held = [np.frombuffer(t, "<i4") for t in batch["terms"]]
        rows, columns = np.repeat(np.arange(len(batch)), [len(h) for h in held]), np.concatenate(held)
        tf = np.frombuffer(b"".join(batch["counts"]), "<i4").astype(np.int64)
        norm = 10 + 90 * batch["length"].to_numpy(np.int64) * total // lengths
        impacts = np.zeros((len(batch), len(vocabulary)), np.float32)
        impacts[rows, columns] = 1_000_000_000 * tf // (1000 * tf + 8 * norm[rows])
        return Shard(impacts, weights)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), in_shard):
                part = batch[start : start + in_shard]
                if n + len(part) > in_shard:
                    yield pd.concat(waiting)
                    waiting, n = [], 0
                waiting.append(part)
                n += len(part)
        if n:
            yield pd.concat(waiting)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in queries]
        for batch in shards(batches):
            shard, ids = index(batch), batch["doc_id"].to_numpy(np.int64)
            best = [shard.search(terms, weight, ids, b, top) for (_, terms, weight), b in zip(queries, best, strict=True)]
        for (item_id, *_), (found, scores) in zip(queries, best, strict=True):
            yield pd.DataFrame({"item_id": item_id, "doc_id": found, "score": scores.astype(np.int64)})

    return with_terms.where("doc_id is not null").mapInPandas(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, always above 0; equal
    scores are ranked by id.  Null and empty texts have no terms: such documents are not
    found, such queries find nothing.  Texts of queries that share an id are searched
    together; documents that share an id are ranked each.  Documents without an id count in
    the statistics only.  Ids are whole numbers; other columns are ignored.

    Queries are read in groups, and each group takes one pass over the documents.
    """
    spark = docs.sparkSession
    tables = TableStore(spark, new_run_dir(spark, "ranked-search"))
    queries = queries.where("item_id is not null")
    found = [_search(docs, group, top, tables, f"terms_{i}") for i, group in enumerate(_passes(queries))]
    nothing = spark.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found, nothing).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, of the whole of ``documents``."""
    docs, items = (configure(spark).read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_documents(docs, items)
