"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

The perfect (23, 12) Golay code assigns each 23-bit value to the one codeword within
three bits of it.  A fingerprint is cut into three segments.  Two fingerprints at most
three bits apart have, by the pigeonhole principle, two segments with at most one
differing bit each.  So one side lists the codewords of every value within one bit of
its segments, the other only its own codewords, and they meet in a shared pair of
codeword numbers.  Every meeting is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components
from cardflow.session import configure

GENERATOR = 0b101011100011  # generator polynomial of the binary Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width within the fingerprint
MAX_BITS = 3  # what the segments above are laid out for


@lru_cache(maxsize=1)
def _codeword_numbers() -> np.ndarray:
    """For every 23-bit value, the number of the codeword within three bits of it."""
    messages = np.arange(1 << 12, dtype=np.int32)
    words = np.zeros(1 << 12, dtype=np.int32)
    for bit in range(12):
        words ^= np.where(messages >> bit & 1, GENERATOR << bit, 0).astype(np.int32)
    errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    numbers = np.empty(1 << 23, dtype=np.int16)
    for error in errors:
        numbers[words ^ error] = messages
    return numbers


def _nearby(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per value, the at most six codeword numbers within one bit, and which are set."""
    flips = np.array([0, *(1 << b for b in range(width))])
    found = np.sort(_codeword_numbers()[values[:, None] ^ flips], axis=1)
    new = np.ones(found.shape, dtype=bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    order = np.argsort(~new, axis=1, kind="stable")[:, :6]
    return np.take_along_axis(found, order, 1).astype(np.int64), np.take_along_axis(new, order, 1)


def golay_keys(fingerprints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` and their keys.

    With ``nearby`` a fingerprint has about 50 keys, which cover the other side's bit
    errors, else its own three.
    """
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    own = [_codeword_numbers()[p].astype(np.int64) for p in parts]
    if not nearby:
        keys = [k << 24 | own[i] << 12 | own[j] for k, (i, j) in enumerate(combinations(range(3), 2))]
        return np.tile(np.arange(len(fingerprints)), 3), np.concatenate(keys)
    near = [_nearby(p, n) for p, (_, n) in zip(parts, SEGMENTS, strict=True)]
    rows, keys = [], []
    for k, (i, j) in enumerate(combinations(range(3), 2)):
        (a, a_set), (b, b_set) = near[i], near[j]
        wanted = a_set[:, :, None] & b_set[:, None, :]
        if k:  # one error in every segment is met by the first pair; else a segment is intact
            wanted &= (a == own[i][:, None])[:, :, None] | (b == own[j][:, None])[:, None, :]
        at, x, y = np.nonzero(wanted)
        rows.append(at)
        keys.append(k << 24 | a[at, x] << 12 | b[at, y])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are lower-cased (A-Z only) and split at ASCII white space; a text shorter than
    a shingle is hashed whole, one without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed=42)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    ones, total = np.zeros(64, dtype=np.int64), len(words) - shingle + 1
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, 1 << 16):
        some = min(1 << 16, total - start)
        hashes = np.fromiter((digest(r, 42) for _, r in zip(range(some), runs)), dtype="<u8", count=some)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Fingerprints and near-duplicate groups of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable over links of at most three differing bits.  Texts without
    words have fingerprint zero and are linked like any other.  Rows with the same id
    stay separate rows; a null id is kept but never names a group.  Other columns are
    ignored.

    Copies share a fingerprint and enter the comparison once, so a group of copies costs
    as much as one document.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "fp": found.view(np.int64)})

    def keyed(nearby: bool):
        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                rows, found = golay_keys(b["fp"].to_numpy(np.int64).view(np.uint64), nearby)
                yield pd.DataFrame({"key": found, "fp": b["fp"].to_numpy()[rows]})

        return keys

    printed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(prints, "doc_id long, fp long").checkpoint()
    distinct = printed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    near = distinct.select("fp").mapInPandas(keyed(True), "key long, fp long").withColumnRenamed("fp", "a")
    own = distinct.select("fp").mapInPandas(keyed(False), "key long, fp long").withColumnRenamed("fp", "b")
    links = near.join(own, (near["key"] == own["key"]) & (F.col("a") != F.col("b")) & F.expr(f"bit_count(a ^ b) <= {MAX_BITS}"))
    components = connected_components(links.select("a", "b"))
    grouped = distinct.join(components, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(named, "component").select("fp", "component_id")
    return printed.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    Rows are told apart by id and text, so a null id or an id that different texts share does
    no harm; rows equal in both are one document.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text")).checkpoint()
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = docs.join(copies, key == F.col("copy"), "left_anti")
    repeated = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("again")).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key == F.col("again"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, key == F.col("again"), "left_anti").unionByName(once)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole of ``documents``."""
    return near_duplicates(configure(spark).read.parquet(f"{source_dir}/documents.parquet"))
