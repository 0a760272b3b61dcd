"""Line deduplication: equal lines of any length, and longer ones that are one edit apart.

Two lines are within one edit (a character changed, added or left out) if deleting at
most one character from each makes them equal.  So each line's deletion variants are its
keys.  One edit also leaves one half of a line as it is; only lines that share a half
with another line can have a partner, and only those spell out their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure

MAX_EDITS = 1
BROADCAST_ROWS = 1_000_000  # rows of a few numbers; a larger side is shuffled
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _small(df: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def deletion_hashes(line: str) -> tuple[int, np.ndarray]:
    """The hash of a line, and those of the line without its first, second ... character."""
    points = np.frombuffer(line.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    points *= np.uint64(0xBF58476D1CE4E5B9)
    points ^= points >> np.uint64(31)
    points *= np.uint64(0x94D049BB133111EB)
    n = len(points)
    up = np.ones(n + 1, dtype=np.uint64)
    up[1:] = np.uint64(BASE)
    np.multiply.accumulate(up, out=up)
    before = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(points * up[:n], out=before[1:])
    # What follows the gap moves one place down: as if divided by the base.
    after = (before[-1] - before[1:]) * np.uint64(pow(BASE, -1, 1 << 64))
    return int(before[-1].astype(np.int64)), (before[:-1] + after).view(np.int64)


def _half_keys(line: Column) -> Column:
    """Keys of which two lines within one edit share at least one.

    Let m be the length of the shorter one: either the first m // 2 characters are equal
    or the last m - m // 2.  A line is the shorter (or as long), or one longer.
    """
    def keys(m: Column) -> list[Column]:
        half = F.floor(m / 2).cast("int")
        return [
            F.xxhash64(F.lit("first"), m, F.substring(line, F.lit(1), half)),
            F.xxhash64(F.lit("last"), m, F.substring(line, F.char_length(line) - (m - half) + 1, m)),
        ]

    return F.array(*keys(F.char_length(line)), *keys(F.char_length(line) - 1))


def repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` that repeat an earlier line, as ``(doc_id, line_no)``.

    Lines are compared without white space at their ends.  A line repeats if an earlier
    one, by doc_id and then position (from 0), is equal or at most one edit away.  Lines
    of fewer than ``min_chars`` characters repeat only equal ones, since one edit can give
    them another meaning.  Lines without words never count as repeated.  Null texts have
    no lines; rows with a null id are passed over.

    Equal lines are reduced to their first occurrence before anything else.  Among lines
    that differ in the same place each one meets only the earliest, so pairs stay in
    proportion to the lines.
    """
    return _repeats(docs, min_chars).select("doc_id", "line_no").distinct()


def _repeats(docs: DataFrame, min_chars: int) -> DataFrame:
    """The lines of ``repeated_lines`` with the hash of the text that each is in, since
    different texts may share a doc_id."""

    def lines_of(texts: DataFrame, *more: Column) -> DataFrame:
        split = texts.select("doc_id", *more, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        return split.withColumn("line", F.trim("line", F.lit(" \t\r\x0b\f"))).where("line <> ''")

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hashed = lines_of(docs, F.xxhash64("text").alias("text_hash")).select(
        "doc_id", "line_no", "text_hash", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"),
        F.when(F.char_length("line") >= min_chars, _half_keys(F.col("line"))).alias("halves"),
    )
    places = hashed.select("h", "g", "halves", F.struct("doc_id", "line_no").alias("place"))
    distinct = places.groupBy("h", "g", "halves").agg(F.min("place").alias("first"), F.count("*").alias("n")).checkpoint()

    halves = distinct.select("h", "g", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half").checkpoint()
    firsts = halves.join(_small(shared), "half").select("first.doc_id", "first.line_no", "h", "g").distinct().checkpoint()
    holders = _small(firsts.select("doc_id").distinct())
    texts = lines_of(docs.join(holders, "doc_id", "left_semi")).join(_small(firsts), ["doc_id", "line_no"]).select(
        F.struct("doc_id", "line_no").alias("place"), "line", "h", "g"
    ).checkpoint()

    def variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at : at + 200]
                found = [np.insert(without, 0, whole) for whole, without in map(deletion_hashes, some["line"])]
                sizes = [len(f) for f in found]
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy().repeat(sizes), "line_no": some["line_no"].to_numpy().repeat(sizes),
                    "gap": np.concatenate([np.arange(-1, n - 1) for n in sizes]), "variant": np.concatenate(found),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = texts.select("place.doc_id", "place.line_no", "line").mapInPandas(
        variants, f"doc_id {id_type}, line_no int, gap int, variant long"
    ).select(F.struct("doc_id", "line_no").alias("place"), "gap", "variant").checkpoint()
    changed = keyed.where("gap >= 0")
    earliest = changed.groupBy("variant", "gap").agg(F.min("place").alias("other"))
    substituted = changed.join(earliest, ["variant", "gap"]).select("place", "other")
    whole = keyed.where("gap < 0").select("variant", F.col("place").alias("other"))
    left_out = changed.join(whole, "variant").select("place", "other")
    pairs = substituted.union(left_out).where("place <> other").select(
        F.greatest("place", "other").alias("later"), F.least("place", "other").alias("earlier")
    ).distinct()
    later = texts.select(F.col("place").alias("later"), "h", "g", F.col("line").alias("later_line"))
    earlier = texts.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    near = pairs.join(later, "later").join(earlier, "earlier").where(
        F.levenshtein("later_line", "earlier_line", MAX_EDITS) >= 0
    ).select("h", "g", F.lit(True).alias("near")).distinct()

    # Only lines that occur again or have an earlier neighbour can be repeats.
    known = distinct.join(near, ["h", "g"], "left").where("n > 1 or near").select("h", "g", "first", "near")
    return hashed.select("doc_id", "line_no", "text_hash", "h", "g").join(known, ["h", "g"]).where(
        "near or first <> struct(doc_id, line_no)"
    ).select("doc_id", "line_no", "text_hash")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """``docs`` with ``text`` free of repeated lines, and how many lines it had and lost.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of those names).  Null texts
    stay null, with no lines; a text that lost every line is empty.  Different texts that
    share a doc_id lose their own repeated lines only.
    """
    repeated = _repeats(docs, min_chars).checkpoint()
    removed = repeated.groupBy(F.col("doc_id").alias("removed_id"), "text_hash").agg(F.collect_set("line_no").alias("removed"))
    if repeated.count() <= BROADCAST_ROWS:
        removed = F.broadcast(removed)  # else texts are shuffled to their lists
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(F.struct(*(docs[c] for c in names)).alias("row")).join(
        removed, (F.col("row.doc_id") == F.col("removed_id")) & (F.xxhash64("row.text") == F.col("text_hash")), "left"
    )
    lines = F.split("row.text", "\n")
    left = F.transform(F.array(lines), lambda all_lines: F.transform(  # splits once, not for every line
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed")), lambda i: F.get(all_lines, i)
    ))[0]
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of ``documents`` with its text free of repeated lines."""
    docs = configure(spark).read.parquet(f"{source_dir}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text"))
