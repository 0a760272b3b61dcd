"""Grouped aggregations that combine on the map side before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.keyed import number_rows


def distinct_count(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``col`` values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def most_frequent(df: DataFrame, keys: Sequence[str], col: str, name: str, weight: str | None = None) -> DataFrame:
    """The non-null value of ``col`` held by most rows of each key; ties go to
    the smallest value (binary order).  Keys whose values are all null are absent.
    In a table of counted rows, ``weight`` is the column with their number.

    Two aggregations: counts per (key, value), then the best count per key; both
    combine on the map side, so a hot key never gathers its rows in one task.
    """
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(rows.alias("_n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(col))).alias("_b"))
    return best.select(*keys, F.col("_b").getField(col).alias(name))


def group_any(df: DataFrame, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """Per key, whether any row satisfies each predicate; never null."""
    return df.groupBy(*keys).agg(
        *[F.coalesce(F.bool_or(pred), F.lit(False)).alias(name) for name, pred in flags.items()]
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per key: the mean of the two middle values if their
    number is even.  Rows with a null ``value`` or key are left out.

    All rows are numbered in the order of key and value, so the middle ones of a group are
    known by number: a group that holds most of the rows is never gathered in one task.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    numbered = number_rows(rows, [F.col(c).asc() for c in [*keys, value]], "_n")
    groups = numbered.groupBy(*keys).agg(F.min("_n").alias("_first"), F.count("*").alias("_size"))
    middle = F.array_distinct(F.array(
        F.col("_first") + F.floor((F.col("_size") - 1) / 2).cast("long"), F.col("_first") + F.floor(F.col("_size") / 2).cast("long")
    ))
    wanted = groups.select(F.explode(middle).alias("_n"))
    return numbered.join(wanted, "_n").groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))
