"""Joins to one-row-per-key tables, which never change the left side's grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.keyed import carry_forward, day_bucket


def left_enrich(df: DataFrame, other: DataFrame, keys: Sequence[str], cols: Sequence[str],
                defaults: dict | None = None) -> DataFrame:
    """Adds ``cols`` of ``other`` (one row per key) to every row of ``df``; a row
    with no match, or a null key, keeps null or the given default."""
    defaults = defaults or {}
    joined = df.join(other.select(*keys, *cols), list(keys), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.coalesce(F.col(c), F.lit(defaults[c])) if c in defaults else F.col(c)).alias(c) for c in cols],
    )


def lookup_key(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str) -> DataFrame:
    """Adds the surrogate ``key`` of a dimension matched on natural-key columns
    (``{fact column: dimension column}``); a miss or null keeps the row with a null key."""
    renamed = dim.select(*[F.col(d).alias(f) for f, d in on.items()], F.col(key))
    return left_enrich(df, renamed, list(on), [key])


def stamp_run(df: DataFrame, stamps: dict) -> DataFrame:
    """Adds constant run columns (a processing time, provenance flags) to every row."""
    return df.withColumns({name: F.lit(value) for name, value in stamps.items()})


def as_of_join(rows: DataFrame, periods: DataFrame, key: str, ts: str, start: str, out: str) -> DataFrame:
    """Adds ``out`` to ``rows``: the whole row of ``periods`` that was in force at ``ts``, the
    one of the same key with the latest ``start`` not after it; null if there is none.

    ``rows`` must be unique in (``key``, ``ts``) and ``periods`` in (``key``, ``start``).  Both
    are put in one sequence for each key, so no pairs of rows and periods are formed.
    """
    period = F.struct(*periods.columns)
    sequence = rows.select(key, F.col(ts).alias("_t"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row")).unionByName(
        periods.select(key, F.col(start).alias("_t"), F.lit(0).alias("_kind"), period.alias("_period")), allowMissingColumns=True
    )
    found = carry_forward(sequence, [key], ["_t", "_kind"], "_period", out, day_bucket("_t"))
    return found.where("_kind = 1").select("_row.*", out)
