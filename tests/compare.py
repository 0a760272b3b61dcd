"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cardflow.plans.reference_sql import COLLECTION_TABLES, LANDING_TABLES, composed


def duckdb_result(source_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES + COLLECTION_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(composed(query))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, idx: list[int]) -> Counter:
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, ref: tuple[list[str], list[tuple]], ignore: tuple[str, ...] = ()) -> str:
    """Empty when both hold the same rows (as multisets) in the shared columns."""
    ref_cols, ref_rows = ref
    if list(spark_df.columns) != list(ref_cols):
        return f"columns differ: {list(spark_df.columns)} vs {list(ref_cols)}"
    idx = [i for i, c in enumerate(ref_cols) if c not in ignore]
    a = rows_of([tuple(r) for r in spark_df.collect()], idx)
    b = rows_of(ref_rows, idx)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in SQL; "
            f"e.g. spark={list(only_a)[:2]} sql={list(only_b)[:2]}")
