"""Incremental loading: high-water marks, keyed merges and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_after_high_water(target: DataFrame, ts: str) -> Column:
    """Whether a row is strictly newer than the newest ``ts`` of ``target``.

    The mark is a scalar subquery over the stored target; an empty target has a
    null mark and then every row loads (a first run).
    """
    mark = target.agg(F.max(ts)).scalar()
    return mark.isNull() | (F.col(ts) > mark)


def rows_after_high_water(source: DataFrame, target: DataFrame, ts: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the newest ``ts`` of ``target``."""
    return source.where(is_after_high_water(target, ts))


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every update row, plus each target row whose key matches no update row.

    A key with a null part never matches (SQL equality), so such target rows are
    kept; repeats inside the updates are all kept.
    """
    keys = list(keys)
    untouched = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return untouched.unionByName(updates.select(*target.columns))


POLICIES = ("ignore", "append_new_columns", "sync_all_columns", "fail")


class SchemaDriftError(ValueError):
    """Raised under the ``fail`` policy when the schemas differ."""


def sync_columns(target: DataFrame, updates: DataFrame, policy: str) -> tuple[DataFrame, DataFrame]:
    """Aligns a stored table and a changed model's rows under a drift policy.

    * ``ignore``: keep the stored columns; new columns of the updates are dropped.
    * ``append_new_columns``: add new columns to the stored rows as nulls; keep removed ones.
    * ``sync_all_columns``: the stored rows take the new schema: new columns are
      added as nulls, removed ones dropped, retyped ones cast.
    * ``fail``: raise ``SchemaDriftError`` if names or types differ.

    Returns ``(target, updates)`` with identical column names and types.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    old = {f.name: f.dataType for f in target.schema.fields}
    new = {f.name: f.dataType for f in updates.schema.fields}
    if policy == "fail":
        if list(old.items()) != list(new.items()):
            added = [c for c in new if c not in old]
            removed = [c for c in old if c not in new]
            retyped = [c for c in new if c in old and new[c] != old[c]]
            raise SchemaDriftError(f"schema changed: added {added}, removed {removed}, retyped {retyped}")
        return target, updates

    def shape(df: DataFrame, have: dict, want: list[tuple[str, T.DataType]]) -> DataFrame:
        cols = []
        for name, dtype in want:
            if name in have:
                c = F.col(name)
                cols.append((c if have[name] == dtype else c.cast(dtype)).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        return df.select(*cols)

    if policy == "ignore":
        want = list(old.items())
    elif policy == "append_new_columns":
        want = list(old.items()) + [(c, t) for c, t in new.items() if c not in old]
    else:
        want = list(new.items())
    # under append_new_columns a retyped column keeps the stored type
    return shape(target, old, want), shape(updates, new, want)
