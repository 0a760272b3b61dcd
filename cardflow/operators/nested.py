"""Flattening of nested JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_payload(
    df: DataFrame,
    payload: str,
    schema: T.StructType,
    keep: Sequence[str],
    array_field: str = "data",
    element: str = "element",
    position: str | None = "position",
    mode: str = "FAILFAST",
) -> DataFrame:
    """One row per element of ``array_field`` inside a JSON text column.

    The text is parsed with an explicit schema in ``FAILFAST`` mode, so malformed
    JSON fails the job instead of turning into nulls; a body without the array
    (an error envelope) gives no rows.  The parse is exploded in the same
    projection, which keeps a single parse in the optimised plan.
    """
    parsed = F.from_json(F.col(payload), schema, {"mode": mode}).getField(array_field)
    if position is None:
        return df.select(*keep, F.explode(parsed).alias(element))
    return df.select(*keep, F.posexplode(parsed).alias(position, element))


def first_element(array: Column) -> Column:
    """The first element of an array, null when the array is null or empty."""
    return F.get(array, 0)


def explode_children(df: DataFrame, array: str | Column, parent_cols: Sequence[str | Column],
                     alias: str = "child") -> DataFrame:
    """One row per child element with its parent columns; no children, no rows."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*parent_cols, F.explode(arr).alias(alias))


def explode_with_position(df: DataFrame, array: str | Column, parent_cols: Sequence[str | Column],
                          index: str = "index", alias: str = "child") -> DataFrame:
    """As ``explode_children`` with the zero-based position of each child."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*parent_cols, F.posexplode(arr).alias(index, alias))
