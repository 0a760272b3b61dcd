"""Keyed and ordered operators that stay distributed under skew.

* ``latest_per_key`` is an aggregation, so the map side reduces every key to one
  row per task before the shuffle: a key holding a third of the rows costs no
  more than any other.
* ``number_rows`` gives a gapless 1..N in a global order without moving all rows
  to one partition: rows are range-partitioned on the full sort key, numbered
  inside their partition, and shifted by the broadcast counts of the earlier
  partitions (one row per partition, so its size is bounded by the partition count).
* ``neighbour_in_key`` is ``lag``/``lead`` per key whose windows are split by a
  time bucket, so one key's rows spread over as many tasks as it has buckets;
  the rows at bucket edges take their neighbour from a per-(key, bucket)
  summary, which has one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows tied on the whole order are told apart by their remaining columns
    (greatest wins), so the result does not depend on partitioning.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in order + rest]).select(
        *df.columns
    )


def newest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows of every key that share its greatest ``order`` tuple.

    ``latest_per_key`` with the same order finds in them the rows that it finds in ``df``,
    whatever other columns it is given.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    # Spark applies this limit in each task before the shuffle too
    return df.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: 1..N without gaps in the given total order.

    ``order`` must be a total order over the rows (end it with a unique key);
    rows that tie on all of it get consecutive numbers in an unspecified order.
    The partitioned and locally numbered rows are checkpointed so that the
    partition counts and the positions come from the same materialisation.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_pos"), _POS_BITS)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid"), _POS_BITS)
    return (
        ranged.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )


def day_bucket(ts: str | Column) -> Column:
    """Default window split of ``neighbour_in_key``: the calendar day of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def neighbour_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Column,
    out: str,
    bucket: Column,
    direction: str = "previous",
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous (or next) row of the same key.

    ``order`` must be unique within a key and ``bucket`` must not decrease along
    it (a day of the leading timestamp, say).  Equal to
    ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(order)``.
    Null for the first (last) row of a key.  Keys must not be null.
    """
    keys, order = list(keys), list(order)
    prev = direction == "previous"
    d = df.withColumn("_bkt", bucket).withColumn("_val", F.col(value) if isinstance(value, str) else value)
    w_in = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    shift = F.lag if prev else F.lead
    d = d.withColumn("_in", shift("_val").over(w_in)).withColumn(
        "_edge", shift(F.lit(1)).over(w_in).isNull()
    )
    edge_agg = F.max if prev else F.min
    edge = d.groupBy(*keys, "_bkt").agg(edge_agg(F.struct(*order, "_val")).alias("_e"))
    w_b = Window.partitionBy(*keys).orderBy("_bkt")
    edge = edge.select(*keys, "_bkt", shift(F.col("_e").getField("_val")).over(w_b).alias("_across"))
    return (
        d.join(edge, [*keys, "_bkt"], "left")
        .withColumn(out, F.when(F.col("_edge"), F.col("_across")).otherwise(F.col("_in")))
        .drop("_bkt", "_val", "_in", "_edge", "_across")
    )


def earlier_min(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, bucket: Column) -> DataFrame:
    """Adds ``out``: the least ``value`` of all earlier rows of the same key; null if none has one.

    ``order`` must be unique within a key, and ``bucket`` must not decrease along it.  The
    windows are split as in ``neighbour_in_key``: one holds a bucket's rows, the other one row
    for each bucket of a key.
    """
    keys = list(keys)
    d = df.withColumn("_bkt", bucket)
    within = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    lows = d.groupBy(*keys, "_bkt").agg(F.min(value).alias("_low")).select(*keys, "_bkt", F.min("_low").over(before).alias("_before"))
    return (
        d.withColumn("_within", F.min(value).over(within))
        .join(lows, [*keys, "_bkt"], "left")
        .withColumn(out, F.least("_within", "_before"))
        .drop("_bkt", "_within", "_before")
    )


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` of the same key up to and including each row.

    ``order`` must be unique within a key, and ``bucket`` must not decrease along it; windows
    are split as in ``earlier_min``.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_bkt", bucket)
    within = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))).getField("_v")
    edges = d.groupBy(*keys, "_bkt").agg(newest.alias("_new")).select(
        *keys, "_bkt", F.last("_new", ignorenulls=True).over(before).alias("_before")
    )
    return (
        d.withColumn("_within", F.last(value, ignorenulls=True).over(within))
        .join(edges, [*keys, "_bkt"], "left")
        .withColumn(out, F.coalesce("_within", "_before"))
        .drop("_bkt", "_within", "_before")
    )
