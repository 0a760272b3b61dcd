"""Type-2 history (slowly changing dimension) operators.

A history holds versions of a key with ``valid_from`` / ``valid_to`` bounds,
``[valid_from, valid_to)``, a null ``valid_to`` marking the open version, plus
``scd_id`` (version id) and ``updated_at``.  Tracked columns are compared as one
struct with null-safe equality, so null to a value is a change and null equals
null.

``extend_history`` applies any number of ingestion runs in one pass; it equals
applying them one run at a time, and with an empty history it builds the whole
history from the observations.  ``apply_batch`` folds one batch in at a given
processing time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.keyed import day_bucket, latest_per_key, neighbour_in_key

VERSION_COLS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def version_id(key: str, start: Column) -> Column:
    """Version id: md5 of the key and the version start, stable across reruns."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), start.cast("string")))


def current_versions(history: DataFrame, key: str) -> DataFrame:
    """The open version of every key that has one (the latest by start, should a
    damaged history hold several)."""
    return latest_per_key(history.where(F.col("valid_to").isNull()), [key], ["valid_from", "scd_id"])


def one_row_per_run(observations: DataFrame, key: str, ts: str, pick: str) -> DataFrame:
    """One observation per key and run: the greatest ``pick`` (rows tied on it are
    copies).  An aggregation, so replays and hot keys shrink on the map side."""
    return latest_per_key(observations.where(F.col(key).isNotNull()), [key, ts], [pick])


def extend_history(
    history: DataFrame,
    observations: DataFrame,
    key: str,
    tracked: Sequence[str],
    copy_cols: Sequence[str],
    ts: str = "ingesta_ts",
    pick: str = "ingesta_id",
    bucket=day_bucket,
) -> DataFrame:
    """Applies every run of ``observations`` to ``history`` in increasing ``ts``.

    Per key and run one row is used (greatest ``pick``).  A run whose tracked
    values differ from the open version (or with no open version) closes that
    version at the run's ``ts`` and opens a new one starting there; other runs
    change nothing.  Keys missing from a run keep their open version; closed
    versions are returned unchanged.  New versions copy ``copy_cols`` from the
    opening row.
    """
    tracked = list(tracked)
    copy_cols = list(copy_cols)
    obs = one_row_per_run(observations, key, ts, pick)
    current = current_versions(history, key)

    payload = [c for c in copy_cols if c != key]
    seq = current.select(
        F.col(key),
        F.col("valid_from").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*tracked).alias("_tuple"),
        F.col("scd_id").alias("_scd"),
        *[F.lit(None).cast(obs.schema[c].dataType).alias(c) for c in payload],
    ).unionByName(
        obs.select(
            F.col(key),
            F.col(ts).alias("_t"),
            F.lit(1).alias("_kind"),
            F.struct(*tracked).alias("_tuple"),
            F.lit(None).cast("string").alias("_scd"),
            *[F.col(c) for c in payload],
        )
    )
    # The sequence is read by several branches of the plan below; checkpointing it
    # computes the observations (and any parse behind them) once, and cuts lineage.
    seq = seq.checkpoint(eager=True)
    seq = neighbour_in_key(seq, [key], ["_t", "_kind"], "_tuple", "_prev", bucket(F.col("_t")))
    starts = seq.where(
        (F.col("_kind") == 0) | F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_tuple"))
    ).drop("_prev")
    starts = neighbour_in_key(
        starts, [key], ["_t", "_kind"], F.col("_t"), "_next", bucket(F.col("_t")), direction="next"
    ).checkpoint(eager=True)

    opened = starts.where(F.col("_kind") == 1).select(
        *[F.col(c) for c in copy_cols],
        version_id(key, F.col("_t")).alias("scd_id"),
        F.col("_t").alias("updated_at"),
        F.col("_t").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )
    closing = starts.where((F.col("_kind") == 0) & F.col("_next").isNotNull()).select(
        F.col(key), F.col("_scd").alias("scd_id"), F.col("_next").alias("_close_at")
    )
    # only open versions can close, so closed versions pass through without a shuffle
    reopened = (
        history.where(F.col("valid_to").isNull())
        .join(closing, [key, "scd_id"], "left")
        .withColumn("valid_to", F.col("_close_at"))
        .drop("_close_at")
    )
    closed = history.where(F.col("valid_to").isNotNull())
    return (
        closed.select(*history.columns)
        .unionByName(reopened.select(*history.columns))
        .unionByName(opened.select(*history.columns))
    )


def apply_batch(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    copy_cols: Sequence[str],
    as_of: datetime,
    pick: str = "ingesta_id",
) -> DataFrame:
    """Folds one batch into ``history`` at processing time ``as_of``.

    Per key one batch row is used (greatest ``pick``).  No open version: open one.
    Tracked values differ from the open version: close it at ``as_of`` and open
    one.  Otherwise nothing.  New versions start at ``as_of``.  Applying the same
    batch twice changes nothing.  A change at or before the start of the open version
    raises an error, since that version would have no time in force.
    """
    tracked = list(tracked)
    at = F.lit(as_of).cast("timestamp_ntz")
    rows = latest_per_key(batch.where(F.col(key).isNotNull()), [key], [pick])
    current = current_versions(history, key).select(
        F.col(key), F.col("scd_id").alias("_scd"), F.struct(*tracked).alias("_old"), F.col("valid_from").alias("_since")
    )
    changed = F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.struct(*tracked))
    too_early = F.concat(F.lit("change at or before the start of the open version of "), F.col(key).cast("string"))
    joined = rows.join(current, key, "left").withColumn(
        "_changed", F.when(changed & (F.col("_since") >= at), F.raise_error(too_early).cast("boolean")).otherwise(changed)
    )
    opened = joined.where("_changed").select(
        *[F.col(c) for c in copy_cols],
        version_id(key, at).alias("scd_id"),
        at.alias("updated_at"),
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    closing = joined.where(F.col("_changed") & F.col("_old").isNotNull()).select(
        F.col(key), F.col("_scd").alias("scd_id"), F.lit(True).alias("_close")
    )
    reopened = (
        history.where(F.col("valid_to").isNull())
        .join(closing, [key, "scd_id"], "left")
        .withColumn("valid_to", F.when(F.col("_close"), at))
        .drop("_close")
    )
    closed = history.where(F.col("valid_to").isNotNull())
    return (
        closed.select(*history.columns)
        .unionByName(reopened.select(*history.columns))
        .unionByName(opened.select(*history.columns))
    )


def repaired_ends(history: DataFrame, key: str, bucket=day_bucket) -> DataFrame:
    """``history`` with sound intervals; ``old_valid_to`` has the stored ends.

    Of versions with the same start the one that ends last stays (an open one before all
    others), then the greatest id.  An end at or before the start counts as missing, and each
    version ends at the next one's start at the latest.  So only the last version of a key
    can be open.  Sound histories come back unchanged.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    ranked = history.withColumn("_end", F.coalesce("valid_to", far))
    rows = latest_per_key(ranked, [key, "valid_from"], ["_end", "scd_id"]).drop("_end")
    rows = neighbour_in_key(rows, [key], ["valid_from"], "valid_from", "_next", bucket(F.col("valid_from")), direction="next")
    end = F.when(F.col("valid_to") > F.col("valid_from"), F.col("valid_to"))
    return rows.withColumn("old_valid_to", F.col("valid_to")).withColumn("valid_to", F.least(end, F.col("_next"))).drop("_next")


def integrity_problems(history: DataFrame, key: str, bucket=day_bucket) -> DataFrame:
    """(key, problem) for every key with overlapping versions, several open
    versions, or a version ending at or before its start.  Identical repeated rows
    count as one version.

    Sorted by start, a set of intervals overlaps exactly when two neighbours do,
    so a previous-row lookup per key suffices and no pairs are formed.
    """
    versions = history.where(F.col(key).isNotNull()).select(key, "scd_id", "valid_from", "valid_to").distinct()
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to"), far)
    empty = versions.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    several_open = (
        versions.where(F.col("valid_to").isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    live = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    live = live.select(key, "valid_from", end.alias("_end"), F.col("scd_id"))
    # order must be unique per key: start, end, then the version id
    live = neighbour_in_key(
        live, [key], ["valid_from", "_end", "scd_id"], F.col("_end"), "_prev_end",
        bucket(F.col("valid_from")),
    )
    overlap = live.where(F.col("_prev_end") > F.col("valid_from"))
    return (
        overlap.select(key, F.lit("overlap").alias("problem"))
        .unionByName(several_open.select(key, F.lit("several_open").alias("problem")))
        .unionByName(empty.select(key, F.lit("empty_interval").alias("problem")))
        .distinct()
    )
