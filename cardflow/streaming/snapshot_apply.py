"""Folds a stream of landing envelopes into the price history.

The stored history is the job's state, kept in two parts so that a micro-batch
costs in proportion to the cards, not to the whole history:

* closed versions never change again; each batch appends the versions it closed
  under ``batch=<id>/closed``;
* open versions (at most one per card) are rewritten whole under
  ``batch=<id>/open``.

The history after batch ``n`` is the seed history's closed versions, the closed
versions of every committed batch up to ``n``, and the open versions of batch
``n``.  A batch applies its runs in time order to the open versions it starts
from; runs at or before the newest run already applied are late and skipped.  A
batch whose output is already committed is not applied again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.plans import flat, history, staging
from cardflow.sources.landing import scan_landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA, PRICE_HISTORY_SCHEMA
from cardflow.streaming.common import batch_path, committed_batches, file_stream, run_available, touch_success

def _is_open():
    return F.col("valid_to").isNull()


def read_state(spark: SparkSession, state_root: str, seed: DataFrame) -> DataFrame:
    """The history after the last committed batch, or the seed history."""
    batches = committed_batches(spark, state_root)
    if not batches:
        return seed
    closed = [f"{batch_path(state_root, b)}/closed" for b in batches]
    parts = seed.where(~_is_open()).unionByName(spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(*closed))
    return parts.unionByName(
        spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(f"{batch_path(state_root, batches[-1])}/open")
    )


def _open_versions(spark: SparkSession, state_root: str, seed: DataFrame) -> DataFrame:
    batches = committed_batches(spark, state_root)
    if not batches:
        return seed.where(_is_open())
    return spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(f"{batch_path(state_root, batches[-1])}/open")


def _mark(spark: SparkSession, state_root: str, seed: DataFrame):
    batches = committed_batches(spark, state_root)
    if not batches:
        return seed.agg(F.max("ingesta_ts")).scalar()
    return spark.read.parquet(f"{batch_path(state_root, batches[-1])}/mark").agg(F.max("mark")).scalar()


def apply_stream(spark: SparkSession, source_folder: str, file_glob: str, seed_history: DataFrame,
                 state_root: str, checkpoint: str, env: str = "pre") -> None:
    seed = seed_history.select(*[f.name for f in PRICE_HISTORY_SCHEMA.fields])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, state_root):
            return
        mark = _mark(spark, state_root, seed)
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        prices = staging.stage_card_prices(flat.flatten_cards(flat.card_observations(scan_landing(batch, env)), now))
        fresh = prices.where(mark.isNull() | (F.col("ingesta_ts") > mark)).checkpoint()  # read twice below
        # only open versions can change, so they are the whole starting state
        updated = history.price_snapshot(_open_versions(spark, state_root, seed), fresh)
        out = batch_path(state_root, batch_id)
        updated.where(~_is_open()).write.mode("overwrite").parquet(f"{out}/closed")
        updated.where(_is_open()).write.mode("overwrite").parquet(f"{out}/open")
        marks = fresh.select(F.col("ingesta_ts").alias("mark")).unionByName(
            spark.createDataFrame([], "mark timestamp_ntz")
        )
        marks.agg(F.greatest(F.max("mark"), mark).alias("mark")).write.mode("overwrite").parquet(f"{out}/mark")
        # the batch counts as committed once its folder carries the marker
        touch_success(spark, out)

    stream = file_stream(spark, source_folder, file_glob, ENVELOPE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(apply_batch), checkpoint)
