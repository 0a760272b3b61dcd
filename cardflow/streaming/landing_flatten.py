"""Keeps the flat cards, printings and artworks tables current from a stream of
landing envelopes.

Every micro-batch is flattened and appended under its batch id; the tables are
read merged: for each merge key the rows of the latest batch holding that key
win (merge-on-read), which equals merging each batch into the table on its keys
without rewriting the table per batch.  Rows with a null key part never match
and are all kept.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.plans import flat
from cardflow.sources.landing import scan_landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA
from cardflow.streaming.common import batch_path, committed_batches, file_stream, run_available

TABLES = {
    "flat_cards": flat.FLAT_CARD_KEYS,
    "flat_card_sets": flat.FLAT_SET_KEYS,
    "flat_card_images": flat.FLAT_IMAGE_KEYS,
}


def read_merged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a stream-maintained flat table."""
    keys = TABLES[table]
    batches = committed_batches(spark, f"{root}/{table}")
    if not batches:
        raise FileNotFoundError(f"no committed batch of {table} under {root}")
    rows = spark.read.option("basePath", f"{root}/{table}").parquet(
        *[batch_path(f"{root}/{table}", b) for b in batches]
    ).withColumn("_batch", F.col("batch").cast("long")).drop("batch")
    if len(batches) == 1:  # nothing to merge
        return rows.drop("_batch")
    has_null_key = F.lit(False)
    for k in keys:
        has_null_key = has_null_key | F.col(k).isNull()
    latest = rows.where(~has_null_key).groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    keyed = rows.where(~has_null_key).join(latest, [*keys, "_batch"], "left_semi")
    return keyed.unionByName(rows.where(has_null_key)).drop("_batch")


def flatten_stream(spark: SparkSession, source_folder: str, file_glob: str, out_root: str, checkpoint: str,
                   env: str = "pre", processed_at: datetime | None = None) -> None:
    """Runs the stream over what is available now; resumes from ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        at = processed_at or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        obs = flat.card_observations(scan_landing(batch, env)).checkpoint()  # parsed once for all three tables
        outputs = {
            "flat_cards": flat.flatten_cards(obs, at),
            "flat_card_sets": flat.flatten_card_sets(obs, at),
            "flat_card_images": flat.flatten_card_images(obs, at),
        }
        for table, df in outputs.items():
            df.write.mode("overwrite").parquet(batch_path(f"{out_root}/{table}", batch_id))

    stream = file_stream(spark, source_folder, file_glob, ENVELOPE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)
