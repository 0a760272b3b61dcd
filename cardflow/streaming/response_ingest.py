"""Appends saved catalogue responses arriving as files to the landing log, packed
into envelopes of at most ``size`` records.

A fetch's pages may arrive over several micro-batches.  Each batch stores its raw
pages (partitioned by fetch day) and repacks every fetch it touches from all of
that fetch's pages seen so far, reading only the stored pages of those fetch days.
Readers keep, per fetch, the envelopes of the latest batch that packed it.
Envelope ids come from the fetch and envelope number, so repacking a fetch gives
its earlier envelopes the same ids, and a replayed batch rewrites its own output:
a restart appends no envelope twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.plans.ingest import pack_envelopes
from cardflow.sources.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, RESPONSE_SCHEMA
from cardflow.streaming.common import batch_path, committed_batches, file_stream, run_available, touch_success


def read_appended(spark: SparkSession, out_root: str) -> DataFrame:
    """All envelopes appended by the stream so far (per fetch, its latest packing)."""
    batches = committed_batches(spark, out_root)
    if not batches:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    packed = [f"{batch_path(out_root, b)}/envelopes" for b in batches]
    schema = T.StructType([*ENVELOPE_SCHEMA, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(schema).option("basePath", out_root).parquet(*packed)
    latest = rows.groupBy("ingesta_ts").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["ingesta_ts", "batch"], "left_semi").select(*ENVELOPE_COLUMNS)


def ingest_stream(spark: SparkSession, source_folder: str, file_glob: str, out_root: str, checkpoint: str,
                  env: str = "pre", size: int = 100) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch_path(out_root, batch_id)
        pages = batch.select(*RESPONSE_SCHEMA.fieldNames()).withColumn("fetch_day", F.to_date("fetched_at"))
        pages.write.mode("overwrite").partitionBy("fetch_day").parquet(f"{out}/pages")
        earlier = [f"{batch_path(out_root, b)}/pages" for b in committed_batches(spark, out_root) if b < batch_id]
        touched = pages.select("fetch_day", "fetched_at").distinct()  # the day prunes the stored partitions
        all_pages = pages
        if earlier:
            stored = spark.read.schema(pages.schema).parquet(*earlier).join(touched, touched.columns, "left_semi")
            all_pages = pages.unionByName(stored.select(*pages.columns))
        pack_envelopes(all_pages.drop("fetch_day"), env, size).write.mode("overwrite").parquet(f"{out}/envelopes")
        # the batch counts as committed once its folder carries the marker
        touch_success(spark, out)

    stream = file_stream(spark, source_folder, file_glob, RESPONSE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)
