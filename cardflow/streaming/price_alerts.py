"""Watches a stream of landing envelopes for cards that become cheaper than ever before.

Envelopes may arrive in any order, so a late one can add, change or withdraw alerts already
given.  The state is therefore the price of every card in every run, and each micro-batch
works out all alerts of the cards it touched once more.  Batch ``n`` writes, under its id:

* ``prices``: the batch's own price of each card and run;
* ``cards``: the cards it touched;
* ``alerts``: all alerts of those cards.

The alerts of a card are those of the last committed batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.keyed import day_bucket, earlier_min
from cardflow.operators.nested import first_element
from cardflow.plans import flat
from cardflow.sources.landing import scan_landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA
from cardflow.storage import read_folders
from cardflow.streaming.common import batch_path, committed_batches, file_stream, run_available, touch_success

PRICES = "card_id long, ingesta_ts timestamp_ntz, seen struct<ingesta_id: string, price: double>"
ALERTS = "card_id long, ingesta_ts timestamp_ntz, ingesta_id string, cardmarket_price double, previous_low double"
KEYS = ["card_id", "ingesta_ts"]


def run_prices(envelopes: DataFrame) -> DataFrame:
    """One Cardmarket price per card and run: that of the greatest envelope id, then the greatest."""
    card = F.col("card")
    price = first_element(card["card_prices"])["cardmarket_price"].cast("double")
    rows = flat.card_observations(envelopes, ["id", "card_prices"]).select(
        card["id"].alias("card_id"), "ingesta_ts", F.struct("ingesta_id", price.alias("price")).alias("seen")
    )
    return rows.where("card_id is not null").groupBy(*KEYS).agg(F.max("seen").alias("seen"))


def find_alerts(prices: DataFrame, earlier: DataFrame) -> DataFrame:
    """The runs of ``prices`` below every earlier price of the card, and the lowest of those.

    ``earlier(card_id, valid_from, cardmarket_price)`` has prices from before the runs.  A
    missing price and a price of 0 are none.
    """
    runs = prices.groupBy(*KEYS).agg(F.max("seen").alias("seen"))  # a run may have come in several batches
    versions = earlier.select("card_id", F.col("valid_from").alias("ingesta_ts"), F.nullif("cardmarket_price", F.lit(0.0)).alias("price"))
    points = runs.select(*KEYS, F.nullif(F.col("seen.price"), F.lit(0.0)).alias("price"), "seen").unionByName(
        versions, allowMissingColumns=True
    )
    moments = points.groupBy(*KEYS).agg(F.min("price").alias("price"), F.max("seen").alias("seen"))
    found = earlier_min(moments, ["card_id"], "ingesta_ts", "price", "previous_low", day_bucket("ingesta_ts"))
    own = F.nullif(F.col("seen.price"), F.lit(0.0))
    return found.where(own < F.col("previous_low")).select(
        *KEYS, F.col("seen.ingesta_id").alias("ingesta_id"), own.alias("cardmarket_price"), "previous_low"
    )


def _parts(spark: SparkSession, state_root: str, part: str, schema: str, batches: list[int]) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    return read_folders(spark, [f"{batch_path(state_root, b)}/{part}" for b in batches], empty.schema)


def watch(spark: SparkSession, source_folder: str, file_glob: str, earlier: DataFrame, state_root: str,
          checkpoint: str, env: str = "pre") -> None:
    """Takes up all new files; a batch that is already committed is not applied again."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        done = committed_batches(spark, state_root)
        if batch_id in done:
            return
        out = batch_path(state_root, batch_id)
        run_prices(scan_landing(batch, env)).write.mode("overwrite").parquet(f"{out}/prices")
        new = _parts(spark, state_root, "prices", PRICES, [batch_id])
        cards = new.select("card_id").distinct()
        cards.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/cards")
        known = _parts(spark, state_root, "prices", PRICES, [*done, batch_id]).join(cards, "card_id", "left_semi")
        alerts = find_alerts(known, earlier.join(cards, "card_id", "left_semi"))
        alerts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/alerts")
        touch_success(spark, out)

    stream = file_stream(spark, source_folder, file_glob, ENVELOPE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(apply_batch), checkpoint)


def read_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """All alerts that stand after the last committed batch."""
    batches = committed_batches(spark, state_root)
    cards = _parts(spark, state_root, "cards", "card_id long, batch long", batches)
    alerts = _parts(spark, state_root, "alerts", f"{ALERTS}, batch long", batches)
    newest = cards.groupBy("card_id").agg(F.max("batch").alias("batch"))
    return alerts.join(newest, ["card_id", "batch"]).drop("batch")
