"""Packing saved catalogue responses into landing envelopes.

A fetch is the set of responses sharing ``fetched_at``.  Its records are the
elements of ``data`` in its kept pages, in page order and then position; they
are numbered 1..n and cut into envelopes of at most ``size`` records.

At scale a fetch is the whole catalogue, so records are never numbered by a
window over the fetch: each page's offset is the running total of the record
counts of the fetch's earlier pages (a table with one row per page), and a
record's number is its page offset plus its position in the page.  Envelopes
are then formed by grouping on (fetch, envelope number); each group holds at
most ``size`` records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.keyed import latest_per_key
from cardflow.sources.responses import page_records
from cardflow.sources.schemas import ENVELOPE_COLUMNS


def kept_pages(responses: DataFrame) -> DataFrame:
    """One response per (fetch, page): a page saved twice counts once (smallest id)."""
    ranked = responses.select(
        "fetched_at", "page_no", (-F.col("response_id")).alias("_neg_id"), "endpoint_url", "body"
    )
    return latest_per_key(ranked, ["fetched_at", "page_no"], ["_neg_id"])


def envelope_id(env: Column, url: Column, fetched_at: Column, number: Column) -> Column:
    """A uuid-shaped id derived from the fetch and envelope number, so a rerun
    produces the same ids and no id clashes with a random uuid in practice."""
    h = F.md5(F.concat_ws("|", F.lit("envelope"), env, url, fetched_at.cast("string"), number.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


# Pages per block when summing the record counts of earlier pages.
PAGE_BLOCK = 4096


def records_before_page(page_sizes: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Per (fetch, page): the number of records on the fetch's earlier pages.

    A running total inside blocks of ``block`` consecutive page numbers, plus the
    totals of the fetch's earlier blocks; no window holds more than one block of
    pages or one row per block, however large a fetch is.
    """
    sized = page_sizes.withColumn("_block", F.floor(F.col("page_no") / F.lit(block)))
    in_block = Window.partitionBy("fetched_at", "_block").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sized = sized.withColumn("_within", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
    totals = sized.groupBy("fetched_at", "_block").agg(F.sum("_n").alias("_total"))
    earlier_blocks = Window.partitionBy("fetched_at").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.select(
        "fetched_at", "_block", F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_before")
    )
    return sized.join(totals, ["fetched_at", "_block"]).select(
        "fetched_at", "page_no", (F.col("_before") + F.col("_within")).alias("_offset")
    )


def pack_envelopes(responses: DataFrame, env: str = "pre", size: int = 100) -> DataFrame:
    """Landing envelopes of at most ``size`` records, one timestamp per fetch.

    Records pass through as their JSON text; bodies without ``data`` or with an
    empty array add none, and a fetch without records gives no envelope.  Each page is parsed
    once; the checkpoint holds its records for both counting and packing.
    """
    page = ["fetched_at", "page_no", "endpoint_url"]
    pages = kept_pages(responses).select(*page, page_records("body").alias("records")).checkpoint()
    page_sizes = pages.where(F.size("records") > 0).select("fetched_at", "page_no", F.size("records").alias("_n"))
    records = pages.select(*page, F.posexplode("records").alias("pos", "record"))
    offsets = records_before_page(page_sizes)
    numbered = records.join(offsets, ["fetched_at", "page_no"]).withColumn(
        "_n", F.col("_offset") + F.col("pos") + F.lit(1)
    )
    numbered = numbered.withColumn("_env", F.floor((F.col("_n") - F.lit(1)) / F.lit(size)).cast("long"))
    grouped = numbered.groupBy("fetched_at", "_env").agg(
        F.sort_array(F.collect_list(F.struct("_n", "record"))).alias("_recs"),
        F.min("endpoint_url").alias("endpoint_url"),
    )
    payload = F.concat(
        F.lit('{"data": ['),
        F.array_join(F.transform("_recs", lambda r: r.getField("record")), ", "),
        F.lit("]}"),
    )
    return grouped.select(
        envelope_id(F.lit(env), F.col("endpoint_url"), F.col("fetched_at"), F.col("_env")).alias("ingesta_id"),
        F.lit(env).alias("entorno"),
        "endpoint_url",
        F.lit(200).cast("long").alias("http_status_code"),
        payload.alias("raw_payload"),
        F.col("fetched_at").alias("ingesta_ts"),
        F.lit(False).alias("es_mock"),
    ).select(*ENVELOPE_COLUMNS)
