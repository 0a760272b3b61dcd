"""The landing log and the stored histories, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.sources.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

ENVELOPES = "card_envelopes"
RESPONSES = "api_responses"
PRICE_VERSIONS = "price_versions"
BAN_VERSIONS = "ban_versions"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def scan_landing(envelopes: DataFrame, env: str = "pre") -> DataFrame:
    """The seven envelope columns of the rows whose environment is exactly ``env``.

    Nothing else is filtered: replays stay repeated, error envelopes stay in.  The
    filter reaches the Parquet scan as a pushed predicate.
    """
    return envelopes.where(F.col("entorno") == F.lit(env)).select(*ENVELOPE_COLUMNS)


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text in ``record``, without headers and empty lines.

    Files are read in blocks by many tasks.  A line starts a record if the number of quotes
    before it in its file is even; all other lines continue a quoted cell.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", quotes.alias("quotes"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("id")
    before = F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.select("*", F.coalesce(before, F.lit(0)).alias("before"), F.row_number().over(in_block).alias("line"))

    # Per block: is its start within a cell, and which record does it begin in?
    last_if = lambda odd: F.max(F.when(F.col("before") % 2 == odd, F.struct("block", "line")))
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), last_if(0).alias("even"), last_if(1).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd"))
    blocks = blocks.select("file", "block", "open", F.max(last).over(earlier).alias("begun"))

    starts = F.when((F.col("before") + F.col("open")) % 2 == 0, F.struct("block", "line"))
    lines = lines.join(F.broadcast(blocks), ["file", "block"])
    lines = lines.withColumn("start", F.coalesce(F.max(starts).over(in_block), F.col("begun")))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    records = lines.groupBy("file", "start").agg(F.array_join(parts["value"], "\n").alias("record"))
    is_header = (F.col("start.block") == 0) & (F.col("start.line") == 1)
    return records.where(~is_header).select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")


def read_envelope_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads envelopes from CSV whose payload cells are quoted JSON with doubled quotes.

    A header row names the seven columns; timestamps are ISO text.  ``escape='"'``
    is what makes a doubled quote inside a quoted cell read back as one quote.  Payloads
    with line breaks stay whole, and large files are read by many tasks all the same.
    """
    options = {"escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ENVELOPE_SCHEMA)
    parsed = F.from_csv("record", columns, options)
    return _csv_records(spark, path).select(parsed.alias("row")).select("row.*")
