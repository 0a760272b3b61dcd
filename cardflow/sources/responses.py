"""Saved catalogue responses: the records under ``data`` of each response body.

A response body is ``{"data": [card, ...]}`` or an error body without ``data``;
a missing or empty ``data`` gives no records.  Records are kept as their JSON
text, so keys outside the card schema pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.sources.schemas import RAW_RECORDS_SCHEMA


def page_records(body: str = "body") -> Column:
    """The records of a saved body as an array of JSON texts; null for an error body."""
    return F.from_json(F.col(body), RAW_RECORDS_SCHEMA, {"mode": "FAILFAST"}).getField("data")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of saved response files (one JSON document per file) under ``path``,
    with the file each came from."""
    docs = (
        spark.read.schema(RAW_RECORDS_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .withColumn("source_file", F.input_file_name())
    )
    return docs.select("source_file", F.posexplode("data").alias("pos", "record"))
