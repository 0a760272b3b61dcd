"""Exact duplicates of a growing folder of documents, found by stateful streams.

A first stream takes up each new file once and keeps a digest of every text with the
document's id and its place (file and row).  A second one folds the digests into keyed
state on disk, which never expires: per digest the document that stays, where its text
lies, and how many documents share it.  A digest alone removes nothing: the texts behind
every shared digest are read again at their places and compared in full.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure
from cardflow.storage import list_dirs, new_run_dir, path_exists

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves megabytes
}
LARGE_SHARE = 1000  # a group with over 1/1000 of all rows is large, so there are under 1000 of them
PLACE = ["file", "row"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _run(writer, progress: str) -> None:
    writer.option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()


def take_up(
    spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000
) -> None:
    """Adds the files of ``path`` that ``state`` has not seen to its digests and groups.

    A run that stopped, or lost executors, is completed by the next; nothing counts twice.
    """
    id_type = spark.read.parquet(path).schema["doc_id"].dataType.simpleString()
    digests = f"doc_id {id_type}, digest string, file string, row long"
    read = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    one_or_more = f"{path[:-1]}[{path[-1]}]"  # a stream reads a folder, or a pattern that may match a single file
    new = read.schema(f"doc_id {id_type}, text string").parquet(one_or_more)
    new = new.select("doc_id", digest(lower_ascii(F.col("text"))).alias("digest"), *_place())
    _run(new.writeStream.format("parquet").option("path", f"{state}/digests"), f"{state}/progress/digests")

    def save(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{state}/groups/batch={batch}")

    stays = F.max(F.struct("doc_id", *PLACE)).alias("stays")
    groups = read.schema(digests).parquet(f"{state}/digests").groupBy("digest").agg(stays, F.count("*").alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        _run(groups.writeStream.outputMode("update").foreachBatch(save), f"{state}/progress/groups")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _newest_groups(spark: SparkSession, state: str) -> DataFrame:
    """Each group as the last batch that met it left it."""
    groups = spark.read.parquet(f"{state}/groups")
    if len(list_dirs(spark, f"{state}/groups")) == 1:
        return groups.drop("batch")
    newest = groups.groupBy("digest").agg(F.max(F.struct("group_size", "stays")).alias("g"))
    return newest.select("digest", "g.stays", "g.group_size")


def _join_groups(rows: DataFrame, groups: DataFrame, on: list[str], total: int) -> DataFrame:
    """``rows`` with their groups.  The few large groups are broadcast, so that no task
    gets all rows of one."""
    is_large = F.col("group_size") * LARGE_SHARE > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(F.broadcast(large.select(*on)), on, "left_anti")
    return rows.join(large, on).unionByName(others.join(groups.where(~is_large), on))


def duplicates(spark: SparkSession, path: str, state: str) -> DataFrame:
    """One row per document that ``take_up`` added to ``state`` from ``path``.

    Returns ``doc_id``, ``keep_id`` (the document that stays: the greatest id among equal
    texts), ``group_size``, ``kept`` and ``digest``.  Texts are equal if they are after
    lower-casing A-Z; null is an empty text.  Of rows that repeat an id, one stays; a null
    id stays only where all are null.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = spark.read.parquet(f"{state}/digests")
    if not path_exists(spark, f"{state}/groups"):  # no document yet
        return rows.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), "digest")
    total = rows.count()
    groups = _newest_groups(spark, state)
    shared = _join_groups(rows, groups.where("group_size > 1"), ["digest"], total).select("digest", *PLACE)
    texts = spark.read.parquet(path).select(lower_ascii(F.col("text")).alias("content"), *_place()).join(shared, PLACE)
    # All texts of a digest are equal if the least and the greatest are.
    extremes = texts.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
    unequal = extremes.where("least <> greatest").select("digest")
    unequal.write.mode("overwrite").parquet(f"{state}/unequal")
    unequal = spark.read.parquet(f"{state}/unequal")

    result = _join_groups(rows, groups, ["digest"], total)
    if not unequal.isEmpty():  # such digests are told apart by their whole texts
        mixed = texts.join(unequal, "digest").join(rows.select("doc_id", *PLACE), PLACE)
        apart = mixed.groupBy("digest", "content").agg(
            F.max(F.struct("doc_id", *PLACE)).alias("stays"), F.count("*").alias("group_size")
        )
        mixed = _join_groups(mixed, apart, ["digest", "content"], total).select(result.columns)
        result = result.join(unequal, "digest", "left_anti").unionByName(mixed)
    stays = (F.col("stays.file") == F.col("file")) & (F.col("stays.row") == F.col("row"))
    return result.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", stays.alias("kept"), "digest")


def documents_without_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes up the whole of ``documents`` and says which of them stay."""
    path, state = f"{source_dir}/documents.parquet", new_run_dir(configure(spark), "exact-duplicates")
    take_up(spark, path, state)
    return duplicates(spark, path, state).withColumnRenamed("digest", "text_sha256")
