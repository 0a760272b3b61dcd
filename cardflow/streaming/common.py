"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardflow.storage import list_dirs, path_exists


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType) -> DataFrame:
    """A Parquet file stream over the files of ``folder`` whose names match ``file_glob``.

    If that is the name of a table stored as a folder, the stream reads the table's files.
    """
    if file_glob in list_dirs(spark, folder):
        return spark.readStream.schema(schema).parquet(f"{folder}/{file_glob}")
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose output is fully written (has Spark's ``_SUCCESS`` marker)."""
    out = []
    for d in list_dirs(spark, root):
        if d.startswith("batch=") and path_exists(spark, f"{root}/{d}/_SUCCESS"):
            out.append(int(d.split("=", 1)[1]))
    return sorted(out)


def run_available(query_builder, checkpoint: str):
    """Starts the stream on everything available now and waits until it is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def touch_success(spark: SparkSession, folder: str) -> None:
    """Marks ``folder`` as committed once everything in it is written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()
