"""Where the pipeline stores its tables.

Every job writes into a folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never into a machine-local temporary folder, and every
write goes to a fresh location so that a table is never overwritten while it is
being read.  A table is a folder of versions ``v00000``, ``v00001`` ..., and rows
appended to version 1 are its parts ``v00001.00001``, ``v00001.00002`` ...  A version
or part counts once Spark has written its ``_SUCCESS`` marker, so a job stopped
halfway leaves no half-written rows behind, and a rerun starts a new one.

A table kept by day has its rows in folders with one partition for each day.  Its
list of days, a small versioned table itself, says which folder holds each day's rows, so
one commit replaces some days and leaves the files of all others in place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDER = re.compile(r"^v(\d{5})(?:\.(\d{5}))?$")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardflow/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def read_folders(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The rows of all given Parquet folders; no rows if there are none."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[tuple[str, str]] = []  # (table, folder) of everything this object stored

    def _folders(self, name: str, committed: bool = True) -> list[tuple[int, int]]:
        """(version, part) of every folder of the table in order; a version itself is part 0."""
        base = f"{self.root}/{name}"
        return sorted(
            (int(m.group(1)), int(m.group(2) or 0))
            for d in list_dirs(self.spark, base)
            if (m := _FOLDER.match(d)) and (not committed or path_exists(self.spark, f"{base}/{d}/_SUCCESS"))
        )

    def _path(self, name: str, version: int, part: int = 0) -> str:
        return f"{self.root}/{name}/v{version:05d}" + (f".{part:05d}" if part else "")

    def exists(self, name: str) -> bool:
        return bool(self._folders(name))

    def current_paths(self, name: str) -> list[str]:
        """The folders of the current version: its own and those of the rows appended to it."""
        folders = self._folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return [self._path(name, v, part) for v, part in folders if v == folders[-1][0]]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.current_paths(name))

    def save(self, name: str, df: DataFrame, append: bool = False, partition_by: tuple[str, ...] = ()) -> None:
        """Stores ``df`` as a new version of ``name``, or appends it to the current one,
        in one commit.  Nothing already stored is rewritten."""
        version, part = max(self._folders(name, committed=False), default=(-1, 0))
        if append:
            version = self._folders(name)[-1][0]
            part = max(p for v, p in self._folders(name, committed=False) if v == version)
        path = self._path(name, version, part + 1) if append else self._path(name, version + 1)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self._written.append((name, path))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stores ``df`` as a new version of ``name`` and returns the stored rows."""
        self.save(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Adds ``df``'s rows to the current version of ``name`` and returns the whole table."""
        self.save(name, df, append=True)
        return self.read(name)

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrites the current rows of ``name`` as a new version, in ``files`` files
        if given: the maintenance step for tables that daily appends keep growing.
        Readers of the previous version are not disturbed."""
        rows = self.read(name)
        return self.write(name, rows.repartition(files) if files else rows)

    def read_appended(self, name: str, schema) -> DataFrame:
        """An append-only table: the union of all committed versions (empty if none)."""
        return read_folders(self.spark, [self._path(name, *folder) for folder in self._folders(name)], schema)

    # -- tables kept by day -------------------------------------------------------

    def day_folders(self, name: str) -> dict[str, str]:
        """The folder that holds each stored day (ISO date) of ``name``."""
        return dict(self.read(f"{name}_days").collect()) if self.exists(f"{name}_days") else {}

    def replace_days(self, name: str, rows: DataFrame, day: Column, days: Collection[str] | None = None,
                     gathered: bool = False) -> DataFrame:
        """Makes ``rows`` the whole content of ``days`` in one commit and returns the table.

        ``day`` is the date of each row, which must be one of ``days`` (ISO dates); without
        ``days``, those that have rows are replaced.  The files of all other days stay as they
        are.  With ``gathered``, the rows of a day already lie together and are written where
        they are, without a shuffle.
        """
        if days is None or days:
            folder = f"rows-{uuid.uuid4().hex}"
            path = f"{self.root}/{name}/{folder}"
            dated = rows.withColumn("_day", day.cast("string"))
            if not gathered:  # one file for a small day, several for a large one
                dated = dated.hint("rebalance", "_day")
            dated.write.partitionBy("_day").parquet(path)
            self._written.append((name, path))
            found = {d.removeprefix("_day="): folder for d in list_dirs(self.spark, path) if d.startswith("_day=")}
            if found or days:
                kept = {d: f for d, f in self.day_folders(name).items() if d not in (days or found)}
                listed = self.spark.createDataFrame(sorted((kept | found).items()), "day string, folder string")
                self.save(f"{name}_days", listed.coalesce(1))
        return self.read_days(name, rows.schema)

    def read_days(self, name: str, schema: T.StructType, days: Collection[str] | None = None) -> DataFrame:
        """The rows of a table kept by day; with ``days``, only those of the given ones."""
        by_folder: dict[str, list[str]] = {}
        for day, folder in self.day_folders(name).items():
            if days is None or day in days:
                by_folder.setdefault(folder, []).append(day)
        found = self.spark.createDataFrame([], schema)
        dated = T.StructType([*schema.fields, T.StructField("_day", T.StringType())])
        for folder, held in by_folder.items():
            rows = self.spark.read.schema(dated).parquet(f"{self.root}/{name}/{folder}")
            found = found.unionByName(rows.where(F.col("_day").isin(held)).drop("_day"))
        return found

    def read_newest_day(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of the newest day of a table kept by day; none if it is empty."""
        dated = [day for day in self.day_folders(name) if day[0].isdigit()]  # rows without a date have no day
        return self.read_days(name, schema, {max(dated)} if dated else set())

    def remove_replaced(self, names: Iterable[str]) -> list[str]:
        """Deletes what newer versions of the named tables replaced, and returns the folders.

        Only folders that this object wrote itself are deleted; those of earlier runs are
        left to the operator of the store.  Call it when nothing reads the old versions.
        """
        removed = []
        for name in {name for name, _ in self._written} & set(names):
            current = {f"{self.root}/{name}/{folder}" for folder in set(self.day_folders(name).values())}
            for table in (name, f"{name}_days"):
                current |= set(self.current_paths(table)) if self.exists(table) else set()
            removed += [p for table, p in self._written if table in (name, f"{name}_days") and p not in current]
        for path in removed:
            fs, jpath = _fs(self.spark, path)
            fs.delete(jpath, True)
        self._written = [(table, path) for table, path in self._written if path not in removed]
        return removed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
