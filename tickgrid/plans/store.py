"""Versioned, date-partitioned stored tables with row replacement by key.

Layout under a root folder::

    <root>/<table>/v=<version>/trade_date=<d>/part-*.parquet   data
    <root>/_manifest/<table>/part-*.parquet                     (trade_date, v, filled, columns) commits

A write never touches existing files: it adds a version folder with every date
it changes, then appends one manifest row per date.  The current version of a
date is the greatest committed one, so a run that stops before its manifest
append leaves only files nobody reads, and rerunning it is safe.  A read opens
the current folders alone, however often dates were rewritten.
Replacing rows of a date carries the date's other rows into the new version,
so a partial rebuild keeps the other stocks of that date.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE = "trade_date"
VERSION = "v"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [child.getPath().getName() for child in fs.listStatus(folder)]


def complete_version(spark: SparkSession, path: str) -> str | None:
    """The latest completely written folder below ``path``, if any."""
    names = sorted(child_names(spark, path), reverse=True) if path_exists(spark, path) else []
    return next((f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")), None)


def file_digest(spark: SparkSession, *paths: str) -> str:
    """Digest of the names, sizes and times of the files at ``paths``, for results that hold until these change."""
    found = []
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        children = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        found += sorted((c.getPath().toString(), c.getLen(), c.getModificationTime()) for c in children)
    return hashlib.sha256(repr(found).encode()).hexdigest()[:32]


def new_version() -> str:
    """Sortable, unique version label (non-numeric so partition inference keeps it a string)."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class TableStore:
    """Stored tables of one job root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def manifest_path(self, table: str) -> str:
        return f"{self.root}/_manifest/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.manifest_path(table))

    def snapshot(self, table: str, dates: list | None = None) -> tuple[str | None, list[str]]:
        """Columns of the latest commit, and the folders that hold the current rows of ``dates`` (all when None)."""
        manifest = self.spark.read.parquet(self.manifest_path(table))
        columns = manifest.agg(F.max_by("columns", VERSION)).first()[0]
        if dates is not None:
            known = F.col(DATE).isin([d for d in dates if d is not None])
            manifest = manifest.where(known | F.col(DATE).isNull() if None in dates else known)
        current = manifest.groupBy(DATE).agg(F.max(F.struct(VERSION, "filled")).alias("now")).where("now.filled")
        return columns, [self.folder(table, r["now"][VERSION], r[DATE]) for r in current.collect()]

    def folder(self, table: str, version: str, date) -> str:
        return f"{self.table_path(table)}/{VERSION}={version}/{DATE}={date or '__HIVE_DEFAULT_PARTITION__'}"

    def read(self, table: str, dates: list | None = None) -> DataFrame | None:
        """Rows of the current version of every date, or of ``dates``; None before the first commit.

        Columns come from the latest commit, so a table without any rows reads as empty.
        """
        if not self.exists(table):
            return None
        columns, folders = self.snapshot(table, dates)
        if columns is None:
            return None
        schema = T.StructType.fromJson(json.loads(columns))
        if not folders:
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.option("basePath", self.table_path(table)).schema(schema).parquet(*folders)
        return data.select(*(F.col(f.name).cast(f.dataType) for f in schema))

    def replace(self, table: str, rows: DataFrame, replaced_keys: DataFrame, key: list[str], by_date: bool = False) -> str:
        """Replace every stored row whose ``key`` is in ``replaced_keys`` by ``rows``.

        ``replaced_keys`` carries ``key`` plus ``trade_date``; keys may be
        replaced by nothing (their rows disappear).  Only the dates of
        ``replaced_keys`` get a new version, and ``rows`` hold no others.  With ``by_date``, tasks of
        ``rows`` already hold few dates each, and rows are written where they are.  Returns the version.
        """
        version = new_version()
        keys = replaced_keys.select(*dict.fromkeys([*key, DATE])).distinct()
        dates = [r[DATE] for r in keys.select(DATE).distinct().collect()]
        cols = rows.columns
        merged = rows
        current = self.read(table, dates)
        if current is not None:
            kept = current.join(keys, [current[c].eqNullSafe(keys[c]) for c in dict.fromkeys([*key, DATE])], "left_anti")
            merged = rows.unionByName(kept.select(*cols))
        # Appending a new version folder while reading older ones is safe: the
        # read side lists its files when the plan is built.
        # Rebalancing on the date packs each date into few files while AQE still
        # splits an oversized date over several tasks.
        out = merged if by_date else merged.hint("rebalance", DATE)
        out.write.partitionBy(DATE).parquet(f"{self.table_path(table)}/{VERSION}={version}")
        filled = set(child_names(self.spark, f"{self.table_path(table)}/{VERSION}={version}"))
        names = {d: self.folder(table, version, d).rsplit("/", 1)[1] for d in dates}
        commits = self.spark.createDataFrame([(d, version, names[d] in filled, rows.schema.json()) for d in dates],
                                             f"{DATE} date, {VERSION} string, filled boolean, columns string")
        commits.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.manifest_path(table))
        return version
