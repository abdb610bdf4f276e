"""Versioned table storage in the cluster's shared folder.

Plain Parquet cannot be overwritten safely while someone reads it, so every write goes to a new
version directory and readers take the newest version whose `_SUCCESS` marker exists (Spark's
file committer writes it only after every task committed). A job killed half way leaves a version
without the marker, which readers never see. All paths go through the Hadoop file system API, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
LIBRARY_FOLDER = "shelfcast"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint directory.

    Set `spark.checkpoint.dir` (or call SparkContext.setCheckpointDir) to a shared location.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{LIBRARY_FOLDER}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as they end, not when the driver next collects garbage."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def input_fingerprint(spark: SparkSession, frames: Iterable[DataFrame], params: dict) -> str:
    """Hash of the input files (path, size, modification time) and the job parameters."""
    entries = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            p, fs = _fs(spark, f)
            st = fs.getFileStatus(p)
            entries.append([f, int(st.getLen()), int(st.getModificationTime())])
    blob = json.dumps({"files": entries, "params": params}, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


class VersionedTable:
    """A table stored as immutable versions `v<time>-<tag>` under one base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def complete_versions(self) -> list[str]:
        return [
            v
            for v in list_dirs(self.spark, self.path)
            if v.startswith("v") and path_exists(self.spark, f"{self.path}/{v}/{SUCCESS_MARKER}")
        ]

    def latest_path(self) -> str | None:
        versions = self.complete_versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self) -> DataFrame:
        latest = self.latest_path()
        if latest is None:
            raise FileNotFoundError(f"no complete version of the table at {self.path}")
        return self.spark.read.parquet(latest)

    def read_or_empty(self, schema: T.StructType) -> DataFrame:
        latest = self.latest_path()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(latest)


def table_at(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{shared_dir(spark)}/tables/{name}")


def stored_or_built(
    spark: SparkSession,
    name: str,
    fingerprint: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Reuse the complete stored table for these inputs and parameters, else build and store it.

    The stored copy also cuts the lineage for every later job that reads it.
    """
    table = table_at(spark, f"{name}/{fingerprint}")
    if table.latest_path() is None:
        table.write(build(), partition_by)
    return table.read()
