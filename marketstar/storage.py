"""Layered table storage: versioned Parquet folders published whole.

A table lives at `<root>/<layer>/<name>/v=<version>`. A write goes to a fresh version
folder and only becomes visible once Spark's job commit has written `_SUCCESS`, so a
reader never sees a half-written table and earlier versions stay readable. Readers take
the newest committed version. Nothing is updated in place and nothing is deleted.
"""

from __future__ import annotations

import itertools
import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")
_counter = itertools.count()
COMPRESSION = "zstd"  # most bytes are ids of hexadecimal digits, which Parquet's default codec leaves as they are


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by `spark.checkpoint.dir`.

    When a local session has none, one is created for it; a cluster session must
    name one, because executor-local folders do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="marketstar-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions under `path` whose write has committed, oldest first."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def file_states(spark: SparkSession, paths: list[str]) -> tuple:
    """Name, size and time of the files at `paths` and right below them, where they exist."""
    out = []
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        if fs.exists(p):
            out += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p)]
    return tuple(out)


def new_version() -> int:
    """Increasing version numbers: milliseconds since the epoch, then a process counter."""
    return int(time.time() * 1000) * 1000 + next(_counter) % 1000


class TableStore:
    """Versioned tables under one root folder, grouped into layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "warehouse") -> "TableStore":
        """A new store under the shared checkpoint folder, unique to this run."""
        base = shared_root(spark).rstrip("/")
        return cls(spark, f"{base}/{purpose}-{os.getpid()}-{uuid.uuid4().hex[:12]}")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[int]:
        return committed_versions(self.spark, self.table_dir(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def version_path(self, layer: str, name: str, version: int | None = None) -> str:
        if version is None:
            versions = self.versions(layer, name)
            if not versions:
                raise FileNotFoundError(f"{layer}.{name} has no committed version under {self.root}")
            version = versions[-1]
        return f"{self.table_dir(layer, name)}/v={version:020d}"

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.version_path(layer, name, version))

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              version: int | None = None) -> int:
        """Write `df` as a new version and return it; the previous version stays readable."""
        version = version if version is not None else new_version()
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(layer, name)}/v={version:020d}")
        return version

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a log table (audit and quality logs only)."""
        df.write.mode("append").parquet(f"{self.table_dir(layer, name)}/log")

    def read_log(self, layer: str, name: str, schema) -> DataFrame:
        path = f"{self.table_dir(layer, name)}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
