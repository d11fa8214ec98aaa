"""Stored tables and the shared folder that holds them.

Stored tables and reliable checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``). Only a local-mode session without that
setting gets a fresh temporary folder of its own; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    The ``spark.checkpoint.dir`` setting itself is used, not the per-context
    subfolder Spark creates under it for RDD checkpoints, so stored tables
    keep their place across sessions and a rerun replaces them.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="flowcast-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage by writing it to the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs
    once instead of once to count and once to write.
    """
    shared_root(df.sparkSession)
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def or_missing(read):
    """The result of ``read``, or None if its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Store:
    """A set of stored tables under one folder.

    ``write`` replaces a table and returns it read back, so later steps start
    from the stored files instead of the plan that made them. Each write goes
    to a new version folder and then moves the table's ``_current`` pointer to
    it: a rerun replaces the table's content for every later reader, while a
    DataFrame returned by an earlier write keeps reading its own files.
    Earlier versions are left in place for the storage's retention rules.
    """

    POINTER = "_current"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Store":
        """The store that belongs to one input folder, under the shared root."""
        absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
        tag = os.path.basename(absolute.rstrip("/")) or "data"
        digest = hashlib.sha1(absolute.encode()).hexdigest()[:10]
        return cls(spark, f"{shared_root(spark)}/flowcast-store/{tag}-{digest}")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (), source: str = "") -> DataFrame:
        """Writes a new version of ``table`` and makes it current.

        ``source`` identifies the inputs the table was made from (see
        ``feeds.fingerprint``); ``read_fresh`` returns the table only while
        its inputs are unchanged.
        """
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/{version}")
        pointer = self.spark.createDataFrame([(version, source)], "version string, source string").coalesce(1)
        pointer.write.mode("overwrite").json(f"{self.path(table)}/{self.POINTER}")
        return self.spark.read.parquet(f"{self.path(table)}/{version}")

    def _pointer(self, table: str):
        return self.spark.read.schema("version string, source string").json(f"{self.path(table)}/{self.POINTER}").first()

    def current_version(self, table: str) -> str:
        return self._pointer(table)["version"]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/{self.current_version(table)}")

    def read_fresh(self, table: str, source: str) -> DataFrame | None:
        """The current version of ``table`` if it was made from ``source``, else None."""
        pointer = or_missing(lambda: self._pointer(table))
        if pointer is None or not source or pointer["source"] != source:
            return None
        return self.spark.read.parquet(f"{self.path(table)}/{pointer['version']}")

    def exists(self, table: str) -> bool:
        return or_missing(lambda: self._pointer(table)) is not None

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Writes intermediate rows to a fixed staging path, replacing the last ones.

        For steps of one job that must not read and overwrite the same files;
        the next use of the same name replaces them, so staging never grows.
        """
        path = f"{self.location}/_staging/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.read_staged(name)

    def read_staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/_staging/{name}")

    # Tables updated in place, partition by partition.
    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: tuple[str, ...]) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )

    def replace_partitioned(self, df: DataFrame, table: str, partition_by: tuple[str, ...]) -> None:
        """Replace the whole of a table that is later updated partition by partition."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(table))

    def read_partitioned(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def has_partitioned(self, table: str) -> bool:
        return or_missing(lambda: self.spark.read.parquet(self.path(table))) is not None

    # A note names the work that is under way, for whoever comes after a stop.
    def note(self, name: str, text: str) -> None:
        self.spark.createDataFrame([(text,)], "text string").coalesce(1).write.mode("overwrite").json(f"{self.location}/_notes/{name}")

    def noted(self, name: str) -> str:
        row = or_missing(lambda: self.spark.read.schema("text string").json(f"{self.location}/_notes/{name}").first())
        return (row["text"] or "") if row else ""
