"""Staged intermediate tables that cut a plan's lineage.

A layer that feeds several outputs (an annotated cleaning frame feeds CLEAN,
quarantine and audit) is written once as Parquet and read back. Later plans
start from the files: they stay small, a lost executor recomputes only from
the files, and the re-read prunes columns and pushes filters into the scan.

Each ``Staging`` owns a fresh folder under the cluster's shared checkpoint
location and deletes only that folder.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from runway.session import checkpoint_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` (used only on folders this library made)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


class Staging:
    """A private folder of staged tables for one job run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = (root or checkpoint_dir(spark)).rstrip("/")
        self.root = f"{base}/runway-stage-{uuid.uuid4().hex}"
        self._written: dict[str, DataFrame] = {}
        # Frames returned to callers may still read the staged files, so the
        # folder lives until close() or the end of the Python process.
        atexit.register(self._close_quietly)

    def put(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` under this run's folder and return it read back.

        ``partition_by`` names a low-cardinality column to lay the files out
        by, so later filters on it read only the matching folders."""
        if name not in self._written:
            path = f"{self.root}/{name}"
            writer = df.write.mode("overwrite").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
            # With its schema given, a table without rows can be read, too.
            self._written[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._written[name]

    def drop(self, *names: str) -> None:
        """Delete staged tables that no later plan reads."""
        for name in names:
            if self._written.pop(name, None) is not None:
                delete_path(self.spark, f"{self.root}/{name}")

    def close(self) -> None:
        """Delete this run's folder and everything staged in it."""
        delete_path(self.spark, self.root)
        self._written.clear()

    def _close_quietly(self) -> None:
        try:
            if self._written:
                self.close()
        except Exception:
            pass
