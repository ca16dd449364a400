"""Versioned table folders with all-or-nothing publishing.

Plain Parquet has no transactions, so a table set is never overwritten in
place. Each write goes to a new version folder; the version becomes current
only when a ``_PUBLISHED`` marker is written after every table of the version
was committed. Readers follow the newest published version, so a failed or
partial write is invisible and the previous version stays current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedStore:
    """Tables under ``root/v=<version>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self, as_of: str | None = None) -> str:
        """A fresh version id. Versions are ordered by time: now, or that of the
        version ``as_of`` of any store."""
        stamp = as_of.split("-")[0] if as_of else f"{int(time.time() * 1000):015d}"
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, tables: Mapping[str, DataFrame], version: str | None = None) -> str:
        """Write every table into a new, unpublished version; return its id."""
        v = version or self.new_version()
        for name, df in tables.items():
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.root}/v={v}/{name}")
        return v

    def publish(self, version: str) -> None:
        """Make ``version`` current by writing its marker."""
        fs, p, jvm = _fs(self.spark, f"{self.root}/v={version}/{MARKER}")
        fs.create(p, True).close()

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        fs, p, jvm = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                out.append(name[2:])
        return sorted(out)

    def current(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, name: str, version: str | None = None) -> DataFrame | None:
        v = version or self.current()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}/{name}")

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> str:
        """Write all tables as one version, then publish them together."""
        v = self.write(tables)
        self.publish(v)
        return v
