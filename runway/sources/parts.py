"""Tables kept in parts, each of which can be replaced alone.

Rows are written under the attempt that made them. A ledger names the attempt that
counts for each part. It is written last and as one file, so a write that fails
changes nothing, and readers never see half of one. One job writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from runway.sources.staging import path_exists

LEDGER = "part string, generation long, attempt string, note string"


class PartedTable:
    """A table under ``root``. ``folders`` lays its files out: with ``part`` among
    them, readers of some parts open only the files of those."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, folders: Sequence[str] = ("attempt", "part")):
        self.spark, self.root, self.folders = spark, root.rstrip("/"), list(folders)
        self.columns = schema.names
        self._stored = StructType(list(schema.fields)).add("part", StringType()).add("attempt", StringType())

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def parts(self) -> DataFrame:
        """``part, generation, attempt, note`` as they stand now."""
        last = F.max(F.struct("generation", "attempt", "note")).alias("last")
        return self._read("ledger", LEDGER).groupBy("part").agg(last).select("part", "last.*")

    def read(self, parts: DataFrame | None = None) -> DataFrame:
        """The rows and their ``part``; only those of ``parts`` if given."""
        current = self.parts().select("part", "attempt")
        if parts is not None:
            current = current.join(parts.select("part"), "part", "left_semi")
        return self._read("rows", self._stored).join(current, ["part", "attempt"]).select(*self.columns, "part")

    def replace(self, rows: DataFrame, parts: DataFrame, dealt: bool = False) -> None:
        """Record ``parts`` (``part, note, replaced``). Those replaced then hold just
        their ``rows``; the others keep what they have and change their note. Rows
        of a part are brought together first, unless they are ``dealt`` out so already."""
        attempt, known = uuid.uuid4().hex, self.parts()
        generation = (known.agg(F.max("generation")).first()[0] or 0) + 1
        written = rows.select(*self.columns, "part", F.lit(attempt).alias("attempt"))
        written = written if dealt else written.repartition("part")
        written.write.mode("append").partitionBy(*self.folders).parquet(f"{self.root}/rows")
        entries = parts.join(known.select("part", F.col("attempt").alias("before")), "part", "left").select(
            "part", F.lit(generation).cast("long").alias("generation"),
            F.when(F.col("replaced"), F.lit(attempt)).otherwise(F.col("before")).alias("attempt"), "note")
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
