"""Sending a second store only the rows that are new or differ.

The store's tables are cut into parts by a hash of the id. Each part remembers a
digest of the source rows that it last took, so parts whose source did not change are
neither read nor written, and of the others only those with a row to send are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.plans.sync import SyncRefused, duplicate_keys, schema_difference
from runway.sources.parts import PartedTable
from runway.sources.sheets import LINEAGE
from runway.sources.staging import Staging

PART_ROWS = 1_000_000  # rows of a part when a table is created
LEAST_PARTS = 8
STAMP = "processed_at"  # when a row was sent; no part of its content


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


def _digest(columns: Sequence[str]) -> Column:
    """A digest of a group's rows in any order; tells NULL from every value."""
    content = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.concat_ws(":", F.count(F.lit(1)), *[F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *content))) for seed in (0, 1)])


def create_table(spark: SparkSession, root: str, rows: DataFrame, key: str) -> PartedTable:
    """Store ``rows`` as a new table in parts."""
    table = PartedTable(spark, root, rows.schema)
    parts = max(LEAST_PARTS, -(-rows.count() // PART_ROWS))
    every = spark.range(parts).select(F.col("id").cast("string").alias("part"), F.lit(None).cast("string").alias("note"), F.lit(True).alias("replaced"))
    table.replace(rows.withColumn("part", _part(key, parts)), every)
    return table


def send_changes(stage: Staging, table: PartedTable, source: DataFrame, key: str, processed_at: datetime) -> DataFrame:
    """Bring ``table`` up to date with ``source`` and return the rows sent.

    ``source`` has the table's columns but ``processed_at``, and its lineage. A row is
    sent if the table lacks its id ('inserted') or any value differs ('updated', with
    the sorted ``changed_columns``); NULL equals only NULL. It then replaces all values.
    Other rows stay as they are, those without a source row too. Repeated or missing
    ids and different schemas are refused before anything is written.
    """
    values = [c for c in table.columns if c not in (key, STAMP)]
    differences = schema_difference(source.select(key, *values).schema, table.read().select(key, *values).schema)
    if any(issue for *_, issue in differences):
        raise SyncRefused(f"schemas differ: {[d for d in differences if d[3]]}")
    if not source.filter(F.col(key).isNull()).isEmpty() or duplicate_keys(source, [key]).first()[0]:
        raise SyncRefused("source holds a repeated or missing key")
    known = table.parts()
    source = source.select(*LINEAGE, key, *values).withColumn("part", _part(key, known.count()))
    digests = source.groupBy("part").agg(_digest([key, *values]).alias("digest"))
    digests = known.join(digests, "part", "left").select("part", "note", F.coalesce("digest", F.lit("")).alias("digest"))
    changed = stage.put("changed", digests.filter(~F.col("note").eqNullSafe(F.col("digest"))).select("part", F.col("digest").alias("note")))

    # Both sides are dealt out by part, once: rows of an id meet there, and the parts can be written as they are.
    ours = source.join(changed.select("part"), "part", "left_semi").select("part", key, F.struct(*values, *LINEAGE).alias("new"))
    theirs = table.read(changed).select("part", key, F.struct(*values, STAMP).alias("old"))
    same_id = Window.partitionBy("part", key)
    both = ours.unionByName(theirs, allowMissingColumns=True).repartition("part")
    both = both.withColumns({"_source": F.max("new").over(same_id), "_known": F.count("old").over(same_id)}).filter("new is null or _known = 0")
    inserted, taken = F.col("old").isNull(), F.col("_source").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_source.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]))
    both = both.withColumn("changed_columns", F.when(taken & ~inserted, F.array_sort(differing)).otherwise(F.array().cast("array<string>")))
    both = both.withColumn("change", F.when(inserted, "inserted").when(F.size("changed_columns") > 0, "updated"))
    # A row that is sent replaces every row of its id.
    both = both.withColumn("_sent", F.count("change").over(same_id)).filter("change is not null or _sent = 0")
    is_sent = F.col("change").isNotNull()
    merged = stage.put("merged", both.select(
        "part", key, *[F.when(is_sent, F.col(f"_source.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in values],
        F.when(is_sent, F.lit(processed_at).cast("timestamp_ntz")).otherwise(F.col(f"old.{STAMP}")).alias(STAMP),
        *[F.when(is_sent, F.col(f"_source.{c}")).alias(c) for c in LINEAGE], "change", "changed_columns"))
    sent = merged.filter(is_sent)
    if not changed.isEmpty():
        touched = sent.select("part").distinct()
        replaced = touched.withColumn("replaced", F.lit(True))
        table.replace(merged.join(F.broadcast(touched), "part", "left_semi"),
                      changed.join(replaced, "part", "left").select("part", "note", F.coalesce("replaced", F.lit(False)).alias("replaced")), dealt=True)
    return sent.select(*LINEAGE, F.col(key).cast("string").alias("record_id"), "change", "changed_columns")
