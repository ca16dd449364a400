"""A profile of everything delivered so far, kept up without reading old rows.

Each workbook leaves a small summary of each of its columns: counts, a sketch of
its distinct values, and the moments of its amounts. The profile after any workbook
is the sum of the summaries up to it. A workbook that arrives again with other content
replaces its own summaries only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runway.functions.parse import parse_double
from runway.functions.text import clean_text, trim_text
from runway.sources.parts import PartedTable
from runway.sources.sheets import ENTITIES, SHEET_COLUMNS, is_lock_file

SKETCH_BITS = 14  # distinct counts within 1% in two of three cases, exact while small
MEASURED = {("payments", "amount")}  # columns with a mean and a deviation
SUMMARY = StructType()
for _name, _type in {"source_file": "string", "table_name": "string", "column_name": "string", "rows": "long", "blanks": "long",
                     "sketch": "binary", "n": "long", "mean": "double", "squares": "double"}.items():
    SUMMARY.add(_name, _type)


def summaries(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """What each workbook adds to the profile, a row for each of its columns."""
    out = None
    for table in ENTITIES:
        cells = [F.struct(F.lit(c).alias("column_name"), trim_text(c).alias("t"),
                          (parse_double(clean_text(c)) if (table, c) in MEASURED else F.lit(None).cast("double")).alias("x"))
                 for c in SHEET_COLUMNS[table]]
        part = sheets[table].select("source_file", F.inline(F.array(*cells))).groupBy("source_file", "column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("t").isNull() | (F.col("t") == "")).alias("blanks"),
            # A sketch passes over empty texts, so every text gets a first character.
            F.hll_sketch_agg(F.concat(F.lit("="), "t"), SKETCH_BITS).alias("sketch"),
            F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"),
        ).withColumn("table_name", F.lit(table)).select(*SUMMARY.names)
        out = part if out is None else out.unionByName(part)
    return out


def summary_table(spark: SparkSession, root: str) -> PartedTable:
    """The stored summaries, in one part for each workbook."""
    return PartedTable(spark, root, SUMMARY, folders=["attempt"])


def add_workbooks(table: PartedTable, files: DataFrame, sheets: Mapping[str, DataFrame]) -> None:
    """Summarise those of ``files`` that are new or have other content than before."""
    listed = files.filter(~is_lock_file()).select(F.col("source_file").alias("part"), F.col("file_hash").alias("note"))
    new = listed.join(table.parts().select("part", "note"), ["part", "note"], "left_anti").withColumn("replaced", F.lit(True))
    if new.isEmpty():
        return
    names = new.select(F.col("part").alias("source_file"))
    rows = summaries({e: df.join(names, "source_file", "left_semi") for e, df in sheets.items()})
    table.replace(rows.withColumn("part", F.col("source_file")), new)


def running_profile(files: DataFrame, summarised: DataFrame) -> DataFrame:
    """For each workbook and column, the profile of all rows delivered up to then.

    Workbooks count in order of arrival, then of name. One without rows repeats the
    profile before it. Means and deviations are NULL for columns without amounts and
    while there are too few.
    """
    columns = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t in ENTITIES for c in SHEET_COLUMNS[t]])
    every = files.filter(~is_lock_file()).select("source_file", "received_at", F.inline(columns))
    whole = Window.partitionBy("table_name", "column_name").orderBy("received_at", "source_file")
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Means are taken from the first one, so that large amounts lose no digits.
    first = F.first("mean", ignorenulls=True).over(so_far)
    joined = every.join(summarised, ["source_file", "table_name", "column_name"], "left").withColumn("shift", F.col("mean") - first)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    sums = joined.select(
        "source_file", "table_name", "column_name", total("rows").alias("row_count"), total("blanks").alias("blank_count"),
        F.hll_union_agg("sketch").over(so_far).alias("sketch"), total("n").alias("n"), first.alias("first"),
        F.sum(F.col("n") * F.col("shift")).over(so_far).alias("sum1"),
        F.sum(F.col("squares") + F.col("n") * F.col("shift") * F.col("shift")).over(so_far).alias("sum2"))
    spread = F.greatest(F.col("sum2") - F.col("sum1") * F.col("sum1") / F.nullif("n", F.lit(0)), F.lit(0.0))
    return sums.select(
        "source_file", "table_name", "column_name", "row_count", "blank_count",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("approx_distinct"),
        F.when(F.col("n") > 0, F.col("first") + F.col("sum1") / F.col("n")).alias("mean_value"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("stddev_value"))
