"""Allow-listed CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write exactly the columns of ``schema`` as CSV with a header row and
    return them read back with that schema. Columns outside the allow-list
    never reach the file."""
    names = [part.strip().split()[0] for part in schema.split(",")]
    df.select(*names).write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(schema).csv(path)
