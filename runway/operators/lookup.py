"""Reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_rows(lookup: DataFrame, flag: str = "active") -> DataFrame:
    """Rows of a lookup whose ``active`` flag is true."""
    return lookup.filter(F.coalesce(F.col(flag), F.lit(False)))
