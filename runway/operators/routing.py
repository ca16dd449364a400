"""Rule chains: the first failing rule decides where a row goes.

A rule is data: a category, a severity, a reason and a boolean ``Column``
that is true when the row fails. ``route`` evaluates the chain in order and
stores the first failure as a struct, NULL for rows that pass every rule.
Cleaning then projects CLEAN rows (verdict NULL) and quarantine rows
(verdict set) from the same annotated frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "_verdict"


@dataclass(frozen=True)
class Rule:
    category: str
    severity: str
    fails: Column
    reason: str = ""


def route(df: DataFrame, rules: Sequence[Rule], name: str = VERDICT) -> DataFrame:
    """Add the first failing rule as ``struct(category, severity, reason)``."""
    options = [
        F.when(
            F.coalesce(rule.fails, F.lit(False)),
            F.struct(
                F.lit(rule.category).alias("category"),
                F.lit(rule.severity).alias("severity"),
                F.lit(rule.reason).alias("reason"),
            ),
        )
        for rule in rules
    ]
    return df.withColumn(name, F.coalesce(*options))


# Flat flag beside the verdict: files can be laid out and pruned by it.
PASSED = "_passed"


def passed(name: str = VERDICT) -> Column:
    return F.col(name).isNull()


def failed(name: str = VERDICT) -> Column:
    return F.col(name).isNotNull()


def with_passed_flag(df: DataFrame, name: str = VERDICT) -> DataFrame:
    """Add ``_passed``, true for rows without a failing rule."""
    return df.withColumn(PASSED, F.col(name).isNull())


def passed_rows(df: DataFrame) -> DataFrame:
    """Rows that passed every rule, using the flat flag when present."""
    # A partition column reads back as text, hence the cast.
    return df.filter(F.col(PASSED).cast("boolean")) if PASSED in df.columns else df.filter(passed())


def failed_rows(df: DataFrame) -> DataFrame:
    """Rows that failed a rule, using the flat flag when present."""
    return df.filter(~F.col(PASSED).cast("boolean")) if PASSED in df.columns else df.filter(failed())
