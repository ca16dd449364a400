"""Thresholds as versions in a configuration table, and what a version would flag.

The configuration is written by people and has a row for each version of a rule.
Its values are read by the driver and become constants of the plans; the rows that
they are compared with are read once for all versions of a rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.parse import NUMBER_PATTERN, parse_double, parse_timestamp
from runway.functions.text import clean_text
from runway.plans.cleaning import CleaningRules
from runway.sources.sheets import Sources
from runway.sources.staging import path_exists

# Where each rule's value goes.
FIELDS = {
    "flight_max_duration_minutes": ("max_flight_minutes",), "passenger_age_range": ("min_age", "max_age"),
    "ingest_batch_size": ("batch_size",), "duration_anomaly_sigma": ("duration_sigmas",), "payment_outlier_sigma": ("payment_sigmas",),
}


def _number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() else value


def values_of(rule: str, text: str | None) -> tuple[int | float, ...] | None:
    """The numbers in a rule's value: two for a range 'low-high', else one; None
    if the text is anything else."""
    numbers = 2 if rule == "passenger_age_range" else 1
    found = re.fullmatch("-".join([rf"\s*({NUMBER_PATTERN})\s*"] * numbers), text or "")
    return tuple(map(_number, found.groups())) if found else None


def in_force(config: DataFrame) -> CleaningRules:
    """The active versions as thresholds. Of several active versions the one that
    took effect last counts, then the greater version. A rule without an active,
    readable version keeps its default."""
    rows = config.filter("active").select("rule_name", "rule_version", "rule_value", "effective_from").collect()
    chosen: dict[str, object] = {}
    for row in sorted(rows, key=lambda r: (str(r["effective_from"] or ""), r["rule_version"])):
        values = values_of(row["rule_name"], row["rule_value"])
        if row["rule_name"] == "airline_prefix_confidence" and values:
            chosen["prefix_confidence"] = row["rule_value"].strip()
        elif row["rule_name"] in FIELDS and values:
            chosen |= zip(FIELDS[row["rule_name"]], values, strict=True)
    return CleaningRules(**chosen)


def rules_of(src: Sources) -> CleaningRules:
    """The thresholds in force in the input's ``rule_config``; the defaults without that table."""
    if not path_exists(src.spark, f"{src.base.rstrip('/')}/rule_config.parquet"):
        return CleaningRules()
    return in_force(src.rule_config)


def rule_version_impact(model) -> DataFrame:
    """Every version in the configuration with the number of rows it flags; NULL for
    rules that flag no rows and for values that can't be read. Anomalies and
    outliers are counted among the rows that the rules in force accept."""
    from runway.plans.gold import duration_band
    from runway.plans.validation import route_payments

    config = model.src.rule_config.select("rule_name", "rule_version", "active", "rule_value").dropDuplicates(["rule_name", "rule_version"])
    versions: dict[str, list] = {}
    for row in config.collect():
        values = values_of(row["rule_name"], row["rule_value"])
        if values is not None:
            versions.setdefault(row["rule_name"], []).append((row["rule_version"], values))

    def counts(rule: str, rows: Callable[[], DataFrame], flags: Callable[..., Column]) -> list[DataFrame]:
        if rule not in versions:
            return []
        found = rows().agg(*[F.count_if(flags(*map(float, v))).alias(f"n{i}") for i, (_, v) in enumerate(versions[rule])])
        return [found.select(F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule_name"), F.lit(version).alias("rule_version"), F.col(f"n{i}").alias("flagged_rows"))
            for i, (version, _) in enumerate(versions[rule])])))]

    def flights() -> DataFrame:
        times = [parse_timestamp("d"), parse_timestamp("a")]
        return model.stored["flights"].select(clean_text("departure_time").alias("d"), clean_text("arrival_time").alias("a")).select(
            F.timestamp_diff("SECOND", *times).alias("seconds"))

    def amounts() -> DataFrame:
        rows = route_payments(model)
        stats = rows.groupBy("source", "destination").agg(F.avg("a").alias("mean"), F.stddev_pop("a").alias("sd"))
        return rows.join(stats, ["source", "destination"])

    minutes, mean, sd = F.col("duration_minutes").cast("double"), F.col("mean"), F.col("sd")
    durations = lambda: model.clean_flights.crossJoin(F.broadcast(duration_band(model.clean_flights).select(F.col("_mean").alias("mean"), F.col("_sd").alias("sd"))))
    ages = lambda: model.stored["passengers"].select(clean_text("age").alias("t")).select(parse_double("t").alias("age"))
    parts = [
        *counts("flight_max_duration_minutes", flights, lambda v: F.col("seconds") > v * 60),
        *counts("passenger_age_range", ages, lambda low, high: (F.col("age") < low) | (F.col("age") > high)),
        *counts("duration_anomaly_sigma", durations, lambda v: (minutes < mean - v * sd) | (minutes > mean + v * sd)),
        *counts("payment_outlier_sigma", amounts, lambda v: F.col("a") > mean + v * sd),
    ]
    if not parts:
        return config.withColumn("flagged_rows", F.lit(None).cast("long"))
    flagged = parts[0]
    for part in parts[1:]:
        flagged = flagged.unionByName(part)
    return config.join(flagged, ["rule_name", "rule_version"], "left").select("rule_name", "rule_version", "active", "rule_value", "flagged_rows")
