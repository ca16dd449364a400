"""Profiling and validation jobs over the tables in one folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runway.plans import issues, running_profile as R, thresholds
from runway.plans import profiling as P
from runway.plans import validation as V
from runway.plans.model import shared_model
from runway.plans.runs import workbook_scorecard as scorecard
from runway.session import warehouse_dir
from runway.sources.store import VersionedStore


def _sheets(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return shared_model(spark, base).stored


# --- profiling -----------------------------------------------------------------

def raw_profile_report(spark: SparkSession, base: str) -> DataFrame:
    m = shared_model(spark, base)
    return issues.raw_profile_report(m.stored, m.src.payment_methods)


def issue_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet row that breaks a profiling rule, once for each rule."""
    m = shared_model(spark, base)
    return issues.broken_rules(m.stored, m.src.payment_methods).select("table_name", "rule", "source_file", "source_row_num")


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_columns(_sheets(spark, base))


def profile_columns_approx(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_columns_approx(_sheets(spark, base))


def running_profile(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The profile after each delivered workbook. With ``root``, summaries stored there
    by earlier calls are used and only new workbooks are read."""
    m = shared_model(spark, base)
    root = root or f"{warehouse_dir(spark)}/running-profile-{uuid.uuid4().hex}"
    table = R.summary_table(spark, f"{root}/summaries")
    R.add_workbooks(table, m.src.workbook_files, m.sheets)
    store = VersionedStore(spark, f"{root}/profile")
    version = store.publish_tables({"columns": R.running_profile(m.src.workbook_files, table.read())})
    return store.read("columns", version)


def profile_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_duplicate_keys(_sheets(spark, base))


def profile_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_duplicate_rows(_sheets(spark, base)["bookings"])


def profile_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_key_conflicts(_sheets(spark, base)["bookings"])


def profile_dependency_violations(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    return P.profile_dependency_violations(s["flights"], s["bookings"])


def profile_formats(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_formats(_sheets(spark, base))


def profile_parseability(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_parseability(_sheets(spark, base))


def profile_ranges(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_ranges(_sheets(spark, base))


def profile_references(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_references(_sheets(spark, base))


def profile_child_cardinality(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    return P.profile_child_cardinality(s["bookings"], s["payments"])


def profile_global_outliers(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_global_outliers(_sheets(spark, base)["payments"])


def profile_route_outliers(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    return P.profile_route_outliers(s["payments"], s["bookings"], s["flights"])


def profile_top_prefixes(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_top_prefixes(_sheets(spark, base)["flights"])


def profile_value_domains(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_value_domains(_sheets(spark, base))


def profile_unknown_methods(spark: SparkSession, base: str) -> DataFrame:
    m = shared_model(spark, base)
    return P.profile_unknown_methods(m.sheets["payments"], m.src.payment_methods)


# --- validation ----------------------------------------------------------------

def validation_report(spark: SparkSession, base: str) -> DataFrame:
    return V.validation_report(shared_model(spark, base))


def validate_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_row_counts(shared_model(spark, base))


def validate_keys(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_keys(shared_model(spark, base))


def validate_relationships(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_relationships(shared_model(spark, base))


def validate_payments(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_payments(shared_model(spark, base))


def validate_route_outliers(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_route_outliers(shared_model(spark, base))


def validate_flights(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_flights(shared_model(spark, base))


def validate_bookings(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_bookings(shared_model(spark, base))


def validate_passengers(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_passengers(shared_model(spark, base))


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    return V.audit_summary(shared_model(spark, base).audit())


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return V.quarantine_summary(shared_model(spark, base).quarantine())


def layer_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    m = shared_model(spark, base)
    return V.layer_reconciliation(m, m.quarantine())


def validation_verdict(spark: SparkSession, base: str) -> DataFrame:
    m = shared_model(spark, base)
    return V.validation_verdict(
        V.validate_row_counts(m), V.validate_keys(m), V.validate_flights(m), V.quarantine_summary(m.quarantine()))


def workbook_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of each delivered workbook were clean, rejected or corrected."""
    m = shared_model(spark, base)
    return scorecard(m, m.src.workbook_files)


def rule_version_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many rows each version of a configured threshold flags."""
    return thresholds.rule_version_impact(shared_model(spark, base))
