"""Configured thresholds: which are in force, and what each version flags."""

from datetime import datetime

from runway.jobs import quality
from runway.plans import thresholds
from runway.plans.cleaning import CleaningRules
from runway.plans.model import AirlineModel
from tests.helpers import flight, sheet

SCHEMA = "rule_name string, rule_version string, rule_value string, active boolean, effective_from timestamp_ntz"
OLD, NEW = datetime(2023, 1, 1), datetime(2024, 1, 1)


def test_values():
    assert thresholds.values_of("passenger_age_range", " 0 - 120 ") == (0, 120)
    assert thresholds.values_of("passenger_age_range", "-1-5.5") == (-1, 5.5)
    assert thresholds.values_of("duration_anomaly_sigma", "2.5") == (2.5,)
    assert [thresholds.values_of("duration_anomaly_sigma", x) for x in (None, "", "two", "1-2", "1e3")] == [None] * 5


def test_active_versions_are_in_force(spark):
    rows = [("flight_max_duration_minutes", "1", "600", True, OLD), ("flight_max_duration_minutes", "2", "90.5", True, NEW), ("flight_max_duration_minutes", "3", "5", False, NEW),
            ("passenger_age_range", "1", "18-65", True, OLD), ("payment_outlier_sigma", "1", "many", True, OLD), ("airline_prefix_confidence", "1", "0.80", True, OLD)]
    assert thresholds.in_force(spark.createDataFrame(rows, SCHEMA)) == CleaningRules(max_flight_minutes=90.5, min_age=18, max_age=65, prefix_confidence="0.80")
    assert thresholds.in_force(spark.createDataFrame([], SCHEMA)) == CleaningRules()


def test_flagged_rows_of_hand_made_versions(spark, data_dir, scratch):
    config = [("flight_max_duration_minutes", "1", "60", True, OLD), ("flight_max_duration_minutes", "2", "59.5", False, OLD), ("passenger_age_range", "1", "18-65", True, OLD),
              ("duration_anomaly_sigma", "1", "1", True, OLD), ("duration_anomaly_sigma", "2", "x", False, OLD), ("payment_outlier_sigma", "1", "0", True, OLD), ("other", "1", "5", True, OLD)]
    spark.createDataFrame(config + config[:1], SCHEMA).write.parquet(f"{scratch}/rule_config.parquet")
    for table in ("airline_prefix_reference", "workbook_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    sheets = {
        # 60, 60, 60 and 10 minutes; the last row is too long to be accepted.
        "flights": sheet(spark, "flights", [flight("ZR1"), flight("ZR2"), flight("ZR3"), flight("ZR4", arr="2024-01-01 10:10:00"), flight("ZR5", arr="2024-01-01 11:01:00")]),
        "passengers": sheet(spark, "passengers", [{"passenger_id": f"P{a}", "age": a} for a in ("17.9", "18", "65", "66", "old")]),
        "bookings": sheet(spark, "bookings", [{"booking_id": "B1", "flight_id": "ZR1", "booking_date": "2024-01-01"}]),
        "payments": sheet(spark, "payments", [{"payment_id": str(i), "booking_id": "B1", "amount": str(i)} for i in range(5)]),
    }
    found = thresholds.rule_version_impact(AirlineModel(spark, scratch, lineage=True, sheets=sheets)).collect()
    assert {(r["rule_name"], r["rule_version"]): r["flagged_rows"] for r in found} == {
        ("flight_max_duration_minutes", "1"): 1, ("flight_max_duration_minutes", "2"): 4, ("passenger_age_range", "1"): 2,
        ("duration_anomaly_sigma", "1"): 1, ("duration_anomaly_sigma", "2"): None, ("payment_outlier_sigma", "1"): 2, ("other", "1"): None}


def test_versions_in_force_flag_what_the_reports_flag(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    found = {(r["rule_name"], r["active"]): r["flagged_rows"] for r in quality.rule_version_impact(spark, base).collect()}
    assert found["payment_outlier_sigma", True] == sum(r["outlier_rows"] for r in quality.validate_route_outliers(spark, base).collect())
    over = next(r["row_count"] for r in quality.profile_ranges(spark, base).collect() if r["rule"] == "duration_over_720")
    assert found["flight_max_duration_minutes", True] == over
