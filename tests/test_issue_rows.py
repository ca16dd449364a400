"""Issue rows agree with the profile queries that count them."""

from pyspark.sql import functions as F

from runway.jobs import quality
from tests.helpers import flight, sheet


def _counts(df, *keys):
    return {tuple(r[k] for k in keys): r["n"] for r in df.groupBy(*keys).agg(F.count("*").alias("n")).collect()}


def test_every_count_of_the_profile_can_be_followed_to_its_rows(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = quality.issue_rows(spark, base).cache()
    assert rows.count() == rows.distinct().count()
    found = _counts(rows, "table_name", "rule")
    expected = {}
    for r in quality.profile_columns(spark, base).collect():
        expected[r["table_name"], f"blank:{r['column_name']}"] = r["blank_count"]
    for r in quality.profile_parseability(spark, base).collect():
        expected[r["table_name"], f"unparseable:{r['column_name']}"] = r["unparseable_rows"]
    for r in quality.profile_ranges(spark, base).collect():
        expected[r["table_name"], r["rule"]] = r["row_count"]
    for r in quality.profile_references(spark, base).collect():
        table, column = r["relationship"].split("->")[0].split(".")
        expected[table, f"orphan:{column}"] = r["orphan_rows"]
    for r in quality.profile_duplicate_keys(spark, base).collect():
        expected[r["table_name"], "duplicate_id"] = r["rows_in_duplicates"]
    expected["bookings", "duplicate_row"] = quality.profile_duplicate_rows(spark, base).first()["duplicate_rows"]
    expected["payments", "global_outlier"] = quality.profile_global_outliers(spark, base).first()["outlier_rows"]
    expected["payments", "unknown_method"] = quality.profile_unknown_methods(spark, base).agg(F.sum("row_count")).first()[0]
    for r in quality.profile_formats(spark, base).collect():
        if r["column_name"] not in ("flight_id", "booking_id"):  # these count ids, not rows
            expected[r["table_name"], f"format:{r['column_name']}"] = r["failing_rows"]
    for key, n in expected.items():
        assert found.get(key, 0) == (n or 0), key


def _sheets(spark):
    return {
        "flights": sheet(spark, "flights", [flight("ZR1", dep="2024-01-01 10:00:00", arr="2024-01-01 09:00:00"), flight("ZR1", airline="Other", duration="5"), flight("ZR2", airline=None)]),
        "bookings": sheet(spark, "bookings", [
            {"booking_id": "B1", "flight_id": "ZR1", "passenger_id": "P1", "passport_number": "a1", "seat_number": "1A", "booking_date": "05/03/2030 10:00"},
            {"booking_id": "B1", "flight_id": "ZR9", "passenger_id": "P2", "passport_number": "a1", "seat_number": "", "booking_date": "2024-01-01"},
            {"booking_id": "B2", "seat_number": ""}, {"booking_id": "B2"}]),
        "passengers": sheet(spark, "passengers", [{"passenger_id": "P1", "age": "121"}]),
        "payments": sheet(spark, "payments", [{"payment_id": "1", "booking_id": "B1", "amount": "5", "payment_method": "COINS"}]),
    }
