"""A whole second store kept in step, and ids that it cannot tell apart."""

import pytest
from pyspark.sql import functions as F
from runway.plans import cleaning
from runway.plans.model import AirlineModel
from runway.sources.sheets import SHEET_COLUMNS
from runway.sources.staging import Staging
from tests.helpers import flight, prefixes, sheet


def _rows(df):
    return {r["table_name"]: tuple(r)[2:] for r in df.collect()}


def test_reporting_tables_are_stored_once(spark, scratch):
    prefixes(spark).write.parquet(f"{scratch}/airline_prefix_reference.parquet")
    rows = {"flights": [flight("ZR1")], "passengers": [{"passenger_id": "P1", "age": "30"}],
            "bookings": [{"booking_id": "B1", "passenger_id": "P1", "flight_id": "ZR1", "booking_date": "2024-05-01"}],
            "payments": [{"payment_id": "M1", "booking_id": "B1", "amount": "5"}]}
    model = AirlineModel(spark, scratch, cleaning.CleaningRules(), "run", sheets={e: sheet(spark, e, r) for e, r in rows.items()})
    stored = model.stored_gold_tables()
    for name, computed in model.gold_tables().items():
        plan = stored[name]._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan
        assert stored[name].collect() == computed.collect() and stored[name].count() == 1


def test_booking_dates_are_read_before_rows_are_stored(spark, scratch):
    stage = Staging(spark, scratch)
    bookings = spark.createDataFrame([("f", 1, "B1", " 2024-05-01 "), ("f", 2, "B1", "02/05/2024"), ("f", 3, "B2", "soon")], "source_file string, source_row_num long, booking_id string, booking_date string")
    bookings = bookings.withColumns({c: F.lit(None).cast("string") for c in SHEET_COLUMNS["bookings"] if c not in bookings.columns})
    payments = spark.createDataFrame([], "booking_id string")
    cleaning.annotate_bookings(bookings, payments, stage=stage)
    dates = spark.read.parquet(f"{stage.root}/bookings_excluded").orderBy("source_row_num").select("c_booking_date").collect()
    assert [str(r[0]) for r in dates] == ["2024-05-01", "2024-05-02", "None"]
