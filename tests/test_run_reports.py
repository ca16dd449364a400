"""Reports on runs and workbooks, measures under filters, repeated refreshes."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from runway.plans import kpi
from runway.plans.validation import validation_report
from tests.helpers import flight, sheet


def test_filters_on_the_fact_leave_the_dimensions(spark):
    fact = spark.createDataFrame(
        [("B1", "F1", "A", date(2025, 1, 1), Decimal(10)), ("B2", "F2", "B", date(2025, 1, 2), Decimal(5)), ("B3", None, None, None, None)],
        "booking_id string, flight_id string, airline string, booking_date date, total_payment_amount decimal(14,2)")
    flights = spark.createDataFrame([("F1", "A"), ("F2", "B"), ("F3", "A")], "flight_id string, airline string")
    people = spark.createDataFrame([("P1",), ("P2",)], "passenger_id string")
    of_a = F.col("airline") == "A"
    out = kpi.kpi_by_filter_set(fact, people, flights, {"all": F.lit(True), "fact": of_a, "nothing": F.col("airline") == "Z"}, {"flight": of_a})
    got = {r[0]: (r["bookings"], float(r["revenue"]), float(r["average_booking_value"]), r["passengers"], r["flights"]) for r in out.collect()}
    assert got == {"all": (3, 15, 5, 2, 3), "fact": (1, 10, 10, 2, 3), "nothing": (0, 0, 0, 2, 3), "flight": (1, 10, 10, 2, 2)}
