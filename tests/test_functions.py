from datetime import date, datetime

from pyspark.sql import functions as F

from runway.functions.parse import parse_date, parse_double, parse_timestamp
from runway.functions.text import clean_text, full_match


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("r")).first()["r"]


def test_trim_strips_tabs_and_no_break_spaces(spark):
    assert one(spark, clean_text("v"), " \t PX1  ") == "PX1"
    assert one(spark, clean_text("v"), " \t ") is None
    assert one(spark, clean_text("v"), "") is None
    assert one(spark, clean_text("v"), "a  b") == "a  b"


def test_full_match_rejects_trailing_newline(spark):
    assert one(spark, full_match(F.col("v"), "[0-9]+"), "123") is True
    assert one(spark, full_match(F.col("v"), "[0-9]+"), "123\n") is False


def test_time_shapes(spark):
    assert one(spark, parse_timestamp("v"), "2024-03-01 10:05:07") == datetime(2024, 3, 1, 10, 5, 7)
    assert one(spark, parse_timestamp("v"), "2024-03-01T10:05") == datetime(2024, 3, 1, 10, 5)
    assert one(spark, parse_timestamp("v"), "2024-03-01T10:05:09") == datetime(2024, 3, 1, 10, 5, 9)
    assert one(spark, parse_timestamp("v"), "2024-03-01") == datetime(2024, 3, 1)
    assert one(spark, parse_timestamp("v"), "01/03/2024 10:05") == datetime(2024, 3, 1, 10, 5)
    assert one(spark, parse_timestamp("v"), "01/03/2024") == datetime(2024, 3, 1)
    assert one(spark, parse_timestamp("v"), "01-03-2024") == datetime(2024, 3, 1)


def test_impossible_and_junk_times_fail(spark):
    for junk in ["2024-02-30", "25:61", "TBD", "2024", "2024-02-28 24:00:00", "31/02/2024", "1/3/2024", "=F7-E7"]:
        assert one(spark, parse_timestamp("v"), junk) is None, junk


def test_date_shapes_drop_time(spark):
    assert one(spark, parse_date("v"), "2024-02-29 13:00:00") == date(2024, 2, 29)
    assert one(spark, parse_date("v"), "29-02-2024") == date(2024, 2, 29)
    assert one(spark, parse_date("v"), "2024-03-01T10:05") is None


def test_numbers(spark):
    assert one(spark, parse_double("v"), "-12.50") == -12.5
    for junk in ["NaN", "inf", "1e1", "1,250.00", "12O.50", "", ".5", "5."]:
        assert one(spark, parse_double("v"), junk) is None, junk
