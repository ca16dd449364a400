"""The reporting star schema built from CLEAN tables.

Payments reach the booking fact only through the per-booking summary, which is
aggregated before it is joined, so a booking with many payments never
multiplies fact rows. Global statistics (the duration band) are one-row
aggregates joined to every row by a broadcast, never a window over the table.
Joins from bookings to flights can be skewed (one flight may carry a large
share of bookings); adaptive execution splits such a partition or turns the
join into a broadcast once the dimension's size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIM_FLIGHT_COLUMNS = [
    "flight_id", "airline", "source", "destination", "departure_time", "arrival_time", "duration_minutes",
    "duration_anomaly_flag", "duration_anomaly_reason", "flight_date", "route",
]
FACT_COLUMNS = [
    "booking_id", "passenger_id", "flight_id", "airline", "source", "destination", "booking_date", "booking_year",
    "booking_month", "booking_month_name", "booking_day", "status", "seat_number", "departure_time",
    "arrival_time", "duration_minutes", "flight_date", "route", "passenger_age_group", "payment_count",
    "total_payment_amount", "payment_method_summary", "payment_category", "flight_match_status",
]


def duration_band(clean_flights: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """One row: mean and population deviation of durations and the band."""
    d = F.col("duration_minutes").cast("double")
    return clean_flights.agg(
        F.avg(d).alias("_mean"), F.stddev_pop(d).alias("_sd")
    ).withColumns({
        "_lower": F.col("_mean") - F.lit(sigmas) * F.col("_sd"),
        "_upper": F.col("_mean") + F.lit(sigmas) * F.col("_sd"),
    })


def dim_flights(clean_flights: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """CLEAN flights with flight date, route and a duration outlier flag
    (strictly outside mean ± ``sigmas`` population deviations)."""
    d = F.col("duration_minutes").cast("double")
    outside = (d < F.col("_lower")) | (d > F.col("_upper"))
    flag = F.when(F.coalesce(outside, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return (
        clean_flights.crossJoin(F.broadcast(duration_band(clean_flights, sigmas)))
        .withColumns({
            "duration_anomaly_flag": flag,
            "duration_anomaly_reason": F.when(flag == 1, F.lit("DURATION_OUTLIER")),
            "flight_date": F.to_date("departure_time"),
            "route": F.concat("source", F.lit("->"), "destination"),
        })
        .select(*DIM_FLIGHT_COLUMNS)
    )


def age_group(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit("UNKNOWN"))
        .when(age < 18, F.lit("UNDER_18"))
        .when(age <= 35, F.lit("18_35"))
        .when(age <= 55, F.lit("36_55"))
        .otherwise(F.lit("56_PLUS"))
    )


def dim_passengers(clean_passengers: DataFrame) -> DataFrame:
    """Passenger id, age, age group, gender and birth date; no personal data."""
    return clean_passengers.select(
        "passenger_id", "age", age_group(F.col("age")).alias("age_group"), "gender", "date_of_birth"
    )


def payment_category(count: Column) -> Column:
    return (
        F.when(count == 0, F.lit("UNPAID"))
        .when(count == 1, F.lit("SINGLE_PAYMENT"))
        .otherwise(F.lit("MULTIPLE_PAYMENTS"))
    )


def booking_payment_summary(clean_bookings: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Per CLEAN booking: payment count, exact total, sorted distinct methods
    joined by ', ' (NULL when none) and a payment category. Payments naming
    no CLEAN booking are left out."""
    per_booking = clean_payments.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_total"),
        F.array_sort(F.collect_set("payment_method")).alias("_methods"),
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (
        clean_bookings.select("booking_id")
        .join(per_booking, "booking_id", "left")
        .select(
            "booking_id",
            n.alias("payment_count"),
            F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(14,2)").alias("total_payment_amount"),
            F.nullif(F.array_join(F.coalesce("_methods", F.array()), ", "), F.lit("")).alias("payment_method_summary"),
            payment_category(n).alias("payment_category"),
        )
    )


def fact_bookings(
    clean_bookings: DataFrame, dim_flights_df: DataFrame, dim_passengers_df: DataFrame, summary: DataFrame
) -> DataFrame:
    """One row per CLEAN booking with calendar parts, flight attributes,
    passenger age group and payment summary; unmatched flights are kept."""
    flights = dim_flights_df.select(
        F.col("flight_id").alias("_fid"), "airline", "source", "destination", "departure_time", "arrival_time",
        "duration_minutes", "flight_date", "route",
    )
    passengers = dim_passengers_df.select(F.col("passenger_id").alias("_pid"), F.col("age_group").alias("passenger_age_group"))
    d = F.col("booking_date")
    return (
        clean_bookings.join(flights, F.col("flight_id") == F.col("_fid"), "left")
        .join(passengers, F.col("passenger_id") == F.col("_pid"), "left")
        .join(summary, "booking_id", "inner")
        .withColumns({
            "booking_year": F.year(d),
            "booking_month": F.month(d),
            "booking_month_name": F.date_format(d, "MMMM"),
            "booking_day": F.dayofmonth(d),
            "flight_match_status": F.when(F.col("_fid").isNotNull(), F.lit("MATCHED")).otherwise(F.lit("UNMATCHED_FLIGHT")),
        })
        .select(*FACT_COLUMNS)
    )


def duration_anomaly_stats(dim_flights_df: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """One row: counts, mean, population deviation, thresholds and anomalies."""
    d = F.col("duration_minutes").cast("double")
    stats = dim_flights_df.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count("duration_minutes").alias("flights_with_duration"),
        F.avg(d).alias("mean_minutes"),
        F.stddev_pop(d).alias("stddev_minutes"),
        F.coalesce(F.sum("duration_anomaly_flag"), F.lit(0)).cast("long").alias("anomaly_count"),
    )
    percent = F.coalesce(F.round(F.try_divide(F.col("anomaly_count") * F.lit(100.0), F.col("total_flights")), 4), F.lit(0.0))
    return stats.select(
        "total_flights", "flights_with_duration", "mean_minutes", "stddev_minutes",
        (F.col("mean_minutes") - F.lit(float(sigmas)) * F.col("stddev_minutes")).alias("lower_threshold"),
        (F.col("mean_minutes") + F.lit(float(sigmas)) * F.col("stddev_minutes")).alias("upper_threshold"),
        "anomaly_count", percent.cast("double").alias("anomaly_percent"),
    )


def _duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("v"))


def gold_integrity(
    clean_payments: DataFrame, dims: DataFrame, dimp: DataFrame, summary: DataFrame, fact: DataFrame
) -> DataFrame:
    """Checks run before publishing: unique keys, complete anomaly ids,
    unchanged multi-payment count and money total; unmatched facts as INFO."""
    dup = (
        _duplicate_key_count(dims, "flight_id")
        .unionByName(_duplicate_key_count(dimp, "passenger_id"))
        .unionByName(_duplicate_key_count(summary, "booking_id"))
        .unionByName(_duplicate_key_count(fact, "booking_id"))
        .agg(F.sum("v").alias("actual"))
    )
    id_counts = dims.groupBy(F.col("flight_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    anomaly = (
        dims.filter(F.col("duration_anomaly_flag") == 1)
        .join(id_counts, F.col("flight_id") == F.col("_id"), "left")
        .agg(F.count_if(F.col("flight_id").isNull() | (F.col("_n") > 1)).alias("actual"))
    )
    multi_expected = clean_payments.groupBy("booking_id").count().agg(F.count_if(F.col("count") > 1).alias("expected"))
    multi_actual = summary.agg(F.count_if(F.col("payment_category") == "MULTIPLE_PAYMENTS").alias("actual"))
    money_expected = clean_payments.agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("expected"))
    money_actual = summary.agg(F.coalesce(F.sum("total_payment_amount"), F.lit(0)).alias("actual"))
    unmatched = fact.agg(F.count_if(F.col("flight_match_status") == "UNMATCHED_FLIGHT").alias("actual"))

    def check(name: str, expected: DataFrame | None, actual: DataFrame, info: bool = False) -> DataFrame:
        e = F.lit(0).cast("decimal(20,2)") if expected is None else F.col("expected").cast("decimal(20,2)")
        base = actual if expected is None else expected.crossJoin(actual)
        if info:
            return base.select(F.lit(name).alias("check_name"), F.lit(None).cast("decimal(20,2)").alias("expected"),
                               F.col("actual").cast("decimal(20,2)").alias("actual"), F.lit("INFO").alias("status"))
        a = F.col("actual").cast("decimal(20,2)")
        return base.select(F.lit(name).alias("check_name"), e.alias("expected"), a.alias("actual"),
                           F.when(e == a, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))

    return (
        check("duplicate_keys", None, dup)
        .unionByName(check("anomaly_flight_ids", None, anomaly))
        .unionByName(check("multi_payment_groups", multi_expected, multi_actual))
        .unionByName(check("money_total", money_expected, money_actual))
        .unionByName(check("unmatched_facts", None, unmatched, info=True))
    )


def date_dimension(dates: DataFrame, column: str = "booking_date") -> DataFrame:
    """One row per day from January 1 of the earliest year to December 31 of
    the latest year of ``column``; empty when it has no date."""
    bounds = dates.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi")).filter(F.col("_lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"),
    )).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Qtr "), F.quarter(d)).alias("quarter_label"),
        F.dayofmonth(d).alias("day"),
    )


def with_anomaly_columns(flights: DataFrame) -> DataFrame:
    """Give an older flight table the anomaly columns it lacks: flag 0,
    reason NULL. Existing columns are kept as they are."""
    out = flights
    if "duration_anomaly_flag" not in flights.columns:
        out = out.withColumn("duration_anomaly_flag", F.lit(0))
    if "duration_anomaly_reason" not in flights.columns:
        out = out.withColumn("duration_anomaly_reason", F.lit(None).cast("string"))
    return out
