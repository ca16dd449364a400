"""Reporting jobs: the GOLD star schema and the dashboard measures."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.plans import cube, gold, kpi, lineage
from runway.plans.model import shared_model
from runway.session import warehouse_dir
from runway.sources.sheets import Sources
from runway.sources.store import VersionedStore


def dim_flights(spark: SparkSession, base: str) -> DataFrame:
    """Flight dimension with flight date, route and duration anomaly flag."""
    return shared_model(spark, base).dim_flights


def dim_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Passenger dimension without personal data."""
    return shared_model(spark, base).dim_passengers


def booking_payment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-booking payment count, total, methods and category."""
    return shared_model(spark, base).booking_payment_summary


def fact_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The booking fact joined to its dimensions and payment summary."""
    return shared_model(spark, base).fact_bookings


def duration_anomaly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Duration band statistics and anomaly counts of the flight dimension."""
    m = shared_model(spark, base)
    return gold.duration_anomaly_stats(m.dim_flights, m.rules.duration_sigmas)


def gold_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Pre-publish checks of the reporting tables."""
    return shared_model(spark, base).gold_integrity


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Calendar covering the whole years of the booking dates."""
    return gold.date_dimension(shared_model(spark, base).fact_bookings, "booking_date")


def kpi_headline(spark: SparkSession, base: str) -> DataFrame:
    m = shared_model(spark, base)
    return kpi.kpi_headline(m.fact_bookings, m.booking_payment_summary, m.dim_passengers, m.dim_flights)


def kpi_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_daily_trend(shared_model(spark, base).fact_bookings)


def kpi_bookings_by_airline(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_bookings_by(shared_model(spark, base).fact_bookings, "airline")


def kpi_bookings_by_route(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_bookings_by(shared_model(spark, base).fact_bookings, "route")


def kpi_bookings_by_status(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_bookings_by(shared_model(spark, base).fact_bookings, "status")


def kpi_top_routes(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_top_routes(shared_model(spark, base).fact_bookings, 10)


def kpi_revenue_by_payment_category(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_revenue_by_payment_category(shared_model(spark, base).booking_payment_summary)


def kpi_passengers_by_age_group(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_passengers_by_age_group(shared_model(spark, base).dim_passengers)


def kpi_flight_traffic(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_flight_traffic(shared_model(spark, base).dim_flights)


def kpi_average_duration(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_average_duration(shared_model(spark, base).dim_flights)


def kpi_sliced(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Headline measures under slicer filters (none given: the whole fact)."""
    m = shared_model(spark, base)
    return kpi.kpi_sliced(m.fact_bookings, m.dim_passengers, m.dim_flights, **filters)


def kpi_sliced_filtered(spark: SparkSession, base: str, airline: str = "Zephyr Regional", date_from: str = "2025-01-01",
                        date_to: str = "2025-06-30", category: str = "SINGLE_PAYMENT") -> DataFrame:
    """Headline measures under an airline, a period, a payment category and all
    three, and under the airline chosen on the flight dimension instead: shows
    which way a report's filters flow."""
    m = shared_model(spark, base)
    of_airline = F.col("airline") == F.lit(airline)
    dates = F.col("booking_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    of_category = F.col("payment_category") == F.lit(category)
    return kpi.kpi_by_filter_set(
        m.fact_bookings, m.dim_passengers, m.dim_flights,
        {"none": F.lit(True), "airline": of_airline, "dates": dates, "category": of_category,
         "all": of_airline & dates & of_category},
        {"flight_airline": of_airline})


def flight_table_upgrade(spark: SparkSession, base: str) -> DataFrame:
    """The second store's flight table with the anomaly columns that tables
    written before those columns existed lack."""
    return gold.with_anomaly_columns(Sources(spark, base).replica_flights)


def kpi_calendar_rollup(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_calendar_rollup(shared_model(spark, base).fact_bookings)


def pii_safe_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Cleaned passengers reduced to the columns safe to share, written as
    CSV with a header row; returns the exported rows read back."""
    import uuid

    from runway.session import warehouse_dir
    from runway.sources.exports import export_csv

    path = target or f"{warehouse_dir(spark)}/exports/passengers-{uuid.uuid4().hex}"
    return export_csv(shared_model(spark, base).dim_passengers, path, SAFE_PASSENGER_SCHEMA)


# Columns that may leave the platform: no names, contact details or ids of people.
SAFE_PASSENGER_SCHEMA = "passenger_id string, age int, age_group string, gender string, date_of_birth date"


def kpi_cube(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Measures for every combination of slicer values. The cells that they are
    made of are written for ``cube.selection``, which answers any other choice."""
    m = shared_model(spark, base)
    people = m.fact_bookings.select("passenger_id").filter("passenger_id is not null").distinct()
    store = VersionedStore(spark, root or f"{warehouse_dir(spark)}/cube-{uuid.uuid4().hex}")
    # Numbers are written first: they would differ if a task had to give them again.
    version = store.write({"numbers": people.withColumn("number", F.monotonically_increasing_id())})
    store.write(cube.cells(m.fact_bookings, store.read("numbers", version)), version)
    store.publish(version)
    return cube.cube({n: store.read(n, version) for n in ("measures", "passengers")})


def row_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet row with its fate and the reported bookings that rest on it."""
    return lineage.row_trace(shared_model(spark, base))


def reference_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Codes in use that no active lookup row covers."""
    return lineage.reference_gaps(shared_model(spark, base))
