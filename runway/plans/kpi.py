"""Dashboard measures over the reporting tables.

Every measure is a grouped aggregate over a GOLD table. ``fact_bookings`` and
``booking_payment_summary`` hold one row per booking id (``gold_integrity``
checks it before publishing), so distinct bookings are row counts there.
Revenue is an exact decimal sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"


def _revenue(col: str = "total_payment_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias("revenue")


def _ratio(num, den):
    return F.coalesce(F.round(F.try_divide(num, den), 2), F.lit(0)).cast(MONEY)


def kpi_headline(fact: DataFrame, summary: DataFrame, dim_passengers: DataFrame, dim_flights: DataFrame) -> DataFrame:
    """Bookings, passengers, flights, revenue and the two averages (one row)."""
    bookings = fact.agg(F.count_distinct("booking_id").alias("total_bookings"))
    passengers = dim_passengers.agg(F.count_distinct("passenger_id").alias("total_passengers"))
    flights = dim_flights.agg(F.count_distinct("flight_id").alias("total_flights"))
    revenue = summary.agg(F.coalesce(F.sum("total_payment_amount"), F.lit(0)).cast(MONEY).alias("total_revenue"))
    return bookings.crossJoin(passengers).crossJoin(flights).crossJoin(revenue).select(
        "total_bookings", "total_passengers", "total_flights",
        F.col("total_flights").alias("validated_flights"),
        "total_revenue",
        _ratio(F.col("total_revenue"), F.col("total_bookings")).alias("average_booking_value"),
        _ratio(F.col("total_revenue"), F.col("total_passengers")).alias("revenue_per_passenger"),
    )


def kpi_daily_trend(fact: DataFrame) -> DataFrame:
    """Bookings and revenue per booking date."""
    return fact.groupBy("booking_date").agg(F.count("booking_id").alias("bookings"), _revenue())


def kpi_bookings_by(fact: DataFrame, dimension: str) -> DataFrame:
    """Bookings and revenue per value of one fact column; NULL is a group."""
    return fact.groupBy(dimension).agg(F.count("booking_id").alias("bookings"), _revenue())


def kpi_top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` routes by bookings (ties: route ascending), numbered 1..k."""
    top = (
        fact.filter(F.col("route").isNotNull())
        .groupBy("route").agg(F.count("booking_id").alias("bookings"))
        .orderBy(F.col("bookings").desc(), F.col("route").asc())
        .limit(k)
    )
    rank = Window.orderBy(F.col("bookings").desc(), F.col("route").asc())
    return top.select(F.row_number().over(rank).alias("position"), "route", "bookings")


def kpi_revenue_by_payment_category(summary: DataFrame) -> DataFrame:
    """Bookings and revenue per payment category present."""
    return summary.groupBy("payment_category").agg(F.count(F.lit(1)).alias("bookings"), _revenue())


def kpi_passengers_by_age_group(dim_passengers: DataFrame) -> DataFrame:
    """Distinct passengers per age group, with or without bookings."""
    return dim_passengers.groupBy("age_group").agg(F.count("passenger_id").alias("passengers"))


def kpi_flight_traffic(dim_flights: DataFrame, dimensions: Sequence[str] = ("airline", "route", "source", "destination")) -> DataFrame:
    """Flights per value of each dimension, in one scan and one aggregate."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    return (
        dim_flights.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def kpi_average_duration(dim_flights: DataFrame) -> DataFrame:
    """Mean duration per airline plus a total row (airline NULL)."""
    measures = [F.count(F.lit(1)).alias("flights"), F.avg(F.col("duration_minutes").cast("double")).alias("avg_duration_minutes")]
    columns = ["airline", "is_total", "flights", "avg_duration_minutes"]
    per_airline = dim_flights.groupBy("airline").agg(*measures).withColumn("is_total", F.lit(False))
    # Unlike a roll-up, an aggregate without keys gives its row without any flights, too.
    total = dim_flights.agg(*measures).withColumns({"airline": F.lit(None).cast("string"), "is_total": F.lit(True)})
    return per_airline.select(*columns).unionByName(total.select(*columns))


def kpi_sliced(
    fact: DataFrame,
    dim_passengers: DataFrame,
    dim_flights: DataFrame,
    airlines: Sequence[str] | None = None,
    routes: Sequence[str] | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Headline measures under slicer filters. Filters select fact rows by
    their own airline, route, booking date and payment category; they do not
    flow back to the dimensions, so passengers and flights stay unfiltered."""
    cond = F.lit(True)
    if airlines is not None:
        cond = cond & F.col("airline").isin(list(airlines))
    if routes is not None:
        cond = cond & F.col("route").isin(list(routes))
    if date_from is not None:
        cond = cond & (F.col("booking_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("booking_date") <= F.lit(date_to).cast("date"))
    if categories is not None:
        cond = cond & F.col("payment_category").isin(list(categories))
    selected = fact.filter(F.coalesce(cond, F.lit(False))).agg(
        F.count_distinct("booking_id").alias("bookings"), _revenue()
    )
    passengers = dim_passengers.agg(F.count_distinct("passenger_id").alias("passengers"))
    flights = dim_flights.agg(F.count_distinct("flight_id").alias("flights"))
    return selected.crossJoin(passengers).crossJoin(flights).select(
        "bookings", "revenue", _ratio(F.col("revenue"), F.col("bookings")).alias("average_booking_value"),
        "passengers", "flights",
    )


def kpi_by_filter_set(
    fact: DataFrame,
    dim_passengers: DataFrame,
    dim_flights: DataFrame,
    fact_filters: Mapping[str, Column],
    flight_filters: Mapping[str, Column],
) -> DataFrame:
    """Headline measures under each named filter, from one pass over each table.

    A filter on the fact selects bookings only. A filter on the flight dimension
    selects flights and, through the flight id, their bookings. Passengers are
    never filtered. A NULL value meets no filter; a filter that selects nothing
    gives zeros."""
    names = [*fact_filters, *flight_filters]
    place = {name: i for i, name in enumerate(names)}
    met = {name: F.coalesce(c, F.lit(False)) for name, c in {**fact_filters, **flight_filters}.items()}
    flights = dim_flights.agg(*[
        F.count_if(met[n] if n in flight_filters else F.lit(True)).alias(f"flights_{place[n]}") for n in names])
    chosen = dim_flights.select(F.col("flight_id").alias("_flight"), *[met[n].alias(f"_met_{place[n]}") for n in flight_filters])
    joined = fact.join(chosen, F.col("flight_id") == F.col("_flight"), "left") if flight_filters else fact
    sums = []
    for n in names:
        counts = F.coalesce(F.col(f"_met_{place[n]}"), F.lit(False)) if n in flight_filters else met[n]
        sums += [F.count_if(counts).alias(f"bookings_{place[n]}"),
                 F.coalesce(F.sum(F.when(counts, F.col("total_payment_amount"))), F.lit(0)).cast(MONEY).alias(f"revenue_{place[n]}")]
    row = joined.agg(*sums).crossJoin(flights).crossJoin(dim_passengers.agg(F.count(F.lit(1)).alias("all_passengers")))
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("filter_set"), F.col(f"bookings_{i}").alias("bookings"), F.col(f"revenue_{i}").alias("revenue"),
        _ratio(F.col(f"revenue_{i}"), F.col(f"bookings_{i}")).alias("average_booking_value"),
        F.col("all_passengers").alias("passengers"), F.col(f"flights_{i}").alias("flights"),
    ) for n, i in place.items()])))


def kpi_calendar_rollup(fact: DataFrame) -> DataFrame:
    """Bookings and revenue by year, quarter, month and day, plus a total."""
    d = F.col("booking_date")
    parts = fact.select(
        F.year(d).alias("year"), F.quarter(d).alias("quarter_number"), F.month(d).alias("month_number"),
        F.dayofmonth(d).alias("day"), "booking_id", "total_payment_amount",
    )
    rolled = parts.rollup("year", "quarter_number", "month_number", "day").agg(
        F.grouping_id().alias("_gid"), F.count("booking_id").alias("bookings"), _revenue()
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("day"))
        .when(F.col("_gid") == 1, F.lit("month"))
        .when(F.col("_gid") == 3, F.lit("quarter"))
        .otherwise(F.lit("year"))
    )
    levels = rolled.filter(F.col("_gid") < 15).select(level.alias("level"), "year", "quarter_number", "month_number", "day", "bookings", "revenue")
    # The total is there without any bookings, too.
    total = parts.agg(F.count("booking_id").alias("bookings"), _revenue()).withColumn("level", F.lit("total"))
    return levels.unionByName(total, allowMissingColumns=True)
