"""Dashboard measures prepared for any choice of slicer values.

Bookings and money are added up per cell of airline, route, day and payment
category. Distinct passengers cannot be added up, so each cell also lists the numbers
of its passengers, of which each counts once in any choice of cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["airline", "route", "booking_date", "payment_category"]
DIMENSIONS = ["airline", "route", "booking_month", "payment_category"]
MONEY = "decimal(24,2)"


def cells(fact: DataFrame, numbers: DataFrame) -> dict[str, DataFrame]:
    """``measures`` and ``passengers`` of every cell. ``numbers`` gives each
    ``passenger_id`` a whole number of its own."""
    measures = fact.groupBy(*CELL).agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_payment_amount").cast(MONEY).alias("revenue"))
    booked = fact.select(*CELL, "passenger_id").filter("passenger_id is not null").distinct()
    return {"measures": measures, "passengers": booked.join(numbers, "passenger_id").select(*CELL, "number")}


def _average() -> Column:
    return F.when(F.col("bookings") > 0, F.round(F.col("revenue") / F.col("bookings"), 2)).otherwise(F.lit(0)).cast(MONEY).alias("average_booking_value")


def _together(tables: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Measures and distinct passengers of all cells with equal ``by`` values."""
    people = tables["passengers"].select(*by, "number").distinct().select(*by, F.lit(1).alias("person"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = tables["measures"].select(*by, "bookings", "revenue").unionByName(people, allowMissingColumns=True).groupBy(*by).agg(
        count("bookings").alias("bookings"), count("revenue").cast(MONEY).alias("revenue"), count("person").alias("booked_passengers"))
    return sums.select(*by, "bookings", "revenue", _average(), "booked_passengers")


def selection(tables: Mapping[str, DataFrame], chosen: Column) -> DataFrame:
    """One row: the measures of the cells that meet ``chosen``, a condition on the
    columns of a cell. A NULL value meets no condition."""
    return _together({n: df.filter(chosen) for n, df in tables.items()}, [])


def cube(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The measures for every combination of values of every subset of
    ``DIMENSIONS``; ``grouped_by`` names the subset."""
    inside = lambda i: F.col("subset").bitwiseAND(1 << i) > 0

    def spread(monthly: DataFrame) -> DataFrame:
        subsets = monthly.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(15))))
        return subsets.withColumns({d: F.when(inside(i), F.col(d)) for i, d in enumerate(DIMENSIONS)})

    measures, passengers = (df.withColumn("booking_month", F.date_format("booking_date", "yyyy-MM")) for df in (tables["measures"], tables["passengers"]))
    measures = spread(measures.groupBy(*DIMENSIONS).agg(F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue")))
    # With all rows of a passenger in one place, no row moves again once there are 16 of it.
    passengers = spread(passengers.select(*DIMENSIONS, "number").distinct().repartition("number"))
    # The row for all bookings is there without any, too.
    nothing = measures.sparkSession.range(1).select(F.lit(0).alias("subset"), F.lit(0).cast("long").alias("bookings"), F.lit(0).cast(MONEY).alias("revenue"))
    spreaded = {"measures": measures.unionByName(nothing, allowMissingColumns=True), "passengers": passengers}
    names = F.array_join(F.array_compact(F.array(*[F.when(inside(i), F.lit(d)) for i, d in enumerate(DIMENSIONS)])), ",")
    return _together(spreaded, ["subset", *DIMENSIONS]).select(names.alias("grouped_by"), *DIMENSIONS, "bookings", "revenue", "average_booking_value", "booked_passengers")
