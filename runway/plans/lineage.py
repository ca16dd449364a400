"""Following sheet rows to the reports, and codes that no lookup covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.text import clean_text
from runway.operators.routing import VERDICT, failed_rows, passed_rows
from runway.plans.cleaning import EVENTS
from runway.sources.sheets import ENTITIES, LINEAGE

# The booking fact's column that names a clean row, and the row's own.
USED_BY = {"flights": ("flight_id", "c_flight_id"), "passengers": ("passenger_id", "c_passenger_id"),
           "bookings": ("booking_id", "c_booking_id"), "payments": ("booking_id", "c_booking_id")}


def row_trace(model) -> DataFrame:
    """Every distinct sheet row with why it was rejected (NULL if clean), the rules
    that corrected it and the number of reported bookings that use it."""
    fact, out = model.fact_bookings, None
    for entity in ENTITIES:
        column, own = USED_BY[entity]
        rules = F.array_sort(F.array_distinct(F.transform(EVENTS, lambda e: e["rule_identifier"]))).alias("rules")
        row = [F.lit(entity).alias("entity"), *LINEAGE, F.col(f"{VERDICT}.category").alias("issue_category"), rules]
        used = fact.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("used_id")).agg(F.count(F.lit(1)).alias("n"))
        clean = passed_rows(model.annotated(entity)).select(*row, F.col(own).alias("used_id")).join(used, "used_id", "left")
        rejected = failed_rows(model.annotated(entity)).select(*row, F.lit(0).cast("long").alias("reported_bookings"))
        part = clean.withColumn("reported_bookings", F.coalesce("n", F.lit(0))).select(rejected.columns).unionByName(rejected)
        out = part if out is None else out.unionByName(part)
    return out


def reference_gaps(model) -> DataFrame:
    """Prefixes, airports and payment methods in use that no active lookup row has:
    whether an inactive one does, the sheet rows with the code, and those that were
    rejected for want of an airline."""
    flights, payments, src = model.stored["flights"], model.stored["payments"], model.src
    rejected = model.quarantine("flights").filter(F.col("issue_category") == "missing_airline").select(*LINEAGE, F.lit(1).alias("rejected"))
    prefix = F.upper(F.substring(clean_text("flight_id"), 1, 2))
    airports = F.array_distinct(F.array(*[F.upper(clean_text(c)) for c in ("source", "destination")]))
    none = F.lit(None).cast("int").alias("rejected")
    used = (
        flights.join(rejected, LINEAGE, "left").select(F.lit("airline_prefix").alias("lookup"), prefix.alias("code"), "rejected")
        .unionByName(flights.select(F.lit("airport").alias("lookup"), F.explode(airports).alias("code"), none))
        .unionByName(payments.select(F.lit("payment_method").alias("lookup"), clean_text("payment_method").alias("code"), none))
    )
    used = used.filter("code is not null").groupBy("lookup", "code").agg(F.count(F.lit(1)).alias("sheet_rows"), F.count("rejected").alias("rejected_rows"))
    entry = lambda df, lookup, code: df.select(F.lit(lookup).alias("lookup"), code.alias("code"), F.coalesce("active", F.lit(False)).alias("active"))
    listed = (
        entry(src.airline_prefixes, "airline_prefix", F.upper("airline_prefix"))
        .unionByName(entry(src.airports, "airport", F.upper("iata_code")))
        .unionByName(entry(src.payment_methods, "payment_method", F.col("payment_method")))
    ).groupBy("lookup", "code").agg(F.bool_or("active").alias("active"))
    return used.join(listed, ["lookup", "code"], "left").filter(~F.coalesce("active", F.lit(False))).select(
        "lookup", "code", F.col("active").isNotNull().alias("listed"), "sheet_rows", "rejected_rows")
