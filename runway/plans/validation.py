"""Validation of the cleaned layer: counts, keys, relationships and verdict.

Each check family is one aggregate pass over its table; checks are rows of
``(check_name, value, severity)``. The verdict gates the reporting build.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.text import clean_text, is_blank
from runway.operators.lookup import active_rows
from runway.sources.landing import workbooks
from runway.sources.sheets import ENTITIES, LINEAGE

AS_OF = date(2026, 1, 1)

# Characters a phone number may contain.
PHONE_CHARS = "[^+0-9 ()-]"


def checks_from_row(row_df: DataFrame, names: list[str], severity: Column | str = "INFO") -> DataFrame:
    """Turn a one-row aggregate with one column per check into check rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value")) for n in names])
    out = row_df.select(F.inline(pairs))
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return out.withColumn("severity", sev)


def invalid_phone(c: Column) -> Column:
    return c.isNotNull() & ((F.length(c) < 7) | c.rlike(PHONE_CHARS))


def raw_counts(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct sheet rows per entity over non-lock files."""
    out = None
    for e in ENTITIES:
        part = workbooks(sheets[e].select(*LINEAGE)).agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(e).alias("entity"), "raw_rows")
        out = part if out is None else out.unionByName(part)
    return out


def clean_counts(model) -> DataFrame:
    out = None
    for e in ENTITIES:
        part = model.clean(e).agg(F.count(F.lit(1)).alias("clean_rows")).select(F.lit(e).alias("entity"), "clean_rows")
        out = part if out is None else out.unionByName(part)
    return out


def validate_row_counts(model, expected: Mapping[str, int] | DataFrame | None = None) -> DataFrame:
    """RAW counts against expected counts, with CLEAN counts beside.

    By default the counts recorded when the run was landed are expected. A run
    that reads its sheets in place has no such record: the rows that reached
    cleaning are then held against the sheets."""
    expected = model.landed if expected is None else expected
    raw = raw_counts(model.sheets if expected is not None else model.batched)
    if expected is None:
        exp = raw_counts(model.sheets).withColumnRenamed("raw_rows", "expected_rows")
    elif isinstance(expected, DataFrame):
        exp = expected.select("entity", F.col("expected_rows").cast("long"))
    else:
        exp = model.spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "entity string, expected_rows long")
    return (
        raw.join(exp, "entity", "left")
        .join(clean_counts(model), "entity", "left")
        .select(
            "entity", "raw_rows", "expected_rows",
            F.when(F.col("raw_rows") == F.col("expected_rows"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        )
    )


def _key_checks(table: DataFrame, name: str, key: str) -> DataFrame:
    missing = table.agg(F.count_if(is_blank(key)).alias("missing"))
    dups = table.filter(F.col(key).isNotNull()).groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("dups"))
    both = missing.crossJoin(dups)
    pairs = F.array(
        F.struct(F.lit(f"{name}_missing_key").alias("check_name"), F.col("missing").cast("long").alias("value")),
        F.struct(F.lit(f"{name}_duplicate_groups").alias("check_name"), F.col("dups").cast("long").alias("value")),
    )
    return both.select(F.inline(pairs)).withColumn(
        "severity", F.when(F.col("value") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")))


def validate_keys(model) -> DataFrame:
    """Missing and duplicated keys of the four CLEAN tables, plus bookings
    holding more than one status."""
    out = (
        _key_checks(model.clean_flights, "clean_flights", "flight_id")
        .unionByName(_key_checks(model.clean_bookings, "clean_bookings", "booking_id"))
        .unionByName(_key_checks(model.clean_passengers, "clean_passengers", "passenger_id"))
        .unionByName(_key_checks(model.clean_payments, "clean_payments", "payment_id"))
    )
    states = (
        model.clean_bookings.groupBy("booking_id")
        .agg(F.count_distinct(F.coalesce("status", F.lit(""))).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("long").alias("value"))
        .select(F.lit("bookings_conflicting_states").alias("check_name"), "value",
                F.when(F.col("value") > 0, F.lit("WARNING")).otherwise(F.lit("PASS")).alias("severity"))
    )
    return out.unionByName(states)


def _relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    parents = parent.filter(F.col(pk).isNotNull()).groupBy(F.col(pk).alias("_pk")).agg(F.count(F.lit(1)).alias("_copies"))
    joined = child.select(F.col(fk).alias("_fk")).join(parents, F.col("_fk") == F.col("_pk"), "left")
    return joined.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("matched_rows"),
        F.count_if(F.col("_fk").isNotNull() & F.col("_pk").isNull()).cast("long").alias("orphan_rows"),
        F.count_if(F.col("_fk").isNull()).cast("long").alias("missing_rows"),
    ).select(F.lit(name).alias("relationship"), "matched_rows", "orphan_rows", "missing_rows")


def validate_relationships(model) -> DataFrame:
    """Matched (joined rows), orphan and missing references between CLEAN tables."""
    return (
        _relationship(model.clean_bookings, "flight_id", model.clean_flights, "flight_id", "bookings.flight_id->flights")
        .unionByName(_relationship(model.clean_bookings, "passenger_id", model.clean_passengers, "passenger_id",
                                   "bookings.passenger_id->passengers"))
        .unionByName(_relationship(model.clean_payments, "booking_id", model.clean_bookings, "booking_id",
                                   "payments.booking_id->bookings"))
    )


def validate_payments(model) -> DataFrame:
    """Ten payment counts on the cleaned layer."""
    payments, bookings = model.clean_payments, model.clean_bookings
    per_booking = payments.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    group_stats = per_booking.agg(
        F.count_if(F.col("n") > 1).alias("bookings_with_multiple_payment_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("payment_rows_belonging_to_multiple_payment_bookings"),
    )
    booking_keys = bookings.select(F.col("booking_id").alias("_b")).distinct()
    per_clean = booking_keys.join(per_booking, F.col("_b") == F.col("booking_id"), "left").agg(
        F.count_if(F.col("n").isNull()).alias("bookings_with_zero_payment_rows"),
        F.count_if(F.col("n") == 1).alias("bookings_with_one_payment_row"),
    )
    orphans = per_booking.join(booking_keys, F.col("booking_id") == F.col("_b"), "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_booking_references"))
    rows = payments.agg(
        F.count(F.lit(1)).alias("total_clean_payment_rows"),
        F.count_if(is_blank("booking_id")).alias("missing_booking_id_payments"),
        F.count_if(F.col("amount").isNull()).alias("invalid_or_non_numeric_amount_values"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )
    names = [
        "total_clean_payment_rows", "bookings_with_zero_payment_rows", "bookings_with_one_payment_row",
        "bookings_with_multiple_payment_rows", "payment_rows_belonging_to_multiple_payment_bookings",
        "orphan_booking_references", "missing_booking_id_payments", "invalid_or_non_numeric_amount_values",
        "zero_amounts", "negative_amounts",
    ]
    return checks_from_row(rows.crossJoin(per_clean).crossJoin(group_stats).crossJoin(orphans), names)


def route_payments(model) -> DataFrame:
    """``source, destination, a``: amounts of CLEAN payments on their bookings' routes."""
    flights = model.clean_flights.select(F.col("flight_id").alias("_f"), "source", "destination")
    bookings = model.clean_bookings.select(F.col("booking_id").alias("_b"), F.col("flight_id").alias("_bf"))
    return (
        model.clean_payments.filter(F.col("amount").isNotNull())
        .join(bookings, F.col("booking_id") == F.col("_b"), "inner")
        .join(flights, F.col("_bf") == F.col("_f"), "inner")
        .select("source", "destination", F.col("amount").cast("double").alias("a"))
    )


def validate_route_outliers(model) -> DataFrame:
    """Per route: CLEAN payments above the mean by the configured population deviations.

    Routes are few, so the statistics are an aggregate joined back on the
    route rather than a window partitioned by it.
    """
    joined = route_payments(model)
    stats = joined.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.avg("a").alias("mean_amount"), F.stddev_pop("a").alias("stddev_amount"))
    flagged = joined.join(stats, ["source", "destination"]).groupBy("source", "destination").agg(
        F.count_if(F.col("a") > F.col("mean_amount") + F.lit(float(model.rules.payment_sigmas)) * F.col("stddev_amount")).cast("long").alias("outlier_rows"))
    return stats.join(flagged, ["source", "destination"]).select(
        "source", "destination", "payment_rows", "mean_amount", "stddev_amount", "outlier_rows")


def ambiguous_prefixes(raw_flights: DataFrame) -> DataFrame:
    """First two characters of RAW flight ids, as written, whose rows carry more
    than one distinct trimmed non-blank airline."""
    return (
        raw_flights.filter(~is_blank("flight_id"))
        .groupBy(F.substring("flight_id", 1, 2).alias("prefix"))
        .agg(F.count_distinct(clean_text("airline")).alias("airlines"))
        .filter(F.col("airlines") > 1)
    )


def validate_flights(model) -> DataFrame:
    f = model.clean_flights
    rows = f.agg(
        F.count_if(is_blank("flight_id")).alias("missing_flight_id"),
        F.count_if(is_blank("airline")).alias("missing_airline"),
        F.count_if(F.col("departure_time").isNull() | F.col("arrival_time").isNull()).alias("invalid_timestamps"),
        F.count_if(F.col("arrival_time") < F.col("departure_time")).alias("arrival_before_departure"),
        F.count_if(F.col("duration_minutes") > 720).alias("duration_over_12_hours"),
        F.count_if(is_blank("source") | is_blank("destination")).alias("missing_source_or_destination"),
        F.count_if(F.col("source") == F.col("destination")).alias("same_source_destination"),
    )
    dups = f.filter(F.col("flight_id").isNotNull()).groupBy("flight_id").count().agg(
        F.count_if(F.col("count") > 1).alias("duplicate_flight_id_groups"))
    amb = ambiguous_prefixes(model.sheets["flights"]).agg(F.count(F.lit(1)).alias("ambiguous_prefixes"))
    airports = active_rows(model.src.airports).agg(F.count(F.lit(1)).alias("active_airport_lookup_rows"))
    names = ["missing_flight_id", "missing_airline", "duplicate_flight_id_groups", "invalid_timestamps",
             "arrival_before_departure", "duration_over_12_hours", "missing_source_or_destination",
             "same_source_destination", "ambiguous_prefixes", "active_airport_lookup_rows"]
    checks = checks_from_row(rows.crossJoin(dups).crossJoin(amb).crossJoin(airports), names)
    warn = ((F.col("check_name") == "ambiguous_prefixes") & (F.col("value") > 0)) | (
        (F.col("check_name") == "active_airport_lookup_rows") & (F.col("value") == 0))
    return checks.withColumn("severity", F.when(warn, F.lit("WARNING")).otherwise(F.lit("INFO")))


def _conflicts(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    return (
        df.filter(F.col("passenger_id").isNotNull())
        .groupBy(*keys).agg(F.count_distinct("passenger_id").alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias(name))
    )


def validate_bookings(model) -> DataFrame:
    b = model.clean_bookings
    rows = b.agg(
        F.count_if(is_blank("booking_id")).alias("missing_booking_id"),
        F.count_if(F.col("booking_date").isNull()).alias("invalid_booking_dates"),
        F.count_if(is_blank("status") | ~F.upper("status").isin("CONFIRMED", "CANCELLED", "PENDING")).alias("unexpected_status_values"),
        F.count_if(invalid_phone(F.col("emergency_contact_phone"))).alias("emergency_contact_format_candidates"),
    )
    dups = b.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").count().agg(
        F.count_if(F.col("count") > 1).alias("duplicate_booking_id_groups"))
    passports = _conflicts(b.filter(~is_blank("passport_number")), [F.col("passport_number")], "passport_conflicts")
    seats = _conflicts(b.filter(F.col("flight_id").isNotNull() & F.col("seat_number").isNotNull()),
                       [F.col("flight_id"), F.col("seat_number")], "seat_conflicts")
    names = ["missing_booking_id", "duplicate_booking_id_groups", "invalid_booking_dates", "unexpected_status_values",
             "passport_conflicts", "seat_conflicts", "emergency_contact_format_candidates"]
    return checks_from_row(rows.crossJoin(dups).crossJoin(passports).crossJoin(seats), names)


def validate_passengers(model, as_of: date = AS_OF) -> DataFrame:
    p = model.clean_passengers
    at = F.locate("@", F.col("email"))
    dot_after = F.expr("locate('.', email, locate('@', email) + 2)")
    rows = p.agg(
        F.count_if(is_blank("passenger_id")).alias("missing_passenger_id"),
        F.count_if(F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 120)).alias("invalid_age"),
        F.count_if(F.col("gender").isNotNull() & ~F.upper("gender").isin("M", "F")).alias("invalid_gender_candidates"),
        F.count_if(F.col("email").isNotNull() & ((at == 0) | (dot_after == 0))).alias("invalid_email_candidates"),
        F.count_if(invalid_phone(F.col("phone"))).alias("invalid_phone_candidates"),
        F.count_if(F.col("aadhaar_id").isNotNull() & ~F.col("aadhaar_id").rlike(r"\A[0-9]{12}\z")).alias("invalid_aadhaar_candidates"),
        F.count_if(F.col("date_of_birth").isNull() | (F.col("date_of_birth") > F.lit(as_of))).alias("invalid_date_of_birth"),
    )
    dups = p.filter(F.col("passenger_id").isNotNull()).groupBy("passenger_id").count().agg(
        F.count_if(F.col("count") > 1).alias("duplicate_passenger_id_groups"))
    names = ["missing_passenger_id", "duplicate_passenger_id_groups", "invalid_age", "invalid_gender_candidates",
             "invalid_email_candidates", "invalid_phone_candidates", "invalid_aadhaar_candidates", "invalid_date_of_birth"]
    return checks_from_row(rows.crossJoin(dups), names)


def audit_summary(audit: DataFrame) -> DataFrame:
    return audit.groupBy("entity", "rule_identifier", "action").agg(F.count(F.lit(1)).alias("events"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per entity and category, with untraceable rows: a
    blank entity, category, reason, run or batch id, or a missing payload."""
    def blank(c: str) -> Column:
        return is_blank(c) if c in quarantine.columns else F.lit(True)

    untraceable = (blank("entity") | blank("issue_category") | blank("reason") | blank("run_id")
                   | blank("batch_id") | F.col("original_payload").isNull())
    return quarantine.groupBy("entity", "issue_category").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(untraceable).cast("long").alias("untraceable_rows"))


def layer_reconciliation(model, quarantine: DataFrame) -> DataFrame:
    """RAW, CLEAN and quarantine counts per entity."""
    raw = None
    for e in ENTITIES:
        part = model.sheets[e].agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(e).alias("entity"), "raw_rows")
        raw = part if raw is None else raw.unionByName(part)
    q = quarantine.groupBy("entity").agg(F.count(F.lit(1)).alias("quarantine_rows"))
    return (
        raw.join(clean_counts(model), "entity", "left").join(q, "entity", "left")
        .select(
            "entity", "raw_rows",
            F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
            F.coalesce("quarantine_rows", F.lit(0)).cast("long").alias("quarantine_rows"),
        )
        .withColumns({
            "raw_minus_clean": F.col("raw_rows") - F.col("clean_rows"),
            "clean_plus_quarantine": F.col("clean_rows") + F.col("quarantine_rows"),
        })
    )


def validation_verdict(row_counts: DataFrame, keys: DataFrame, flights: DataFrame, quarantine_sum: DataFrame) -> DataFrame:
    """FAIL on a row-count or key failure; else WARNING for ambiguous
    prefixes, an empty airport lookup or untraceable quarantine rows; else
    PASS. ``reasons`` names the checks behind it, sorted."""
    fails = (
        row_counts.filter(F.col("status") == "FAIL").select(F.concat(F.lit("row_count:"), F.col("entity")).alias("reason"))
        .unionByName(keys.filter(F.col("severity") == "FAIL").select(F.col("check_name").alias("reason")))
        .withColumn("rank", F.lit(2))
    )
    warns = (
        flights.filter(F.col("severity") == "WARNING").select(F.col("check_name").alias("reason"))
        .unionByName(quarantine_sum.agg(F.sum("untraceable_rows").alias("u")).filter(F.col("u") > 0)
                     .select(F.lit("untraceable_rows").alias("reason")))
        .withColumn("rank", F.lit(1))
    )
    allr = fails.unionByName(warns)
    summary = allr.agg(F.max("rank").alias("top"), F.collect_list(F.struct("rank", "reason")).alias("rs"))
    top = F.coalesce(F.col("top"), F.lit(0))
    return summary.select(
        F.when(top == 2, F.lit("FAIL")).when(top == 1, F.lit("WARNING")).otherwise(F.lit("PASS")).alias("verdict"),
        F.array_sort(F.transform(F.filter(F.coalesce("rs", F.array()), lambda r: r["rank"] == top), lambda r: r["reason"])).alias("reasons"),
    )


def validation_report(model, quarantine: DataFrame | None = None) -> DataFrame:
    """Every check as (name, value, severity, detail) plus the verdict row.

    Orphan references, route outliers and untraceable quarantine rows are
    warnings; a layer whose rows are neither clean nor in quarantine, too."""
    q = quarantine if quarantine is not None else model.quarantine()
    counts = validate_row_counts(model)
    keys = validate_keys(model)
    flights = validate_flights(model)
    qs = quarantine_summary(q)

    def fam(df: DataFrame, family: str) -> DataFrame:
        return df.select(F.concat(F.lit(family + "."), "check_name").alias("name"), F.col("value").cast("string").alias("value"),
                         "severity", F.lit(family).alias("detail"))

    rows = (
        counts.select(F.concat(F.lit("row_counts."), "entity").alias("name"), F.col("raw_rows").cast("string").alias("value"),
                      F.col("status").alias("severity"),
                      F.concat(F.lit("expected="), F.col("expected_rows"), F.lit(" clean="), F.col("clean_rows")).alias("detail"))
        .unionByName(fam(keys, "keys"))
        .unionByName(fam(flights, "flights"))
        .unionByName(fam(validate_bookings(model), "bookings"))
        .unionByName(fam(validate_passengers(model), "passengers"))
        .unionByName(fam(validate_payments(model), "payments"))
    )

    def measured(df: DataFrame, family: str, subject: Column, value: str, detail: Column, warn: Column | None = None) -> DataFrame:
        severity = F.lit("INFO") if warn is None else F.when(warn, F.lit("WARNING")).otherwise(F.lit("INFO"))
        return df.select(F.concat_ws(".", F.lit(family), subject).alias("name"), F.col(value).cast("string").alias("value"),
                         severity.alias("severity"), detail.alias("detail"))

    rows = (
        rows.unionByName(measured(
            validate_relationships(model), "relationships", F.col("relationship"), "orphan_rows",
            F.format_string("matched=%d missing=%d", "matched_rows", "missing_rows"), F.col("orphan_rows") > 0))
        .unionByName(measured(
            validate_route_outliers(model), "route_outliers", F.concat_ws("-", "source", "destination"), "outlier_rows",
            F.format_string("payments=%d", "payment_rows"), F.col("outlier_rows") > 0))
        .unionByName(measured(
            audit_summary(model.audit()), "audit", F.concat_ws(".", "entity", "rule_identifier"), "events", F.col("action")))
        .unionByName(measured(
            qs, "quarantine", F.concat_ws(".", "entity", "issue_category"), "row_count",
            F.format_string("untraceable=%d", "untraceable_rows"), F.col("untraceable_rows") > 0))
        .unionByName(measured(
            layer_reconciliation(model, q), "layers", F.col("entity"), "clean_plus_quarantine",
            F.format_string("raw=%d clean=%d quarantine=%d", "raw_rows", "clean_rows", "quarantine_rows"),
            F.col("clean_plus_quarantine") != F.col("raw_rows")))
    )
    verdict = validation_verdict(counts, keys, flights, qs).select(
        F.lit("verdict").alias("name"), F.col("verdict").alias("value"), F.col("verdict").alias("severity"),
        F.array_join("reasons", ", ").alias("detail"))
    return rows.unionByName(verdict)
