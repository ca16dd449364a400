"""Cleaning jobs over the sheet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.parse import parse_timestamp
from runway.functions.text import clean_text
from runway.operators.dedup import dedup_keep_first, exclude_blank_and_duplicate_rows, normalize_text
from runway.operators.impute import impute_from_lookup
from runway.operators.lookup import active_rows
from runway.operators.transforms import case_change, duration_minutes, duration_status
from runway.plans import cleaning, history
from runway.plans.model import shared_model
from runway.sources.sheets import LINEAGE, SHEET_COLUMNS, Sources
from runway.sources.landing import batched_sheets, run_id_of

CLEAN_OUTPUT = {
    "flights": ["flight_id", "airline", "source", "destination", "departure_time", "arrival_time", "duration_minutes"],
    "passengers": ["passenger_id", "first_name", "last_name", "age", "gender", "email", "phone", "aadhaar_id", "date_of_birth"],
    "bookings": ["booking_id", "passenger_id", "flight_id", "booking_date", "status", "passport_number", "seat_number",
                 "emergency_contact_name", "emergency_contact_phone"],
    "payments": ["payment_id", "booking_id", "amount", "payment_method", "source_key_missing"],
}


def _clean(spark: SparkSession, base: str, entity: str) -> DataFrame:
    return shared_model(spark, base).clean(entity).select(*CLEAN_OUTPUT[entity], *LINEAGE)


def clean_flights(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per flight id after the key, airline, time and airport rules."""
    return _clean(spark, base, "flights")


def clean_passengers(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per passenger id after the key, age and birth-date rules."""
    return _clean(spark, base, "passengers")


def clean_bookings(spark: SparkSession, base: str) -> DataFrame:
    """One surviving typed row per booking id."""
    return _clean(spark, base, "bookings")


def clean_payments(spark: SparkSession, base: str) -> DataFrame:
    """Linked, de-duplicated payments with amounts, ids and methods filled."""
    return _clean(spark, base, "payments")


def quarantine_routing(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected sheet row with its first failing rule."""
    return shared_model(spark, base).quarantine().select(
        "entity", *LINEAGE, "record_identifier", "issue_category", "severity", "status", "original_payload"
    )


def audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """One audit event per correction made while cleaning."""
    return shared_model(spark, base).audit().select(
        "entity", *LINEAGE, "rule_identifier", "action", "record_identifier", "before_value", "after_value",
        "confidence",
    )


def typed_contract(spark: SparkSession, base: str) -> DataFrame:
    """What keeps sheet rows from fitting the CLEAN tables, one row per
    (entity, row, violation)."""
    return contract_violations(shared_model(spark, base))


def contract_violations(model) -> DataFrame:
    """Required columns that are NULL, in every sheet row; widths and precision
    that are exceeded, in rows that passed all other rules."""
    widths = {
        "flights": dict(cleaning.FLIGHT_WIDTHS, c_source=3, c_destination=3),
        "passengers": cleaning.PASSENGER_WIDTHS,
        "bookings": cleaning.BOOKING_WIDTHS,
        "payments": cleaning.PAYMENT_WIDTHS,
    }
    out = None
    for entity, w in widths.items():
        ann = model.annotated(entity)
        candidate = F.col("_verdict").isNull() | (F.col("_verdict.category") == "contract_violation")
        issues = []
        for c, width in w.items():
            name = c[2:]
            too_wide = F.length(c) > width if width != 3 or entity != "flights" else F.length(c) != 3
            issues.append(F.when(F.coalesce(too_wide, F.lit(False)), F.struct(
                F.lit(name).alias("column_name"), F.lit("width").alias("violation"),
                F.lit(width).alias("declared"), F.length(c).alias("actual"))))
        if entity == "payments":
            issues.append(F.when(F.col("c_amount").isNull() & F.col("_amount").isNotNull(), F.struct(
                F.lit("amount").alias("column_name"), F.lit("precision").alias("violation"),
                F.lit(12).alias("declared"), F.length(clean_text("amount")).alias("actual"))))
        missing = [F.when(F.col(f"c_{name}").isNull(), F.struct(
            F.lit(name).alias("column_name"), F.lit("null").alias("violation"),
            F.lit(1).alias("declared"), F.lit(0).alias("actual"))) for name in cleaning.REQUIRED[entity]]
        found = F.array(*missing, *[F.when(candidate, issue) for issue in issues])
        part = ann.select(F.lit(entity).alias("entity"), *LINEAGE, F.inline(F.array_compact(found)))
        out = part if out is None else out.unionByName(part)
    return out


def clean_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean all four entities as one run, publish the run's CLEAN tables,
    audit log and quarantine together (a rerun replaces them), and return
    per entity the raw, clean, quarantined and corrected row counts."""
    from runway.plans.refresh import publish_clean
    from runway.session import warehouse_dir

    return publish_clean(shared_model(spark, base), root or warehouse_dir(spark))


def normalize_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Passenger sheet rows with every business value trimmed, blanks as NULL."""
    return normalize_text(Sources(spark, base).passengers, SHEET_COLUMNS["passengers"]).select(
        *LINEAGE, *SHEET_COLUMNS["passengers"]
    )


def dedup_keep_first_job(spark: SparkSession, base: str) -> DataFrame:
    """Per trimmed flight id, the first sheet row kept and later rows rejected."""
    rows = Sources(spark, base).flights.select(*LINEAGE, clean_text("flight_id").alias("flight_id"))
    rows = rows.filter(F.col("flight_id").isNotNull())
    return dedup_keep_first(rows, "flight_id", flag="kept").select(*LINEAGE, "flight_id", "kept")


def exclude_blank_and_duplicate_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Booking sheet rows flagged as wholly blank or exact repeats."""
    flagged = exclude_blank_and_duplicate_rows(Sources(spark, base).bookings, SHEET_COLUMNS["bookings"], reason="reason")
    return flagged.select(*LINEAGE, F.col("reason").isNotNull().alias("excluded"), "reason")


def booking_survivorship(spark: SparkSession, base: str) -> DataFrame:
    """The surviving row of each booking id and the size of its group."""
    ann = shared_model(spark, base).bookings_annotated
    return ann.filter(F.col("_winner") & F.col("_candidate_id").isNotNull()).select(
        F.col("_candidate_id").alias("booking_id"),
        F.col("_group_size").cast("long").alias("group_size"),
        F.col("source_file").alias("winner_source_file"),
        F.col("source_row_num").alias("winner_source_row_num"),
        F.col("t_status").alias("winner_status"),
    )


def booking_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that each booking went through as workbooks arrived."""
    src = Sources(spark, base)
    return history.booking_history(src.workbook_files, src.bookings, src.payments)


def impute_airline_from_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Blank airlines filled from the active prefix lookup."""
    src = Sources(spark, base)
    rows = src.flights.select(*LINEAGE, clean_text("flight_id").alias("flight_id"), clean_text("airline").alias("t_airline"))
    rows = rows.filter(F.col("flight_id").isNotNull() & F.col("t_airline").isNull())
    prefix = F.upper(F.substring("flight_id", 1, 2))
    filled = impute_from_lookup(
        rows.withColumn("prefix", prefix), F.col("prefix"), active_rows(src.airline_prefixes),
        F.upper(F.col("airline_prefix")), F.col("airline_name"), "airline",
    )
    return filled.select(
        *LINEAGE, "flight_id", "prefix", "airline",
        F.when(F.col("airline").isNotNull(), F.lit("0.95")).cast("decimal(5,4)").alias("confidence"),
    )


def impute_amount_hierarchical_mean(spark: SparkSession, base: str) -> DataFrame:
    """Unparseable linked payment amounts with their imputed mean and level."""
    model = shared_model(spark, base)
    levelled = cleaning.payment_levels(model.batched["payments"], model.clean_bookings, model.batched["flights"])
    imputed = cleaning.impute_amounts(levelled)
    return imputed.filter(F.col("t_booking_id").isNotNull() & F.col("_amount").isNull()).select(
        *LINEAGE, F.col("_level").alias("level"), F.col("_imputed").alias("imputed_amount")
    )


def impute_method_mode(spark: SparkSession, base: str) -> DataFrame:
    """The most common payment method and the blank methods it fills."""
    payments = Sources(spark, base).payments
    mode = cleaning.method_mode(payments)
    blanks = payments.agg(F.count_if(clean_text("booking_id").isNotNull() & clean_text("payment_method").isNull()).alias("blank_rows"))
    return blanks.join(mode, how="left").select(
        "method_mode", F.coalesce("mode_count", F.lit(0)).cast("long").alias("mode_count"), "blank_rows"
    )


def payment_surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic surrogate ids of linked payments that lack an id."""
    src = Sources(spark, base)
    sheets = {e: src.sheet(e) for e in ("flights", "bookings", "passengers", "payments")}
    run_id = run_id_of(src.workbook_files)
    payments = batched_sheets(sheets, run_id)["payments"]
    keyless = payments.filter(clean_text("payment_id").isNull() & clean_text("booking_id").isNotNull())
    from runway.operators.transforms import surrogate_key

    return keyless.select(
        *LINEAGE, "batch_number",
        surrogate_key([clean_text("booking_id"), F.col("amount"), F.col("payment_method"), F.col("batch_id")]).alias("payment_id"),
    )


def normalize_case_job(spark: SparkSession, base: str) -> DataFrame:
    """Emails lower-cased and passports upper-cased: each value the change alters."""
    src = Sources(spark, base)

    def changes(df: DataFrame, entity: str, column: str, case: str) -> DataFrame:
        before = clean_text(column)
        after = case_change(before, case)
        return df.select(
            F.lit(entity).alias("entity"), *LINEAGE, F.lit(column).alias("column_name"),
            before.alias("before_value"), after.alias("after_value"),
        ).filter(F.col("before_value").isNotNull() & (F.col("before_value") != F.col("after_value")))

    return changes(src.passengers, "passengers", "email", "lower").unionByName(
        changes(src.bookings, "bookings", "passport_number", "upper")
    )


def derive_duration(spark: SparkSession, base: str) -> DataFrame:
    """Flight duration in minutes from the two time columns, with a status."""
    rows = Sources(spark, base).flights.select(
        *LINEAGE, clean_text("departure_time").alias("_d"), clean_text("arrival_time").alias("_a"))
    parsed = rows.select(*LINEAGE, parse_timestamp("_d").alias("_dep"), parse_timestamp("_a").alias("_arr"))
    status = duration_status(F.col("_dep"), F.col("_arr"), 720)
    return parsed.select(
        *LINEAGE, status.alias("status"),
        F.when(status == "ok", duration_minutes(F.col("_dep"), F.col("_arr"))).alias("duration_minutes"),
    )
