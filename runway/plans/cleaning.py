"""The airline cleaning rulebook: RAW sheet rows to CLEAN, audit and quarantine.

Each entity is cleaned into one *annotated* frame: every distinct sheet row
with its trimmed values (``t_*``), its cleaned values (``c_*``), the first
failing rule (``_verdict``) and the corrections made on the way
(``_events``). CLEAN rows, quarantine rows and audit events are projections
of that frame, so a row is either clean or quarantined exactly once.

Row order is data: ``(source_file, source_row_num)`` decides which row claims
an id and which duplicate survives. Order-dependent rules are aggregates
joined back on their key (see ``runway.operators.ranking``), never windows
over a whole key.

``scope`` names columns, such as the source file, that split the rows into parts
which are cleaned as if each stood alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.hashing import payload_json
from runway.functions.parse import parse_date, parse_decimal, parse_double, parse_timestamp
from runway.functions.text import clean_text
from runway.operators.dedup import dedup_keep_first, exclude_blank_and_duplicate_rows, survivorship
from runway.operators.impute import impute_from_lookup, impute_hierarchical_mean, mode_of, modes_of
from runway.operators.lookup import active_rows
from runway.operators.ranking import split_by_repeats
from runway.operators.routing import VERDICT, Rule, failed_rows, passed, passed_rows, route
from runway.operators.transforms import duration_minutes, duration_status, exceeds_any, surrogate_key
from runway.sources.landing import with_batch_id
from runway.sources.sheets import ENTITY_KEYS, LINEAGE, SHEET_COLUMNS

# Declared widths of the CLEAN text columns.
FLIGHT_WIDTHS = {"c_flight_id": 64, "c_airline": 128}
PASSENGER_WIDTHS = {
    "c_first_name": 128, "c_last_name": 128, "c_email": 320, "c_gender": 32, "c_phone": 64, "c_aadhaar_id": 64,
}
BOOKING_WIDTHS = {
    "c_booking_id": 64, "c_passenger_id": 64, "c_flight_id": 64, "c_passport_number": 64,
    "c_emergency_contact_phone": 64, "c_status": 32, "c_seat_number": 16, "c_emergency_contact_name": 255,
}
PAYMENT_WIDTHS = {"c_payment_id": 128, "c_booking_id": 64, "c_payment_method": 64}

# CLEAN columns that may not be NULL.
REQUIRED = {
    "flights": ["flight_id", "airline", "source", "destination"],
    "passengers": ["passenger_id"],
    "bookings": ["booking_id"],
    "payments": ["payment_id"],
}

CLEAN_COLUMNS = {
    "flights": [
        ("flight_id", "string"), ("airline", "string"), ("source", "string"), ("destination", "string"),
        ("departure_time", "timestamp_ntz"), ("arrival_time", "timestamp_ntz"), ("duration_minutes", "decimal(8,2)"),
    ],
    "passengers": [
        ("passenger_id", "string"), ("first_name", "string"), ("last_name", "string"), ("age", "int"),
        ("gender", "string"), ("email", "string"), ("phone", "string"), ("aadhaar_id", "string"),
        ("date_of_birth", "date"),
    ],
    "bookings": [
        ("booking_id", "string"), ("passenger_id", "string"), ("flight_id", "string"), ("booking_date", "date"),
        ("status", "string"), ("passport_number", "string"), ("seat_number", "string"),
        ("emergency_contact_name", "string"), ("emergency_contact_phone", "string"),
    ],
    "payments": [
        ("payment_id", "string"), ("booking_id", "string"), ("amount", "decimal(12,2)"),
        ("payment_method", "string"), ("source_key_missing", "boolean"),
    ],
}

EVENTS = "_events"
_EVENT_FIELDS = ["rule_identifier", "action", "record_identifier", "before_value", "after_value", "reason", "confidence"]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of cleaning, validation and reporting (see ``runway.plans.thresholds``)."""

    max_flight_minutes: float = 720
    min_age: float = 0
    max_age: float = 120
    prefix_confidence: str = "0.95"
    batch_size: int = 200
    duration_sigmas: float = 2
    payment_sigmas: float = 3


def event(when: Column, rule: str, action: str, record: Column, before: Column | None, after: Column | None,
          reason: str, confidence: str | None = None) -> Column:
    """One audit event, or NULL when ``when`` is not true."""
    value = F.struct(
        F.lit(rule).alias("rule_identifier"),
        F.lit(action).alias("action"),
        record.cast("string").alias("record_identifier"),
        (before if before is not None else F.lit(None)).cast("string").alias("before_value"),
        (after if after is not None else F.lit(None)).cast("string").alias("after_value"),
        F.lit(reason).alias("reason"),
        F.lit(confidence).cast("decimal(5,4)").alias("confidence"),
    )
    return F.when(F.coalesce(when, F.lit(False)), value)


def events_column(*events: Column) -> Column:
    return F.array_compact(F.array(*events))


def trimmed(df: DataFrame, entity: str) -> DataFrame:
    return df.withColumns({f"t_{c}": clean_text(c) for c in SHEET_COLUMNS[entity]})


def stored_form(entity: str, annotated: DataFrame) -> DataFrame:
    """An annotated frame without the columns that ``full_form`` derives from others."""
    if {"run_id", "batch_number"} <= set(annotated.columns):
        annotated = annotated.drop("batch_id")
    same = [f"c_{c}" for c in SHEET_COLUMNS[entity] if c != "booking_date"] if entity == "bookings" else []
    return annotated.drop(*[f"t_{c}" for c in SHEET_COLUMNS[entity]], *same)


def full_form(entity: str, stored: DataFrame) -> DataFrame:
    """The annotated frame that ``stored_form`` was made of."""
    if {"run_id", "batch_number"} <= set(stored.columns):
        stored = with_batch_id(entity, stored)
    return with_booking_values(trimmed(stored, entity)) if entity == "bookings" else trimmed(stored, entity)


def _lineage_extra(df: DataFrame) -> list[str]:
    return [c for c in ("run_id", "batch_id") if c in df.columns]


def clean_rows(entity: str, annotated: DataFrame, lineage: bool = True) -> DataFrame:
    """CLEAN rows: rows that passed every rule, typed, with their lineage."""
    cols = [F.col(f"c_{name}").cast(t).alias(name) for name, t in CLEAN_COLUMNS[entity]]
    extra = (_lineage_extra(annotated) + LINEAGE) if lineage else []
    return passed_rows(annotated).select(*cols, *extra)


def quarantine_rows(entity: str, annotated: DataFrame) -> DataFrame:
    """Quarantine rows: the first failing rule of each rejected row, with the
    untouched row as JSON and a trace to its source file."""
    key = ENTITY_KEYS[entity]
    return failed_rows(annotated).select(
        F.lit(entity).alias("entity"),
        *LINEAGE,
        F.col(f"t_{key}").alias("record_identifier"),
        F.col(f"{VERDICT}.category").alias("issue_category"),
        F.col(f"{VERDICT}.severity").alias("severity"),
        F.lit("quarantined").alias("status"),
        payload_json(SHEET_COLUMNS[entity]).alias("original_payload"),
        F.col(f"{VERDICT}.reason").alias("reason"),
        F.concat(F.lit("source_file="), F.col("source_file")).alias("trace_details"),
        *_lineage_extra(annotated),
    )


def audit_rows(entity: str, annotated: DataFrame) -> DataFrame:
    """Audit events: one row per correction recorded on a sheet row."""
    return annotated.select(
        F.lit(entity).alias("entity"), *LINEAGE, *_lineage_extra(annotated), F.inline(EVENTS)
    ).select("entity", *LINEAGE, *_EVENT_FIELDS, *_lineage_extra(annotated))


# --- flights -----------------------------------------------------------------

def annotate_flights(flights: DataFrame, airline_prefixes: DataFrame, rules: CleaningRules = CleaningRules(),
                     scope: Sequence[str] = (), reread: bool = False) -> DataFrame:
    """Key, airline, time and airport rules, in that order, then widths. ``reread``
    is for sheets that come from files (see ``runway.operators.ranking``)."""
    # Values are derived after the joins, which so move the sheet's own only.
    df = flights.withColumn("t_flight_id", clean_text("flight_id"))
    df = dedup_keep_first(df, "t_flight_id", flag="_claims", scope=scope, reread=reread)
    df = impute_from_lookup(
        df,
        F.upper(F.substring("t_flight_id", 1, 2)),
        active_rows(airline_prefixes),
        F.upper(F.col("airline_prefix")),
        F.col("airline_name"),
        "_prefix_airline",
    )
    df = trimmed(df, "flights")
    imputed = F.when(F.col("t_airline").isNull() & F.col("t_flight_id").isNotNull(), F.col("_prefix_airline"))
    df = df.withColumn("_imputed_airline", imputed).withColumns({
        "c_flight_id": F.col("t_flight_id"),
        "c_airline": F.coalesce("t_airline", "_imputed_airline"),
        "c_departure_time": parse_timestamp("t_departure_time"),
        "c_arrival_time": parse_timestamp("t_arrival_time"),
        "c_source": F.upper("t_source"),
        "c_destination": F.upper("t_destination"),
    })
    status = duration_status(F.col("c_departure_time"), F.col("c_arrival_time"), rules.max_flight_minutes)
    df = df.withColumn("_duration_status", status).withColumn(
        "c_duration_minutes",
        F.when(F.col("_duration_status") == "ok", duration_minutes(F.col("c_departure_time"), F.col("c_arrival_time"))),
    )
    airport_width = (F.length("c_source") != 3) | (F.length("c_destination") != 3)
    df = route(df, [
        Rule("invalid_critical_identifier", "review", F.col("t_flight_id").isNull(), "the row names no flight"),
        Rule("flight_id_collision", "review", ~F.col("_claims"),
             "an earlier sheet row already has this flight id"),
        Rule("missing_airline", "error", F.col("c_airline").isNull(), "no airline given, and no active prefix names one"),
        Rule("invalid_flight_time", "review", F.col("_duration_status") != "ok",
             f"departure and arrival do not give a duration of 0 to {rules.max_flight_minutes} minutes"),
        Rule("missing_airport", "error", F.col("c_source").isNull() | F.col("c_destination").isNull(),
             "an airport code is blank"),
        Rule("contract_violation", "error", airport_width | exceeds_any(FLIGHT_WIDTHS),
             "a value is wider than its column allows"),
    ])
    return df.withColumn(EVENTS, events_column(
        event(F.col("_claims") & F.col("_imputed_airline").isNotNull(), "FLIGHT_AIRLINE_PREFIX", "impute",
              F.col("t_flight_id"), None, F.col("_imputed_airline"),
              "blank airline taken from the id's first two characters", rules.prefix_confidence),
    ))


# --- passengers ----------------------------------------------------------------

def annotate_passengers(passengers: DataFrame, rules: CleaningRules = CleaningRules(), scope: Sequence[str] = (),
                        reread: bool = False) -> DataFrame:
    """Key, age and birth-date rules, then widths; email lower-cased."""
    df = passengers.withColumn("t_passenger_id", clean_text("passenger_id"))
    df = trimmed(dedup_keep_first(df, "t_passenger_id", flag="_claims", scope=scope, reread=reread), "passengers")
    age = parse_double("t_age")
    df = df.withColumn("_age", age).withColumns({
        "c_passenger_id": F.col("t_passenger_id"),
        "c_first_name": F.col("t_first_name"),
        "c_last_name": F.col("t_last_name"),
        "c_age": F.col("_age").cast("int"),
        "c_gender": F.col("t_gender"),
        "c_email": F.lower("t_email"),
        "c_phone": F.col("t_phone"),
        "c_aadhaar_id": F.col("t_aadhaar_id"),
        "c_date_of_birth": parse_date("t_date_of_birth"),
    })
    age_bad = F.col("_age").isNull() | (F.col("_age") < rules.min_age) | (F.col("_age") > rules.max_age)
    df = route(df, [
        Rule("invalid_or_duplicate_passenger_id", "error", F.col("t_passenger_id").isNull() | ~F.col("_claims"),
             "the row has no passenger id, or one that an earlier row has"),
        Rule("invalid_age", "error", age_bad, f"age is no number from {rules.min_age} to {rules.max_age}"),
        Rule("invalid_date_of_birth", "error",
             F.col("t_date_of_birth").isNotNull() & F.col("c_date_of_birth").isNull(),
             "birth date has none of the accepted formats"),
        Rule("contract_violation", "error", exceeds_any(PASSENGER_WIDTHS),
             "a value is wider than its column allows"),
    ])
    changed = F.col("t_email").isNotNull() & (F.col("t_email") != F.col("c_email"))
    return df.withColumn(EVENTS, events_column(
        event(passed() & changed, "PASSENGER_EMAIL_CASE", "normalize", F.col("t_passenger_id"),
              F.col("t_email"), F.col("c_email"), "email changed to lower case"),
    ))


# --- bookings -------------------------------------------------------------------

def paid_booking_ids(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct trimmed booking ids that some payment row names."""
    return payments.select(*scope, clean_text("booking_id").alias("_paid_id")).filter(F.col("_paid_id").isNotNull()).distinct()


def with_booking_values(df: DataFrame) -> DataFrame:
    """Cleaned values (``c_*``) of trimmed booking rows, but for the date."""
    values = {f"c_{c}": F.col(f"t_{c}") for c in SHEET_COLUMNS["bookings"] if c != "booking_date"}
    return df.withColumns(values | {"c_passport_number": F.upper("t_passport_number")})


def annotate_bookings(bookings: DataFrame, payments: DataFrame, scope: Sequence[str] = (), stage=None) -> DataFrame:
    """Exclusions, required id and date, passport case, survivorship, widths.

    Survivorship reads the rows with their exclusions and dates several times; ``stage``
    (a ``Staging``) writes them once so that they are not found again. Only bookings
    with several candidate rows are moved to choose one of them."""
    df = exclude_blank_and_duplicate_rows(bookings, SHEET_COLUMNS["bookings"], reason="_exclusion", scope=scope, reread=stage is not None)
    df = df.withColumn("_date", clean_text("booking_date")).withColumn("c_booking_date", parse_date("_date")).drop("_date")
    if stage is not None:
        df = full_form("bookings", stage.put("bookings_excluded", stored_form("bookings", df)))
    candidate = F.col("_exclusion").isNull() & F.col("c_booking_date").isNotNull()
    df = df.withColumn("_candidate_id", F.when(candidate, clean_text("booking_id")))
    named = F.col("_candidate_id").isNotNull()
    # Rows that are no candidates get a key each, or all of them would meet in
    # one task. No trimmed id begins with a space.
    own = F.concat_ws(" ", F.lit(""), F.col("source_row_num"), F.col("source_file"))
    alone, rest = split_by_repeats(df, [*scope, "_candidate_id"], named) if stage is not None else (None, df)
    rest = rest.withColumn("_booking_key", F.coalesce("_candidate_id", own))
    paid = paid_booking_ids(payments, scope).withColumn("_booking_key", F.col("_paid_id"))
    rest = rest.join(paid, [*scope, "_booking_key"], "left")
    status = F.upper(clean_text("status"))
    priority = (
        F.when(status == "CANCELLED", F.lit(2))
        .when((status == "CONFIRMED") & F.col("_paid_id").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
    rest = survivorship(
        rest.withColumn("_priority", priority).drop("_paid_id"), "_booking_key",
        ["c_booking_date", "_priority", "source_file", "source_row_num"], flag="_winner", group_size="_group_size", scope=scope,
    ).drop("_priority", "_booking_key")
    df = rest if alone is None else alone.withColumns({"_winner": F.lit(True), "_group_size": F.lit(1).cast("long")}).unionByName(rest)
    df = with_booking_values(trimmed(df, "bookings"))
    df = route(df, [
        Rule("excluded_booking_record", "info", F.col("_exclusion").isNotNull(),
             "all values are blank, or the same as in an earlier row"),
        Rule("invalid_booking_record", "error", F.col("_candidate_id").isNull(),
             "a booking needs an id and a readable date"),
        Rule("booking_id_conflict", "review", ~F.col("_winner"),
             "another row of this booking is later, or wins by its status"),
        Rule("contract_violation", "error", exceeds_any(BOOKING_WIDTHS),
             "a value is wider than its column allows"),
    ])
    passport_changed = F.col("t_passport_number").isNotNull() & (F.col("t_passport_number") != F.col("c_passport_number"))
    return df.withColumn(EVENTS, events_column(
        event(F.col("_candidate_id").isNotNull() & passport_changed, "BOOKING_PASSPORT_CASE", "normalize",
              F.col("t_booking_id"), F.col("t_passport_number"), F.col("c_passport_number"),
              "passport number changed to upper case"),
        event(F.col("_winner") & (F.col("_group_size") > 1), "BOOKING_CONFLICT_SELECTION", "select",
              F.col("t_booking_id"), F.col("_group_size"), F.col("source_row_num"),
              "kept as the latest of several rows, then by status and position"),
    ))


# --- payments -------------------------------------------------------------------

def flight_routes(flights: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Route 'source->destination' of the last sheet row of each trimmed flight
    id, airports untouched; NULL when either airport is NULL."""
    last = F.max(F.struct("source_file", "source_row_num", F.concat("source", F.lit("->"), "destination").alias("r")))
    return (
        flights.withColumn("_flight", clean_text("flight_id"))
        .filter(F.col("_flight").isNotNull())
        .groupBy(*scope, "_flight")
        .agg(last.alias("_last"))
        .select(*scope, "_flight", F.col("_last.r").alias("_route"))
    )


def payment_levels(payments: DataFrame, clean_bookings: DataFrame, flights: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Trimmed payments with the flight (through CLEAN bookings) and route
    (through the last flight sheet row) their booking points to, and the
    parsed amount."""
    booking_flights = clean_bookings.select(*scope, F.col("booking_id").alias("t_booking_id"), F.col("flight_id").alias("_flight"))
    # Bookings get their routes first: payments, with more columns, are joined once.
    booking_routes = booking_flights.join(flight_routes(flights, scope), [*scope, "_flight"], "left")
    df = payments.withColumn("t_booking_id", clean_text("booking_id")).join(booking_routes, [*scope, "t_booking_id"], "left")
    return trimmed(df, "payments").withColumns({
        "_amount": parse_double("t_amount"),
        "_amount_dec": parse_decimal("t_amount", 28, 8),
    })


def impute_amounts(levelled: DataFrame, scope: Sequence[str] = (), rows: DataFrame | None = None) -> DataFrame:
    """The rows (of ``rows``, if given) without a readable amount with ``_level`` and the mean: the flight,
    else route, else global mean of all parseable amounts. Means are exact decimals
    (``_imputed_dec``), so rounding them half up to cents is exact; ``_imputed``
    is the same mean as a double, reported unrounded."""
    observations = levelled.filter(F.col("_amount_dec").isNotNull()).select(*scope, "_flight", "_route", "_amount_dec")
    out = impute_hierarchical_mean(
        (levelled if rows is None else rows).filter(F.col("_amount").isNull()), observations, [("flight", "_flight"), ("route", "_route")], "_amount_dec",
        level_name="_level", imputed_name="_imputed_dec", scope=scope,
    )
    return out.withColumn("_imputed", F.col("_imputed_dec").cast("double"))


def method_mode(payments: DataFrame) -> DataFrame:
    """Most frequent trimmed non-blank payment method (ties: smallest)."""
    return mode_of(payments.select(clean_text("payment_method").alias("m")), "m", name="method_mode", count_name="mode_count")


def annotate_payments(payments: DataFrame, clean_bookings: DataFrame, flights: DataFrame, stage=None,
                      scope: Sequence[str] = ()) -> DataFrame:
    """Link, duplicate and width rules; amount, id and method fills.

    ``payments`` must carry ``batch_id`` (see ``runway.sources.landing``):
    a missing payment id is replaced by a hash that includes it. The
    levelled frame feeds four aggregates; ``stage`` (a ``Staging``) writes it
    once so they all start from files.
    """
    levelled = payment_levels(payments, clean_bookings, flights, scope)
    if stage is not None:
        levelled = full_form("payments", stage.put("payments_levelled", stored_form("payments", levelled)))

    def filled(rows: DataFrame) -> DataFrame:
        readable = rows.filter(F.col("_amount").isNotNull())
        return readable.unionByName(impute_amounts(levelled, scope, rows), allowMissingColumns=True)

    linked = F.col("t_booking_id").isNotNull()
    generated = F.when(F.col("t_payment_id").isNull(), surrogate_key(
        [F.col("t_booking_id"), F.col("amount"), F.col("payment_method"), F.col("batch_id")]))
    # Stored rows get their claims first, while they can be read again cheaply.
    df = (filled(levelled) if stage is None else levelled).withColumn("_generated_id", generated).withColumn(
        "_claim_id", F.when(linked, F.coalesce("t_payment_id", "_generated_id")))
    df = df.drop(*[f"t_{c}" for c in SHEET_COLUMNS["payments"]])
    df = dedup_keep_first(df, "_claim_id", flag="_claims", scope=scope, reread=stage is not None)
    df = trimmed(df if stage is None else filled(df), "payments")
    if scope:
        methods = payments.select(*scope, clean_text("payment_method").alias("m"))
        df = df.join(modes_of(methods, "m", scope, "method_mode"), list(scope), "left")
    else:
        # One-row statistic: a condition-free left join keeps every row when no
        # method exists at all.
        df = df.join(F.broadcast(method_mode(payments).select("method_mode")), how="left")
    needs_amount = F.col("_amount").isNull()
    parsed = parse_decimal("t_amount", 12, 2)
    df = df.withColumns({
        "c_payment_id": F.col("_claim_id"),
        "c_booking_id": F.col("t_booking_id"),
        "c_amount": F.when(~needs_amount, parsed).otherwise(F.round(F.col("_imputed_dec"), 2).try_cast("decimal(12,2)")),
        "c_payment_method": F.coalesce("t_payment_method", "method_mode"),
        "c_source_key_missing": F.col("t_payment_id").isNull(),
    })
    overflow = (~needs_amount & parsed.isNull()) | (needs_amount & F.col("_imputed").isNotNull() & F.col("c_amount").isNull())
    df = route(df, [
        Rule("unlinked_payment", "review", ~linked,
             "the payment names no booking"),
        Rule("duplicate_payment_id", "error", ~F.col("_claims"), "an earlier sheet row already has this payment id"),
        Rule("contract_violation", "error", exceeds_any(PAYMENT_WIDTHS) | overflow,
             "a value is wider than its column allows"),
    ])
    level_rule = F.concat(F.lit("PAYMENT_AMOUNT_"), F.upper("_level"), F.lit("_MEAN"))
    amount_event = F.when(
        passed() & needs_amount & F.col("_imputed").isNotNull(),
        F.struct(
            level_rule.alias("rule_identifier"),
            F.lit("impute").alias("action"),
            F.col("t_payment_id").alias("record_identifier"),
            F.col("amount").cast("string").alias("before_value"),
            F.col("_imputed").cast("string").alias("after_value"),
            F.lit("unreadable amount set to the mean of its flight, its route or all payments").alias("reason"),
            F.lit(None).cast("decimal(5,4)").alias("confidence"),
        ),
    )
    return df.withColumn(EVENTS, events_column(
        amount_event,
        event(passed() & F.col("t_payment_id").isNull(), "PAYMENT_SURROGATE_KEY", "generate",
              F.col("_generated_id"), None, F.col("_generated_id"),
              "id made from the payment's booking, amount, method and batch"),
        event(passed() & F.col("t_payment_method").isNull() & F.col("method_mode").isNotNull(),
              "PAYMENT_METHOD_BATCH_MODE", "impute", F.col("_claim_id"), None, F.col("method_mode"),
              "blank method set to the most frequent one of all payments"),
    ))
