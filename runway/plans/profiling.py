"""Read-only profiling of the RAW sheets.

Each profile is an aggregate over distinct sheet rows. Column-wise profiles
unpivot the sheet into (column, value) pairs first, so every column of a
table is profiled in one pass and one shuffle. Issue rows share one shape
(see ``issue``) and together form the RAW profile report.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.parse import parse_double, parse_timestamp
from runway.functions.text import clean_text, full_match, trim_text
from runway.operators.lookup import active_rows
from runway.operators.ranking import split_by_repeats
from runway.plans.validation import AS_OF
from runway.sources.sheets import ENTITIES, LINEAGE, SHEET_COLUMNS

# Full-match format rules: (table, column, pattern). Letters are ASCII only.
NAME_PATTERN = r"[A-Za-z][A-Za-z .'-]*"
PHONE_PATTERN = r"\+?[0-9][0-9 ()-]{6,}"
FORMAT_RULES = [
    ("flights", "flight_id", r"[A-Za-z0-9]+"),
    ("bookings", "booking_id", r"[A-Za-z]+[A-Za-z0-9]*"),
    ("bookings", "emergency_contact_name", NAME_PATTERN),
    ("bookings", "emergency_contact_phone", PHONE_PATTERN),
    ("passengers", "first_name", NAME_PATTERN),
    ("passengers", "last_name", NAME_PATTERN),
    ("passengers", "phone", PHONE_PATTERN),
    ("passengers", "email", r"[^@\s]+@[^@\s]+\.[^@\s]+"),
    ("passengers", "aadhaar_id", r"[0-9]{12}"),
]
# Id columns whose format failures count distinct ids rather than rows.
DISTINCT_ID_RULES = {("flights", "flight_id"), ("bookings", "booking_id")}


def unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of every row, one per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def profile_columns(sheets: Mapping[str, DataFrame], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per (table, column): rows, blank values and distinct trimmed values.

    The empty string (from an empty or whitespace-only value) counts as one
    value; NULL does not. ``approximate`` swaps the exact distinct count for
    a HyperLogLog++ estimate with relative standard deviation ``rsd``.
    """
    out = None
    for table in ENTITIES:
        df = sheets[table]
        pairs = unpivot(df, SHEET_COLUMNS[table]).select("column_name", trim_text("value").alias("t"))
        distinct = F.approx_count_distinct("t", rsd) if approximate else F.count_distinct("t")
        stats = pairs.groupBy("column_name").agg(
            F.count_if(F.col("t").isNull() | (F.col("t") == "")).alias("blank_count"),
            distinct.alias("distinct_values" if not approximate else "approx_distinct"),
        )
        rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        part = stats.crossJoin(rows).select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "blank_count",
            "approx_distinct" if approximate else "distinct_values",
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_columns_approx(sheets: Mapping[str, DataFrame], rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """``profile_columns`` with an approximate distinct count.

    Distinct values are estimated with HyperLogLog++ (``rsd`` relative
    standard deviation, so 5% is five deviations away). Columns whose
    estimate is at most ``exact_below`` are recounted exactly; that second
    aggregate only ever carries those few small columns' values, so it stays
    bounded however large the table is, and small columns are exact.
    """
    out = None
    for table in ENTITIES:
        df = sheets[table]
        pairs = unpivot(df, SHEET_COLUMNS[table]).select("column_name", trim_text("value").alias("t"))
        stats = pairs.groupBy("column_name").agg(
            F.count_if(F.col("t").isNull() | (F.col("t") == "")).alias("blank_count"),
            F.approx_count_distinct("t", rsd).alias("_estimate"),
        )
        small_columns = stats.filter(F.col("_estimate") <= exact_below).select("column_name")
        exact = (
            pairs.join(F.broadcast(small_columns), "column_name", "left_semi")
            .filter(F.col("t").isNotNull())
            .groupBy("column_name").agg(F.count_distinct("t").alias("_exact"))
        )
        rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        part = stats.join(exact, "column_name", "left").crossJoin(rows).select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "blank_count",
            F.when(F.col("_estimate") <= exact_below, F.coalesce("_exact", F.lit(0)))
            .otherwise(F.col("_estimate")).cast("long").alias("approx_distinct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_duplicate_keys(sheets: Mapping[str, DataFrame], n_examples: int = 10) -> DataFrame:
    """Ids on two or more sheet rows, with the first colliding ids."""
    out = None
    for table, key in (("flights", "flight_id"), ("bookings", "booking_id")):
        ids = sheets[table].select(*LINEAGE, clean_text(key).alias("k")).filter(F.col("k").isNotNull())
        groups = ids.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*LINEAGE)).alias("_first"))
        dup = groups.filter(F.col("n") > 1)
        totals = dup.agg(F.count(F.lit(1)).alias("duplicated_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in_duplicates"))
        examples = dup.orderBy("_first").limit(n_examples).agg(
            F.sort_array(F.collect_list(F.struct("_first", "k"))).alias("_l"))
        part = totals.crossJoin(examples).select(
            F.lit(table).alias("table_name"), F.col("duplicated_ids").cast("long"), F.col("rows_in_duplicates").cast("long"),
            F.coalesce(F.transform("_l", lambda x: x["k"]), F.array().cast("array<string>")).alias("examples"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_duplicate_rows(bookings: DataFrame) -> DataFrame:
    """Groups of identical booking rows (NULL equal to empty text) and their
    members, the first included."""
    key = [F.coalesce(F.col(c), F.lit("")) for c in SHEET_COLUMNS["bookings"]]
    groups = bookings.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return groups.agg(
        F.count(F.lit(1)).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def conflicting_keys(bookings: DataFrame) -> DataFrame:
    """Booking ids ``k`` whose rows disagree on any column's non-NULL values. Only
    ids on several rows can be among them, so the others are not compared."""
    cols = SHEET_COLUMNS["bookings"]
    key = clean_text("booking_id")
    _, bookings = split_by_repeats(bookings, [key], key.isNotNull())
    # More than one distinct non-NULL value <=> binary min differs from max.
    grouped = bookings.withColumn("k", key).filter(F.col("k").isNotNull()).groupBy("k").agg(
        *[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
    conflict = F.lit(False)
    for i in range(len(cols)):
        conflict = conflict | F.coalesce(F.col(f"_lo{i}") != F.col(f"_hi{i}"), F.lit(False))
    return grouped.filter(conflict).select("k")


def profile_key_conflicts(bookings: DataFrame, n_examples: int = 3) -> DataFrame:
    """Number of conflicting booking ids and the smallest of them."""
    conf = conflicting_keys(bookings)
    totals = conf.agg(F.count(F.lit(1)).cast("long").alias("conflicting_ids"))
    examples = conf.orderBy("k").limit(n_examples).agg(F.sort_array(F.collect_list("k")).alias("examples"))
    return totals.crossJoin(examples).select(
        "conflicting_ids", F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def dependencies() -> list[tuple[str, str, Column, Column]]:
    """(name, table, determinant, dependent) of values that should go together."""
    passenger = clean_text("passenger_id")
    return [
        ("prefix_airline", "flights", F.substring(clean_text("flight_id"), 1, 2), F.col("airline")),
        ("passport_passenger", "bookings", clean_text("passport_number"), passenger),
        ("flight_seat_passenger", "bookings", F.concat(clean_text("flight_id"), F.lit("|"), clean_text("seat_number")), passenger),
    ]


def profile_dependency_violations(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Determinants mapping to more than one dependent value."""
    sheets = {"flights": flights, "bookings": bookings}
    pairs = None
    for name, table, determinant, dependent in dependencies():
        part = sheets[table].select(F.lit(name).alias("dependency"), determinant.alias("d"), dependent.alias("v"))
        part = part.filter(F.col("d").isNotNull() & F.col("v").isNotNull())
        pairs = part if pairs is None else pairs.unionByName(part)
    return (
        pairs.groupBy("dependency", F.col("d").alias("determinant"))
        .agg(F.count_distinct("v").alias("dependents"))
        .filter(F.col("dependents") > 1)
    )


def profile_formats(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Values failing their column's full-match format rule."""
    out = None
    by_table: dict[str, list] = {}
    for table, column, pattern in FORMAT_RULES:
        by_table.setdefault(table, []).append((column, pattern))
    for table, rules in by_table.items():
        df = sheets[table]
        aggs = []
        names = []
        for column, pattern in rules:
            value = clean_text(column)
            fails = value.isNotNull() & ~full_match(value, pattern)
            name = f"{table}.{column}"
            names.append((table, column, name))
            if (table, column) in DISTINCT_ID_RULES:
                aggs.append(F.count_distinct(F.when(fails, value)).alias(name))
            else:
                aggs.append(F.count_if(fails).alias(name))
        if table == "bookings":
            p = clean_text("passport_number")
            aggs.append(F.count_if(p.isNotNull() & (p != F.upper(p))).alias("bookings.passport_number"))
            names.append(("bookings", "passport_number", "bookings.passport_number"))
        if table == "flights":
            d = clean_text("duration")
            aggs.append(F.count_if(d.startswith("=")).alias("flights.duration"))
            names.append(("flights", "duration", "flights.duration"))
        row = df.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(f"`{n}`").cast("long").alias("failing_rows")) for t, c, n in names])
        part = row.select(F.inline(pairs))
        out = part if out is None else out.unionByName(part)
    return out


PARSE_COLUMNS = [
    ("flights", "departure_time", "time"), ("flights", "arrival_time", "time"), ("flights", "duration", "number"),
    ("bookings", "booking_date", "time"), ("passengers", "date_of_birth", "time"), ("passengers", "age", "number"),
    ("payments", "amount", "number"),
]


def profile_parseability(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Present, parsed and unparseable values of the time and number columns."""
    out = None
    for table, column, kind in PARSE_COLUMNS:
        value = clean_text(column)
        df = sheets[table].select(value.alias("_v"))
        parsed = parse_timestamp("_v") if kind == "time" else parse_double("_v")
        part = df.agg(
            F.count_if(F.col("_v").isNotNull()).alias("present_rows"),
            F.count_if(F.col("_v").isNotNull() & parsed.isNotNull()).alias("parsed_rows"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("present_rows").cast("long"), F.col("parsed_rows").cast("long"),
            (F.col("present_rows") - F.col("parsed_rows")).cast("long").alias("unparseable_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_ranges(sheets: Mapping[str, DataFrame], as_of: date = AS_OF) -> DataFrame:
    """Rows breaking bounds and cross-column checks."""
    f = sheets["flights"].select(
        parse_timestamp(clean_text("departure_time")).alias("dep"),
        parse_timestamp(clean_text("arrival_time")).alias("arr"),
        F.upper(clean_text("source")).alias("s"), F.upper(clean_text("destination")).alias("d"),
    ).withColumn("m", F.timestamp_diff("SECOND", F.col("dep"), F.col("arr")) / F.lit(60.0))
    flights = f.agg(
        F.count_if(F.col("arr") < F.col("dep")).alias("arrival_before_departure"),
        F.count_if(F.col("s") == F.col("d")).alias("same_airport"),
        F.count_if(F.col("m") > 720).alias("duration_over_720"),
        F.count_if(F.col("m") <= 0).alias("duration_not_positive"),
    )
    cutoff = F.lit(as_of)
    bookings = sheets["bookings"].select(parse_timestamp(clean_text("booking_date")).cast("date").alias("bd")).agg(
        F.count_if(F.col("bd") > cutoff).alias("future_booking_date"))
    p = sheets["passengers"].select(
        clean_text("age").alias("a"), parse_timestamp(clean_text("date_of_birth")).cast("date").alias("dob"))
    age = parse_double("a")
    passengers = p.agg(
        F.count_if(F.col("a").isNotNull() & (age.isNull() | (age < 0) | (age > 120))).alias("age_invalid"),
        F.count_if(F.col("dob") > cutoff).alias("future_birth_date"),
    )
    amount = parse_double(clean_text("amount"))
    payments = sheets["payments"].select(amount.alias("x")).agg(
        F.count_if(F.col("x") < 0).alias("negative_amount"), F.count_if(F.col("x") == 0).alias("zero_amount"))

    def rows(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                                   F.col(r).cast("long").alias("row_count")) for r in rules])
        return df.select(F.inline(pairs))

    return (
        rows(flights, "flights", ["arrival_before_departure", "same_airport", "duration_over_720", "duration_not_positive"])
        .unionByName(rows(bookings, "bookings", ["future_booking_date"]))
        .unionByName(rows(passengers, "passengers", ["age_invalid", "future_birth_date"]))
        .unionByName(rows(payments, "payments", ["negative_amount", "zero_amount"]))
    )


def _reference_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    keys = parent.select(clean_text(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    refs = child.select(clean_text(fk).alias("_fk"))
    joined = refs.join(keys, F.col("_fk") == F.col("_pk"), "left")
    return joined.agg(
        F.count_if(F.col("_pk").isNotNull()).cast("long").alias("matched_rows"),
        F.count_if(F.col("_fk").isNotNull() & F.col("_pk").isNull()).cast("long").alias("orphan_rows"),
        F.count_if(F.col("_fk").isNull()).cast("long").alias("blank_rows"),
    ).select(F.lit(name).alias("relationship"), "matched_rows", "orphan_rows", "blank_rows")


def profile_references(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Matched, orphan and blank references between the RAW sheets."""
    return (
        _reference_counts(sheets["bookings"], "flight_id", sheets["flights"], "flight_id", "bookings.flight_id->flights")
        .unionByName(_reference_counts(sheets["bookings"], "passenger_id", sheets["passengers"], "passenger_id",
                                       "bookings.passenger_id->passengers"))
        .unionByName(_reference_counts(sheets["payments"], "booking_id", sheets["bookings"], "booking_id",
                                       "payments.booking_id->bookings"))
    )


def profile_child_cardinality(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings with zero, one or several payments in the RAW sheets."""
    groups = payments.select(clean_text("booking_id").alias("k")).filter(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"))
    counts = groups.agg(
        F.count_if(F.col("n") == 1).cast("long").alias("single_payment_bookings"),
        F.count_if(F.col("n") > 1).cast("long").alias("multi_payment_bookings"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("multi_payment_rows"),
    )
    ids = bookings.select(clean_text("booking_id").alias("k")).filter(F.col("k").isNotNull()).distinct()
    zero = ids.join(groups, "k", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("zero_payment_bookings"))
    return zero.crossJoin(counts).select(
        "zero_payment_bookings", "single_payment_bookings", "multi_payment_bookings", "multi_payment_rows")


def profile_global_outliers(payments: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Amounts above mean + ``sigmas`` sample deviations of all parseable amounts."""
    x = payments.select(parse_double(clean_text("amount")).alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.avg("x").alias("mean_amount"), F.stddev_samp("x").alias("stddev_amount")).withColumn(
        "threshold", F.col("mean_amount") + F.lit(sigmas) * F.col("stddev_amount"))
    flagged = x.crossJoin(F.broadcast(stats)).agg(
        F.count_if(F.col("x") > F.col("threshold")).cast("long").alias("outlier_rows"))
    return stats.crossJoin(flagged)


def route_amounts(payments: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Readable amounts ``x`` of payment rows and each route they reach through
    raw bookings and flights; repeated ids multiply rows."""
    p = payments.select(*LINEAGE, clean_text("booking_id").alias("_pb"), parse_double(clean_text("amount")).alias("x"))
    b = bookings.select(clean_text("booking_id").alias("_b"), clean_text("flight_id").alias("_bf"))
    f = flights.select(clean_text("flight_id").alias("_f"), "source", "destination")
    return (
        p.filter(F.col("x").isNotNull())
        .join(b, F.col("_pb") == F.col("_b"), "left")
        .join(f, F.col("_bf") == F.col("_f"), "left")
        .select(*LINEAGE, F.concat(F.coalesce("source", F.lit("<unknown>")), F.lit("->"),
                                   F.coalesce("destination", F.lit("<unknown>"))).alias("route"), "x")
    )


def profile_route_outliers(payments: DataFrame, bookings: DataFrame, flights: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per RAW route (reached through raw bookings and flights, repeated ids
    multiplying rows): rows, mean, sample deviation and outliers."""
    joined = route_amounts(payments, bookings, flights).select("route", "x")
    stats = joined.groupBy("route").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.avg("x").alias("mean_amount"), F.stddev_samp("x").alias("stddev_amount"))
    flagged = joined.join(stats, "route").groupBy("route").agg(
        F.count_if(F.col("x") > F.col("mean_amount") + F.lit(sigmas) * F.col("stddev_amount")).cast("long").alias("outlier_rows"))
    return stats.join(flagged, "route").select("route", "payment_rows", "mean_amount", "stddev_amount", "outlier_rows")


def profile_top_prefixes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent flight id prefixes and the distinct prefix count."""
    from pyspark.sql import Window

    prefixes = flights.select(F.substring(clean_text("flight_id"), 1, 2).alias("prefix")).filter(F.col("prefix").isNotNull())
    counts = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.count(F.lit(1)).alias("distinct_prefixes"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("prefix").asc()).limit(k)
    rank = Window.orderBy(F.col("row_count").desc(), F.col("prefix").asc())
    return top.crossJoin(total).select(
        F.row_number().over(rank).alias("position"), "prefix", "row_count", "distinct_prefixes")


def profile_value_domains(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct trimmed non-blank statuses, genders and payment methods."""
    parts = [("bookings", "status"), ("passengers", "gender"), ("payments", "payment_method")]
    out = None
    for table, column in parts:
        part = (
            sheets[table].select(clean_text(column).alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(column).alias("column_name"), "value", "row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_unknown_methods(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Observed payment methods that no active lookup row lists."""
    observed = payments.select(clean_text("payment_method").alias("payment_method")).filter(
        F.col("payment_method").isNotNull()).groupBy("payment_method").agg(F.count(F.lit(1)).alias("row_count"))
    known = active_rows(methods).select("payment_method").distinct()
    return observed.join(known, "payment_method", "left_anti")
