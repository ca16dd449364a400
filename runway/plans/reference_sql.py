"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is one SELECT over the input tables registered as views under
their own names. They are independent formulations used to check the Spark
jobs; the jobs never run them.
"""

from __future__ import annotations

from runway.sources.sheets import SHEET_COLUMNS

# The whitespace Python's str.isspace accepts, as an RE2 character class.
WS = r"[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    return f"nullif({trim(x)}, '')"


def _ts(x: str, shapes) -> str:
    cases = " ".join(f"WHEN regexp_full_match({x}, '{rx}') THEN try_strptime({x}, '{fmt}')" for rx, fmt in shapes)
    return f"(CASE {cases} END)"


_TIME_SHAPES = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
    (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
]
_DATE_SHAPES = [_TIME_SHAPES[3], _TIME_SHAPES[0], _TIME_SHAPES[5], _TIME_SHAPES[6]]


def ts(x: str) -> str:
    return _ts(x, _TIME_SHAPES)


def dt(x: str) -> str:
    return f"CAST({_ts(x, _DATE_SHAPES)} AS DATE)"


def num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER}') THEN CAST({x} AS DOUBLE) END)"


def _profile_columns() -> str:
    parts = []
    for table, cols in SHEET_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {trim(c)} AS t FROM (SELECT DISTINCT * FROM {table})")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT table_name, column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE t IS NULL OR t = '')::BIGINT AS blank_count,
       count(DISTINCT t)::BIGINT AS distinct_values
FROM ({body}) GROUP BY table_name, column_name
"""


PROFILE_COLUMNS_SQL = _profile_columns()

PROFILE_DUPLICATE_ROWS_SQL = f"""
WITH g AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT * FROM bookings)
  GROUP BY {", ".join(f"coalesce({c}, '')" for c in SHEET_COLUMNS["bookings"])}
  HAVING count(*) > 1)
SELECT count(*)::BIGINT AS duplicate_groups, coalesce(sum(n), 0)::BIGINT AS duplicate_rows FROM g
"""

PROFILE_CHILD_CARDINALITY_SQL = f"""
WITH g AS (SELECT {clean("booking_id")} AS k, count(*) AS n FROM (SELECT DISTINCT * FROM payments)
           WHERE {clean("booking_id")} IS NOT NULL GROUP BY 1),
     ids AS (SELECT DISTINCT {clean("booking_id")} AS k FROM (SELECT DISTINCT * FROM bookings)
             WHERE {clean("booking_id")} IS NOT NULL)
SELECT (SELECT count(*) FROM ids WHERE k NOT IN (SELECT k FROM g))::BIGINT AS zero_payment_bookings,
       (SELECT count(*) FROM g WHERE n = 1)::BIGINT AS single_payment_bookings,
       (SELECT count(*) FROM g WHERE n > 1)::BIGINT AS multi_payment_bookings,
       (SELECT coalesce(sum(n), 0) FROM g WHERE n > 1)::BIGINT AS multi_payment_rows
"""


def _reference(child: str, fk: str, parent: str, pk: str, name: str) -> str:
    return f"""
SELECT '{name}' AS relationship,
       count(*) FILTER (WHERE r IS NOT NULL AND r IN (SELECT k FROM keys_{parent}))::BIGINT AS matched_rows,
       count(*) FILTER (WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM keys_{parent}))::BIGINT AS orphan_rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS blank_rows
FROM (SELECT {clean(fk)} AS r FROM (SELECT DISTINCT * FROM {child}))"""


PROFILE_REFERENCES_SQL = f"""
WITH keys_flights AS (SELECT DISTINCT {clean("flight_id")} AS k FROM flights WHERE {clean("flight_id")} IS NOT NULL),
     keys_passengers AS (SELECT DISTINCT {clean("passenger_id")} AS k FROM passengers WHERE {clean("passenger_id")} IS NOT NULL),
     keys_bookings AS (SELECT DISTINCT {clean("booking_id")} AS k FROM bookings WHERE {clean("booking_id")} IS NOT NULL)
{_reference("bookings", "flight_id", "flights", "flight_id", "bookings.flight_id->flights")}
UNION ALL
{_reference("bookings", "passenger_id", "passengers", "passenger_id", "bookings.passenger_id->passengers")}
UNION ALL
{_reference("payments", "booking_id", "bookings", "booking_id", "payments.booking_id->bookings")}
"""

PROFILE_VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, count(*)::BIGINT AS row_count "
    f"FROM (SELECT {clean(c)} AS v FROM (SELECT DISTINCT * FROM {t})) WHERE v IS NOT NULL GROUP BY v"
    for t, c in (("bookings", "status"), ("passengers", "gender"), ("payments", "payment_method"))
)

PROFILE_UNKNOWN_METHODS_SQL = f"""
SELECT v AS payment_method, count(*)::BIGINT AS row_count
FROM (SELECT {clean("payment_method")} AS v FROM (SELECT DISTINCT * FROM payments))
WHERE v IS NOT NULL AND v NOT IN (SELECT payment_method FROM payment_method_reference WHERE active)
GROUP BY v
"""

PROFILE_TOP_PREFIXES_SQL = f"""
WITH c AS (SELECT substr({clean("flight_id")}, 1, 2) AS prefix, count(*) AS row_count
           FROM (SELECT DISTINCT * FROM flights) WHERE {clean("flight_id")} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, prefix ASC) AS INTEGER) AS position, prefix,
       row_count::BIGINT AS row_count, (SELECT count(*) FROM c)::BIGINT AS distinct_prefixes
FROM c ORDER BY row_count DESC, prefix ASC LIMIT 20
"""

PROFILE_GLOBAL_OUTLIERS_SQL = f"""
WITH x AS (SELECT {num(clean("amount"))} AS x FROM (SELECT DISTINCT * FROM payments)),
     s AS (SELECT avg(x) AS mean_amount, stddev_samp(x) AS stddev_amount FROM x WHERE x IS NOT NULL)
SELECT mean_amount, stddev_amount, mean_amount + 3 * stddev_amount AS threshold,
       (SELECT count(*) FROM x WHERE x > mean_amount + 3 * stddev_amount)::BIGINT AS outlier_rows
FROM s
"""

def _duplicate_keys(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS duplicated_ids, coalesce(sum(n), 0)::BIGINT AS rows_in_duplicates,
       coalesce((SELECT list(k ORDER BY fst) FROM (SELECT k, fst FROM g_{table} ORDER BY fst LIMIT 10)), []) AS examples
FROM g_{table}"""


PROFILE_DUPLICATE_KEYS_SQL = "WITH " + ", ".join(f"""g_{t} AS (
  SELECT k, count(*) AS n, min({{'f': source_file, 'r': source_row_num}}) AS fst
  FROM (SELECT {clean(k)} AS k, source_file, source_row_num FROM (SELECT DISTINCT * FROM {t})) WHERE k IS NOT NULL
  GROUP BY k HAVING count(*) > 1)""" for t, k in (("flights", "flight_id"), ("bookings", "booking_id"))) + (
    _duplicate_keys("flights", "flight_id") + "\nUNION ALL\n" + _duplicate_keys("bookings", "booking_id"))

SOURCE_CHANGE_DETECT_SQL = """
WITH files AS (SELECT * FROM workbook_files WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$')),
     ok AS (SELECT file_hash, run_id, row_number() OVER (PARTITION BY file_hash ORDER BY started_at DESC, run_id DESC) AS rn
            FROM etl_runs WHERE status = 'succeeded' AND file_hash IS NOT NULL)
SELECT f.source_file, f.file_hash, CASE WHEN ok.run_id IS NULL THEN 'load' ELSE 'skip' END AS action,
       ok.run_id AS last_success_run_id
FROM files f LEFT JOIN ok ON ok.file_hash = f.file_hash AND ok.rn = 1
"""

NORMALIZE_TEXT_SQL = f"""
SELECT source_file, source_row_num, {", ".join(f"{clean(c)} AS {c}" for c in SHEET_COLUMNS["passengers"])}
FROM (SELECT DISTINCT * FROM passengers)
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT source_file, source_row_num, k AS flight_id,
       row_number() OVER (PARTITION BY k ORDER BY source_file, source_row_num) = 1 AS kept
FROM (SELECT source_file, source_row_num, {clean("flight_id")} AS k FROM (SELECT DISTINCT * FROM flights))
WHERE k IS NOT NULL
"""

_B = SHEET_COLUMNS["bookings"]
EXCLUDE_BLANK_AND_DUPLICATE_ROWS_SQL = f"""
WITH b AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(_B)} ORDER BY source_file, source_row_num) AS rn,
                  ({" AND ".join(f"{clean(c)} IS NULL" for c in _B)}) AS blank
           FROM (SELECT DISTINCT * FROM bookings))
SELECT source_file, source_row_num, (blank OR rn > 1) AS excluded,
       CASE WHEN blank THEN 'blank_row' WHEN rn > 1 THEN 'exact_duplicate' END AS reason
FROM b
"""

IMPUTE_METHOD_MODE_SQL = f"""
WITH p AS (SELECT {clean("payment_method")} AS m, {clean("booking_id")} AS b FROM (SELECT DISTINCT * FROM payments)),
     c AS (SELECT m, count(*) AS n FROM p WHERE m IS NOT NULL GROUP BY m ORDER BY n DESC, m ASC LIMIT 1)
SELECT (SELECT m FROM c) AS method_mode, coalesce((SELECT n FROM c), 0)::BIGINT AS mode_count,
       (SELECT count(*) FROM p WHERE b IS NOT NULL AND m IS NULL)::BIGINT AS blank_rows
"""

DERIVE_DURATION_SQL = f"""
WITH t AS (SELECT source_file, source_row_num, {ts(clean("departure_time"))} AS d, {ts(clean("arrival_time"))} AS a
           FROM (SELECT DISTINCT * FROM flights)),
     s AS (SELECT *, CASE WHEN d IS NULL OR a IS NULL THEN 'unparseable' WHEN a < d THEN 'negative'
                          WHEN epoch(a) - epoch(d) > 720 * 60 THEN 'over_cap' ELSE 'ok' END AS status FROM t)
SELECT source_file, source_row_num, status,
       CASE WHEN status = 'ok' THEN round(CAST(epoch(a) - epoch(d) AS DECIMAL(18, 3)) / 60, 2)::DECIMAL(8, 2) END
         AS duration_minutes
FROM s
"""

CLEAN_FLIGHTS_SQL = f"""
WITH t AS (SELECT source_file, source_row_num, {clean("flight_id")} AS fid, {clean("airline")} AS al,
                  {clean("source")} AS s, {clean("destination")} AS d,
                  {ts(clean("departure_time"))} AS dep, {ts(clean("arrival_time"))} AS arr
           FROM (SELECT DISTINCT * FROM flights)),
     claim AS (SELECT *, row_number() OVER (PARTITION BY fid ORDER BY source_file, source_row_num) AS rn
               FROM t WHERE fid IS NOT NULL),
     lk AS (SELECT upper(airline_prefix) AS p, min(airline_name) AS name FROM airline_prefix_reference
            WHERE active GROUP BY 1),
     x AS (SELECT c.*, coalesce(c.al, lk.name) AS airline FROM claim c
           LEFT JOIN lk ON lk.p = upper(substr(c.fid, 1, 2)) WHERE c.rn = 1)
SELECT fid AS flight_id, airline, upper(s) AS source, upper(d) AS destination, dep AS departure_time,
       arr AS arrival_time, round(CAST(epoch(arr) - epoch(dep) AS DECIMAL(18, 3)) / 60, 2)::DECIMAL(8, 2) AS duration_minutes,
       source_file, source_row_num
FROM x
WHERE airline IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL AND arr >= dep
  AND epoch(arr) - epoch(dep) <= 720 * 60 AND s IS NOT NULL AND d IS NOT NULL
  AND length(upper(s)) = 3 AND length(upper(d)) = 3 AND length(airline) <= 128 AND length(fid) <= 64
"""

_P = SHEET_COLUMNS["passengers"]
CLEAN_PASSENGERS_SQL = f"""
WITH t AS (SELECT source_file, source_row_num, {", ".join(f"{clean(c)} AS {c}" for c in _P)}
           FROM (SELECT DISTINCT * FROM passengers)),
     claim AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY source_file, source_row_num) AS rn
               FROM t WHERE passenger_id IS NOT NULL),
     x AS (SELECT *, {num("age")} AS a, {dt("date_of_birth")} AS dob FROM claim WHERE rn = 1)
SELECT passenger_id, first_name, last_name, CAST(trunc(a) AS INTEGER) AS age, gender, lower(email) AS email,
       phone, aadhaar_id, dob AS date_of_birth, source_file, source_row_num
FROM x
WHERE a IS NOT NULL AND a >= 0 AND a <= 120 AND NOT (date_of_birth IS NOT NULL AND dob IS NULL)
  AND coalesce(length(first_name), 0) <= 128 AND coalesce(length(last_name), 0) <= 128
  AND coalesce(length(lower(email)), 0) <= 320 AND coalesce(length(gender), 0) <= 32
  AND coalesce(length(phone), 0) <= 64 AND coalesce(length(aadhaar_id), 0) <= 64
"""

_NAME = r"[A-Za-z][A-Za-z .'-]*"
_PHONE = r"\+?[0-9][0-9 ()-]{6,}"
_FORMAT_RULES = [
    ("flights", "flight_id", r"[A-Za-z0-9]+", True),
    ("bookings", "booking_id", r"[A-Za-z]+[A-Za-z0-9]*", True),
    ("bookings", "emergency_contact_name", _NAME, False),
    ("bookings", "emergency_contact_phone", _PHONE, False),
    ("passengers", "first_name", _NAME, False),
    ("passengers", "last_name", _NAME, False),
    ("passengers", "phone", _PHONE, False),
    ("passengers", "email", r"[^@\s]+@[^@\s]+\.[^@\s]+", False),
    ("passengers", "aadhaar_id", r"[0-9]{12}", False),
]


def _format_rule(table: str, column: str, pattern: str, distinct_ids: bool) -> str:
    v = clean(column)
    quoted = pattern.replace("'", "''")
    fails = f"{v} IS NOT NULL AND NOT regexp_full_match({v}, '{quoted}')"
    count = f"count(DISTINCT CASE WHEN {fails} THEN {v} END)" if distinct_ids else f"count(*) FILTER (WHERE {fails})"
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, {count}::BIGINT AS failing_rows FROM (SELECT DISTINCT * FROM {table})"


PROFILE_FORMATS_SQL = "\nUNION ALL\n".join(
    [_format_rule(*r) for r in _FORMAT_RULES]
    + [f"SELECT 'bookings', 'passport_number', count(*) FILTER (WHERE {clean('passport_number')} IS NOT NULL "
       f"AND {clean('passport_number')} <> upper({clean('passport_number')}))::BIGINT FROM (SELECT DISTINCT * FROM bookings)",
       f"SELECT 'flights', 'duration', count(*) FILTER (WHERE starts_with({clean('duration')}, '='))::BIGINT "
       f"FROM (SELECT DISTINCT * FROM flights)"]
)

_PARSE_COLUMNS = [
    ("flights", "departure_time", "time"), ("flights", "arrival_time", "time"), ("flights", "duration", "number"),
    ("bookings", "booking_date", "time"), ("passengers", "date_of_birth", "time"), ("passengers", "age", "number"),
    ("payments", "amount", "number"),
]
PROFILE_PARSEABILITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(v)::BIGINT AS present_rows, "
    f"count(p)::BIGINT AS parsed_rows, (count(v) - count(p))::BIGINT AS unparseable_rows "
    f"FROM (SELECT v, {ts('v') if kind == 'time' else num('v')} AS p "
    f"FROM (SELECT {clean(c)} AS v FROM (SELECT DISTINCT * FROM {t})))"
    for t, c, kind in _PARSE_COLUMNS
)

PROFILE_RANGES_SQL = f"""
WITH f AS (SELECT {ts(clean("departure_time"))} AS dep, {ts(clean("arrival_time"))} AS arr,
                  upper({clean("source")}) AS s, upper({clean("destination")}) AS d FROM (SELECT DISTINCT * FROM flights)),
     b AS (SELECT CAST({ts(clean("booking_date"))} AS DATE) AS bd FROM (SELECT DISTINCT * FROM bookings)),
     p AS (SELECT {clean("age")} AS a, {num(clean("age"))} AS an, CAST({ts(clean("date_of_birth"))} AS DATE) AS dob
           FROM (SELECT DISTINCT * FROM passengers)),
     y AS (SELECT {num(clean("amount"))} AS x FROM (SELECT DISTINCT * FROM payments))
SELECT 'flights' AS table_name, 'arrival_before_departure' AS rule, (SELECT count(*) FROM f WHERE arr < dep)::BIGINT AS row_count
UNION ALL SELECT 'flights', 'same_airport', (SELECT count(*) FROM f WHERE s = d)::BIGINT
UNION ALL SELECT 'flights', 'duration_over_720', (SELECT count(*) FROM f WHERE epoch(arr) - epoch(dep) > 720 * 60)::BIGINT
UNION ALL SELECT 'flights', 'duration_not_positive', (SELECT count(*) FROM f WHERE epoch(arr) - epoch(dep) <= 0)::BIGINT
UNION ALL SELECT 'bookings', 'future_booking_date', (SELECT count(*) FROM b WHERE bd > DATE '2026-01-01')::BIGINT
UNION ALL SELECT 'passengers', 'age_invalid',
  (SELECT count(*) FROM p WHERE a IS NOT NULL AND (an IS NULL OR an < 0 OR an > 120))::BIGINT
UNION ALL SELECT 'passengers', 'future_birth_date', (SELECT count(*) FROM p WHERE dob > DATE '2026-01-01')::BIGINT
UNION ALL SELECT 'payments', 'negative_amount', (SELECT count(*) FROM y WHERE x < 0)::BIGINT
UNION ALL SELECT 'payments', 'zero_amount', (SELECT count(*) FROM y WHERE x = 0)::BIGINT
"""

PROFILE_KEY_CONFLICTS_SQL = f"""
WITH g AS (SELECT {clean("booking_id")} AS k FROM (SELECT DISTINCT * FROM bookings)
           WHERE {clean("booking_id")} IS NOT NULL GROUP BY 1
           HAVING {" OR ".join(f"count(DISTINCT {c}) > 1" for c in SHEET_COLUMNS["bookings"])})
SELECT (SELECT count(*) FROM g)::BIGINT AS conflicting_ids,
       coalesce((SELECT list(k ORDER BY k) FROM (SELECT k FROM g ORDER BY k LIMIT 3)), []) AS examples
"""

PROFILE_DEPENDENCY_VIOLATIONS_SQL = f"""
WITH pairs AS (
  SELECT 'prefix_airline' AS dependency, substr({clean("flight_id")}, 1, 2) AS d, airline AS v
  FROM (SELECT DISTINCT * FROM flights)
  UNION ALL
  SELECT 'passport_passenger', {clean("passport_number")}, {clean("passenger_id")} FROM (SELECT DISTINCT * FROM bookings)
  UNION ALL
  SELECT 'flight_seat_passenger', {clean("flight_id")} || '|' || {clean("seat_number")}, {clean("passenger_id")}
  FROM (SELECT DISTINCT * FROM bookings))
SELECT dependency, d AS determinant, count(DISTINCT v)::BIGINT AS dependents
FROM pairs WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY dependency, d HAVING count(DISTINCT v) > 1
"""

PROFILE_ROUTE_OUTLIERS_SQL = f"""
WITH p AS (SELECT {clean("booking_id")} AS b, {num(clean("amount"))} AS x FROM (SELECT DISTINCT * FROM payments)),
     bk AS (SELECT {clean("booking_id")} AS b, {clean("flight_id")} AS f FROM (SELECT DISTINCT * FROM bookings)),
     fl AS (SELECT {clean("flight_id")} AS f, source, destination FROM (SELECT DISTINCT * FROM flights)),
     j AS (SELECT coalesce(fl.source, '<unknown>') || '->' || coalesce(fl.destination, '<unknown>') AS route, p.x
           FROM p LEFT JOIN bk ON bk.b = p.b LEFT JOIN fl ON fl.f = bk.f WHERE p.x IS NOT NULL),
     s AS (SELECT route, count(*) AS payment_rows, avg(x) AS mean_amount, stddev_samp(x) AS stddev_amount FROM j GROUP BY route)
SELECT s.route, s.payment_rows::BIGINT AS payment_rows, s.mean_amount, s.stddev_amount,
       (SELECT count(*) FROM j WHERE j.route = s.route AND j.x > s.mean_amount + 3 * s.stddev_amount)::BIGINT AS outlier_rows
FROM s
"""

IMPUTE_AIRLINE_FROM_PREFIX_SQL = f"""
WITH f AS (SELECT source_file, source_row_num, {clean("flight_id")} AS fid FROM (SELECT DISTINCT * FROM flights)
           WHERE {clean("flight_id")} IS NOT NULL AND {clean("airline")} IS NULL),
     lk AS (SELECT upper(airline_prefix) AS p, min(airline_name) AS name FROM airline_prefix_reference WHERE active GROUP BY 1)
SELECT source_file, source_row_num, fid AS flight_id, upper(substr(fid, 1, 2)) AS prefix, lk.name AS airline,
       CASE WHEN lk.name IS NOT NULL THEN 0.95 END::DECIMAL(5, 4) AS confidence
FROM f LEFT JOIN lk ON lk.p = upper(substr(fid, 1, 2))
"""

NORMALIZE_CASE_SQL = f"""
SELECT 'passengers' AS entity, source_file, source_row_num, 'email' AS column_name, v AS before_value, lower(v) AS after_value
FROM (SELECT source_file, source_row_num, {clean("email")} AS v FROM (SELECT DISTINCT * FROM passengers))
WHERE v IS NOT NULL AND v <> lower(v)
UNION ALL
SELECT 'bookings', source_file, source_row_num, 'passport_number', v, upper(v)
FROM (SELECT source_file, source_row_num, {clean("passport_number")} AS v FROM (SELECT DISTINCT * FROM bookings))
WHERE v IS NOT NULL AND v <> upper(v)
"""


_BK = SHEET_COLUMNS["bookings"]
_BOOKING_CANDIDATES = f"""
WITH x AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(_BK)} ORDER BY source_file, source_row_num) AS copy_rn,
                  ({" AND ".join(f"{clean(c)} IS NULL" for c in _BK)}) AS blank
           FROM (SELECT DISTINCT * FROM bookings)),
     t AS (SELECT source_file, source_row_num, {clean("booking_id")} AS bid, {clean("passenger_id")} AS pid,
                  {clean("flight_id")} AS fid, {dt(clean("booking_date"))} AS bd, {clean("status")} AS st,
                  upper({clean("passport_number")}) AS pp, {clean("seat_number")} AS seat,
                  {clean("emergency_contact_name")} AS nm, {clean("emergency_contact_phone")} AS ph
           FROM x WHERE NOT blank AND copy_rn = 1),
     paid AS (SELECT DISTINCT {clean("booking_id")} AS k FROM payments WHERE {clean("booking_id")} IS NOT NULL),
     c AS (SELECT t.*, CASE WHEN upper(st) = 'CANCELLED' THEN 2
                            WHEN upper(st) = 'CONFIRMED' AND bid IN (SELECT k FROM paid) THEN 1 ELSE 0 END AS pr
           FROM t WHERE bid IS NOT NULL AND bd IS NOT NULL),
     w AS (SELECT *, row_number() OVER (PARTITION BY bid ORDER BY bd DESC, pr DESC, source_file DESC, source_row_num DESC) AS rn,
                  count(*) OVER (PARTITION BY bid) AS group_size FROM c)"""

CLEAN_BOOKINGS_SQL = _BOOKING_CANDIDATES + """
SELECT bid AS booking_id, pid AS passenger_id, fid AS flight_id, bd AS booking_date, st AS status, pp AS passport_number,
       seat AS seat_number, nm AS emergency_contact_name, ph AS emergency_contact_phone, source_file, source_row_num
FROM w
WHERE rn = 1 AND length(bid) <= 64 AND coalesce(length(pid), 0) <= 64 AND coalesce(length(fid), 0) <= 64
  AND coalesce(length(pp), 0) <= 64 AND coalesce(length(ph), 0) <= 64 AND coalesce(length(st), 0) <= 32
  AND coalesce(length(seat), 0) <= 16 AND coalesce(length(nm), 0) <= 255
"""

BOOKING_SURVIVORSHIP_SQL = _BOOKING_CANDIDATES + """
SELECT bid AS booking_id, group_size::BIGINT AS group_size, source_file AS winner_source_file,
       source_row_num AS winner_source_row_num, st AS winner_status
FROM w WHERE rn = 1
"""

DIM_FLIGHTS_SQL = f"""
WITH cf AS ({CLEAN_FLIGHTS_SQL}),
     s AS (SELECT avg(CAST(duration_minutes AS DOUBLE)) AS m, stddev_pop(CAST(duration_minutes AS DOUBLE)) AS sd FROM cf)
SELECT flight_id, airline, source, destination, departure_time, arrival_time, duration_minutes,
       CASE WHEN CAST(duration_minutes AS DOUBLE) < m - 2 * sd OR CAST(duration_minutes AS DOUBLE) > m + 2 * sd
            THEN 1 ELSE 0 END AS duration_anomaly_flag,
       CASE WHEN CAST(duration_minutes AS DOUBLE) < m - 2 * sd OR CAST(duration_minutes AS DOUBLE) > m + 2 * sd
            THEN 'DURATION_OUTLIER' END AS duration_anomaly_reason,
       CAST(departure_time AS DATE) AS flight_date, source || '->' || destination AS route
FROM cf, s
"""

DURATION_ANOMALY_STATS_SQL = f"""
WITH d AS ({DIM_FLIGHTS_SQL})
SELECT count(*)::BIGINT AS total_flights, count(duration_minutes)::BIGINT AS flights_with_duration,
       avg(CAST(duration_minutes AS DOUBLE)) AS mean_minutes, stddev_pop(CAST(duration_minutes AS DOUBLE)) AS stddev_minutes,
       avg(CAST(duration_minutes AS DOUBLE)) - 2 * stddev_pop(CAST(duration_minutes AS DOUBLE)) AS lower_threshold,
       avg(CAST(duration_minutes AS DOUBLE)) + 2 * stddev_pop(CAST(duration_minutes AS DOUBLE)) AS upper_threshold,
       coalesce(sum(duration_anomaly_flag), 0)::BIGINT AS anomaly_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * coalesce(sum(duration_anomaly_flag), 0) / count(*), 4) END
         AS anomaly_percent
FROM d
"""

KPI_FLIGHT_TRAFFIC_SQL = f"""
WITH d AS ({DIM_FLIGHTS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS dimension, {c} AS value, count(*)::BIGINT AS flights FROM d GROUP BY {c}"
    for c in ("airline", "route", "source", "destination"))

KPI_AVERAGE_DURATION_SQL = f"""
WITH d AS ({DIM_FLIGHTS_SQL})
SELECT airline, false AS is_total, count(*)::BIGINT AS flights, avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM d GROUP BY airline
UNION ALL
SELECT NULL, true, count(*)::BIGINT, avg(CAST(duration_minutes AS DOUBLE)) FROM d
"""

_AGE_GROUP = ("CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age < 18 THEN 'UNDER_18' WHEN age <= 35 THEN '18_35' "
              "WHEN age <= 55 THEN '36_55' ELSE '56_PLUS' END")

DIM_PASSENGERS_SQL = f"""
WITH cp AS ({CLEAN_PASSENGERS_SQL})
SELECT passenger_id, age, {_AGE_GROUP} AS age_group, gender, date_of_birth FROM cp
"""

KPI_PASSENGERS_BY_AGE_GROUP_SQL = f"""
WITH dp AS ({DIM_PASSENGERS_SQL})
SELECT age_group, count(DISTINCT passenger_id)::BIGINT AS passengers FROM dp GROUP BY age_group
"""


_ROWS_PER_FILE = "\nUNION ALL\n".join(
    f"SELECT source_file, {i} AS o, count(*) AS n FROM (SELECT DISTINCT source_file, source_row_num FROM {t}) GROUP BY 1"
    for i, t in enumerate(("flights", "bookings", "passengers")))

# CLEAN payments with generated payment ids left NULL: the generated ids hash
# the batch id, whose form belongs to the landing code, so only the rows,
# amounts, methods and flags are stated here (used by tests, not registered).
CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL = f"""
WITH cnt AS ({_ROWS_PER_FILE}),
     prior AS (SELECT source_file, sum(ceil(n / 200.0)) AS before FROM cnt GROUP BY 1),
     pos AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY source_row_num) AS position
             FROM (SELECT DISTINCT * FROM payments)),
     b AS (SELECT pos.*, coalesce(prior.before, 0) + floor((position - 1) / 200) + 1 AS batch_number
           FROM pos LEFT JOIN prior USING (source_file)),
     t AS (SELECT *, {clean("payment_id")} AS pid, {clean("booking_id")} AS bid, {clean("amount")} AS amt,
                  {clean("payment_method")} AS m FROM b),
     cb AS ({CLEAN_BOOKINGS_SQL}),
     fr AS (SELECT fid, route FROM (
              SELECT {clean("flight_id")} AS fid, source || '->' || destination AS route,
                     row_number() OVER (PARTITION BY {clean("flight_id")} ORDER BY source_file DESC, source_row_num DESC) AS rn
              FROM (SELECT DISTINCT * FROM flights) WHERE {clean("flight_id")} IS NOT NULL) WHERE rn = 1),
     lv AS (SELECT t.*, {num("amt")} AS x,
                   CASE WHEN {num("amt")} IS NOT NULL THEN CAST(CAST(amt AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) END AS u,
                   cb.flight_id AS f, fr.route AS r
            FROM t LEFT JOIN cb ON cb.booking_id = t.bid LEFT JOIN fr ON fr.fid = cb.flight_id),
     fm AS (SELECT f, sum(u) AS su, count(u) AS n FROM lv WHERE f IS NOT NULL AND u IS NOT NULL GROUP BY f),
     rm AS (SELECT r, sum(u) AS su, count(u) AS n FROM lv WHERE r IS NOT NULL AND u IS NOT NULL GROUP BY r),
     gm AS (SELECT sum(u) AS su, count(u) AS n FROM lv WHERE u IS NOT NULL),
     mode AS (SELECT m FROM (SELECT m, count(*) AS n FROM t WHERE m IS NOT NULL GROUP BY m) ORDER BY n DESC, m ASC LIMIT 1),
     linked AS (SELECT lv.*, coalesce(fm.su, rm.su, gm.su) AS su, coalesce(fm.n, rm.n, gm.n) AS sn,
                       CASE WHEN pid IS NOT NULL THEN 'given:' || pid
                            ELSE 'made:' || bid || '|' || coalesce(amount, 'None') || '|' || coalesce(payment_method, 'None')
                                 || '|' || CAST(batch_number AS VARCHAR) END AS claim
                FROM lv LEFT JOIN fm ON fm.f = lv.f LEFT JOIN rm ON rm.r = lv.r, gm WHERE bid IS NOT NULL),
     c AS (SELECT *, row_number() OVER (PARTITION BY claim ORDER BY source_file, source_row_num) AS rn FROM linked)
SELECT pid AS payment_id, bid AS booking_id,
       CASE WHEN x IS NOT NULL THEN CAST(amt AS DECIMAL(12, 2))
            -- exact mean in 1e-8 units, rounded half away from zero to cents (1e6 units)
            WHEN sn > 0 THEN CAST(sign(su) * ((2 * abs(su) + sn * 1000000) // (2 * sn * 1000000)) AS DECIMAL(38, 0))
                             / 100 END::DECIMAL(12, 2) AS amount,
       coalesce(m, (SELECT m FROM mode)) AS payment_method, pid IS NULL AS source_key_missing, source_file, source_row_num
FROM c
WHERE rn = 1 AND coalesce(length(pid), 0) <= 128 AND length(bid) <= 64 AND coalesce(length(coalesce(m, (SELECT m FROM mode))), 0) <= 64
"""


BOOKING_PAYMENT_SUMMARY_SQL = f"""
WITH cb AS ({CLEAN_BOOKINGS_SQL}),
     cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL}),
     agg AS (SELECT booking_id, count(*) AS n, sum(amount) AS total,
                    string_agg(DISTINCT payment_method, ', ' ORDER BY payment_method) AS methods
             FROM cp GROUP BY booking_id)
SELECT cb.booking_id, coalesce(n, 0)::BIGINT AS payment_count,
       coalesce(total, 0)::DECIMAL(14, 2) AS total_payment_amount, methods AS payment_method_summary,
       CASE WHEN coalesce(n, 0) = 0 THEN 'UNPAID' WHEN n = 1 THEN 'SINGLE_PAYMENT' ELSE 'MULTIPLE_PAYMENTS' END
         AS payment_category
FROM cb LEFT JOIN agg USING (booking_id)
"""

FACT_BOOKINGS_SQL = f"""
WITH cb AS ({CLEAN_BOOKINGS_SQL}),
     df AS ({DIM_FLIGHTS_SQL}),
     dp AS ({DIM_PASSENGERS_SQL}),
     s AS ({BOOKING_PAYMENT_SUMMARY_SQL})
SELECT cb.booking_id, cb.passenger_id, cb.flight_id, df.airline, df.source, df.destination, cb.booking_date,
       CAST(year(cb.booking_date) AS INTEGER) AS booking_year, CAST(month(cb.booking_date) AS INTEGER) AS booking_month,
       strftime(cb.booking_date, '%B') AS booking_month_name, CAST(day(cb.booking_date) AS INTEGER) AS booking_day,
       cb.status, cb.seat_number, df.departure_time, df.arrival_time, df.duration_minutes, df.flight_date, df.route,
       dp.age_group AS passenger_age_group, s.payment_count, s.total_payment_amount, s.payment_method_summary,
       s.payment_category, CASE WHEN df.flight_id IS NOT NULL THEN 'MATCHED' ELSE 'UNMATCHED_FLIGHT' END AS flight_match_status
FROM cb LEFT JOIN df ON df.flight_id = cb.flight_id LEFT JOIN dp ON dp.passenger_id = cb.passenger_id
JOIN s ON s.booking_id = cb.booking_id
"""

_MONEY = "coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2)"

KPI_REVENUE_BY_PAYMENT_CATEGORY_SQL = f"""
WITH s AS ({BOOKING_PAYMENT_SUMMARY_SQL})
SELECT payment_category, count(*)::BIGINT AS bookings, {_MONEY} AS revenue FROM s GROUP BY payment_category
"""

KPI_DAILY_TREND_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL})
SELECT booking_date, count(DISTINCT booking_id)::BIGINT AS bookings, {_MONEY} AS revenue FROM f GROUP BY booking_date
"""

KPI_BOOKINGS_BY_AIRLINE_SQL, KPI_BOOKINGS_BY_ROUTE_SQL, KPI_BOOKINGS_BY_STATUS_SQL = (
    f"""
WITH f AS ({FACT_BOOKINGS_SQL})
SELECT {c}, count(DISTINCT booking_id)::BIGINT AS bookings, {_MONEY} AS revenue FROM f GROUP BY {c}
""" for c in ("airline", "route", "status"))

KPI_TOP_ROUTES_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}),
     r AS (SELECT route, count(DISTINCT booking_id) AS bookings FROM f WHERE route IS NOT NULL GROUP BY route)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, route ASC) AS INTEGER) AS position, route, bookings::BIGINT AS bookings
FROM r ORDER BY bookings DESC, route ASC LIMIT 10
"""

KPI_HEADLINE_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}),
     s AS ({BOOKING_PAYMENT_SUMMARY_SQL}),
     dp AS ({DIM_PASSENGERS_SQL}),
     df AS ({DIM_FLIGHTS_SQL}),
     m AS (SELECT (SELECT count(DISTINCT booking_id) FROM f) AS b, (SELECT count(DISTINCT passenger_id) FROM dp) AS p,
                  (SELECT count(DISTINCT flight_id) FROM df) AS fl,
                  (SELECT coalesce(sum(total_payment_amount), 0) FROM s)::DECIMAL(24, 2) AS rev)
SELECT b::BIGINT AS total_bookings, p::BIGINT AS total_passengers, fl::BIGINT AS total_flights,
       fl::BIGINT AS validated_flights, rev AS total_revenue,
       CASE WHEN b = 0 THEN 0 ELSE round(rev / b, 2) END::DECIMAL(24, 2) AS average_booking_value,
       CASE WHEN p = 0 THEN 0 ELSE round(rev / p, 2) END::DECIMAL(24, 2) AS revenue_per_passenger
FROM m
"""

KPI_CALENDAR_ROLLUP_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}),
     p AS (SELECT CAST(year(booking_date) AS INTEGER) AS y, CAST(quarter(booking_date) AS INTEGER) AS q,
                  CAST(month(booking_date) AS INTEGER) AS mo, CAST(day(booking_date) AS INTEGER) AS d,
                  booking_id, total_payment_amount FROM f)
SELECT 'day' AS level, y AS year, q AS quarter_number, mo AS month_number, d AS day,
       count(DISTINCT booking_id)::BIGINT AS bookings, {_MONEY} AS revenue FROM p GROUP BY y, q, mo, d
UNION ALL SELECT 'month', y, q, mo, NULL, count(DISTINCT booking_id)::BIGINT, {_MONEY} FROM p GROUP BY y, q, mo
UNION ALL SELECT 'quarter', y, q, NULL, NULL, count(DISTINCT booking_id)::BIGINT, {_MONEY} FROM p GROUP BY y, q
UNION ALL SELECT 'year', y, NULL, NULL, NULL, count(DISTINCT booking_id)::BIGINT, {_MONEY} FROM p GROUP BY y
UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, count(DISTINCT booking_id)::BIGINT, {_MONEY} FROM p
"""


KPI_SLICED_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}),
     dp AS ({DIM_PASSENGERS_SQL}),
     df AS ({DIM_FLIGHTS_SQL}),
     m AS (SELECT count(DISTINCT booking_id) AS b, coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2) AS rev FROM f)
SELECT b::BIGINT AS bookings, rev AS revenue,
       CASE WHEN b = 0 THEN 0 ELSE round(rev / b, 2) END::DECIMAL(24, 2) AS average_booking_value,
       (SELECT count(DISTINCT passenger_id) FROM dp)::BIGINT AS passengers,
       (SELECT count(DISTINCT flight_id) FROM df)::BIGINT AS flights
FROM m
"""

DATE_DIMENSION_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}),
     b AS (SELECT min(booking_date) AS lo, max(booking_date) AS hi FROM f),
     d AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE)
                  AS calendar_date FROM b WHERE lo IS NOT NULL)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month_number,
       strftime(calendar_date, '%B') AS month_name, CAST(quarter(calendar_date) AS INTEGER) AS quarter_number,
       'Qtr ' || quarter(calendar_date) AS quarter_label, CAST(day(calendar_date) AS INTEGER) AS day
FROM d
"""

GOLD_INTEGRITY_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL}),
     s AS ({BOOKING_PAYMENT_SUMMARY_SQL}),
     f AS ({FACT_BOOKINGS_SQL}),
     df AS ({DIM_FLIGHTS_SQL}),
     dp AS ({DIM_PASSENGERS_SQL}),
     v AS (SELECT
       (SELECT count(*) FROM (SELECT flight_id FROM df GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT passenger_id FROM dp GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT booking_id FROM s GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT booking_id FROM f GROUP BY 1 HAVING count(*) > 1)) AS dup,
       (SELECT count(*) FROM df WHERE duration_anomaly_flag = 1 AND (flight_id IS NULL
          OR flight_id IN (SELECT flight_id FROM df GROUP BY 1 HAVING count(*) > 1))) AS anomaly,
       (SELECT count(*) FROM (SELECT booking_id FROM cp GROUP BY 1 HAVING count(*) > 1)) AS multi_expected,
       (SELECT count(*) FROM s WHERE payment_category = 'MULTIPLE_PAYMENTS') AS multi_actual,
       (SELECT coalesce(sum(amount), 0) FROM cp) AS money_expected,
       (SELECT coalesce(sum(total_payment_amount), 0) FROM s) AS money_actual,
       (SELECT count(*) FROM f WHERE flight_match_status = 'UNMATCHED_FLIGHT') AS unmatched)
SELECT 'duplicate_keys' AS check_name, 0::DECIMAL(20, 2) AS expected, dup::DECIMAL(20, 2) AS actual,
       CASE WHEN dup = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM v
UNION ALL SELECT 'anomaly_flight_ids', 0, anomaly, CASE WHEN anomaly = 0 THEN 'PASS' ELSE 'FAIL' END FROM v
UNION ALL SELECT 'multi_payment_groups', multi_expected, multi_actual,
       CASE WHEN multi_expected = multi_actual THEN 'PASS' ELSE 'FAIL' END FROM v
UNION ALL SELECT 'money_total', money_expected, money_actual,
       CASE WHEN money_expected = money_actual THEN 'PASS' ELSE 'FAIL' END FROM v
UNION ALL SELECT 'unmatched_facts', NULL, unmatched, 'INFO' FROM v
"""

VALIDATE_PAYMENTS_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL}),
     cb AS ({CLEAN_BOOKINGS_SQL}),
     g AS (SELECT booking_id, count(*) AS n FROM cp WHERE booking_id IS NOT NULL GROUP BY 1),
     v AS (SELECT
       (SELECT count(*) FROM cp) AS total_clean_payment_rows,
       (SELECT count(*) FROM cb WHERE booking_id NOT IN (SELECT booking_id FROM g)) AS bookings_with_zero_payment_rows,
       (SELECT count(*) FROM cb JOIN g USING (booking_id) WHERE n = 1) AS bookings_with_one_payment_row,
       (SELECT count(*) FROM g WHERE n > 1) AS bookings_with_multiple_payment_rows,
       (SELECT coalesce(sum(n), 0) FROM g WHERE n > 1) AS payment_rows_belonging_to_multiple_payment_bookings,
       (SELECT count(*) FROM cp WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM cb))
         AS orphan_booking_references,
       (SELECT count(*) FROM cp WHERE {clean("booking_id")} IS NULL) AS missing_booking_id_payments,
       (SELECT count(*) FROM cp WHERE amount IS NULL) AS invalid_or_non_numeric_amount_values,
       (SELECT count(*) FROM cp WHERE amount = 0) AS zero_amounts,
       (SELECT count(*) FROM cp WHERE amount < 0) AS negative_amounts)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS check_name, {c}::BIGINT AS value, 'INFO' AS severity FROM v" for c in (
        "total_clean_payment_rows", "bookings_with_zero_payment_rows", "bookings_with_one_payment_row",
        "bookings_with_multiple_payment_rows", "payment_rows_belonging_to_multiple_payment_bookings",
        "orphan_booking_references", "missing_booking_id_payments", "invalid_or_non_numeric_amount_values",
        "zero_amounts", "negative_amounts"))

VALIDATE_ROUTE_OUTLIERS_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL}),
     cb AS ({CLEAN_BOOKINGS_SQL}),
     cf AS ({CLEAN_FLIGHTS_SQL}),
     j AS (SELECT cf.source, cf.destination, CAST(cp.amount AS DOUBLE) AS a FROM cp
           JOIN cb ON cb.booking_id = cp.booking_id JOIN cf ON cf.flight_id = cb.flight_id WHERE cp.amount IS NOT NULL),
     s AS (SELECT source, destination, count(*) AS payment_rows, avg(a) AS mean_amount, stddev_pop(a) AS sd
           FROM j GROUP BY source, destination)
SELECT s.source, s.destination, s.payment_rows::BIGINT AS payment_rows, s.mean_amount, s.sd AS stddev_amount,
       (SELECT count(*) FROM j WHERE j.source = s.source AND j.destination = s.destination
          AND j.a > s.mean_amount + 3 * s.sd)::BIGINT AS outlier_rows
FROM s
"""


def _ref_rel(child: str, fk: str, parent: str, pk: str, name: str) -> str:
    return f"""
SELECT '{name}' AS relationship,
       (SELECT count(*) FROM {child} c JOIN {parent} p ON p.{pk} = c.{fk})::BIGINT AS matched_rows,
       (SELECT count(*) FROM {child} c WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT {pk} FROM {parent}
          WHERE {pk} IS NOT NULL))::BIGINT AS orphan_rows,
       (SELECT count(*) FROM {child} WHERE {fk} IS NULL)::BIGINT AS missing_rows"""


VALIDATE_RELATIONSHIPS_SQL = f"""
WITH cb AS ({CLEAN_BOOKINGS_SQL}), cf AS ({CLEAN_FLIGHTS_SQL}), cpa AS ({CLEAN_PASSENGERS_SQL}),
     cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL})
{_ref_rel("cb", "flight_id", "cf", "flight_id", "bookings.flight_id->flights")}
UNION ALL
{_ref_rel("cb", "passenger_id", "cpa", "passenger_id", "bookings.passenger_id->passengers")}
UNION ALL
{_ref_rel("cp", "booking_id", "cb", "booking_id", "payments.booking_id->bookings")}
"""


def _check_rows(names_and_exprs, severity: str = "'INFO'") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS check_name, ({e})::BIGINT AS value, {severity} AS severity"
                                for n, e in names_and_exprs)


_PHONE_BAD = "({c} IS NOT NULL AND (length({c}) < 7 OR regexp_matches({c}, '[^+0-9 ()-]')))"

VALIDATE_BOOKINGS_SQL = f"""
WITH cb AS ({CLEAN_BOOKINGS_SQL})
""" + _check_rows([
    ("missing_booking_id", f"SELECT count(*) FROM cb WHERE {clean('booking_id')} IS NULL"),
    ("duplicate_booking_id_groups", "SELECT count(*) FROM (SELECT booking_id FROM cb GROUP BY 1 HAVING count(*) > 1)"),
    ("invalid_booking_dates", "SELECT count(*) FROM cb WHERE booking_date IS NULL"),
    ("unexpected_status_values", f"SELECT count(*) FROM cb WHERE {clean('status')} IS NULL OR upper(status) NOT IN "
                                 "('CONFIRMED', 'CANCELLED', 'PENDING')"),
    ("passport_conflicts", f"SELECT count(*) FROM (SELECT passport_number FROM cb WHERE {clean('passport_number')} IS NOT NULL "
                           "AND passenger_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT passenger_id) > 1)"),
    ("seat_conflicts", "SELECT count(*) FROM (SELECT flight_id, seat_number FROM cb WHERE flight_id IS NOT NULL AND "
                       "seat_number IS NOT NULL AND passenger_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT passenger_id) > 1)"),
    ("emergency_contact_format_candidates",
     f"SELECT count(*) FROM cb WHERE {_PHONE_BAD.format(c='emergency_contact_phone')}"),
])

VALIDATE_PASSENGERS_SQL = f"""
WITH cp AS ({CLEAN_PASSENGERS_SQL})
""" + _check_rows([
    ("missing_passenger_id", f"SELECT count(*) FROM cp WHERE {clean('passenger_id')} IS NULL"),
    ("duplicate_passenger_id_groups", "SELECT count(*) FROM (SELECT passenger_id FROM cp GROUP BY 1 HAVING count(*) > 1)"),
    ("invalid_age", "SELECT count(*) FROM cp WHERE age IS NULL OR age < 0 OR age > 120"),
    ("invalid_gender_candidates", "SELECT count(*) FROM cp WHERE gender IS NOT NULL AND upper(gender) NOT IN ('M', 'F')"),
    ("invalid_email_candidates", "SELECT count(*) FROM cp WHERE email IS NOT NULL AND (strpos(email, '@') = 0 OR "
                                 "strpos(substr(email, strpos(email, '@') + 2), '.') = 0)"),
    ("invalid_phone_candidates", f"SELECT count(*) FROM cp WHERE {_PHONE_BAD.format(c='phone')}"),
    ("invalid_aadhaar_candidates", "SELECT count(*) FROM cp WHERE aadhaar_id IS NOT NULL AND NOT regexp_full_match(aadhaar_id, '[0-9]{12}')"),
    ("invalid_date_of_birth", "SELECT count(*) FROM cp WHERE date_of_birth IS NULL OR date_of_birth > DATE '2026-01-01'"),
])

VALIDATE_FLIGHTS_SQL = f"""
WITH cf AS ({CLEAN_FLIGHTS_SQL}),
     amb AS (SELECT substr(flight_id, 1, 2) AS p FROM (SELECT DISTINCT * FROM flights) WHERE {clean("flight_id")} IS NOT NULL
             GROUP BY 1 HAVING count(DISTINCT {clean("airline")}) > 1),
     v AS (SELECT (SELECT count(*) FROM amb) AS amb, (SELECT count(*) FROM airport_reference WHERE active) AS ap)
""" + _check_rows([
    ("missing_flight_id", f"SELECT count(*) FROM cf WHERE {clean('flight_id')} IS NULL"),
    ("missing_airline", f"SELECT count(*) FROM cf WHERE {clean('airline')} IS NULL"),
    ("duplicate_flight_id_groups", "SELECT count(*) FROM (SELECT flight_id FROM cf GROUP BY 1 HAVING count(*) > 1)"),
    ("invalid_timestamps", "SELECT count(*) FROM cf WHERE departure_time IS NULL OR arrival_time IS NULL"),
    ("arrival_before_departure", "SELECT count(*) FROM cf WHERE arrival_time < departure_time"),
    ("duration_over_12_hours", "SELECT count(*) FROM cf WHERE duration_minutes > 720"),
    ("missing_source_or_destination", f"SELECT count(*) FROM cf WHERE {clean('source')} IS NULL OR {clean('destination')} IS NULL"),
    ("same_source_destination", "SELECT count(*) FROM cf WHERE source = destination"),
]) + """
UNION ALL SELECT 'ambiguous_prefixes', amb::BIGINT, CASE WHEN amb > 0 THEN 'WARNING' ELSE 'INFO' END FROM v
UNION ALL SELECT 'active_airport_lookup_rows', ap::BIGINT, CASE WHEN ap = 0 THEN 'WARNING' ELSE 'INFO' END FROM v
"""


def _payload(entity: str) -> str:
    return "to_json({" + ", ".join(f"'{c}': {c}" for c in SHEET_COLUMNS[entity]) + "})"


def _quarantined(entity: str, key: str) -> str:
    return (f"SELECT '{entity}' AS entity, source_file, source_row_num, {key} AS record_identifier, category AS issue_category, "
            f"CASE WHEN category IN ({{review}}) THEN 'review' WHEN category IN ({{info}}) THEN 'info' ELSE 'error' END "
            f"AS severity, 'quarantined' AS status, payload AS original_payload FROM q_{entity} WHERE category IS NOT NULL")


_QUARANTINE_CTES = f"""
f0 AS (SELECT source_file, source_row_num, {_payload("flights")} AS payload, {clean("flight_id")} AS fid,
              {clean("airline")} AS al, upper({clean("source")}) AS s, upper({clean("destination")}) AS d,
              {ts(clean("departure_time"))} AS dep, {ts(clean("arrival_time"))} AS arr
       FROM (SELECT DISTINCT * FROM flights)),
lk AS (SELECT upper(airline_prefix) AS p, min(airline_name) AS name FROM airline_prefix_reference WHERE active GROUP BY 1),
f1 AS (SELECT f0.*, row_number() OVER (PARTITION BY fid ORDER BY source_file, source_row_num) AS rn,
              coalesce(al, lk.name) AS airline
       FROM f0 LEFT JOIN lk ON lk.p = upper(substr(fid, 1, 2))),
q_flights AS (SELECT *, CASE
    WHEN fid IS NULL THEN 'invalid_critical_identifier'
    WHEN rn > 1 THEN 'flight_id_collision'
    WHEN airline IS NULL THEN 'missing_airline'
    WHEN dep IS NULL OR arr IS NULL OR arr < dep OR epoch(arr) - epoch(dep) > 720 * 60 THEN 'invalid_flight_time'
    WHEN s IS NULL OR d IS NULL THEN 'missing_airport'
    WHEN length(s) <> 3 OR length(d) <> 3 OR length(airline) > 128 OR length(fid) > 64 THEN 'contract_violation'
  END AS category FROM f1),
p0 AS (SELECT source_file, source_row_num, {_payload("passengers")} AS payload, {clean("passenger_id")} AS pid,
              {num(clean("age"))} AS a, {clean("date_of_birth")} AS dob_t, {dt(clean("date_of_birth"))} AS dob,
              {clean("first_name")} AS fn, {clean("last_name")} AS ln, lower({clean("email")}) AS em, {clean("email")} AS em_t,
              {clean("gender")} AS g, {clean("phone")} AS ph, {clean("aadhaar_id")} AS ad
       FROM (SELECT DISTINCT * FROM passengers)),
p1 AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY source_file, source_row_num) AS rn FROM p0),
q_passengers AS (SELECT *, CASE
    WHEN pid IS NULL OR rn > 1 THEN 'invalid_or_duplicate_passenger_id'
    WHEN a IS NULL OR a < 0 OR a > 120 THEN 'invalid_age'
    WHEN dob_t IS NOT NULL AND dob IS NULL THEN 'invalid_date_of_birth'
    WHEN length(fn) > 128 OR length(ln) > 128 OR length(em) > 320 OR length(g) > 32 OR length(ph) > 64
         OR length(ad) > 64 THEN 'contract_violation'
  END AS category FROM p1),
b0 AS (SELECT *, {_payload("bookings")} AS payload,
              row_number() OVER (PARTITION BY {", ".join(_BK)} ORDER BY source_file, source_row_num) AS copy_rn,
              ({" AND ".join(f"{clean(c)} IS NULL" for c in _BK)}) AS blank,
              {clean("booking_id")} AS bid, {dt(clean("booking_date"))} AS bd, {clean("status")} AS st
       FROM (SELECT DISTINCT * FROM bookings)),
paid AS (SELECT DISTINCT {clean("booking_id")} AS k FROM payments WHERE {clean("booking_id")} IS NOT NULL),
b1 AS (SELECT *, (NOT blank AND copy_rn = 1 AND bid IS NOT NULL AND bd IS NOT NULL) AS cand,
              CASE WHEN upper(st) = 'CANCELLED' THEN 2 WHEN upper(st) = 'CONFIRMED' AND bid IN (SELECT k FROM paid) THEN 1
                   ELSE 0 END AS pr FROM b0),
b2 AS (SELECT *, CASE WHEN cand THEN row_number() OVER (PARTITION BY cand, bid
                      ORDER BY bd DESC, pr DESC, source_file DESC, source_row_num DESC) END AS wrn FROM b1),
q_bookings AS (SELECT *, CASE
    WHEN blank OR copy_rn > 1 THEN 'excluded_booking_record'
    WHEN bid IS NULL OR bd IS NULL THEN 'invalid_booking_record'
    WHEN wrn > 1 THEN 'booking_id_conflict'
    WHEN length(bid) > 64 OR length({clean("passenger_id")}) > 64 OR length({clean("flight_id")}) > 64
         OR length(upper({clean("passport_number")})) > 64 OR length({clean("emergency_contact_phone")}) > 64
         OR length(st) > 32 OR length({clean("seat_number")}) > 16 OR length({clean("emergency_contact_name")}) > 255
         THEN 'contract_violation'
  END AS category FROM b2),
cnt AS ({_ROWS_PER_FILE}),
prior AS (SELECT source_file, sum(ceil(n / 200.0)) AS before FROM cnt GROUP BY 1),
y0 AS (SELECT *, {_payload("payments")} AS payload,
              row_number() OVER (PARTITION BY source_file ORDER BY source_row_num) AS position
       FROM (SELECT DISTINCT * FROM payments)),
y1 AS (SELECT y0.*, coalesce(prior.before, 0) + floor((position - 1) / 200) + 1 AS batch_number,
              {clean("payment_id")} AS pay_id, {clean("booking_id")} AS bid, {clean("amount")} AS amt,
              {clean("payment_method")} AS m
       FROM y0 LEFT JOIN prior USING (source_file)),
mode AS (SELECT m FROM (SELECT m, count(*) AS n FROM y1 WHERE m IS NOT NULL GROUP BY m) ORDER BY n DESC, m ASC LIMIT 1),
y2 AS (SELECT *, CASE WHEN bid IS NULL THEN NULL WHEN pay_id IS NOT NULL THEN 'given:' || pay_id
                      ELSE 'made:' || bid || '|' || coalesce(amount, 'None') || '|' || coalesce(payment_method, 'None')
                           || '|' || CAST(batch_number AS VARCHAR) END AS claim FROM y1),
y3 AS (SELECT *, CASE WHEN claim IS NOT NULL THEN row_number() OVER (PARTITION BY claim ORDER BY source_file, source_row_num)
                 END AS crn FROM y2),
q_payments AS (SELECT *, CASE
    WHEN bid IS NULL THEN 'unlinked_payment'
    WHEN crn > 1 THEN 'duplicate_payment_id'
    WHEN length(pay_id) > 128 OR length(bid) > 64 OR length(coalesce(m, (SELECT m FROM mode))) > 64
         OR ({num("amt")} IS NOT NULL AND TRY_CAST(amt AS DECIMAL(12, 2)) IS NULL) THEN 'contract_violation'
  END AS category FROM y3)
"""

QUARANTINE_ROUTING_SQL = ("WITH\n" + _QUARANTINE_CTES + f"""
{_quarantined("flights", "fid")}
UNION ALL {_quarantined("passengers", "pid")}
UNION ALL {_quarantined("bookings", "bid")}
UNION ALL {_quarantined("payments", "pay_id")}
""").replace("{review}", "'invalid_critical_identifier', 'flight_id_collision', 'invalid_flight_time', "
           "'booking_id_conflict', 'unlinked_payment'").replace("{info}", "'excluded_booking_record'")


_RAW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, count(*) AS raw_rows FROM (SELECT DISTINCT source_file, source_row_num FROM {e}) "
    f"WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$')"
    for e in ("flights", "bookings", "passengers", "payments"))

_CLEAN_COUNTS = f"""
SELECT 'flights' AS entity, count(*) AS clean_rows FROM ({CLEAN_FLIGHTS_SQL})
UNION ALL SELECT 'bookings', count(*) FROM ({CLEAN_BOOKINGS_SQL})
UNION ALL SELECT 'passengers', count(*) FROM ({CLEAN_PASSENGERS_SQL})
UNION ALL SELECT 'payments', count(*) FROM ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL})
"""

LAYER_RECONCILIATION_SQL = f"""
WITH r AS ({_RAW_COUNTS}), c AS ({_CLEAN_COUNTS}),
     q AS (SELECT entity, count(*) AS quarantine_rows FROM ({QUARANTINE_ROUTING_SQL}) GROUP BY entity)
SELECT r.entity, r.raw_rows::BIGINT AS raw_rows, coalesce(c.clean_rows, 0)::BIGINT AS clean_rows,
       coalesce(q.quarantine_rows, 0)::BIGINT AS quarantine_rows,
       (r.raw_rows - coalesce(c.clean_rows, 0))::BIGINT AS raw_minus_clean,
       (coalesce(c.clean_rows, 0) + coalesce(q.quarantine_rows, 0))::BIGINT AS clean_plus_quarantine
FROM r LEFT JOIN c USING (entity) LEFT JOIN q USING (entity)
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT entity, issue_category, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE original_payload IS NULL)::BIGINT AS untraceable_rows
FROM ({QUARANTINE_ROUTING_SQL}) GROUP BY entity, issue_category
"""

VALIDATE_ROW_COUNTS_SQL = f"""
WITH r AS ({_RAW_COUNTS}), c AS ({_CLEAN_COUNTS})
SELECT r.entity, r.raw_rows::BIGINT AS raw_rows, r.raw_rows::BIGINT AS expected_rows, 'PASS' AS status,
       coalesce(c.clean_rows, 0)::BIGINT AS clean_rows
FROM r LEFT JOIN c USING (entity)
"""


_EVENTS = f"""
cbk AS (SELECT booking_id, flight_id FROM ({CLEAN_BOOKINGS_SQL})),
fr AS (SELECT fid, route FROM (
         SELECT {clean("flight_id")} AS fid, source || '->' || destination AS route,
                row_number() OVER (PARTITION BY {clean("flight_id")} ORDER BY source_file DESC, source_row_num DESC) AS r
         FROM (SELECT DISTINCT * FROM flights) WHERE {clean("flight_id")} IS NOT NULL) WHERE r = 1),
lv AS (SELECT q_payments.*, cbk.flight_id AS mf, fr.route AS mr, {num("amt")} AS x
       FROM q_payments LEFT JOIN cbk ON cbk.booking_id = q_payments.bid LEFT JOIN fr ON fr.fid = cbk.flight_id),
fm AS (SELECT DISTINCT mf FROM lv WHERE mf IS NOT NULL AND x IS NOT NULL),
rm AS (SELECT DISTINCT mr FROM lv WHERE mr IS NOT NULL AND x IS NOT NULL),
events AS (
  SELECT 'flights' AS entity, 'FLIGHT_AIRLINE_PREFIX' AS rule_identifier, 'impute' AS action FROM q_flights
  WHERE fid IS NOT NULL AND rn = 1 AND al IS NULL AND airline IS NOT NULL
  UNION ALL
  SELECT 'passengers', 'PASSENGER_EMAIL_CASE', 'normalize' FROM q_passengers
  WHERE category IS NULL AND em_t IS NOT NULL AND em_t <> em
  UNION ALL
  SELECT 'bookings', 'BOOKING_PASSPORT_CASE', 'normalize' FROM q_bookings
  WHERE cand AND {clean("passport_number")} IS NOT NULL AND {clean("passport_number")} <> upper({clean("passport_number")})
  UNION ALL
  SELECT 'bookings', 'BOOKING_CONFLICT_SELECTION', 'select'
  FROM (SELECT *, count(*) OVER (PARTITION BY cand, bid) AS gs FROM q_bookings) WHERE cand AND wrn = 1 AND gs > 1
  UNION ALL
  SELECT 'payments', CASE WHEN mf IN (SELECT mf FROM fm) THEN 'PAYMENT_AMOUNT_FLIGHT_MEAN'
                          WHEN mr IN (SELECT mr FROM rm) THEN 'PAYMENT_AMOUNT_ROUTE_MEAN'
                          ELSE 'PAYMENT_AMOUNT_GLOBAL_MEAN' END, 'impute'
  FROM lv WHERE category IS NULL AND x IS NULL AND (SELECT count(x) FROM lv) > 0
  UNION ALL
  SELECT 'payments', 'PAYMENT_SURROGATE_KEY', 'generate' FROM q_payments WHERE category IS NULL AND pay_id IS NULL
  UNION ALL
  SELECT 'payments', 'PAYMENT_METHOD_BATCH_MODE', 'impute' FROM q_payments
  WHERE category IS NULL AND m IS NULL AND (SELECT m FROM mode) IS NOT NULL)"""

AUDIT_SUMMARY_SQL = ("WITH\n" + _QUARANTINE_CTES + ",\n" + _EVENTS + """
SELECT entity, rule_identifier, action, count(*)::BIGINT AS events FROM events GROUP BY entity, rule_identifier, action
""")

CLEAN_RUN_SQL = ("WITH\n" + _QUARANTINE_CTES + ",\n" + _EVENTS + ",\n" + f"""
r AS ({"\nUNION ALL\n".join(f"SELECT '{e}' AS entity, count(*) AS raw_rows FROM (SELECT DISTINCT source_file, source_row_num FROM {e})" for e in ("flights", "bookings", "passengers", "payments"))}),
c AS ({_CLEAN_COUNTS}),
k AS (SELECT entity, count(*) AS corrections FROM events WHERE rule_identifier <> 'BOOKING_CONFLICT_SELECTION' GROUP BY entity)
SELECT r.entity, r.raw_rows::BIGINT AS raw_rows, coalesce(c.clean_rows, 0)::BIGINT AS clean_rows,
       (r.raw_rows - coalesce(c.clean_rows, 0))::BIGINT AS quarantined_rows, coalesce(k.corrections, 0)::BIGINT AS corrections
FROM r LEFT JOIN c USING (entity) LEFT JOIN k USING (entity)
""")


VALIDATE_KEYS_SQL = f"""
WITH cf AS ({CLEAN_FLIGHTS_SQL}), cb AS ({CLEAN_BOOKINGS_SQL}), cpa AS ({CLEAN_PASSENGERS_SQL}),
     cp AS ({CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL}),
     v AS (SELECT
       (SELECT count(*) FROM cf WHERE {clean("flight_id")} IS NULL) AS f_m,
       (SELECT count(*) FROM (SELECT flight_id FROM cf GROUP BY 1 HAVING count(*) > 1)) AS f_d,
       (SELECT count(*) FROM cb WHERE {clean("booking_id")} IS NULL) AS b_m,
       (SELECT count(*) FROM (SELECT booking_id FROM cb GROUP BY 1 HAVING count(*) > 1)) AS b_d,
       (SELECT count(*) FROM cpa WHERE {clean("passenger_id")} IS NULL) AS p_m,
       (SELECT count(*) FROM (SELECT passenger_id FROM cpa GROUP BY 1 HAVING count(*) > 1)) AS p_d,
       -- generated payment ids are left out of this statement; they hash distinct claims, so only
       -- given ids can repeat
       (SELECT count(*) FROM cp WHERE NOT source_key_missing AND {clean("payment_id")} IS NULL) AS y_m,
       (SELECT count(*) FROM (SELECT payment_id FROM cp WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS y_d,
       (SELECT count(*) FROM (SELECT booking_id FROM cb GROUP BY 1 HAVING count(DISTINCT coalesce(status, '')) > 1)) AS st)
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS check_name, {c}::BIGINT AS value, CASE WHEN {c} > 0 THEN '{bad}' ELSE 'PASS' END AS severity FROM v"
    for n, c, bad in (
        ("clean_flights_missing_key", "f_m", "FAIL"), ("clean_flights_duplicate_groups", "f_d", "FAIL"),
        ("clean_bookings_missing_key", "b_m", "FAIL"), ("clean_bookings_duplicate_groups", "b_d", "FAIL"),
        ("clean_passengers_missing_key", "p_m", "FAIL"), ("clean_passengers_duplicate_groups", "p_d", "FAIL"),
        ("clean_payments_missing_key", "y_m", "FAIL"), ("clean_payments_duplicate_groups", "y_d", "FAIL"),
        ("bookings_conflicting_states", "st", "WARNING")))

VALIDATION_VERDICT_SQL = f"""
WITH rc AS ({VALIDATE_ROW_COUNTS_SQL}), k AS ({VALIDATE_KEYS_SQL}), f AS ({VALIDATE_FLIGHTS_SQL}),
     qs AS ({QUARANTINE_SUMMARY_SQL}),
     fails AS (SELECT 'row_count:' || entity AS reason FROM rc WHERE status = 'FAIL'
               UNION ALL SELECT check_name FROM k WHERE severity = 'FAIL'),
     warns AS (SELECT check_name AS reason FROM f WHERE severity = 'WARNING'
               UNION ALL SELECT 'untraceable_rows' FROM (SELECT sum(untraceable_rows) AS u FROM qs) WHERE u > 0)
SELECT CASE WHEN (SELECT count(*) FROM fails) > 0 THEN 'FAIL' WHEN (SELECT count(*) FROM warns) > 0 THEN 'WARNING'
            ELSE 'PASS' END AS verdict,
       CASE WHEN (SELECT count(*) FROM fails) > 0 THEN (SELECT list(reason ORDER BY reason) FROM fails)
            WHEN (SELECT count(*) FROM warns) > 0 THEN (SELECT list(reason ORDER BY reason) FROM warns)
            ELSE [] END AS reasons
"""

IMPUTE_AMOUNT_HIERARCHICAL_MEAN_SQL = ("WITH\n" + _QUARANTINE_CTES + ",\n" + _EVENTS + ",\n" + f"""
u AS (SELECT *, CASE WHEN x IS NOT NULL THEN CAST(CAST(amt AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) END AS units FROM lv),
fs AS (SELECT mf, sum(units) AS su, count(units) AS n FROM u WHERE mf IS NOT NULL AND units IS NOT NULL GROUP BY mf),
rs AS (SELECT mr, sum(units) AS su, count(units) AS n FROM u WHERE mr IS NOT NULL AND units IS NOT NULL GROUP BY mr),
gs AS (SELECT sum(units) AS su, count(units) AS n FROM u WHERE units IS NOT NULL)
SELECT u.source_file, u.source_row_num,
       CASE WHEN fs.n IS NOT NULL THEN 'flight' WHEN rs.n IS NOT NULL THEN 'route' ELSE 'global' END AS level,
       CAST(coalesce(fs.su, rs.su, CASE WHEN gs.n > 0 THEN gs.su END) AS DOUBLE)
         / coalesce(fs.n, rs.n, CASE WHEN gs.n > 0 THEN gs.n END) / 100000000 AS imputed_amount
FROM u LEFT JOIN fs ON fs.mf = u.mf LEFT JOIN rs ON rs.mr = u.mr, gs
WHERE u.bid IS NOT NULL AND u.x IS NULL
""")


QUERIES = {
    "profile_columns": PROFILE_COLUMNS_SQL,
    "profile_duplicate_rows": PROFILE_DUPLICATE_ROWS_SQL,
    "profile_child_cardinality": PROFILE_CHILD_CARDINALITY_SQL,
    "profile_references": PROFILE_REFERENCES_SQL,
    "profile_value_domains": PROFILE_VALUE_DOMAINS_SQL,
    "profile_unknown_methods": PROFILE_UNKNOWN_METHODS_SQL,
    "profile_top_prefixes": PROFILE_TOP_PREFIXES_SQL,
    "profile_global_outliers": PROFILE_GLOBAL_OUTLIERS_SQL,
    "profile_duplicate_keys": PROFILE_DUPLICATE_KEYS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "exclude_blank_and_duplicate_rows": EXCLUDE_BLANK_AND_DUPLICATE_ROWS_SQL,
    "impute_method_mode": IMPUTE_METHOD_MODE_SQL,
    "derive_duration": DERIVE_DURATION_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "clean_passengers": CLEAN_PASSENGERS_SQL,
    "profile_formats": PROFILE_FORMATS_SQL,
    "profile_parseability": PROFILE_PARSEABILITY_SQL,
    "profile_ranges": PROFILE_RANGES_SQL,
    "profile_key_conflicts": PROFILE_KEY_CONFLICTS_SQL,
    "profile_dependency_violations": PROFILE_DEPENDENCY_VIOLATIONS_SQL,
    "profile_route_outliers": PROFILE_ROUTE_OUTLIERS_SQL,
    "impute_airline_from_prefix": IMPUTE_AIRLINE_FROM_PREFIX_SQL,
    "normalize_case": NORMALIZE_CASE_SQL,
    "clean_bookings": CLEAN_BOOKINGS_SQL,
    "booking_survivorship": BOOKING_SURVIVORSHIP_SQL,
    "dim_flights": DIM_FLIGHTS_SQL,
    "duration_anomaly_stats": DURATION_ANOMALY_STATS_SQL,
    "kpi_flight_traffic": KPI_FLIGHT_TRAFFIC_SQL,
    "kpi_average_duration": KPI_AVERAGE_DURATION_SQL,
    "dim_passengers": DIM_PASSENGERS_SQL,
    "kpi_passengers_by_age_group": KPI_PASSENGERS_BY_AGE_GROUP_SQL,
    "booking_payment_summary": BOOKING_PAYMENT_SUMMARY_SQL,
    "fact_bookings": FACT_BOOKINGS_SQL,
    "kpi_revenue_by_payment_category": KPI_REVENUE_BY_PAYMENT_CATEGORY_SQL,
    "kpi_daily_trend": KPI_DAILY_TREND_SQL,
    "kpi_bookings_by_airline": KPI_BOOKINGS_BY_AIRLINE_SQL,
    "kpi_bookings_by_route": KPI_BOOKINGS_BY_ROUTE_SQL,
    "kpi_bookings_by_status": KPI_BOOKINGS_BY_STATUS_SQL,
    "kpi_top_routes": KPI_TOP_ROUTES_SQL,
    "kpi_headline": KPI_HEADLINE_SQL,
    "kpi_calendar_rollup": KPI_CALENDAR_ROLLUP_SQL,
    "kpi_sliced": KPI_SLICED_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
    "gold_integrity": GOLD_INTEGRITY_SQL,
    "validate_payments": VALIDATE_PAYMENTS_SQL,
    "validate_route_outliers": VALIDATE_ROUTE_OUTLIERS_SQL,
    "validate_relationships": VALIDATE_RELATIONSHIPS_SQL,
    "validate_bookings": VALIDATE_BOOKINGS_SQL,
    "validate_passengers": VALIDATE_PASSENGERS_SQL,
    "validate_flights": VALIDATE_FLIGHTS_SQL,
    "quarantine_routing": QUARANTINE_ROUTING_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "validate_row_counts": VALIDATE_ROW_COUNTS_SQL,
    "audit_summary": AUDIT_SUMMARY_SQL,
    "clean_run": CLEAN_RUN_SQL,
    "pii_safe_export": DIM_PASSENGERS_SQL,
    "validate_keys": VALIDATE_KEYS_SQL,
    "validation_verdict": VALIDATION_VERDICT_SQL,
    "impute_amount_hierarchical_mean": IMPUTE_AMOUNT_HIERARCHICAL_MEAN_SQL,
}
