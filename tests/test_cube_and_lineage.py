"""Prepared measures equal those counted anew; rows can be followed to the reports."""

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from runway.jobs import quality, reporting
from runway.plans import cube
from runway.plans.model import shared_model
from runway.sources.store import VersionedStore


def test_cube_equals_counting_again(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    fact = [r.asDict() | {"booking_month": r["booking_date"] and f"{r['booking_date']:%Y-%m}"} for r in reporting.fact_bookings(spark, base).collect()]
    rows = {tuple(r[d] for d in ["grouped_by", *cube.DIMENSIONS]): tuple(r)[5:] for r in reporting.kpi_cube(spark, base, scratch).collect()}
    expected = {}
    for subset in range(16):
        names = [d for i, d in enumerate(cube.DIMENSIONS) if subset >> i & 1]
        for r in fact:
            expected.setdefault((",".join(names), *[r[d] if d in names else None for d in cube.DIMENSIONS]), []).append(r)
    assert rows.keys() == expected.keys()
    for key, group in expected.items():
        bookings, revenue, average, people = rows[key]
        assert (bookings, revenue) == (len(group), sum(r["total_payment_amount"] for r in group))
        assert abs(average - revenue / bookings) <= Decimal("0.005") and people == len({r["passenger_id"] for r in group} - {None})

    store, rng = VersionedStore(spark, scratch), random.Random(1)
    tables = {n: store.read(n) for n in ("measures", "passengers")}
    for _ in range(3):
        airlines = rng.sample(sorted({r["airline"] for r in fact if r["airline"]}), 3)
        day = rng.choice([r["booking_date"] for r in fact])
        got = cube.selection(tables, F.col("airline").isin(airlines) & (F.col("booking_date") >= F.lit(day))).first()
        chosen = [r for r in fact if r["airline"] in airlines and r["booking_date"] >= day]
        assert (got["bookings"], got["booked_passengers"]) == (len(chosen), len({r["passenger_id"] for r in chosen} - {None}))
        m = shared_model(spark, base)
        sliced = reporting.kpi.kpi_sliced(m.fact_bookings, m.dim_passengers, m.dim_flights, airlines=airlines, date_from=day).first()
        assert (got["bookings"], got["revenue"]) == (sliced["bookings"], sliced["revenue"])


def test_cube_without_bookings(spark, data_dir):
    fact = reporting.fact_bookings(spark, f"{data_dir}/sf0.001").limit(0)
    numbers = spark.createDataFrame([], "passenger_id string, number long")
    assert [tuple(r) for r in cube.cube(cube.cells(fact, numbers)).collect()] == [("", None, None, None, None, 0, 0, 0, 0)]


def test_cells_take_room_by_their_bookings_only(spark, data_dir):
    fact = reporting.fact_bookings(spark, f"{data_dir}/sf0.001").filter("passenger_id is not null")
    numbers = fact.select("passenger_id").distinct().withColumn("number", F.xxhash64("passenger_id"))
    rows = cube.cells(fact, numbers)["passengers"].collect()
    assert 0 < len(rows) <= fact.count() and max(len(str(tuple(r))) for r in rows) < 500


def test_rows_are_followed_to_the_reports(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = reporting.row_trace(spark, base).collect()
    clean = Counter(r["entity"] for r in rows if r["issue_category"] is None)
    layers = {r["entity"]: r for r in quality.layer_reconciliation(spark, base).collect()}
    assert all(clean[e] == r["clean_rows"] for e, r in layers.items()) and len(rows) == sum(r["clean_rows"] + r["quarantine_rows"] for r in layers.values())
    fact = reporting.fact_bookings(spark, base)
    flights = reporting.dim_flights(spark, base).select("flight_id")
    used = Counter()
    for r in rows:
        used[r["entity"]] += r["reported_bookings"]
        assert r["issue_category"] is None or r["reported_bookings"] == 0
        assert r["rules"] == sorted(set(r["rules"]))
    assert used["bookings"] == fact.count() and used["flights"] == fact.join(flights, "flight_id").count()


def test_codes_without_an_active_lookup_row(spark, data_dir):
    rows = {(r["lookup"], r["code"]): r for r in reporting.reference_gaps(spark, f"{data_dir}/sf0.001").collect()}
    prefixes = {r["airline_prefix"].upper(): r["active"] for r in spark.read.parquet(f"{data_dir}/sf0.001/airline_prefix_reference.parquet").collect()}
    assert all(not prefixes.get(code) and r["listed"] == (code in prefixes) for (lookup, code), r in rows.items() if lookup == "airline_prefix")
    rejected = quality.quarantine_summary(spark, f"{data_dir}/sf0.001").collect()
    expected = sum(r["row_count"] for r in rejected if r["entity"] == "flights" and "missing_airline" in tuple(r))
    assert sum(r["rejected_rows"] for r in rows.values()) == expected
