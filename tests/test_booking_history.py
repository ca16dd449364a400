"""A booking's state at any time is what cleaning the workbooks received by then gives."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from runway.jobs import cleaning as jobs
from runway.plans import cleaning
from runway.plans.history import STATE, booking_history
from runway.sources.sheets import LINEAGE
from tests.helpers import sheet


def test_equals_cleaning_at_every_arrival(spark):
    rng = random.Random(9)
    files = [(f"f{i}", datetime(2024, 1, 1 + d)) for i, d in enumerate([3, 0, 2, 2, 1, 4])]
    rows = []
    for i in range(260):
        old = dict(rng.choice(rows)) if rows and rng.random() < 0.4 else {
            "booking_id": rng.choice(["B1", "B2 ", "B3", "b3", None, *[f"C{n}" for n in range(30)]]), "status": rng.choice(["CONFIRMED", "confirmed ", "CANCELLED", "PENDING", None]),
            "booking_date": rng.choice(["2024-01-01", "2024-01-02", "01/02/2024", "later"]), "seat_number": rng.choice(["1A", "1A", "1A ", "x" * 17])}
        rows.append(old | {"_file": rng.choice(files)[0] if rng.random() < 0.97 else "unlisted", "_row": i + 2})
    paid = [{"booking_id": f" {r['booking_id']}", "_file": rng.choice(files)[0], "_row": i + 2} for i, r in enumerate(rng.sample(rows, 40)) if r["booking_id"]]
    bookings, payments = sheet(spark, "bookings", rows).cache(), sheet(spark, "payments", paid).cache()
    listed = spark.createDataFrame(files, "source_file string, received_at timestamp_ntz")
    periods = booking_history(listed, bookings, payments).collect()
    columns = ["booking_id", *STATE, *LINEAGE]
    for now in sorted({t for _, t in files}):
        here = listed.filter(F.col("received_at") <= F.lit(now)).select("source_file")
        clean = cleaning.clean_rows("bookings", cleaning.annotate_bookings(bookings.join(here, "source_file"), payments.join(here, "source_file")))
        expected = sorted(map(repr, (tuple(r) for r in clean.select(columns).collect())))
        held = [r for r in periods if r["valid_from"] <= now and (r["valid_to"] is None or now < r["valid_to"])]
        assert sorted(repr(tuple(r[c] for c in columns)) for r in held) == expected, now
    # Neighbouring periods of one booking are of different rows.
    last = {}
    for r in sorted(periods, key=lambda r: (r["booking_id"], r["valid_from"])):
        assert last.get(r["booking_id"]) != (r["valid_from"], r["source_file"], r["source_row_num"])
        last[r["booking_id"]] = (r["valid_to"], r["source_file"], r["source_row_num"])


def test_present_states_are_the_clean_bookings(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    files = spark.read.parquet(f"{base}/workbook_files.parquet").select("source_file")
    now = jobs.booking_history(spark, base).filter("valid_to is null").select("booking_id", *LINEAGE)
    clean = jobs.clean_bookings(spark, base).join(files, "source_file", "left_semi").select("booking_id", *LINEAGE)
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, clean.collect()))
