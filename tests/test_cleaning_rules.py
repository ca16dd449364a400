"""Edge cases of the cleaning rulebook on small hand-built sheets."""

from decimal import Decimal

from pyspark.sql import functions as F

from runway.plans import cleaning
from runway.sources.landing import batched_sheets
from tests.helpers import flight, prefixes, sheet


def verdicts(annotated):
    rows = annotated.select("source_row_num", F.col("_verdict.category").alias("c")).collect()
    return {r["source_row_num"]: r["c"] for r in rows}


def events(annotated):
    return [(r["source_row_num"], r["rule_identifier"]) for r in
            cleaning.audit_rows("x", annotated).select("source_row_num", "rule_identifier").collect()]


def test_first_row_claims_flight_id_even_when_it_fails(spark):
    flights = sheet(spark, "flights", [flight("Q71", airline=None), flight("Q71")])
    ann = cleaning.annotate_flights(flights, prefixes(spark))
    assert verdicts(ann) == {2: "missing_airline", 3: "flight_id_collision"}
    assert cleaning.clean_rows("flights", ann).count() == 0


def test_blank_id_and_case_variants(spark):
    flights = sheet(spark, "flights", [flight("  "), flight("zr1"), flight("ZR1")])
    ann = cleaning.annotate_flights(flights, prefixes(spark))
    assert verdicts(ann) == {2: "invalid_critical_identifier", 3: None, 4: None}


def test_prefix_imputation_audited_even_if_row_fails_later(spark):
    flights = sheet(spark, "flights", [
        flight("zr5", airline=" ", dep="2024-01-01 10:00:00", arr="2024-01-01 09:00:00"),
        flight("EU6", airline=None),
    ])
    ann = cleaning.annotate_flights(flights, prefixes(spark))
    assert verdicts(ann) == {2: "invalid_flight_time", 3: "missing_airline"}
    audit = cleaning.audit_rows("flights", ann).collect()
    assert len(audit) == 1
    assert audit[0]["after_value"] == "Zephyr Regional"
    assert audit[0]["confidence"] == Decimal("0.9500")


def test_duration_bounds_and_overnight(spark):
    flights = sheet(spark, "flights", [
        flight("ZR1", dep="2024-01-01 10:00:00", arr="2024-01-01 10:00:00"),
        flight("ZR2", dep="2024-01-01 00:00:00", arr="2024-01-01 12:00:00"),
        flight("ZR3", dep="2024-01-01 00:00:00", arr="2024-01-01 12:00:30"),
        flight("ZR4", dep="2024-01-01 23:30:00", arr="2024-01-02 01:00:00"),
        flight("ZR5", dep="2024-01-01 23:30:00", arr="2024-01-01 01:00:00"),
        flight("ZR6", dep="2024-01-01 10:00:00", arr="2024-01-01 10:00:10"),
    ])
    ann = cleaning.annotate_flights(flights, prefixes(spark))
    v = verdicts(ann)
    assert v[2] is None and v[3] is None and v[4] == "invalid_flight_time"
    assert v[5] is None and v[6] == "invalid_flight_time"
    clean = {r["flight_id"]: r["duration_minutes"] for r in cleaning.clean_rows("flights", ann).collect()}
    assert clean["ZR1"] == Decimal("0.00")
    assert clean["ZR2"] == Decimal("720.00")
    assert clean["ZR4"] == Decimal("90.00")
    assert clean["ZR6"] == Decimal("0.17")


def test_airports_upper_cased_and_width_checked(spark):
    flights = sheet(spark, "flights", [flight("ZR1", src="aaa", dst="bbb"), flight("ZR2", src="ABCD"),
                                       flight("ZR3", dst=None)])
    ann = cleaning.annotate_flights(flights, prefixes(spark))
    assert verdicts(ann) == {2: None, 3: "contract_violation", 4: "missing_airport"}
    row = cleaning.clean_rows("flights", ann).first()
    assert (row["source"], row["destination"]) == ("AAA", "BBB")


def test_passenger_ages(spark):
    ages = ["0", "120", "17.9", "120.5", "-1", " ", "NaN", "abc"]
    rows = [{"passenger_id": f"PX{i}", "age": a} for i, a in enumerate(ages)]
    ann = cleaning.annotate_passengers(sheet(spark, "passengers", rows))
    v = verdicts(ann)
    assert [v[i + 2] for i in range(len(ages))] == [None, None, None] + ["invalid_age"] * 5
    got = sorted(r["age"] for r in cleaning.clean_rows("passengers", ann).collect())
    assert got == [0, 17, 120]


def test_birth_date_and_email_case(spark):
    rows = [
        {"passenger_id": "PX1", "age": "30", "date_of_birth": None, "email": "A.B@X.EXAMPLE"},
        {"passenger_id": "PX2", "age": "30", "date_of_birth": "31/02/1990"},
        {"passenger_id": "PX3", "age": "30", "date_of_birth": "2030-01-01", "email": "a@b.example"},
    ]
    ann = cleaning.annotate_passengers(sheet(spark, "passengers", rows))
    assert verdicts(ann) == {2: None, 3: "invalid_date_of_birth", 4: None}
    assert events(ann) == [(2, "PASSENGER_EMAIL_CASE")]
    emails = {r["passenger_id"]: r["email"] for r in cleaning.clean_rows("passengers", ann).collect()}
    assert emails["PX1"] == "a.b@x.example"


def booking(bid, date, status, row=None, **kw):
    d = {"booking_id": bid, "booking_date": date, "status": status, "passenger_id": "PX1", "flight_id": "ZR1"}
    d.update(kw)
    if row:
        d["_row"] = row
    return d


def winners(spark, rows, paid=()):
    bookings = sheet(spark, "bookings", rows)
    payments = sheet(spark, "payments", [{"payment_id": f"P{i}", "booking_id": b} for i, b in enumerate(paid)])
    ann = cleaning.annotate_bookings(bookings, payments)
    return {r["booking_id"]: (r["status"], r["source_row_num"]) for r in cleaning.clean_rows("bookings", ann).collect()}, ann


def test_survivorship_latest_date_wins(spark):
    won, _ = winners(spark, [booking("B1", "2024-01-01", "CANCELLED"), booking("B1", "2024-01-02", "PENDING")])
    assert won["B1"][0] == "PENDING"


def test_survivorship_cancelled_beats_confirmed_with_payment(spark):
    won, ann = winners(spark, [booking("B1", "2024-01-01", "CANCELLED"), booking("B1", "2024-01-01", "CONFIRMED")],
                       paid=["B1"])
    assert won["B1"][0] == "CANCELLED"
    assert verdicts(ann)[3] == "booking_id_conflict"
    assert (2, "BOOKING_CONFLICT_SELECTION") in events(ann)


def test_survivorship_payment_evidence(spark):
    rows = [booking("B1", "2024-01-01", "CONFIRMED"), booking("B1", "2024-01-01", "PENDING")]
    assert winners(spark, rows, paid=[" B1 "])[0]["B1"][0] == "CONFIRMED"
    assert winners(spark, rows)[0]["B1"][0] == "PENDING"


def test_exclusions_blank_and_exact_repeat(spark):
    rows = [
        booking("B1", "2024-01-01", "CONFIRMED", seat_number="1A"),
        booking("B1", "2024-01-01", "CONFIRMED", seat_number="1A"),
        booking("B1", "2024-01-01", "CONFIRMED", seat_number="1A "),
        {"booking_id": " ", "status": "\t"},
        booking(None, "2024-01-01", "CONFIRMED"),
        booking("B2", "junk", "CONFIRMED"),
    ]
    won, ann = winners(spark, rows)
    v = verdicts(ann)
    assert v[3] == "excluded_booking_record" and v[5] == "excluded_booking_record"
    assert v[6] == "invalid_booking_record" and v[7] == "invalid_booking_record"
    assert v[2] == "booking_id_conflict" and v[4] is None
    assert set(won) == {"B1"}


def test_passport_case_audited_for_candidates(spark):
    rows = [booking("B1", "2024-01-01", "CONFIRMED", passport_number="a1234567"),
            booking("B1", "2024-01-02", "CONFIRMED", passport_number="b1234567")]
    won, ann = winners(spark, rows)
    assert sorted(e for e in events(ann) if e[1] == "BOOKING_PASSPORT_CASE") == [
        (2, "BOOKING_PASSPORT_CASE"), (3, "BOOKING_PASSPORT_CASE")]


def payments_case(spark, payment_rows, booking_rows, flight_rows):
    bookings = sheet(spark, "bookings", booking_rows)
    payments = sheet(spark, "payments", payment_rows)
    flights = sheet(spark, "flights", flight_rows)
    clean_b = cleaning.clean_rows("bookings", cleaning.annotate_bookings(bookings, payments))
    sheets = {"flights": flights, "bookings": bookings, "passengers": sheet(spark, "passengers", []),
              "payments": payments}
    batched = batched_sheets(sheets, "run-1")["payments"]
    return cleaning.annotate_payments(batched, clean_b, flights)


def test_unlinked_payment_does_not_claim_its_id(spark):
    ann = payments_case(spark, [{"payment_id": "P1", "booking_id": " ", "amount": "5"},
                                {"payment_id": "P1", "booking_id": "B1", "amount": "5"}],
                        [booking("B1", "2024-01-01", "CONFIRMED")], [flight("ZR1")])
    assert verdicts(ann) == {2: "unlinked_payment", 3: None}


def test_amount_levels_flight_route_global(spark):
    flights = [flight("ZR1", src="AAA", dst="BBB"), flight("ZR2", src="XXX", dst="YYY"),
               flight("ZR2", src="AAA", dst="BBB"), flight("ZR3", src="CCC", dst="DDD")]
    bookings = [booking("B1", "2024-01-01", "CONFIRMED", flight_id="ZR1"),
                booking("B2", "2024-01-01", "CONFIRMED", flight_id="ZR2"),
                booking("B3", "2024-01-01", "CONFIRMED", flight_id="ZR3"),
                booking("B4", "2024-01-01", "CONFIRMED", flight_id="ZR9")]
    payments = [
        {"payment_id": "P1", "booking_id": "B1", "amount": "100.00", "payment_method": "CARD"},
        {"payment_id": "P2", "booking_id": "B1", "amount": "INVALID", "payment_method": "CARD"},
        {"payment_id": "P3", "booking_id": "B2", "amount": "n/a", "payment_method": "CARD"},
        {"payment_id": "P4", "booking_id": "B3", "amount": "", "payment_method": "CARD"},
        {"payment_id": "P5", "booking_id": " ", "amount": "400", "payment_method": "CARD"},
    ]
    ann = payments_case(spark, payments, bookings, flights)
    rows = {r["source_row_num"]: r for r in ann.select("source_row_num", "_level", "_imputed", "c_amount").collect()}
    assert (rows[3]["_level"], rows[3]["_imputed"]) == ("flight", 100.0)
    # ZR2's last sheet row names AAA->BBB, the route of ZR1's payments.
    assert (rows[4]["_level"], rows[4]["_imputed"]) == ("route", 100.0)
    assert (rows[5]["_level"], rows[5]["_imputed"]) == ("global", 250.0)
    assert rows[5]["c_amount"] == Decimal("250.00")
    rules = sorted(e[1] for e in events(ann) if e[1].startswith("PAYMENT_AMOUNT"))
    assert rules == ["PAYMENT_AMOUNT_FLIGHT_MEAN", "PAYMENT_AMOUNT_GLOBAL_MEAN", "PAYMENT_AMOUNT_ROUTE_MEAN"]


def test_method_mode_tie_goes_to_smallest(spark):
    payments = [{"payment_id": f"P{i}", "booking_id": "B1", "amount": "1", "payment_method": m}
                for i, m in enumerate(["UPI", "CARD", "UPI", "CARD", None])]
    ann = payments_case(spark, payments, [booking("B1", "2024-01-01", "CONFIRMED")], [flight("ZR1")])
    filled = [r["c_payment_method"] for r in ann.filter(F.col("source_row_num") == 6).collect()]
    assert filled == ["CARD"]


def test_identical_keyless_payments_in_one_batch(spark):
    payments = [{"payment_id": None, "booking_id": "B1", "amount": "10", "payment_method": "CARD"},
                {"payment_id": None, "booking_id": "B1", "amount": "10", "payment_method": "CARD"},
                {"payment_id": None, "booking_id": "B1", "amount": "11", "payment_method": "CARD"}]
    ann = payments_case(spark, payments, [booking("B1", "2024-01-01", "CONFIRMED")], [flight("ZR1")])
    assert verdicts(ann) == {2: None, 3: "duplicate_payment_id", 4: None}
    ids = [r["payment_id"] for r in cleaning.clean_rows("payments", ann).collect()]
    assert len(set(ids)) == 2 and all(len(i) == 64 for i in ids)


def test_orphan_payment_stays_clean(spark):
    ann = payments_case(spark, [{"payment_id": "P1", "booking_id": "NOPE", "amount": "5"}],
                        [booking("B1", "2024-01-01", "CONFIRMED")], [flight("ZR1")])
    assert verdicts(ann) == {2: None}


def test_empty_input_keeps_schema(spark):
    ann = cleaning.annotate_flights(sheet(spark, "flights", []), prefixes(spark))
    clean = cleaning.clean_rows("flights", ann)
    assert clean.count() == 0
    assert "duration_minutes" in clean.columns
