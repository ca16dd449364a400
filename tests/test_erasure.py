"""Erasing passengers: values go from columns, JSON copies and events, all else stays.

Names, addresses and numbers in these rows are made up for the test.
"""

import json

from runway.plans import erasure
from runway.plans.cleaning import annotate_bookings, annotate_passengers, audit_rows, clean_rows, quarantine_rows
from runway.plans.gold import dim_passengers
from runway.sources.landing import raw_rows
from runway.sources.store import VersionedStore
from tests.helpers import sheet

PEOPLE = [
    {"passenger_id": " P1 ", "first_name": "Ana", "email": "Ana@X.example", "age": "30"},
    {"passenger_id": "P1", "first_name": "Ana \"A\"\n", "phone": "1", "age": "31"},
    {"passenger_id": "P2", "first_name": "Bo", "email": "BO@x.example", "age": "40"},
    {"passenger_id": "P3", "first_name": " ", "age": "200"},
    {"passenger_id": None, "first_name": "Nobody", "age": "1"},
    {"passenger_id": "p1", "last_name": "Other", "age": "50"},
]
TRIPS = [
    {"booking_id": "B1", "passenger_id": "P1", "booking_date": "2024-01-01", "passport_number": "ab1"},
    {"booking_id": "B1", "passenger_id": "P1", "booking_date": "2024-01-02", "passport_number": "AB1"},
    {"booking_id": "B2", "passenger_id": "P2", "booking_date": "2024-01-02", "passport_number": "cd2"},
    {"booking_id": "B3", "passenger_id": "P3", "booking_date": "2024-01-02", "status": "CONFIRMED"},
]


def _tables(spark):
    sheets = {"passengers": sheet(spark, "passengers", PEOPLE), "bookings": sheet(spark, "bookings", TRIPS)}
    annotated = {"passengers": annotate_passengers(sheets["passengers"]),
                 "bookings": annotate_bookings(sheets["bookings"], sheet(spark, "payments", []))}
    tables, rejected, events = {}, None, None
    for e, df in annotated.items():
        landed = sheets[e].selectExpr("*", "'b' as batch_id", "1 as batch_number")
        tables[f"raw_{e}"] = erasure.landed_table(e, raw_rows(e, landed, "r", None))
        tables[f"clean_{e}"] = erasure.entity_table(e, clean_rows(e, df))
        q, a = quarantine_rows(e, df), audit_rows(e, df)
        rejected, events = (q, a) if rejected is None else (rejected.unionByName(q), events.unionByName(a))
    return sheets, tables | {"quarantine_records": erasure.quarantine_table(rejected), "audit_log": erasure.audit_table(events)}


def _counts(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def _rows(df):
    return sorted((r.asDict() for r in df.collect()), key=str)


def test_personal_values_go_and_all_else_stays(spark, scratch):
    sheets, tables = _tables(spark)
    requests = spark.createDataFrame([("P1",), ("P1 ",), ("P3",), (None,), (" ",), ("unknown",)], "passenger_id string")
    store = VersionedStore(spark, scratch)
    assert _counts(erasure.erase_passengers(spark, tables, sheets, requests, store)) == {
        "raw_passengers": (3, 2, 0), "raw_bookings": (3, 2, 0), "clean_passengers": (1, 1, 0), "clean_bookings": (2, 1, 0),
        # Rejected: the second P1, P3 for its age, and the earlier B1.
        "quarantine_records": (3, 2, 0),
        # P1's address, B1's passport and the choice between the rows of B1.
        "audit_log": (3, 2, 0),
    }
    for name, table in tables.items():
        before, after = table.rows, store.read(name)
        changing = [*table.erased, *table.derived]
        assert after.columns == before.columns
        assert _rows(after.drop(*changing)) == _rows(before.drop(*changing))

    people = {r["source_row_num"]: r for r in store.read("raw_passengers").collect()}
    given = {r["source_row_num"]: r for r in tables["raw_passengers"].rows.collect()}
    assert all(people[n] == given[n] for n in (4, 6, 7))
    assert json.loads(people[3]["raw_payload"]) == json.loads(given[3]["raw_payload"]) | {"first_name": None, "phone": None}
    assert people[3]["record_hash"] != given[3]["record_hash"]
    text = str([r for n in tables for r in store.read(n).collect()])
    assert not any(v in text for v in ("Ana", "ana@", "ab1", "AB1")) and all(v in text for v in ("Bo", "bo@", "cd2", "Nobody", "Other"))
    assert _rows(dim_passengers(store.read("clean_passengers"))) == _rows(dim_passengers(tables["clean_passengers"].rows))


def test_a_second_erasure_finds_nothing(spark, scratch):
    sheets, tables = _tables(spark)
    requests, store = spark.createDataFrame([("P1",)], "passenger_id string"), VersionedStore(spark, scratch)
    first = _counts(erasure.erase_passengers(spark, tables, sheets, requests, store))
    again = {n: erasure.PersonalTable(store.read(n), t.key, t.held, t.erased, t.derived) for n, t in tables.items()}
    second = _counts(erasure.erase_passengers(spark, again, sheets, requests, VersionedStore(spark, f"{scratch}/again")))
    assert second == {n: (matched, 0, 0) for n, (matched, _, _) in first.items()}
    none = _counts(erasure.erase_passengers(spark, tables, sheets, requests.limit(0), VersionedStore(spark, f"{scratch}/none")))
    assert set(none.values()) == {(0, 0, 0)}
