"""Sending only changed rows, and replacing only the parts that they are in."""

from datetime import datetime

import pytest

from runway.plans import changes
from runway.sources.staging import Staging

NOW, BEFORE = datetime(2026, 5, 1), datetime(2020, 1, 1)


def _source(spark, rows):
    return spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], "source_file string, source_row_num long, id string, name string, age int")


def _stored(table):
    return {r["id"]: (r["name"], r["age"], r["processed_at"]) for r in table.read().collect()}


def _files(table):
    spark = table.spark
    return sorted(r[0] for r in spark.read.parquet(f"{table.root}/rows").selectExpr("_metadata.file_path").distinct().collect())


@pytest.fixture()
def table(spark, scratch):
    rows = [("same", "x", 1, BEFORE), ("null", None, None, BEFORE), ("edit", "x", 1, BEFORE), ("lost", "x", None, BEFORE), ("only", "here", 9, BEFORE)]
    return changes.create_table(spark, f"{scratch}/people", spark.createDataFrame(rows, "id string, name string, age int, processed_at timestamp_ntz"), "id")


ROWS = [("same", "x", 1), ("null", None, None), ("edit", "X", 2), ("lost", None, None), ("new", None, 3), ("SAME", "x", 1)]


def test_sends_what_differs_and_then_nothing(spark, table):
    sent = changes.send_changes(Staging(spark), table, _source(spark, ROWS), "id", NOW)
    assert {tuple(r)[1:4] + (tuple(r["changed_columns"]),) for r in sent.collect()} == {
        (2, "edit", "updated", ("age", "name")), (3, "lost", "updated", ("name",)), (4, "new", "inserted", ()), (5, "SAME", "inserted", ())}
    after = {"same": ("x", 1, BEFORE), "null": (None, None, BEFORE), "only": ("here", 9, BEFORE), "edit": ("X", 2, NOW),
             "lost": (None, None, NOW), "new": (None, 3, NOW), "SAME": ("x", 1, NOW)}
    assert _stored(table) == after
    files, parts = _files(table), table.parts().collect()
    again = changes.send_changes(Staging(spark), table, _source(spark, reversed(ROWS)), "id", datetime(2027, 1, 1))
    assert again.isEmpty() and _files(table) == files and table.parts().collect() == parts and _stored(table) == after


def test_stored_rows_are_read_once(spark, table, monkeypatch):
    read, parts = table.read, []
    monkeypatch.setattr(table, "read", lambda *given: parts.extend(given) or read(*given))
    changes.send_changes(Staging(spark), table, _source(spark, ROWS), "id", NOW)
    assert len(parts) == 1


def test_a_sent_row_replaces_all_rows_of_its_id(spark, scratch):
    rows = [("twice", "x", 1, BEFORE), ("twice", "y", 1, BEFORE), (None, "x", 1, BEFORE), (None, "x", 1, BEFORE)]
    table = changes.create_table(spark, f"{scratch}/twice", spark.createDataFrame(rows, "id string, name string, age int, processed_at timestamp_ntz"), "id")
    sent = changes.send_changes(Staging(spark), table, _source(spark, [("twice", "y", 1)]), "id", NOW).collect()
    assert [(r["change"], r["changed_columns"]) for r in sent] == [("updated", ["name"])]
    assert sorted(map(str, ((r["id"], r["name"], r["processed_at"]) for r in table.read().collect()))) == sorted(
        map(str, [("twice", "y", NOW), (None, "x", BEFORE), (None, "x", BEFORE)]))


def test_only_touched_parts_are_written(spark, table):
    changes.send_changes(Staging(spark), table, _source(spark, ROWS), "id", NOW)
    before = {r["part"]: r["attempt"] for r in table.parts().collect()}
    changes.send_changes(Staging(spark), table, _source(spark, [*ROWS[:2], ("edit", "Y", 2), *ROWS[3:]]), "id", NOW)
    after = {r["part"]: r["attempt"] for r in table.parts().collect()}
    assert sum(before[p] != after[p] for p in before) == 1 and _stored(table)["edit"][0] == "Y"


def test_a_failed_write_leaves_the_table_as_it_was(spark, table):
    before = _stored(table)
    broken = _source(spark, ROWS).selectExpr("source_file", "source_row_num", "id", "name", "if(id = 'new', raise_error('made to fail'), age) age")
    with pytest.raises(Exception, match="made to fail"):
        changes.send_changes(Staging(spark), table, broken, "id", NOW)
    # Rows of an attempt that the ledger does not name don't count.
    table.spark.createDataFrame([("same", "half", 0, NOW, "0", "broken")], "id string, name string, age int, processed_at timestamp_ntz, part string, attempt string").write.mode(
        "append").partitionBy("attempt", "part").parquet(f"{table.root}/rows")
    assert _stored(table) == before


def test_a_source_without_rows_sends_nothing(spark, table):
    before = _stored(table)
    assert changes.send_changes(Staging(spark), table, _source(spark, ROWS).limit(0), "id", NOW).isEmpty()
    assert _stored(table) == before
