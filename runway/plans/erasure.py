"""Erasing what identifies a passenger from every table that holds it.

A request names a passenger id. Names, contacts and document numbers become NULL in
all rows of that passenger: in columns, in JSON copies of rows and in the before and
after values of events. Ids, and so all counts and links, stay.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.hashing import record_hash
from runway.functions.text import clean_text
from runway.sources.sheets import LINEAGE, SHEET_COLUMNS
from runway.sources.staging import Staging
from runway.sources.store import VersionedStore

PERSONAL = {
    "passengers": ["first_name", "last_name", "email", "phone", "aadhaar_id"],
    "bookings": ["passport_number", "emergency_contact_name", "emergency_contact_phone"],
}
# Corrections whose before and after values are personal.
PERSONAL_EVENTS = ["PASSENGER_EMAIL_CASE", "BOOKING_PASSPORT_CASE"]

PASSENGER = ["passenger_id"]
SHEET_ROW = ["entity", *LINEAGE]


@dataclass(frozen=True)
class PersonalTable:
    """A table with personal values: ``key`` finds a passenger's rows, by the id or
    by the sheet row they come from; ``held`` tells whether a row still has such a
    value; ``erased`` are its columns without them, and ``derived`` those computed
    from the erased row."""

    rows: DataFrame
    key: list[str]
    held: Column
    erased: dict[str, Column]
    derived: dict[str, Column] = field(default_factory=dict)


def _any_text(*values: Column) -> Column:
    return F.coalesce(*[clean_text(v) for v in values]).isNotNull()


def _fields(payload: str, entity: str) -> Column:
    return F.from_json(payload, ", ".join(f"{c} string" for c in SHEET_COLUMNS[entity]))


def _json_held(payload: str, entity: str) -> Column:
    return _any_text(*[_fields(payload, entity)[c] for c in PERSONAL[entity]])


def _json_erased(payload: str, entity: str) -> Column:
    row, gone = _fields(payload, entity), F.lit(None).cast("string")
    values = [(gone if c in PERSONAL[entity] else row[c]).alias(c) for c in SHEET_COLUMNS[entity]]
    return F.when(F.col(payload).isNotNull(), F.to_json(F.struct(*values), {"ignoreNullFields": "false"}))


def entity_table(entity: str, rows: DataFrame) -> PersonalTable:
    """Passengers or bookings, cleaned or in the second store."""
    columns = PERSONAL[entity]
    return PersonalTable(rows, PASSENGER, _any_text(*map(F.col, columns)), {c: F.lit(None).cast("string") for c in columns})


def landed_table(entity: str, rows: DataFrame) -> PersonalTable:
    """Landed sheet rows, whose JSON copy is erased, too. Their hash is that of the
    erased row, since the old one would confirm a guess at the erased values."""
    plain = entity_table(entity, rows)
    return PersonalTable(rows, PASSENGER, plain.held | _json_held("raw_payload", entity),
                         plain.erased | {"raw_payload": _json_erased("raw_payload", entity)}, {"record_hash": record_hash(SHEET_COLUMNS[entity])})


def quarantine_table(rows: DataFrame) -> PersonalTable:
    """Rejected rows, kept as JSON."""
    held, erased = F.lit(False), F.col("original_payload")
    for entity in PERSONAL:
        mine = F.col("entity") == entity
        held = F.when(mine, _json_held("original_payload", entity)).otherwise(held)
        erased = F.when(mine, _json_erased("original_payload", entity)).otherwise(erased)
    return PersonalTable(rows, SHEET_ROW, held, {"original_payload": erased})


def audit_table(rows: DataFrame) -> PersonalTable:
    """Corrections, with the value before and after."""
    personal, values = F.col("rule_identifier").isin(PERSONAL_EVENTS), ["before_value", "after_value"]
    return PersonalTable(rows, SHEET_ROW, personal & _any_text(*map(F.col, values)), {c: F.when(~personal, F.col(c)) for c in values})


def _marked(table: PersonalTable, rows: DataFrame, requested: Mapping[tuple, DataFrame]) -> DataFrame:
    """``rows`` with ``_requested``: whether they are of a passenger to erase."""
    keys = {f"_key{i}": clean_text(c) if c == "passenger_id" else F.col(c) for i, c in enumerate(table.key)}
    wanted = requested[tuple(table.key)].toDF(*keys).withColumn("_found", F.lit(True))
    marked = rows.withColumns(keys).join(wanted, list(keys), "left")
    return marked.withColumn("_requested", F.coalesce("_found", F.lit(False))).drop(*keys, "_found")


def _without_personal(table: PersonalTable, marked: DataFrame) -> DataFrame:
    def replaced(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return df.withColumns({c: F.when(F.col("_requested"), v).otherwise(F.col(c)) for c, v in columns.items()})

    return replaced(replaced(marked, table.erased), table.derived).select(table.rows.columns)


def requested_rows(landed: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """The sheet rows (``entity`` and place) of the passengers in ``requests``."""
    out = None
    for entity, rows in landed.items():
        mine = rows.select(F.lit(entity).alias("entity"), *LINEAGE, clean_text("passenger_id").alias("passenger_id"))
        mine = mine.join(requests, "passenger_id", "left_semi").select(*SHEET_ROW)
        out = mine if out is None else out.unionByName(mine)
    return out.distinct()


def erase_passengers(spark: SparkSession, tables: Mapping[str, PersonalTable], landed: Mapping[str, DataFrame],
                     requests: DataFrame, store: VersionedStore) -> DataFrame:
    """Publish ``tables`` in ``store`` without the personal values of the passengers in
    ``requests`` (``passenger_id``), all of them together or none.

    ``landed`` holds the sheet rows of each entity, through which events and rejected
    rows are found. Ids are compared without outer blanks; a blank one requests
    nothing. No row is removed. One row per table: the requested rows, those that had
    a personal value, and those that still have one as written, which must be 0.

    Earlier versions in ``store`` and the tables given are left as they are: delete
    them once no reader needs them.
    """
    stage = Staging(spark)
    ids = requests.select(clean_text("passenger_id").alias("passenger_id")).filter("passenger_id is not null").distinct()
    ids = stage.put("requests", ids)
    requested = {tuple(PASSENGER): ids, tuple(SHEET_ROW): stage.put("sheet_rows", requested_rows(landed, ids))}
    marked = {name: _marked(t, t.rows, requested) for name, t in tables.items()}
    version = store.publish_tables({name: _without_personal(t, marked[name]) for name, t in tables.items()})

    def counted(name: str, rows: DataFrame, column: str) -> DataFrame:
        held = F.count_if(F.when(F.col("_requested"), tables[name].held).otherwise(False))
        return rows.agg(F.count_if("_requested").alias("matched_rows"), held.alias(column)).withColumn("table_name", F.lit(name))

    out = None
    for name, table in tables.items():
        written = _marked(table, store.read(name, version), requested)
        part = counted(name, marked[name], "erased_rows").join(counted(name, written, "remaining_rows").drop("matched_rows"), "table_name")
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "matched_rows", "erased_rows", "remaining_rows")
