"""The four workbook sheets and the tables that describe them.

A sheet row is identified by ``(source_file, source_row_num)``. Rows can be
delivered more than once; a re-delivered row is equal in every column, so the
distinct sheet rows are the rows distinct on those two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE = ["source_file", "source_row_num"]

# Business columns of each sheet, in sheet order.
SHEET_COLUMNS = {
    "flights": ["flight_id", "airline", "source", "destination", "departure_time", "arrival_time", "duration"],
    "bookings": [
        "booking_id", "passenger_id", "flight_id", "booking_date", "status", "passport_number",
        "seat_number", "emergency_contact_name", "emergency_contact_phone",
    ],
    "passengers": [
        "passenger_id", "first_name", "last_name", "age", "gender", "email", "phone",
        "aadhaar_id", "date_of_birth",
    ],
    "payments": ["payment_id", "booking_id", "amount", "payment_method"],
}

# Sheets in landing order; batch numbers continue across them in this order.
ENTITIES = ("flights", "bookings", "passengers", "payments")

# Business key of each entity.
ENTITY_KEYS = {"flights": "flight_id", "bookings": "booking_id", "passengers": "passenger_id", "payments": "payment_id"}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def distinct_rows(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows: a re-delivered copy counts once.

    Copies are few, so rows are dealt out before they are compared: looking for
    copies in each file split first would sort, and spill, the whole sheet."""
    return sheet.repartition(*LINEAGE).dropDuplicates(LINEAGE)


def read_sheet(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """Distinct rows of one sheet table, lineage first, business columns after."""
    return distinct_rows(read_table(spark, base, entity).select(*LINEAGE, *SHEET_COLUMNS[entity]))


def is_lock_file(path: str | Column = "source_file") -> Column:
    """True for editor lock files: the name after the last '/' starts with '~$'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1).startswith("~$")


@dataclass
class Sources:
    """Lazy access to the input tables under one base folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def sheet(self, entity: str) -> DataFrame:
        return read_sheet(self.spark, self.base, entity)

    @property
    def flights(self) -> DataFrame:
        return self.sheet("flights")

    @property
    def bookings(self) -> DataFrame:
        return self.sheet("bookings")

    @property
    def passengers(self) -> DataFrame:
        return self.sheet("passengers")

    @property
    def payments(self) -> DataFrame:
        return self.sheet("payments")

    @property
    def airline_prefixes(self) -> DataFrame:
        return self.table("airline_prefix_reference")

    @property
    def airports(self) -> DataFrame:
        return self.table("airport_reference")

    @property
    def payment_methods(self) -> DataFrame:
        return self.table("payment_method_reference")

    @property
    def workbook_files(self) -> DataFrame:
        return self.table("workbook_files")

    @property
    def etl_runs(self) -> DataFrame:
        return self.table("etl_runs")

    @property
    def replica_flights(self) -> DataFrame:
        return self.table("replica_flights")

    @property
    def rule_config(self) -> DataFrame:
        return self.table("rule_config")
