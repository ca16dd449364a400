"""Builders of small sheet frames for tests."""

from pyspark.sql import SparkSession

from runway.sources.sheets import LINEAGE, SHEET_COLUMNS

FILE = "drop/test_book.xlsx"


def sheet(spark: SparkSession, entity: str, rows: list[dict], file: str = FILE):
    """A sheet frame: rows given as dicts of business values, numbered from 2."""
    cols = SHEET_COLUMNS[entity]
    data = []
    for i, r in enumerate(rows):
        data.append(tuple([r.get("_file", file), r.get("_row", i + 2)] + [r.get(c) for c in cols]))
    schema = ", ".join([f"{LINEAGE[0]} string", f"{LINEAGE[1]} bigint"] + [f"{c} string" for c in cols])
    return spark.createDataFrame(data, schema)


def prefixes(spark: SparkSession, rows=None):
    rows = rows if rows is not None else [("ZR", "Zephyr Regional", True), ("QX", "Quillon Air", True),
                                          ("EU", "Eurolen Connect", False)]
    return spark.createDataFrame(rows, "airline_prefix string, airline_name string, active boolean")


def flight(fid, airline="Zephyr Regional", src="AAA", dst="BBB", dep="2024-01-01 10:00:00",
           arr="2024-01-01 11:00:00", **kw):
    d = {"flight_id": fid, "airline": airline, "source": src, "destination": dst,
         "departure_time": dep, "arrival_time": arr, "duration": "=F2-E2"}
    d.update(kw)
    return d
