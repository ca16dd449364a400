"""The profile after each workbook against one of all its rows."""

import math
import statistics
from datetime import datetime

import pytest

from runway.jobs import quality
from runway.plans import profiling as P
from runway.plans import running_profile as R
from runway.sources.sheets import ENTITIES, is_lock_file, read_sheet
from tests.helpers import sheet


def _files(spark, *files):
    return spark.createDataFrame([(n, h, datetime(2024, 1, day)) for n, h, day in files], "source_file string, file_hash string, received_at timestamp_ntz")


def _sheets(spark, payments):
    return {e: sheet(spark, e, payments if e == "payments" else []) for e in ENTITIES}


def _amounts(profile):
    return {r["source_file"]: tuple(r)[3:] for r in profile.filter("column_name = 'amount'").collect()}


def _pay(file, row, amount):
    return {"_file": file, "_row": row, "amount": amount}


def test_adds_up_and_replaces_one_workbook(spark, scratch):
    table = R.summary_table(spark, scratch)
    files = [("d/none", "0", 1), ("d/b", "1", 2), ("d/a", "2", 3), ("d/empty", "3", 4), ("d/~$a", "4", 5)]
    rows = [_pay("d/b", 2, "1000000010"), _pay("d/b", 3, " "), _pay("d/b", 4, ""), _pay("d/b", 5, None), _pay("d/a", 2, "1000000012"), _pay("d/a", 3, "1000000010"),
            _pay("d/a", 4, "n/a"), _pay("d/~$a", 2, "7"), _pay("d/unlisted", 2, "7")]
    R.add_workbooks(table, _files(spark, *files), _sheets(spark, rows))
    found = _amounts(R.running_profile(_files(spark, *files), table.read()))
    assert found["d/none"] == (0, 0, 0, None, None) and found["d/b"] == (4, 3, 2, 1000000010.0, None)
    assert found["d/a"] == found["d/empty"] and set(found) == {"d/none", "d/b", "d/a", "d/empty"}
    amounts = [1000000010.0, 1000000012.0, 1000000010.0]
    assert found["d/a"][:3] == (7, 3, 4) and found["d/a"][3:] == pytest.approx((statistics.mean(amounts), statistics.stdev(amounts)), rel=1e-9)

    # Only the workbook with other content is read: the rows of all others are gone.
    files[1] = ("d/b", "new", 2)
    R.add_workbooks(table, _files(spark, *files), _sheets(spark, [_pay("d/b", 2, "5")]))
    found = _amounts(R.running_profile(_files(spark, *files), table.read()))
    assert found["d/b"] == (1, 0, 1, 5.0, None) and found["d/a"][:3] == (4, 0, 4)


def test_last_profile_is_that_of_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = spark.read.parquet(f"{folder}/workbook_files.parquet").filter(~is_lock_file())
    last = files.orderBy("received_at", "source_file").tail(1)[0]["source_file"]
    found = {(r["table_name"], r["column_name"]): r for r in quality.running_profile(spark, folder).filter(f"source_file = '{last}'").collect()}
    sheets = {e: read_sheet(spark, folder, e).join(files, "source_file", "left_semi") for e in ENTITIES}
    for r in P.profile_columns(sheets).collect():
        got = found[r["table_name"], r["column_name"]]
        assert (got["row_count"], got["blank_count"]) == (r["row_count"], r["blank_count"])
        assert abs(got["approx_distinct"] - r["distinct_values"]) <= (0.05 * r["distinct_values"] if r["distinct_values"] > 100 else 0)
    amounts = P.profile_global_outliers(sheets["payments"]).first()
    got = found["payments", "amount"]
    assert math.isclose(got["mean_value"], amounts["mean_amount"], rel_tol=1e-9) and math.isclose(got["stddev_value"], amounts["stddev_amount"], rel_tol=1e-9)
