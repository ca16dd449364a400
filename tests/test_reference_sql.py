"""Each query with reference SQL returns exactly what the SQL states."""

import decimal
import math
import glob
import os

import duckdb
import pytest

import runway.jobs.cleaning as cleaning
import runway.jobs.quality as quality
import runway.jobs.reporting as reporting
from runway.plans.reference_sql import CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/sf0.001/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def test_clean_payments_match_reference_sql_apart_from_generated_ids(spark, duck, data_dir):
    from pyspark.sql import functions as F

    expected = _rows(duck.execute(CLEAN_PAYMENTS_WITHOUT_GENERATED_IDS_SQL).fetchall())
    df = cleaning.clean_payments(spark, f"{data_dir}/sf0.001")
    masked = df.withColumn("payment_id", F.when(~F.col("source_key_missing"), F.col("payment_id")))
    assert _rows(tuple(r) for r in masked.collect()) == expected
    generated = df.filter(F.col("source_key_missing")).select("payment_id").collect()
    assert all(len(r["payment_id"]) == 64 for r in generated)
