"""Sheets that hold a header only, run ids of almost equal files, repeated syncs."""
from pathlib import Path

import pytest

from runway.jobs import cleaning
from runway.sources.landing import run_id_of
from runway.sources.sheets import ENTITIES


@pytest.mark.parametrize("empty", ENTITIES)
def test_an_empty_sheet_does_not_stop_cleaning(spark, data_dir, scratch, empty):
    for path in Path(data_dir, "sf0.001").glob("*.parquet"):
        table = spark.read.parquet(str(path))
        (table.limit(0) if path.stem == empty else table).write.parquet(f"{scratch}/{path.name}")
    for entity in ENTITIES:
        found = getattr(cleaning, f"clean_{entity}")(spark, scratch).count()
        assert (found == 0) == (entity == empty)


def test_run_id_reads_the_whole_hash(spark):
    files = lambda end: spark.createDataFrame([("a.xlsx", "0" * 63 + end)], "source_file string, file_hash string")
    assert run_id_of(files("1")) != run_id_of(files("2"))
