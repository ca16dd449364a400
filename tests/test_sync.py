"""Upserts, event merges, schema guards and versioned publishing."""

import pytest
from runway.sources.store import VersionedStore


def _events(spark, rows):
    schema = ("entity string, source_file string, source_row_num bigint, record_identifier string, "
              "rule_identifier string, action string, before_value string, after_value string, reason string, "
              "confidence decimal(5,4), event_id string, event_timestamp timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_unpublished_version_is_invisible(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    first = store.publish_tables({"t": spark.range(3)})
    store.write({"t": spark.range(10)})
    assert store.current() == first
    assert store.read("t").count() == 3
