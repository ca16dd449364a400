"""A micro-batch that broke off and is replayed ends like one that did not."""

import pytest
from runway.sources.sheets import ENTITIES
from runway.sources.store import VersionedStore
from tests.helpers import flight, sheet

ALL = list(ENTITIES)
HISTORY = "run_id string, source_file string, file_hash string, started_at timestamp_ntz, status string"


@pytest.fixture()
def base(spark, scratch):
    flights = sheet(spark, "flights", [flight("ZR1", _file="in/a.xlsx"), flight("ZR2", _file="in/a.xlsx"),
                                       flight("ZR3", _file="in/b.xlsx"), flight("ZR4", _file="in/short.xlsx")])
    for e in ENTITIES:
        (flights if e == "flights" else sheet(spark, e, [])).write.parquet(f"{scratch}/tables/{e}.parquet")
    return f"{scratch}/tables"


def test_tables_of_the_last_landed_run_stay_current(spark, scratch):
    store = VersionedStore(spark, scratch)
    first, last = "000000000000001-a", "000000000000002-a"
    newest = store.new_version(as_of=last)
    store.publish(newest)
    store.publish(store.new_version(as_of=first))
    assert store.current() == newest and len(store.versions()) == 2
