"""Published flight tables from before the anomaly columns gain them."""

from runway.plans.refresh import GOLD_TABLES, upgrade_flights
from runway.sources.store import VersionedStore


def test_older_flights_gain_columns_and_new_ones_stay(spark, scratch):
    store = VersionedStore(spark, scratch)
    upgrade_flights(store)
    assert store.current() is None
    tables = {name: spark.createDataFrame([("x", 1)], "id string, n int") for name in GOLD_TABLES}
    store.publish_tables(tables)
    upgrade_flights(store)
    assert [tuple(r) for r in store.read("dim_flights").collect()] == [("x", 1, 0, None)]
    assert [tuple(r) for r in store.read("fact_bookings").collect()] == [("x", 1)]
    version = store.current()
    upgrade_flights(store)
    assert store.current() == version
