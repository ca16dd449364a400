"""Telling rows that share a key from those that have one of their own."""

from pyspark.sql import functions as F

from runway.operators.ranking import flag_extreme, split_by_repeats


def rows(spark):
    # Made-up keys: 300 of their own, 40 on three rows each, and 5 rows without one.
    data = [(f"own {i}", i) for i in range(300)] + [(f"shared {i % 40}", 1000 + i) for i in range(120)] + [(None, 2000 + i) for i in range(5)]
    return spark.createDataFrame(data, "k string, n long")


def test_only_shared_keys_are_set_apart(spark):
    alone, rest = split_by_repeats(rows(spark), ["k"], F.col("k").isNotNull())
    assert alone.columns == rest.columns == ["k", "n"]
    assert alone.filter("k like 'own%' or k is null").count() == alone.count() == 305
    assert rest.filter("k like 'shared%'").count() == rest.count() == 120


def test_flags_are_the_same_when_rows_are_read_again(spark):
    for latest in (False, True):
        plain, reread = (
            flag_extreme(rows(spark), ["k"], ["n"], "kept", latest=latest, group_size="size", reread=r).select("k", "n", "kept", "size")
            for r in (False, True))
        key = lambda r: r["n"]
        assert sorted(plain.collect(), key=key) == sorted(reread.collect(), key=key)
