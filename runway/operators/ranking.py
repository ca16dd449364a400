"""Order-dependent selection that stays safe when one key holds most rows.

The cleaning rules depend on row order ("the first row claims the id", "the
latest booking wins"). A window partitioned by the key would put every row of
a hot key into one task. Here the winner per key is found by an aggregate,
which Spark combines map-side before the shuffle, and joined back on the key;
adaptive execution can split a skewed side of that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


# Bits of the table that tells repeated keys from others; it has 4 MB at most.
SLOTS = 1 << 25


def split_by_repeats(df: DataFrame, keys: Sequence[str | Column], counted: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``keys`` no other row has, and the rest.

    Keys are counted by their 64-bit hashes, the only thing that is moved for a
    row. Hashes that occur again set a bit in a table of fixed size, which every
    task gets and looks its rows up in. A few rows with a key of their own may
    share a bit with others and land in the rest, never the other way round.
    Rows that do not meet ``counted`` are in the first part. ``df`` is read for
    each part and for the count, so it should come from files.
    """
    hashed = F.xxhash64(*_cols(keys))
    if counted is not None:
        hashed = F.when(counted, hashed)
    slot = F.col("_hash").bitwiseAND(F.lit(SLOTS - 1))
    word, place = F.floor(slot / 64), slot.bitwiseAND(F.lit(63)).cast("int")
    repeated = df.select(hashed.alias("_hash")).filter(F.col("_hash").isNotNull()).groupBy("_hash").count().filter("count > 1")
    bits = repeated.select(word.alias("_word"), place.alias("_place")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits"))
    looked_up = df.withColumn("_hash", hashed).withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    again = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return tuple(looked_up.filter(part).drop("_hash", "_word", "_bits") for part in (~again, again))


def flag_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    flag: str,
    *,
    latest: bool = False,
    group_size: str | None = None,
    reread: bool = False,
) -> DataFrame:
    """Add ``flag``: True on the row that is first (or, with ``latest``, last)
    of its key in ``order``, False on the others.

    ``order`` must be a total order within a key (end it with the row's
    lineage). Rows with a NULL key get a NULL flag. ``group_size`` optionally
    adds the number of rows sharing the key. With ``reread``, for rows that
    come from files, only rows that may share their key are moved.
    """
    rank_key = F.struct(*_cols(order))
    pick = F.max(rank_key) if latest else F.min(rank_key)
    aggs = [pick.alias("_pick")]
    if group_size:
        aggs.append(F.count(F.lit(1)).alias(group_size))
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    if reread:
        alone, rest = split_by_repeats(df, keys, has_key)
        alone = alone.withColumn(flag, F.when(has_key, F.lit(True)))
        if group_size:
            alone = alone.withColumn(group_size, F.when(has_key, F.lit(1).cast("long")))
        return alone.unionByName(flag_extreme(rest, keys, order, flag, latest=latest, group_size=group_size))
    picked = df.filter(has_key).groupBy(*keys).agg(*aggs)
    joined = df.join(picked, on=list(keys), how="left")
    return joined.withColumn(flag, rank_key == F.col("_pick")).drop("_pick")
