"""Imputation operators: lookup fill, hierarchical means and the mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def impute_from_lookup(
    df: DataFrame,
    match: Column,
    lookup: DataFrame,
    lookup_key: Column,
    lookup_value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the lookup value whose ``lookup_key`` equals ``match``.

    The lookup is reduced to one value per key (the smallest, so a lookup with
    two spellings of one key stays deterministic) and broadcast when its size
    is proven small.
    """
    table = (
        lookup.select(lookup_key.alias("_lk"), lookup_value.alias("_lv"))
        .filter(F.col("_lk").isNotNull())
        .groupBy("_lk")
        .agg(F.min("_lv").alias(name))
    )
    return (
        df.withColumn("_lk", match)
        .join(table, on="_lk", how="left")
        .drop("_lk")
    )


def group_means(df: DataFrame, key: str, value: str, name: str, scope: Sequence[str] = ()) -> DataFrame:
    """Mean of non-NULL ``value`` per non-NULL ``key`` and scope (one row each)."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(*scope, key)
        .agg(F.avg(value).alias(name))
    )


def impute_hierarchical_mean(
    targets: DataFrame,
    observations: DataFrame,
    levels: Sequence[tuple[str, str]],
    value: str,
    level_name: str = "level",
    imputed_name: str = "imputed_amount",
    global_level: str = "global",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Give each target row the mean of ``value`` at the first level that has one.

    ``levels`` is an ordered list of (level label, key column); both frames
    carry the key columns. Each level's means are one aggregate over
    ``observations`` joined back on the key, so the work is a few
    shuffles whatever the skew; a NULL key falls through to the next level,
    and the mean over all observations is the last resort. With ``scope``, only
    observations with the target's scope values count.
    """
    out = targets
    picks = []
    for label, key in levels:
        mean_col = f"_mean_{key}"
        out = out.join(group_means(observations, key, value, mean_col, scope), on=[*scope, key], how="left")
        picks.append((label, F.col(mean_col)))
    overall = observations.groupBy(*scope).agg(F.avg(value).alias("_mean_all"))
    out = out.join(overall, list(scope), "left") if scope else out.crossJoin(F.broadcast(overall))
    picks.append((global_level, F.col("_mean_all")))
    level = None
    for label, mean in picks[:-1]:
        level = F.when(mean.isNotNull(), F.lit(label)) if level is None else level.when(mean.isNotNull(), F.lit(label))
    level = F.lit(global_level) if level is None else level.otherwise(F.lit(global_level))
    drops = [f"_mean_{key}" for _, key in levels] + ["_mean_all"]
    return out.withColumns({
        level_name: level,
        imputed_name: F.coalesce(*[mean for _, mean in picks]),
    }).drop(*drops)


def modes_of(df: DataFrame, column: str, scope: Sequence[str], name: str = "mode") -> DataFrame:
    """The most frequent non-NULL value of ``column`` for each ``scope``, ties as in ``mode_of``."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*scope, column).agg((-F.count(F.lit(1))).alias("_n"))
    return counts.groupBy(*scope).agg(F.min(F.struct("_n", column))[column].alias(name))


def mode_of(df: DataFrame, column: str, name: str = "mode", count_name: str = "mode_count") -> DataFrame:
    """One row: the most frequent non-NULL value of ``column`` and its count;
    ties go to the smallest value in binary order. Empty when no value exists.

    Values are counted with a partial aggregate and the winner picked by a
    top-1 sort, so neither step gathers the column in one place.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(1).select(
        F.col(column).alias(name), count_name
    )
