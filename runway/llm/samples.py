"""Labelled texts to fit a classifier on: a bounded, repeatable choice of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold by its key's checksum; rows without a key are in fold -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))


def choose(labels: DataFrame, key: str, label: str, each: int) -> DataFrame:
    """``key, label`` of up to ``each`` rows of every label, by the key's hash.

    Labels must be few, as classes are.

    ``labels`` may be of any size; the result is at most ``each`` rows a label
    and may be broadcast. Rows without a key or label are left out.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    usable = usable.withColumn("draw", F.xxhash64("key"))
    # Twice the share that is needed passes, so that no label's rows all meet in one task.
    share = usable.groupBy("label").agg((2.0 * each / F.count("*")).alias("share"))
    usable = usable.join(F.broadcast(share), "label").where((F.col("draw") / 2.0**64 + 0.5 < F.col("share")))
    order = Window.partitionBy("label").orderBy("draw", "key")
    return usable.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= each).select("key", "label")


def labelled_texts(documents: DataFrame, chosen: DataFrame, key: str, text: str) -> DataFrame:
    """``key, label, text`` of the chosen documents, without moving other texts."""
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
