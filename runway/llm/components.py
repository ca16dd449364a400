"""Connected components, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources.staging import Staging


def label_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's group, for nodes 0..n-1 and links a-b."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        open_ = la != lb
        if not open_.any():
            return label
        np.minimum.at(label, np.maximum(la, lb)[open_], np.minimum(la, lb)[open_])
        while not np.array_equal(label[label], label):
            label = label[label]


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; root is the smallest node.

    ``links`` has columns ``a, b`` of one orderable type. Each round points all
    larger neighbours of a node, then all smaller ones, to the smallest node
    known near it, until nothing changes: the number of rounds grows with the
    logarithm of the longest chain. Every round is written to the shared work
    folder, so lost executors only repeat the last one. Nodes with very many
    links are summed before the shuffle, and their join can be split.
    """
    stage = Staging(spark)
    # Every link points from the larger node to the smaller.
    current = stage.put("links", links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    turn = 0
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        turn += 1
        following = stage.put(f"round{turn}", small.where("a <> b").distinct())
        if following.exceptAll(current).isEmpty() and current.exceptAll(following).isEmpty():
            return following.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current = following
