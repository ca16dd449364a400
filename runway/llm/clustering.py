"""Centroid clustering by a tournament of centroids for every vector.

Vectors are whole numbers per component, so nothing is rounded. Which of two
centroids is nearer depends on the side of the plane halfway between them that a
vector lies on. That takes one product with the plane's normal and a comparison
with its threshold, both computed once for every pair of centroids. A vector plays
the winner so far against the next centroid until all have played; only the
distance to the last winner is worked out in full.

A round reads the vectors once. Tasks send one sum for each centroid and
component, so what is shuffled does not grow with the number of vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.vectors import quantise
from runway.sources.staging import Staging

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
LARGEST = 1 << 27  # with larger components a distance may not fit into a long
_ROWS = 4096  # vectors compared at once


class Bisectors:
    """The planes halfway between each pair of centroids (centroids x components)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        length = (centroids * centroids).sum(axis=1)
        self.thresholds = length[None, :] - length[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller of equals, and the squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        rest = vectors - self.centroids[winner]
        return winner, np.einsum("nd,nd->n", rest, rest)


def _matrices(batches, components: int):
    for batch in batches:
        for i in range(0, len(batch), _ROWS):
            part = batch.slice(i, _ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, components)


def usable(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the vectors that can be clustered, as whole numbers.

    Left out are rows without an id and vectors that are null, have another
    number of components, or hold one that is null, not finite or beyond
    ``LARGEST`` after scaling.
    """
    whole = quantise(table, vec_id, vector, scale).where(F.size("vector") == components)
    return whole.where(~F.exists("vector", lambda x: (x > LARGEST) | (x < -LARGEST)))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, a repeatable random choice."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    planes, (clusters, components) = Bisectors(centroids), centroids.shape

    def run(batches):
        sums, counts = np.zeros((clusters, components), np.int64), np.zeros(clusters, np.int64)
        for _, matrix in _matrices(batches, components):
            winner, _ = planes.nearest(matrix)
            for c in np.unique(winner):
                sums[c] += matrix[winner == c].sum(axis=0)
            counts += np.bincount(winner, minlength=clusters)
        cluster, place = np.divmod(np.arange(clusters * components), components)
        columns = [cluster, place, sums.ravel(), counts[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "members"])

    parts = vectors.select("vector").mapInArrow(run, "cluster long, place long, total long, members long")
    # Decimal sums cannot overflow, however many vectors there are.
    totals = parts.groupBy("cluster", "place").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")])
    out = centroids.copy()
    for row in totals.where("members > 0").collect():
        out[row["cluster"], row["place"]] = int(row["total"]) // int(row["members"])
    return out


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) of every vector."""
    planes = Bisectors(centroids)

    def run(batches):
        for part, matrix in _matrices(batches, centroids.shape[1]):
            winner, distance = planes.nearest(matrix)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster(spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Every vector with its cluster, and the centroids.

    ``vectors`` comes from ``usable``. Repeated rows count as often as they
    occur. With fewer vectors than ``clusters`` each starts a cluster of its own,
    and equal ones leave all but the first of these empty. Without vectors there
    are no centroids and no rows.
    """
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids)
    return assign(vectors, centroids), centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster, and how tight clusters are."""
    assigned, centroids = cluster(spark, usable(spark.read.parquet(f"{folder}/embeddings.parquet")))
    assigned = Staging(spark).put("assigned", assigned)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia"))
    # One row for each centroid.
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(total)
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
