"""Clusters and centroids equal plain loops over whole numbers."""

import hashlib
import math
import random

import numpy as np

from runway.llm import clustering


def plain(rows, clusters, rounds):
    """vec_id, cluster and distance, by comparing every distance."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


def test_equals_plain_loops(spark):
    rng = random.Random(3)
    # Few different values, so that many vectors are equally far from two centroids.
    vectors = [(i, [rng.randrange(-2, 3) / 64 for _ in range(4)]) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)] + [(5, vectors[5][1])]
    odd = [(2000, None), (2001, [0.1] * 3), (2002, [0.1, None, 0.1, 0.1]), (2003, [math.nan] * 4), (2004, [math.inf] * 4), (2005, [1e300] * 4), (None, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    rows = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in vectors]
    for clusters in (1, 7, 16):
        found, centroids = clustering.cluster(spark, clustering.usable(table, 4), clusters)
        expected, means = plain(rows, clusters, clustering.ROUNDS)
        assert sorted(map(tuple, found.collect())) == expected
        assert centroids.tolist() == means


def test_equal_distances_go_to_the_smaller_number():
    planes = clustering.Bisectors(np.array([[4, 0], [0, 0], [2, 2], [0, 0]]))
    assert planes.nearest(np.array([[2, 0], [0, 0], [2, 1], [9, 9]]))[0].tolist() == [0, 1, 2, 2]


def test_largest_components_are_exact():
    big = clustering.LARGEST
    planes = clustering.Bisectors(np.array([[-big] * 64, [big] * 64]))
    winner, distance = planes.nearest(np.array([[big] * 64, [-big] * 63 + [big]]))
    assert winner.tolist() == [1, 0] and distance.tolist() == [0, 4 * big * big]


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    few = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)]
    for name, rows in (("few", few), ("none", [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    rows = {r["vec_id"]: r for r in clustering.clustered_vectors(spark, f"{tmp_path}/few").collect()}
    assert len(rows) == 3 and {r["inertia"] for r in rows.values()} == {0}
    assert rows[1]["cluster"] == rows[2]["cluster"] != rows[3]["cluster"]
    assert rows[3]["centroid_sha256"] == hashlib.sha256(",".join(["-32"] * 64).encode()).hexdigest()
    assert clustering.clustered_vectors(spark, f"{tmp_path}/none").count() == 0
