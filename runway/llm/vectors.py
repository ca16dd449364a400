"""Exact top-k search by inner product over a vector-approximation file.

Vectors are whole numbers per component. The approximation keeps one byte per
component: the cell that the component lies in. The cells bound every score
from both sides. A scan of the approximations keeps only the vectors that may
still be among a query's best k; their exact vectors are then read and scored.

Queries and vectors meet in blocks. Equal vectors score alike, so of each
distinct vector only the first k + 1 ids take part (one may be the query).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.sources.staging import Staging

K = 5
SCALE = 256
CELLS = 256  # per component, so that a cell is one byte
QUERY_BLOCK = 2_000
VECTOR_BLOCK = 1_000


def quantise(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with whole components floor(scale * x).

    Rows whose id or vector is null, or whose vector is empty or has a null or
    non-finite component, are left out.
    """
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = table.where(F.col(vec_id).isNotNull() & (F.size(x) > 0) & ~odd)
    return usable.select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best others.

    Both tables hold ``vec_id, vector`` of whole numbers. Ties go to the
    smaller id; a query never finds its own id. Vectors are compared with
    those of the same number of components. With fewer than ``k`` others, all
    are returned; without any, the query has no row. Repeated rows count once.
    Of several vectors with one id, the smallest is its query, and each can be found.
    """
    stage = Staging(spark)
    key = F.xxhash64("vector")
    copies = Window.partitionBy("key", "vector").orderBy("vec_id")
    # Equal vectors share a key; one row for each distinct vector and its first ids.
    kept = vectors.withColumn("key", key).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    distinct = stage.put("vectors", kept.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("row", F.monotonically_increasing_id()))
    asked = stage.put("queries", queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query")))
    bounds = distinct.select(F.posexplode("vector").alias("c", "v")).groupBy(F.lit(1)).agg(F.min("v").alias("low"), F.max("v").alias("high")).head()
    if bounds is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    low = int(bounds["low"])
    width = max(1, -(-(int(bounds["high"]) - low + 1) // CELLS))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-distinct.count() // VECTOR_BLOCK))

    cells = F.transform("vector", lambda v: (F.floor((v - low) / width) - 128).cast("tinyint"))
    dealt = distinct.select(
        F.size("vector").alias("size"), F.pmod(F.hash("row"), F.lit(vector_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "row", F.size("ids").alias("copies"), cells.alias("cells"),
    )
    asked_parts = asked.select(
        F.size("query").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("block"),
        F.pmod(F.hash("query_id"), F.lit(query_blocks)).alias("part"), "query_id", "query",
    )

    def scan(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            cells, copies = _matrix(left["cells"]), left["copies"].to_numpy()
            rows, ids = left["row"].to_numpy(), right["query_id"].to_numpy()
            middle = (cells + 128) * width + low + (width - 1) / 2
            for i in range(0, len(right), 256):
                q = _matrix(right["query"].iloc[i : i + 256])
                near = q @ middle.T
                slack = np.abs(q).sum(axis=1) * (width - 1) / 2
                # k + 1 certain scores, for the query itself may be one of them.
                n = min(k + 1, near.shape[1])
                best = np.partition(near, -n, axis=1)[:, -n] if copies.sum() > k else np.full(len(q), -np.inf)
                a, b = np.nonzero(near + slack[:, None] >= (best - slack)[:, None])
                out.append(pd.DataFrame({"query_id": ids[i + a], "row": rows[b], "most": near[a, b] + slack[a], "least": near[a, b] - slack[a]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "row": [], "most": [], "least": []})

    keys = ["size", "block", "part"]
    near = asked_parts.groupBy(*keys).cogroup(dealt.groupBy(*keys))
    near = near.applyInPandas(lambda right, left: scan(left, right), "query_id long, row long, most double, least double")
    near = stage.put("near", near)
    order = Window.partitionBy("query_id").orderBy(F.desc("least"))
    certain = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("query_id").agg(F.when(F.count("*") > k, F.min("least")).alias("certain"))
    left = near.join(certain, "query_id").where(F.col("certain").isNull() | (F.col("most") >= F.col("certain"))).select("query_id", "row")
    scored = left.join(distinct, "row").join(asked, "query_id").select(
        "query_id", F.explode("ids").alias("vec_id"),
        F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0).cast("bigint"), lambda s, x: s + x).alias("score"),
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    vectors = quantise(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(spark, vectors, vectors.where("vec_id % 50 = 0"))
