"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Stages are written
to the shared work folder and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.decontamination import contaminated, find_passages
from runway.llm.lines import dedup_lines
from runway.llm.packing import packed_documents
from runway.llm.simhash import near_duplicates
from runway.llm.toxicity import drop_toxic, learned
from runway.sources.staging import Staging


# An id can come with several texts, so decisions hold for an id and its text.
def _row() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("row"), "text")


def _joined(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` whose row is (``left_semi``) or isn't (``left_anti``) in ``rows``."""
    return docs.join(rows.select(F.col("doc_id").alias("_row")), _row() == F.col("_row"), how)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go."""
    return drop_toxic(docs, learned(spark, sf_dir))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents stay, without the lines that an earlier one has."""
    return dedup_lines(spark, docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates one document stays: the one with the smallest
    id. Rows that repeat its id and text go, too."""
    groups = near_duplicates(spark, _by_row(docs), "row").groupBy("doc_id").agg(F.first("component_id").alias("stays"), F.count("*").alias("copies"))
    marked = Staging(spark).put("marked", groups.where("doc_id <> stays or copies > 1"))
    repeated = _joined(docs, marked.where("doc_id = stays"), "left_semi")
    one = repeated.withColumn("_row", _row()).dropDuplicates(["_row"]).select(docs.columns)
    return _joined(docs, marked, "left_anti").unionByName(one)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that consist of benchmark passages to a twentieth or more go."""
    found = find_passages(spark, _by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row")
    return _joined(docs, found.where(contaminated()), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the pieces of each document sit in the training sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    stage = Staging(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage.put(name, step(spark, docs, sf_dir))
    return docs
