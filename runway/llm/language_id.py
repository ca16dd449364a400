"""The language of a text by its nearest centroid.

A text is a vector of its byte n-grams, weighted by how rare they are in the
corpus and scaled to length one. Every language has a few centroids, found by
clustering sample texts. The closest centroid by cosine names the language; a
text that is far from all of them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.samples import choose, fold, labelled_texts
from runway.llm.words import parts, text_bytes

SLOTS = 4096
SAMPLE = 500  # texts of each language to place centroids by
CENTROIDS = 3
FARTHEST = 0.1  # least cosine for a text to belong to a language
ROWS = 512
UNKNOWN = "und"
_LETTER = r"\p{L}"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 65 or 91 <= b < 97 or 123 <= b < 128 else b for b in range(256)], np.uint32)


def counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each slot's byte pairs and triples occur, a row for each text."""
    n = len(offsets) - 1
    out = np.zeros(n * SLOTS, np.int64)
    text = np.repeat(np.arange(n) * SLOTS, np.diff(offsets))
    code = _LOWER[data]
    for size in (2, 3):
        if len(data) >= size:
            gram = code[: len(code) - size + 1].copy()
            for k in range(1, size):
                gram = gram * np.uint32(0x01000193) ^ code[k : k + len(gram)]
            gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
            own = text[: len(gram)] == text[size - 1 :]
            out += np.bincount((text[: len(gram)] + gram)[own], minlength=n * SLOTS)
    return out.reshape(n, SLOTS)


def _rows(batches):
    """Parts of few texts, so that their dense rows stay small."""
    for batch in parts(batches, "text"):
        for i in range(0, len(batch), ROWS):
            yield batch.slice(i, ROWS)


def rarity(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Each slot's weight: the log of all texts over those that have it."""

    def run(batches):
        total = np.zeros(SLOTS + 1, np.int64)
        for batch in _rows(batches):
            total[:-1] += (counts(*text_bytes(batch.column("text"))) > 0).sum(axis=0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(SLOTS + 1), "texts": total})

    found = documents.select(F.col(text).alias("text")).mapInArrow(run, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas()
    total = np.zeros(SLOTS + 1)
    total[found["slot"]] = found["texts"]
    return np.log((total[-1] + 1) / (total[:-1] + 1)) + 0.01


def vectors(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts(*text_bytes(column))) * weights
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass(frozen=True)
class Languages:
    names: list
    centroids: np.ndarray
    weights: np.ndarray


def _cluster(points: np.ndarray) -> np.ndarray:
    """Up to CENTROIDS unit vectors by spherical k-means, started far apart."""
    centres = [points.mean(axis=0)]
    while len(centres) < min(CENTROIDS, len(points)):
        centres.append(points[np.argmin((points @ np.array(centres).T).max(axis=1))])
    centres = np.array(centres)
    for _ in range(10):
        nearest = np.argmax(points @ centres.T, axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit(documents: DataFrame, texts: DataFrame, text: str = "text") -> Languages:
    """Weights from all ``documents``, centroids from a bounded table ``key, label, text``."""
    weights = rarity(documents, text)

    def run(batches):
        for batch in _rows(batches):
            found = [v.tobytes() for v in vectors(batch.column("text"), weights)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(found, pa.binary())], ["key", "label", "vector"])

    key = texts.schema["key"].dataType.simpleString()
    found = texts.select("key", "label", "text").where(F.col("text").rlike(_LETTER)).mapInArrow(run, f"key {key}, label string, vector binary").toPandas().sort_values("key")
    names, centroids = [], [np.zeros((0, SLOTS), np.float32)]
    for name, own in found.groupby("label"):
        centroids.append(_cluster(np.stack([np.frombuffer(v, np.float32) for v in own["vector"]])))
        names += [name] * len(centroids[-1])
    return Languages(names, np.concatenate(centroids), weights)


def identify(documents: DataFrame, languages: Languages, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, nearest, score, accepted`` of every row.

    ``nearest`` is the language of the closest centroid and ``score`` its
    cosine. Texts without a letter, and null, have none: ``nearest`` is null and
    the score 0. ``accepted`` is false for them and for texts whose score is
    under ``FARTHEST``. Without any language known, no text has a nearest one.
    """
    letters = F.coalesce(F.col(text).rlike(_LETTER), F.lit(False))
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), letters.alias("letters"))
    names = np.array([*languages.names, None], dtype=object)

    def run(batches):
        for batch in _rows(batches):
            near = np.zeros((len(batch), len(names)), np.float32)
            near[:, :-1] = vectors(batch.column("text"), languages.weights) @ languages.centroids.T
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best = np.where(letters & (len(names) > 1), np.argmax(near[:, : max(1, len(names) - 1)], axis=1), len(names) - 1)
            score = np.clip(near[np.arange(len(batch)), best], 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= FARTHEST))], ["doc_id", "nearest", "score", "accepted"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, nearest string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents after learning from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.col("fold").isin(-1, 2)
    known = documents.withColumn("fold", fold("doc_id", 4)).where(~held_out)
    languages = fit(known, labelled_texts(known, choose(known, "doc_id", "lang", SAMPLE), "doc_id", "text"))
    found = identify(documents, languages).withColumn("fold", fold("doc_id", 4))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("nearest", F.lit(UNKNOWN)).alias("lang_pred"), "score", "accepted")
