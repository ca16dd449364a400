"""Text quality by logistic regression over hashed n-grams.

The n-grams are words and pairs of words, runs of punctuation and pairs of
them, and words that repeat a recent word. Weights are learned one document at
a time with follow-the-regularised-leader updates, which keep most of them at
zero. A score is the sparse dot product of the weights and the shares that the
n-grams have in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.samples import choose, fold, labelled_texts
from runway.llm.words import SPACED_CASED, byte_codes, mix, parts, text_bytes, word_hashes

BITS = 18
SAMPLE = 4_000  # documents of each label to learn from
ROUNDS = 3
GOOD = 0.3  # score from which a text counts as good
_MARKS = byte_codes(bytes([*range(0x21), *range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x7F, 0x100)]))


def _stream(values: np.ndarray, bounds: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), (mix(values + np.uint64(salt)) >> np.uint64(64 - BITS)).astype(np.int64)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and share of every n-gram; each kind's shares add up to 1."""
    data, offsets = text_bytes(column)
    found = []
    for salt, codes in ((1, SPACED_CASED), (2, _MARKS)):
        hashes, _, bounds = word_hashes(data, offsets, codes)
        text, slot = _stream(hashes, bounds, salt)
        found.append((text, slot))
        if len(hashes) > 1:
            same = text[1:] == text[:-1]
            pair = _stream(mix(hashes[:-1]) + hashes[1:], np.searchsorted(text[:-1], np.arange(len(bounds))), salt + 2)
            found.append((text[:-1][same], pair[1][same]))
        if salt == 1:
            back = np.zeros(len(hashes), np.uint64)
            for k in (4, 3, 2, 1):
                if len(hashes) > k:
                    back[k:][(hashes[k:] == hashes[:-k]) & (text[k:] == text[:-k])] = k
            found.append((text, _stream(back, bounds, 9)[1]))
    n = len(offsets) - 1
    shares = [1.0 / np.maximum(np.bincount(t, minlength=n), 1)[t] for t, _ in found]
    return np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found]), np.concatenate(shares)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.5, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (the last one is the bias) from (slots, values, label) rows."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(1)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            slots, values, label = rows[i]
            w = _leader(z[slots], n[slots], alpha, l1, l2)
            g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            rate = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / alpha
            z[slots] += g - rate * w
            n[slots] += g * g
    return _leader(z, n, alpha, l1, l2).astype(np.float32)


def _leader(z: np.ndarray, n: np.ndarray, alpha: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / alpha + l2))


def fit(texts: DataFrame) -> np.ndarray:
    """Weights learned from a bounded table ``key, label, text``.

    Without any row nothing is learned: every text then scores 0.5, so all are taken
    for good and none is lost.
    """

    def run(batches):
        for batch in parts(batches, "text"):
            text, slot, share = features(batch.column("text"))
            key, at = np.unique(text << BITS | slot, return_inverse=True)
            total = np.bincount(at, share, minlength=len(key)).astype(np.float32)
            edges = np.searchsorted(key >> BITS, np.arange(len(batch) + 1))
            slots = [(key[a:b] & (1 << BITS) - 1).astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            values = [total[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(slots, pa.binary()), pa.array(values, pa.binary())], ["key", "label", "slots", "values"])

    key, label = (texts.schema[c].dataType.simpleString() for c in ("key", "label"))
    found = texts.select("key", "label", "text").mapInArrow(run, f"key {key}, label {label}, slots binary, values binary").toPandas().sort_values("key")
    bias = np.array([1 << BITS])
    rows = [(np.append(np.frombuffer(s, "<i4"), bias), np.append(np.frombuffer(v, "<f4"), 1.0), int(y)) for s, v, y in zip(found["slots"], found["values"], found["label"], strict=True)]
    return train(rows)


def score(documents: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: how likely the text is good, 0 to 1.

    Null, empty and blank texts have no n-grams and get the bias alone. Other
    columns are not read.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        for batch in parts(batches, "text"):
            at, slot, share = features(batch.column("text"))
            total = np.bincount(at, weights[slot] * share, minlength=len(batch)) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents after learning from four fifths of the labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    chosen = choose(labels.where(fold("doc_id", 5) > 0), "doc_id", "quality", SAMPLE)
    scores = score(documents, fit(labelled_texts(documents, chosen, "doc_id", "text")))
    return scores.select("doc_id", (fold("doc_id", 5) <= 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
