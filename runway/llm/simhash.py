"""Near-duplicate documents by SimHash fingerprints in a vantage-point tree.

A fingerprint's bits are the majority votes of a text's word-shingle hashes.
Documents are linked when their fingerprints differ in few bits. All such
pairs are found exactly: a tree of vantage points splits the fingerprints by
their Hamming distance to a point, and by the triangle inequality a partner
within ``radius`` can only be in the halves that the distance, give or take
the radius, touches. The upper tree deals fingerprints out to shards, where
those near a boundary visit the neighbouring shards too; inside a shard the
same splitting goes on until few enough pairs are left to compare directly.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.components import connect, label_groups
from runway.llm.words import SPACES, parts
from runway.sources.staging import Staging

SHINGLE = 3
RADIUS = 2
SEED = 42
SAMPLE = 50_000  # fingerprints that place the upper tree; all are then dealt out
SHARD = 8_000  # fingerprints that a shard should hold
_FOLD = bytes(32 if b in SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of one text; 0 for a text without words."""
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    slices = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, slices, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fp`` (the fingerprint's 64 bits as a signed long) of every row."""
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        for batch in parts(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            fps = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp bigint")


def distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class Tree:
    """The upper vantage-point tree, placed by a sample."""

    def __init__(self, sample: np.ndarray, leaf: float, rng: np.random.Generator):
        self.point = self.cut = None
        if len(sample) <= max(1.0, leaf):
            return
        point = sample[rng.integers(len(sample))]
        far = distance(sample, point)
        cut = int(np.median(far))
        inner = far <= cut
        if inner.all() or not inner.any():
            return
        self.point, self.cut = point, cut
        self.inner, self.outer = Tree(sample[inner], leaf, rng), Tree(sample[~inner], leaf, rng)

    def number(self, first: int = 0) -> int:
        """Number the leaves from left to right; the next free number."""
        self.first = first
        self.next = first + 1 if self.point is None else self.outer.number(self.inner.number(first))
        return self.next

    def home(self, fps: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
        if self.point is None:
            out[rows] = self.first
            return
        inner = distance(fps[rows], self.point) <= self.cut
        self.inner.home(fps, rows[inner], out)
        self.outer.home(fps, rows[~inner], out)

    def visits(self, fps: np.ndarray, rows: np.ndarray, home: np.ndarray, radius: int) -> list[tuple[int, np.ndarray]]:
        """Leaves after a row's home that may hold partners: of two shards
        that share a pair, the earlier one's fingerprint goes to the later."""
        rows = rows[home[rows] < self.next - 1]
        if not len(rows):
            return []
        if self.point is None:
            return [(self.first, rows)]
        far = distance(fps[rows], self.point).astype(np.int64)
        return self.inner.visits(fps, rows[far - radius <= self.cut], home, radius) + self.outer.visits(fps, rows[far + radius > self.cut], home, radius)


def _pairs(fps: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int, rng: np.random.Generator):
    """Blocks of index pairs from a x b within the radius, by the same tree rule."""
    if not len(a) or not len(b):
        return
    if len(a) * len(b) > 1 << 20:
        point = fps[b[rng.integers(len(b))]]
        fa, fb = distance(fps[a], point).astype(np.int64), distance(fps[b], point).astype(np.int64)
        cut = int(np.median(fb))
        if 0 < np.count_nonzero(fb <= cut) < len(b):
            yield from _pairs(fps, a[fa - radius <= cut], b[fb <= cut], radius, rng)
            yield from _pairs(fps, a[fa + radius > cut], b[fb > cut], radius, rng)
            return
    step = max(1, (1 << 20) // len(b))
    for i in range(0, len(a), step):
        x, y = np.nonzero(distance(fps[a[i : i + step], None], fps[b]) <= radius)
        yield a[i + x], b[y]


def link_shard(fps: np.ndarray, home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard that are joined by its pairs:
    one per fingerprint at most, however many pairs a dense group has."""
    rng = np.random.default_rng(SEED)
    label = np.arange(len(fps))
    own = np.flatnonzero(home)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for a, b in _pairs(fps, np.arange(len(fps)), own, radius, rng):
        new = label[a] != label[b]
        held.append((a[new], b[new]))
        size += int(new.sum())
        if size > 1 << 21:
            held.append((np.arange(len(fps)), label))
            label = label_groups(len(fps), *(np.concatenate(x) for x in zip(*held, strict=True)))
            held, size = [], 0
    held.append((np.arange(len(fps)), label))
    label = label_groups(len(fps), *(np.concatenate(x) for x in zip(*held, strict=True)))
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return fps[linked], fps[label[linked]]


def link_fingerprints(spark: SparkSession, distinct: DataFrame, count: int, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius``.

    Only a bounded sample reaches the driver; it decides where shards lie and
    never which pairs are found.
    """
    sample = distinct.sample(min(1.0, 1.2 * SAMPLE / max(1, count)), seed=SEED).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    tree = Tree(np.sort(sample).view(np.uint64), len(sample) * SHARD / max(1, count), np.random.default_rng(SEED))
    tree.number()

    def deal(frames):
        for frame in frames:
            fps = frame["fp"].to_numpy(np.int64).view(np.uint64)
            home, rows = np.zeros(len(fps), np.int64), np.arange(len(fps))
            tree.home(fps, rows, home)
            dealt = [(home, rows, True)] + [(np.full(len(r), leaf), r, False) for leaf, r in tree.visits(fps, rows, home, radius)]
            for leaf, r, own in dealt:
                yield pd.DataFrame({"leaf": leaf, "fp": fps[r].view(np.int64), "own": own})

    def link(frame):
        a, b = link_shard(frame["fp"].to_numpy(np.int64).view(np.uint64), frame["own"].to_numpy(bool), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return distinct.select("fp").mapInPandas(deal, "leaf bigint, fp bigint, own boolean").groupBy("leaf").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(spark: SparkSession, documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest document
    id that can be reached over fingerprints at most ``radius`` bits apart.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated ids keep their rows. An empty table gives an empty result.
    Other columns are not read.
    """
    stage = Staging(spark)
    docs = stage.put("fingerprints", fingerprints(documents, doc_id, text, shingle))
    distinct = stage.put("distinct", docs.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connect(spark, link_fingerprints(spark, distinct, distinct.count(), radius))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return docs.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))
