"""Find benchmark passages inside documents by winnowed fingerprints.

A passage is a run of ``SPAN`` consecutive words of a benchmark item, or the
whole item if it is shorter. Both sides keep, of every few consecutive k-grams,
the one with the smallest hash. Equal passages keep equal fingerprints, so each
shared passage is met at least once; every hit is then extended to the whole
passages around it, and only those that match in all words count.

The benchmark is cut into blocks of bounded size. A block's index is sent to
the workers and documents are read once per block, without a shuffle. Usual
benchmark sets are one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.words import ALPHANUMERIC, grams, parts, text_bytes, word_hashes

SPAN = 13
BLOCK_WORDS = 2_000_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the minimum of some ``width`` consecutive hashes."""
    padded = np.concatenate([np.full(width - 1, _NONE), hashes, np.full(width - 1, _NONE)])
    lowest = padded[: len(padded) - width + 1].copy()
    for k in range(1, width):
        np.minimum(lowest, padded[k : k + len(lowest)], out=lowest)
    most = lowest[: len(hashes)].copy()
    for k in range(1, width):
        np.maximum(most, lowest[k : k + len(hashes)], out=most)
    return np.flatnonzero((most == hashes) & (hashes != _NONE))


def _within(values: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length``-grams, blanked where a gram crosses into the next text."""
    out = grams(values, length)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(out)]
    out[np.arange(len(out)) + length > ends] = _NONE
    return out


@dataclass
class Passages:
    """Index of the benchmark passages of one length."""

    length: int
    fingerprints: np.ndarray
    spans: np.ndarray  # sorted, with repeats
    items: np.ndarray  # the item of each span

    @property
    def gram(self) -> int:
        return (self.length + 1) // 2

    @property
    def width(self) -> int:
        return self.length - self.gram + 1


def _member(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values


def index_items(texts: list[str], span: int = SPAN) -> list[Passages]:
    """Index the passages of some items; items are numbered by position."""
    hashes, _, bounds = word_hashes(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    lengths = np.minimum(np.diff(bounds), span)
    out = []
    for length in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == length)
        sizes = np.diff(bounds)[own]
        words = np.concatenate([hashes[bounds[i] : bounds[i + 1]] for i in own])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        passages = Passages(int(length), *(np.zeros(0, np.uint64),) * 3)
        short = _within(words, edges, passages.gram)
        passages.fingerprints = np.unique(short[winnow(short, passages.width)])
        spans = _within(words, edges, int(length))
        items = np.repeat(own, sizes)[: len(spans)]
        order = np.argsort(spans, kind="stable")
        order = order[spans[order] != _NONE]
        passages.spans, passages.items = spans[order], items[order]
        out.append(passages)
    return out


def match(hashes: np.ndarray, bounds: np.ndarray, index: list[Passages]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of the occurring passages, and (word position, item) pairs."""
    starts, ends, pairs = [], [], []
    for p in index:
        if len(hashes) < p.length:
            continue
        short = _within(hashes, bounds, p.gram)
        kept = winnow(short, p.width)
        hits = kept[_member(p.fingerprints, short[kept])]
        near = np.unique((hits[:, None] - np.arange(p.width)).ravel())
        near = near[(near >= 0) & (near + p.length <= len(hashes))]
        text = np.searchsorted(bounds, near, side="right") - 1
        near = near[near + p.length <= bounds[text + 1]]
        if not len(near):
            continue
        spans = grams(hashes[near[:, None] + np.arange(p.length)].ravel(), p.length)[:: p.length]
        low, high = np.searchsorted(p.spans, spans), np.searchsorted(p.spans, spans, side="right")
        count = high - low
        starts.append(near[count > 0])
        ends.append(near[count > 0] + p.length)
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        pairs.append(np.stack([np.repeat(near, count), p.items[at]]))
    empty = np.zeros(0, np.int64)
    return (
        np.concatenate([empty, *starts]),
        np.concatenate([empty, *ends]),
        np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1),
    )


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Items in blocks of at most BLOCK_WORDS words, or one item."""
    ids: list[str] = []
    texts: list[str] = []
    room = BLOCK_WORDS
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull() & F.col(item_id).isNotNull()).toLocalIterator():
        size = len(row[1].split()) + 1
        if texts and size > room:
            yield ids, texts
            ids, texts, room = [], [], BLOCK_WORDS
        ids.append(row[0])
        texts.append(row[1])
        room -= size
    yield ids, texts


def find_passages(spark: SparkSession, documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document the words covered by benchmark passages, and whose they are.

    Returns ``doc_id, n_words, n_hit, items``: words in the text, words inside
    an occurring passage, and the sorted distinct ids of the items (as text).
    A null or empty text has no words and hits nothing. Items with a null id,
    a null text or no words are ignored; equal ids count once. Repeated
    document rows each get their row. Other columns are not read.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    # Ranges are numbered within their text, so those of several blocks can be merged.
    schema = f"doc_id {kind}, row string, n_words bigint, spans array<struct<a:bigint,b:bigint>>, items array<string>"

    def scan(index, ids):
        def run(batches):
            passages, names = index.value, np.array(ids.value, dtype=object)
            for batch in parts(batches, "text"):
                data, offsets = text_bytes(batch.column("text"))
                hashes, _, bounds = word_hashes(data, offsets, ALPHANUMERIC)
                starts, ends, pairs = match(hashes, bounds, passages)
                spans: list[list] = [[] for _ in range(len(batch))]
                found: list[set] = [set() for _ in range(len(batch))]
                order = np.argsort(starts, kind="stable")
                for t, a, b in zip(np.searchsorted(bounds, starts[order], side="right") - 1, starts[order], ends[order], strict=True):
                    a, b = int(a - bounds[t]), int(b - bounds[t])
                    if spans[t] and a <= spans[t][-1]["b"]:
                        spans[t][-1]["b"] = max(b, spans[t][-1]["b"])
                    else:
                        spans[t].append({"a": a, "b": b})
                for t, item in zip(np.searchsorted(bounds, pairs[0], side="right") - 1, pairs[1], strict=True):
                    found[t].add(names[item])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("row"),
                        pa.array(np.diff(bounds)),
                        pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
                        pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    ],
                    ["doc_id", "row", "n_words", "spans", "items"],
                )

        return run

    scans = []
    sources = source.withColumn("row", F.lit(""))
    for ids, texts in _blocks(items, item_id, item_text):
        index, names = spark.sparkContext.broadcast(index_items(texts)), spark.sparkContext.broadcast(ids)
        scans.append((index, names))
    if len(scans) > 1:
        # The same row of every pass meets by its key and content.
        sources = source.withColumn("row", F.sha2("text", 256))
    found = sources.mapInArrow(scan(*scans[0]), schema)
    for more in scans[1:]:
        found = found.unionByName(sources.mapInArrow(scan(*more), schema))
    if len(scans) > 1:
        found = (
            found.groupBy("doc_id", "row", "n_words")
            .agg(
                F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                (F.count("*") / len(scans)).cast("int").alias("copies"),
            )
            .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["b"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0).cast("bigint"), s["b"] - F.greatest(acc["end"], s["a"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Benchmark passages make up at least a twentieth of the document."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items."""
    found = find_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
