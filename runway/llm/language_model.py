"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Training counts words, then pairs of neighbours, each in two steps: a task
sums what it reads and deals the sums out to shards, and every shard adds up
its part. A shard is a few sorted arrays in the shared work folder. Scoring
tasks map these files into memory and search them, so a worker holds no more
of the model than the pages it touches, however large the corpus.

A word's number is its place in the sorted word hashes of all shards. A pair is
both numbers in one 64-bit key, so pairs never collide.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.words import SPACED, mix, parts, text_bytes, word_hashes
from runway.sources.staging import Staging

END = np.uint64(0x5851F42D4C957F2D)  # stands behind every text and before it
HELD = 3_000_000  # distinct keys a task sums up before it passes them on


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    k, c = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    if not len(k):
        return k, c
    order = np.argsort(k, kind="stable")
    k = k[order]
    first = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
    return k[first], np.add.reduceat(c[order], first)


def _dump(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as differences, byte by byte, so that they compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes(), counts.astype("<u4" if counts.max(initial=0) < 1 << 32 else "<u8").tobytes()


def _load(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ascontiguousarray(np.frombuffer(keys, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64), np.frombuffer(counts, f"<u{8 * len(counts) // max(1, len(keys))}").astype(np.int64)


def _summed(keys: Iterator[np.ndarray], shard_of, shards: int) -> Iterator[pa.RecordBatch]:
    """Count keys and deal the sums out to shards."""

    def deal(k, c):
        k, c = _merge(k, c)
        shard = shard_of(k)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[s] : edges[s + 1]]
            a, b = _dump(k[own], c[own])
            yield pa.RecordBatch.from_pydict({"shard": [s], "keys": [a], "counts": [b]})

    held: tuple[list, list] = ([], [])
    for part in keys:
        k, c = np.unique(part, return_counts=True)
        held[0].append(k)
        held[1].append(c)
        if sum(map(len, held[0])) > HELD:
            merged = _merge(*held)
            held = ([merged[0]], [merged[1]])
            if len(merged[0]) > HELD // 2:
                yield from deal(*held)
                held = ([], [])
    yield from deal(*held)


def _save(path: str, array: np.ndarray) -> None:
    """Write whole or not at all: a repeated task replaces the same file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    own = f"{path}.{os.getpid()}"
    with open(own, "wb") as f:
        np.save(f, array)
    os.replace(own, path)


@dataclass(frozen=True)
class Model:
    """Where the model's arrays are, and its totals."""

    folder: str
    firsts: tuple[int, ...]  # number of the first word in each shard, then of all words
    tokens: int
    discounts: tuple[float, ...] = ()  # for pairs seen once, twice, more often
    lower: tuple[float, ...] = ()  # the same for the number of words seen before a word
    pairs: int = 0
    spare: float = 1.0  # what the lower order leaves for any word

    @property
    def shards(self) -> int:
        return len(self.firsts) - 1


@lru_cache(maxsize=4096)
def _array(folder: str, kind: str, shard: int) -> np.ndarray | None:
    path = f"{folder}/{kind}-{shard}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _range(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _spread(pairs: np.ndarray, shards: int) -> np.ndarray:
    return _range(mix(pairs), shards)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with END behind each text, and each text's first token."""
    hashes, _, bounds = word_hashes(*text_bytes(batch.column("text")), SPACED)
    return np.insert(hashes, bounds[1:], END), bounds[:-1] + np.arange(len(batch))


def _look_up(model: Model, hashes: np.ndarray, kinds: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Numbers of sorted distinct hashes (-1: unknown) and their values of each kind."""
    numbers = np.full(len(hashes), -1, np.int64)
    values = [np.zeros(len(hashes)) for _ in kinds]
    edges = np.searchsorted(_range(hashes, model.shards), np.arange(model.shards + 1))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        words = _array(model.folder, "words", s)
        if words is None:
            continue
        own = hashes[edges[s] : edges[s + 1]]
        at = np.minimum(np.searchsorted(words, own), len(words) - 1)
        known = np.flatnonzero(words[at] == own)
        numbers[edges[s] + known] = model.firsts[s] + at[known]
        for value, kind in zip(values, kinds, strict=True):
            value[edges[s] + known] = _array(model.folder, kind, s)[at[known]]
    return numbers, *values


def _neighbours(numbers: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The number before each token; END's before a text."""
    before = np.concatenate([[end], numbers[:-1]])
    before[starts] = end
    return before


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from how many keys were seen 1 to 4 times."""
    n = np.maximum(n, 1).astype(float)
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k, 0.95 * k)) for k in (1, 2, 3))


def _less(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def _few(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)]


def train(spark: SparkSession, documents: DataFrame, text: str = "text") -> Model:
    """Count every word and pair of ``documents`` and write the model.

    Words are what stands between white space, with A-Z in lower case. Null is
    an empty text. The model lies in the session's shared work folder until
    the session ends; workers must be able to open that folder as files.
    """
    stage = Staging(spark)
    place = urlparse(stage.root)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{stage.root}: workers map the model into memory, so spark.checkpoint.dir must be a mounted folder")
    folder = place.path
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(text).alias("text"))
    sums = "shard bigint, keys binary, counts binary"

    def words(batches):
        yield from _summed((_tokens(b)[0] for b in parts(batches, "text")), lambda k: _range(k, shards), shards)

    def add_words(frame: pd.DataFrame) -> pd.DataFrame:
        shard = int(frame["shard"].iloc[0])
        keys, counts = _merge(*zip(*map(_load, frame["keys"], frame["counts"]), strict=True))
        _save(f"{folder}/words-{shard}.npy", keys)
        _save(f"{folder}/counts-{shard}.npy", counts)
        return pd.DataFrame({"shard": [shard], "n": [len(keys)], "total": [counts.sum()]})

    sizes = stage.put("words", texts.mapInArrow(words, sums).groupBy("shard").applyInPandas(add_words, "shard bigint, n bigint, total bigint")).toPandas()
    size = np.zeros(shards, np.int64)
    size[sizes["shard"]] = sizes["n"]
    model = Model(folder, tuple(np.concatenate([[0], np.cumsum(size)]).tolist()), int(sizes["total"].sum()))
    if not model.tokens:
        return model
    if model.firsts[-1] >= 1 << 32:
        raise ValueError("more than 2^32 different words")

    def pairs(batches):
        end = int(_look_up(model, np.array([END]), ())[0][0])

        def keys():
            for batch in parts(batches, "text"):
                tokens, starts = _tokens(batch)
                distinct, at = np.unique(tokens, return_inverse=True)
                numbers = _look_up(model, distinct, ())[0][at]
                yield _neighbours(numbers, starts, end).astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)

        yield from _summed(keys(), lambda k: _spread(k, shards), shards)

    def add_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        shard = int(frame["shard"].iloc[0])
        keys, counts = _merge(*zip(*map(_load, frame["keys"], frame["counts"]), strict=True))
        _save(f"{folder}/pairs-{shard}.npy", keys)
        _save(f"{folder}/seen-{shard}.npy", counts.astype(np.uint32) if counts.max() < 1 << 32 else counts)
        return pd.DataFrame([[shard, len(keys), *_few(counts)]], columns=["shard", "n", "n1", "n2", "n3", "n4"])

    few = "shard bigint, n bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"
    made = stage.put("pairs", texts.mapInArrow(pairs, sums).groupBy("shard").applyInPandas(add_pairs, few))
    totals = made.toPandas().sum()
    discounts = _discounts(totals[["n1", "n2", "n3", "n4"]].to_numpy())
    firsts = np.array(model.firsts)

    def sides(frames):
        """What each pair takes from its first word, and adds to its second."""
        for frame in frames:
            for shard in frame["shard"]:
                keys, seen = _array(folder, "pairs", int(shard)), _array(folder, "seen", int(shard))
                first = keys >> np.uint64(32)
                edge = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                taken = np.add.reduceat(_less(seen, discounts), edge)
                second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
                for kind, ids, values in (("spare", first[edge], taken.astype("<f4")), ("before", second, before.astype("<f4"))):
                    edges = np.searchsorted(ids.astype(np.int64), firsts)
                    for s in np.flatnonzero(np.diff(edges)).tolist():
                        own = slice(edges[s], edges[s + 1])
                        yield pd.DataFrame({"shard": [s], "kind": kind, "ids": [(ids[own].astype(np.int64) - firsts[s]).astype("<u4").tobytes()], "values": [values[own].tobytes()]})

    def add_sides(frame: pd.DataFrame) -> pd.DataFrame:
        shard, kind = int(frame["shard"].iloc[0]), frame["kind"].iloc[0]
        total = np.zeros(int(firsts[shard + 1] - firsts[shard]))
        for ids, values in zip(frame["ids"], frame["values"], strict=True):
            total[np.frombuffer(ids, "<u4")] += np.frombuffer(values, "<f4")
        if kind == "spare":
            total /= _array(folder, "counts", shard)
        _save(f"{folder}/{kind}-{shard}.npy", total.astype(np.float32 if kind == "spare" else np.int64))
        return pd.DataFrame([[shard, 0, *(_few(total) if kind == "before" else [0] * 4)]], columns=["shard", "n", "n1", "n2", "n3", "n4"])

    sided = made.select("shard").repartition(shards, "shard").mapInPandas(sides, "shard bigint, kind string, ids binary, values binary")
    lower = stage.put("sides", sided.groupBy("shard", "kind").applyInPandas(add_sides, few)).toPandas().sum()
    lower = lower[["n1", "n2", "n3", "n4"]].to_numpy()
    cuts = _discounts(lower)
    more = model.firsts[-1] - int(lower[:2].sum())
    spare = (lower[0] * cuts[0] + lower[1] * cuts[1] + more * cuts[2]) / float(totals["n"])
    return Model(folder, model.firsts, model.tokens, discounts, cuts, int(totals["n"]), float(spare))


def _pairs_seen(model: Model, before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How often each pair of neighbours was seen in training."""
    out = np.zeros(len(numbers))
    known = np.flatnonzero((before >= 0) & (numbers >= 0))
    distinct, at = np.unique(before[known].astype(np.uint64) << np.uint64(32) | numbers[known].astype(np.uint64), return_inverse=True)
    shard = _spread(distinct, model.shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(model.shards + 1))
    seen = np.zeros(len(distinct))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        keys = _array(model.folder, "pairs", s)
        if keys is not None:
            own = order[edges[s] : edges[s + 1]]
            where = np.minimum(np.searchsorted(keys, distinct[own]), len(keys) - 1)
            seen[own] = np.where(keys[where] == distinct[own], _array(model.folder, "seen", s)[where], 0)
    out[known] = seen[at]
    return out


def probabilities(model: Model, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability, and its count in training."""
    distinct, at = np.unique(tokens, return_inverse=True)
    if not model.tokens:
        return np.ones(len(tokens)), np.zeros(len(tokens))
    numbers, counts, spare, before = (x[at] for x in _look_up(model, distinct, ("counts", "spare", "before")))
    end = int(_look_up(model, np.array([END]), ())[0][0])
    p = (before - _less(before, model.lower)) / model.pairs + model.spare / (model.firsts[-1] + 1)
    context = _neighbours(np.arange(len(tokens)), starts, -1)
    known = _neighbours(numbers, starts, end)
    of_end = np.flatnonzero(tokens == END)[0]  # every text has one
    context[context < 0] = of_end
    seen = _pairs_seen(model, known, numbers)
    after = (seen - _less(seen, model.discounts)) / np.maximum(counts[context], 1) + spare[context] * p
    return np.where(known >= 0, after, p), counts


def score(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    Scores are log10 probabilities of the whole text and its end: ``score`` by
    the model, ``base_score`` by single words with 0.1 added to each count.
    Perplexity is ``pow(10, -score / n_tokens)``. Null is an empty text. A
    model of no texts gives every token probability 1.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        total = model.tokens + 0.1 * (model.firsts[-1] + 1)
        for batch in parts(batches, "text"):
            tokens, starts = _tokens(batch)
            p, counts = probabilities(model, tokens, starts)
            columns = [np.diff(np.append(starts, len(tokens))), *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), np.log10((counts + 0.1) / total), np.log10(p)))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    model = train(spark, documents.where(~held_out))
    scores = score(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
