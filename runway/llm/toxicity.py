"""Toxic passages found by a small recurrent network, trained in numpy.

Every word enters the network as word evidence and character evidence: how much
more often the word, its beginnings, and the byte sequences anywhere in it stand in toxic texts. A gated
recurrent unit reads a window of words forwards, another backwards, and
attention decides which positions the window's score is taken from. All
overlapping windows of a text are scored; the highest is the text's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.samples import choose, fold, labelled_texts
from runway.llm.words import ALPHANUMERIC, mix, parts, text_bytes, word_hashes
from runway.sources.staging import Staging

WINDOW = 48  # words
STEP = 24
HIDDEN = 8  # in each direction
SLOTS = 1 << 18
SAMPLE = 4_000  # documents of each label to learn from
LEADING = (3, 4, 5, 6)  # bytes that a word begins with
ANYWHERE = (5, 8)  # bytes of the sequences that a whole word is read in
INPUTS = 1 + len(LEADING) + len(ANYWHERE)
TOXIC = 0.5
_CHUNK = 4096  # windows scored at once


class Words(NamedTuple):
    """The distinct words of some texts, and where they stand."""

    slots: np.ndarray  # evidence slot of each distinct word
    grams: list[tuple[np.ndarray, np.ndarray]]  # for each kind: slots of all words' byte sequences, and each word's range
    number: np.ndarray  # distinct word at every place
    bounds: np.ndarray  # each text's range of places

    def evidence(self, known: np.ndarray) -> np.ndarray:
        """The network's input for each distinct word. Of its byte sequences of a
        size the most toxic one counts; a shorter word has none, which is 0."""
        out = np.zeros((len(self.slots), INPUTS), np.float32)
        out[:, 0] = known[self.slots]
        for kind, (slots, ranges) in enumerate(self.grams, 1):
            some = ranges[1:] > ranges[:-1]
            if some.any():
                out[some, kind] = np.maximum.reduceat(known[slots], ranges[:-1][some])
        return out


def read_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    hashes, starts, bounds = word_hashes(data, offsets, ALPHANUMERIC)
    distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    inside = np.append((ALPHANUMERIC != 0)[data], False)
    last = inside[:-1] & ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    begin, end = starts[first], np.flatnonzero(last)[first] + 1
    word = np.repeat(np.arange(len(first)), end - begin)
    at = np.arange(len(word)) + np.repeat(begin - np.cumsum(end - begin) + end - begin, end - begin)
    code, grams = np.zeros(len(at), np.uint64), []

    def add(size: int, chosen: np.ndarray | slice, kind: int) -> None:
        slots = (mix(code[chosen] + np.uint64(size + kind)) >> np.uint64(46)).astype(np.int32)
        grams.append((slots, np.searchsorted(word[chosen], np.arange(len(first) + 1))))

    for size in range(1, max(LEADING + ANYWHERE) + 1):
        whole = at + size <= end[word]
        at, word, code = at[whole], word[whole], code[whole]
        code = code * np.uint64(0x9E3779B97F4A7C15) + ALPHANUMERIC[data[at + size - 1]]
        if size in LEADING:
            add(size, at == begin[word], 0)
        if size in ANYWHERE:
            add(size, slice(None), 64)
    return Words((distinct >> np.uint64(46)).astype(np.int32), grams, number, bounds)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window; a text without words has none."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return text, bounds[:-1][text] + place * STEP


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent units and attention over their states."""

    def __init__(self, inputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"x{d}": draw(inputs, 3 * HIDDEN), f"h{d}": draw(HIDDEN, 3 * HIDDEN), f"c{d}": np.zeros(3 * HIDDEN, np.float32)}

    def forward(self, entry: dict[str, np.ndarray], index: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logits of windows; ``index`` (windows x positions) picks rows of the
        words' gate inputs ``entry`` in each direction, -1 is no word."""
        n, length = index.shape
        present = index >= 0
        states = np.zeros((length, n, 2 * HIDDEN), np.float32)
        for d, steps in (("f", range(length)), ("b", range(length - 1, -1, -1))):
            h = np.zeros((n, HIDDEN), np.float32)
            side = slice(0, HIDDEN) if d == "f" else slice(HIDDEN, None)
            for t in steps:
                x, own = entry[d][index[:, t]], h @ self.p[f"h{d}"]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
                new = np.tanh(x[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * own[:, 2 * HIDDEN :])
                keep = np.where(present[:, t, None], gates[:, :HIDDEN], np.float32(1))
                if trace is not None:
                    trace[d, t] = (h, own, gates, new, keep)
                h = new + keep * (h - new)
                states[t, :, side] = h
        attention = np.where(present.T, states @ self.p["attend"], np.float32(-1e9))
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if trace is not None:
            trace.update(states=states, attention=attention, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"]

    def entry(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Gate inputs of distinct words, with a row for no word at the end."""
        padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
        return {d: padded @ self.p[f"x{d}"] + self.p[f"c{d}"] for d in "fb"}

    def gradients(self, inputs: np.ndarray, index: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        trace: dict = {}
        logits = self.forward(self.entry(inputs), index, trace)
        states, attention = trace["states"], trace["attention"]
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = error @ trace["pooled"], error.sum(keepdims=True)
        pooled = error[:, None] * self.p["out"]
        share = np.einsum("tnh,nh->tn", states, pooled)
        share = attention * (share - (attention * share).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", share, states)
        outer = attention[:, :, None] * pooled + share[:, :, None] * self.p["attend"]
        padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
        length = index.shape[1]
        for d, steps in (("f", range(length - 1, -1, -1)), ("b", range(length))):
            back = np.zeros((len(index), HIDDEN), np.float32)
            side = slice(0, HIDDEN) if d == "f" else slice(HIDDEN, None)
            for t in steps:
                h, own, gates, new, keep = trace[d, t]
                back = back + outer[t, :, side]
                present = (index[:, t] >= 0)[:, None]
                to_new = back * (1 - keep) * (1 - new * new)
                to_keep = np.where(present, back * (h - new) * keep * (1 - keep), 0)
                reset = gates[:, HIDDEN:]
                to_reset = to_new * own[:, 2 * HIDDEN :] * reset * (1 - reset)
                to_x = np.concatenate([to_keep, to_reset, to_new], axis=1)
                to_own = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                g[f"x{d}"] += padded[index[:, t]].T @ to_x
                g[f"c{d}"] += to_x.sum(axis=0)
                g[f"h{d}"] += h.T @ to_own
                back = back * keep + to_own @ self.p[f"h{d}"].T
        return g

    def train(self, inputs: np.ndarray, index: np.ndarray, labels: np.ndarray, rounds: int = 6, rate: float = 0.02, size: int = 128) -> None:
        """Adam over shuffled batches of windows."""
        rng, step = np.random.default_rng(2), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for _ in range(rounds):
            order = rng.permutation(len(index))
            for i in range(0, len(order), size):
                step += 1
                own = order[i : i + size]
                for k, g in self.gradients(inputs, index[own], labels[own]).items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)


class Detector:
    """Evidence of words and of byte sequences in words, and the network that reads it.

    Without a network nothing is known, and every text scores 0.
    """

    def __init__(self, evidence: np.ndarray, network: Network | None):
        self.evidence, self.network = evidence, network

    def score(self, column: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(column))
        words = read_words(column)
        number, bounds = words.number, words.bounds
        text, first = windows(bounds)
        entry = self.network.entry(words.evidence(self.evidence))
        best = np.full(len(column), -np.inf)
        for i in range(0, len(text), _CHUNK):
            index = _positions(number, bounds, text[i : i + _CHUNK], first[i : i + _CHUNK])
            np.maximum.at(best, text[i : i + _CHUNK], self.network.forward(entry, index))
        return _sigmoid(best)


def _positions(number: np.ndarray, bounds: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    at = first[:, None] + np.arange(WINDOW)
    return np.where(at < bounds[text + 1][:, None], number[np.minimum(at, len(number) - 1)], -1)


def _evidence(texts: DataFrame) -> np.ndarray:
    """How much more often each slot occurs in texts of label 1, as a logarithm."""

    def run(batches):
        for part in parts(batches, "text"):
            words = read_words(part.column("text"))
            labels = part.column("label").to_numpy()
            seen = np.zeros((2, SLOTS + 1), np.int64)
            seen[:, -1] = np.bincount(labels, minlength=2)
            each = (words.slots, np.arange(len(words.slots) + 1))
            for text, label in enumerate(labels):
                own = np.unique(words.number[words.bounds[text] : words.bounds[text + 1]])
                for slots, ranges in (each, *words.grams):
                    sizes = ranges[own + 1] - ranges[own]
                    places = np.arange(sizes.sum()) + np.repeat(ranges[own] - np.cumsum(sizes) + sizes, sizes)
                    seen[label, np.unique(slots[places])] += 1
            label, slot = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(slot), pa.array(seen[label, slot])], ["label", "slot", "texts"])

    found = texts.select("label", "text").mapInArrow(run, "label long, slot long, texts long").groupBy("label", "slot").agg(F.sum("texts").alias("texts")).toArrow()
    seen = np.zeros((2, SLOTS + 1))
    seen[found["label"].to_numpy(), found["slot"].to_numpy()] = found["texts"].to_numpy()
    ratio = max(1, seen[1, -1]) / max(1, seen[0, -1])
    return np.log((seen[1] + 2 * ratio) / (seen[0] * ratio + 2 * ratio)).clip(-4, 6).astype(np.float32)[:-1]


def fit(texts: DataFrame) -> Detector:
    """Learn from a table ``key, label, text`` with labels 0 and 1, read twice.

    The text, not the passage, is labelled. So the network learns from one
    window of each text: the one with the strongest evidence. Tasks choose it,
    and the driver holds the evidence of at most ``WINDOW`` words a text. So the
    number of texts must be bounded, but not their length.

    Without texts of both labels there is nothing to tell apart: the detector
    then scores every text 0, so that none is taken for toxic.
    """
    texts = texts.select("key", F.col("label").cast("bigint").alias("label"), "text")
    detector = Detector(_evidence(texts), Network(INPUTS))

    def run(batches):
        for part in parts(batches, "text"):
            found = read_words(part.column("text"))
            number, bounds, words = found.number, found.bounds, found.evidence(detector.evidence)
            strong = np.concatenate([[0], np.cumsum(np.maximum(words.max(axis=1) - 1, 0)[number])])
            text, first = windows(bounds)
            last = np.minimum(first + WINDOW, bounds[text + 1])
            order = np.lexsort((first, strong[first] - strong[last], text))
            top = order[np.unique(text[order], return_index=True)[1]]
            own = [words[number[i:j]].tobytes() for i, j in zip(first[top], last[top], strict=True)]
            rows = part.select(["key", "label"]).take(pa.array(text[top]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own, pa.binary())], ["key", "label", "words"])

    rows = texts.mapInArrow(run, f"key {texts.schema['key'].dataType.simpleString()}, label long, words binary").toArrow()
    if len(rows["label"].unique()) < 2:
        return Detector(detector.evidence, None)
    rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
    inputs = [np.frombuffer(w, np.float32).reshape(-1, INPUTS) for w in rows["words"].to_pylist()]
    sizes = np.array([len(w) for w in inputs])[:, None]
    place = np.arange(WINDOW)
    index = np.where(place < sizes, np.cumsum(sizes)[:, None] - sizes + place, -1)
    detector.network.train(np.concatenate(inputs), index, rows["label"].to_numpy())
    return detector


def score(documents: DataFrame, detector: Detector, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: how likely the text is toxic, 0 to 1.

    Null texts and texts without a word score 0. Other columns are not read.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        for batch in parts(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(detector.score(batch.column("text")).astype(float))], ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(documents: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """``documents`` without those whose text is toxic; all columns stay.

    Only texts go to the Python workers, and only the decisions come back.
    """

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scored = [pa.array(detector.score(part.column("text")) < TOXIC) for part in parts([batch], "text")]
        return pa.concat_arrays([pa.array([], pa.bool_()), *scored])

    return documents.where(clean(F.col(text)))


def learned(spark: SparkSession, folder: str) -> Detector:
    """A detector that knows four fifths of the labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    chosen = choose(labels.where(fold("doc_id", 5) > 0), "doc_id", "toxic", SAMPLE)
    stage = Staging(spark)
    detector = fit(stage.put("labelled_texts", labelled_texts(documents, chosen, "doc_id", "text")))
    stage.close()
    return detector


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents after learning from four fifths of the labels."""
    scores = score(spark.read.parquet(f"{folder}/documents.parquet"), learned(spark, folder))
    return scores.select("doc_id", (fold("doc_id", 5) <= 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
