"""Pack tokenised documents into as few fixed-length sequences as possible.

Only lengths decide how pieces share a sequence, and there are no more
different lengths than tokens in a sequence. The plan is therefore made from
the number of pieces of each length: pieces over a third of the capacity are
matched greedily, at most two in a sequence, and shorter ones go where they
leave the smallest gap. Equal sequences are planned once with a count. Every
piece then finds its place from its rank among the pieces of its length, so no
task and no driver ever holds all pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runway.llm.words import parts
from runway.sources.staging import Staging

CAPACITY = 2048
END = 0  # follows every document
CACHED = 400_000  # chunks of text whose ids a worker remembers
TOKENIZER = "word_bpe_49k.json"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Letters and the marks behind them are two words to the tokenizer.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class ChunkTokenizer(dict):
    """Token ids (little-endian 32-bit) of the chunks between spaces.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are its chunks' ids in a row, and repeated chunks are encoded
    once. A sample text is checked when the vocabulary is loaded.
    """

    PROBE = "Isn't  this\n(a) Probe, größer als 12 élève*** <|endoftext|> Σας?! x"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(i) for i in range(0x21, 0x100) if re.match(f"[{_LETTERS}]", chr(i))]
        self.spelling = str.maketrans({c: spell(c.lower())[0][0] for c in letters})
        self.plain: dict[str, bytes] = {}
        whole = np.array(self.full.encode(self.PROBE, add_special_tokens=False).ids, "<u4").tobytes()
        if self.encode(self.PROBE) != whole:
            raise ValueError(f"{path}: words must not depend on their neighbours or on white space")

    def word(self, word: str) -> bytes:
        if word not in self.plain:
            if len(self.plain) >= CACHED:
                self.plain.clear()
            self.plain[word] = np.array([t.id for t in self.full.model.tokenize(word)], "<u4").tobytes()
        return self.plain[word]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        if m := _PLAIN.fullmatch(chunk):
            ids = self.word(m[1].translate(self.spelling)) + (self.word(m[2]) if m[2] else b"")
        else:
            ids = np.array(self.full.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every piece.

    A document is its token ids and one end token; null and empty texts are
    just the end token. Only documents longer than ``capacity`` are cut.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([END], "<u4").tobytes()

    def run(batches):
        encode = load_tokenizer(tokenizer).encode
        for batch in parts(batches, "text"):
            rows, values = [], []
            for i, t in enumerate(batch.column("text").to_pylist()):
                ids = encode(t or "") + end
                for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[a : a + 4 * capacity]
                    rows.append((i, k, a // 4, len(piece) // 4, zlib.crc32(piece)))
                    if with_ids:
                        values.append(np.frombuffer(piece, "<i4"))
            rows = np.array(rows, np.int64).reshape(-1, 5)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows[:, 0])),
                "piece": pa.array(rows[:, 1].astype(np.int32)),
                "start": pa.array(rows[:, 2]),
                "length": pa.array(rows[:, 3]),
                "ids_crc32": pa.array(rows[:, 4]),
            }
            if with_ids:
                columns["ids"] = pa.array(values, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Kinds of sequence as (how many, lengths in them), for pieces by length."""
    left = {n: c for n, c in counts.items() if c}
    done: list[tuple[int, list[int]]] = []
    open_: dict[int, list[tuple[int, list[int]]]] = {}  # by gap
    gaps: list[int] = []

    def put(count: int, lengths: list[int]) -> None:
        gap = capacity - sum(lengths)
        if not gap:
            done.append((count, lengths))
            return
        if gap not in open_:
            open_[gap] = []
            insort(gaps, gap)
        open_[gap].append((count, lengths))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        i = bisect_left(large, capacity - n + 1) - 1
        if i < 0:
            put(left.pop(n), [n])
            large.pop()
            continue
        partner = large[i]
        pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
        if not pairs:  # a last one without its like: the next shorter may fit
            i -= 1
            if i < 0:
                put(left.pop(n), [n])
                large.pop()
                continue
            partner, pairs = large[i], 1
        put(pairs, [n, partner])
        for x in (n, partner):
            left[x] -= pairs
        for x in {n, partner}:
            if not left[x]:
                del left[x]
                large.remove(x)
    for n in sorted(left, reverse=True):
        rest = left[n]
        while rest:
            i = bisect_left(gaps, n)
            if i == len(gaps):
                each = capacity // n
                if rest >= each:
                    put(rest // each, [n] * each)
                if rest % each:
                    put(1, [n] * (rest % each))
                break
            gap = gaps[i]
            count, lengths = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[i]
            each = min(gap // n, rest)
            full = min(count, rest // each)
            if count > full:
                open_.setdefault(gap, []).append((count - full, lengths))
                if gap not in gaps[i : i + 1]:
                    gaps.insert(i, gap)
            put(full, lengths + [n] * each)
            rest -= full * each
    return done + [x for group in open_.values() for x in group]


def seats(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length, runs of ranks and where they sit: a run of ``count``
    pieces takes one place each in consecutive sequences from ``sequence_id``."""
    rows, first = [], 0
    taken: dict[int, int] = {}
    for count, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken.get(n, 0), count, first, offset))
            taken[n] = taken.get(n, 0) + count
            offset += n
        first += count
    return pd.DataFrame(rows, columns=["length", "rank", "count", "sequence_id", "offset"], dtype="int64").sort_values(["length", "rank"], ignore_index=True)


def _with(pieces: DataFrame, *longs: str) -> StructType:
    return StructType([*pieces.schema.fields, *(StructField(c, LongType()) for c in longs)])


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add each row's ``_block`` (the task that made it) and, within the block,
    its ``_place`` among the pieces of its length."""

    def run(batches):
        from pyspark import TaskContext

        block, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            place = np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            values, first, size = np.unique(lengths[order], return_index=True, return_counts=True)
            for n, a, k in zip(values.tolist(), first.tolist(), size.tolist(), strict=True):
                place[order[a : a + k]] = np.arange(k) + seen.get(n, 0)
                seen[n] = seen.get(n, 0) + k
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), block)), pa.array(place)], [*batch.schema.names, "_block", "_place"])

    return pieces.mapInArrow(run, _with(pieces, "_block", "_place"))


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``length`` from 1 to ``capacity``) with ``sequence_id, offset``.

    Sequences are filled without gaps from offset 0. The numbered pieces are
    written once to the shared work folder, so a lost executor finds the same
    places again. Only the counts by length reach the driver. Repeated rows
    each get a place; an empty table stays empty. Columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    stage = Staging(spark)
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    held = stage.put("pieces", _numbered(pieces))
    counts = stage.put("counts", held.groupBy("length", "_block").agg(F.count("*").alias("n")))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = seats(plan_sequences(totals, capacity))
    span = max([1, *totals.values()])
    keys = (table["length"] * span + table["rank"]).to_numpy()
    rank, first, offset = (table[c].to_numpy() for c in ("rank", "sequence_id", "offset"))

    def sit(batches):
        for batch in batches:
            own = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * span + own, side="right") - 1
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(first[at] + own - rank[at]), pa.array(offset[at])], [*columns, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = held.join(before, ["length", "_block"]).select(*columns, (F.col("_before") + F.col("_place")).alias("_rank"))
    return ranked.mapInArrow(sit, _with(pieces, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``documents``; the vocabulary file defaults to the
    one in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(spark, cut_pieces(documents, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document sits in the training sequences."""
    return packed_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
