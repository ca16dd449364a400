"""Packing and vector search against plain versions on small rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from runway.llm.packing import CAPACITY, TOKENIZER, pack, packed_documents, plan_sequences
from runway.llm.vectors import quantise, search


def test_plan_places_every_piece():
    rng = random.Random(1)
    for capacity in (7, 50, 2048):
        counts = Counter(rng.randrange(1, capacity + 1) for _ in range(3000))
        plan = plan_sequences(dict(counts), capacity)
        placed = Counter()
        for n, lengths in plan:
            assert n > 0 and sum(lengths) <= capacity
            assert sum(3 * x > capacity for x in lengths) <= 2
            placed.update({k: n * c for k, c in Counter(lengths).items()})
        assert placed == counts
        assert sum(n for n, _ in plan) <= 1.03 * sum(k * c for k, c in counts.items()) / capacity + 2


def test_packed_documents(spark):
    texts = [None, "", "Isn't it <|endoftext|> fine?", "größer, ÉLÈVE*** no-break space 42nd Σίσυφος", "long words here " * 5000, "a", "a"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    out = sorted(packed_documents(spark, rows).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    want = []
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k, a, len(ids[a : a + CAPACITY]), zlib.crc32(ids[a : a + CAPACITY].tobytes())) for k, a in enumerate(range(0, len(ids), CAPACITY))]
    assert [tuple(r)[:5] for r in out] == want
    filled = {}
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= CAPACITY
    assert packed_documents(spark, rows.limit(0)).count() == 0


def test_pack_keeps_columns_of_any_name(spark):
    names = ["length", "block", "place", "rank", "n", "before", "offset"]
    rows = [(3, i, -i, 7, 1, 2, 99) for i in range(5)]
    out = pack(spark, spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names)), 7)
    assert out.columns == [*names[:-1], "sequence_id", "offset"]
    found = out.collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(r[:6] for r in rows)
    assert sorted(r["offset"] for r in found) == [0, 0, 0, 3, 3]


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 460)] + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, [])]
    vectors = quantise(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(tuple(r) for r in search(spark, vectors, vectors.where("vec_id % 20 = 0")).collect())
    usable = {i: np.floor(np.array(v) * 256) for i, v in rows[:460]}
    want = []
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)


def test_search_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search(spark, table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert search(spark, table.limit(0), table.limit(0)).count() == 0


def test_repeated_vectors_and_queries_count_once(spark):
    rows = [(i, [i, 1]) for i in range(12)]
    once, often = (spark.createDataFrame(r, "vec_id long, vector array<long>") for r in (rows, rows * 3 + rows[-1:] * 20))
    want = sorted(map(tuple, search(spark, once, once.where("vec_id % 5 = 0")).collect()))
    assert len(want) == 3 * 5 and sorted(map(tuple, search(spark, often, often.where("vec_id % 5 = 0")).collect())) == want
