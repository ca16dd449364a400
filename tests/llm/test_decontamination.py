"""Benchmark passages found by fingerprints equal those found word by word."""

import random
import re

from pyspark.sql import functions as F

from runway.llm import decontamination
from runway.llm.decontamination import SPAN, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items):
    passages = {}
    for item, text in items:
        w = words(text)
        if item is None or not w:
            continue
        n = min(SPAN, len(w))
        for i in range(len(w) - n + 1):
            passages.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in documents:
        w = words(text)
        hit, found = set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                if own := passages.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up(seed):
    """Random words with planted passages, edges and odd rows."""
    rng = random.Random(seed)
    draw = lambda n, v=60: " ".join(f"w{rng.randrange(v)}é" for _ in range(n))
    items = [(i, draw(rng.choice([1, 3, 7, 12, 13, 14, 40]), 400)) for i in range(30)]
    items += [(30, None), (31, ""), (None, "lost item"), (3, items[3][1]), (32, items[4][1]), (33, "?!")]
    documents = [(i, draw(rng.randrange(1, 120), 400)) for i in range(40)]
    for i in range(40, 90):
        w = (items[rng.randrange(30)][1] or "").upper().split()
        a = rng.randrange(len(w))
        documents.append((i, draw(rng.randrange(20)) + "\n-- " + ", ".join(w[a : a + rng.randrange(1, 30)]) + "!" + draw(rng.randrange(20))))
    documents += [(90, None), (91, ""), (92, " ... "), (93, items[0][1]), (93, items[0][1]), (94, items[6][1] * 3)]
    return documents, items


def check(spark, documents, items):
    d = spark.createDataFrame(documents, "doc_id long, text string").withColumn("items", F.lit(1))
    found = find_passages(spark, d, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r[0], r[1], r[2], r[3]) for r in found), key=str) == brute(documents, items)


def test_equals_brute_force(spark):
    for seed in range(3):
        check(spark, *made_up(seed))


def test_blocks_of_items_merge(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)
    check(spark, *made_up(7))


def test_empty_tables(spark):
    documents, items = made_up(1)
    check(spark, [], items)
    check(spark, documents, [])
