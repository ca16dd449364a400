"""Sketches that keep every hash give exact shares; the usual ones estimate them."""

import random

from pyspark.sql import functions as F

from runway.llm import sketches


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def exact(a, b):
    a, b = shingles(a), shingles(b)
    return (len(a & b) / len(a | b) if a | b else 1.0), (len(a & b) / len(a) if a else 1.0)


def pairs(rng):
    words = [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = [(None, ""), ("", "one"), ("One  two", "one two\n"), ("a b c d", "a b c d e"), ("a b c d e", "b c d e f"), (" \t", None), ("x " * 40, "x " * 9)]
    for _ in range(60):
        a = text(rng.randrange(1, 60))
        b = a.split(" ")[rng.randrange(20) :] + text(rng.randrange(9)).split(" ")
        out.append((a, " ".join(b)))
    return out


def test_all_hashes_give_exact_shares(spark):
    rows = pairs(random.Random(4))
    a, b = (sketches.sketch(F.col(c), share=1) for c in "ab")
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string").select("i", a.alias("a"), b.alias("b"))
    found = table.select("i", sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b"))).collect()
    for i, near, held in found:
        assert (near, held) == exact(*rows[i]), rows[i]


def test_a_small_text_inside_a_large_one(spark):
    rng = random.Random(8)
    part = [str(rng.random()) for _ in range(3000)]
    rest = [str(rng.random()) for _ in range(60000)]
    table = spark.createDataFrame([(" ".join(part), " ".join(rest[:30000] + part[:1500] + rest[30000:]))], "part string, whole string")
    table = table.select(*[sketches.sketch(F.col(c)).alias(c) for c in ("part", "whole")])
    both = sketches.merged(F.array("part", "whole"))
    kept, held, back, union = table.select(F.size("part"), sketches.containment(F.col("part"), F.col("whole")), sketches.containment(F.col("whole"), F.col("part")), F.size(both)).head()
    assert abs(kept - 3000 / sketches.SHARE) < 80
    assert abs(held - 0.5) < 0.1 and back < 0.05
    assert abs(union - 61500 / sketches.SHARE) < 400


def test_merged_equals_the_sketch_of_all_hashes(spark):
    table = spark.createDataFrame([("a b c", "d e"), (None, "d e"), (None, "")], "a string, b string")
    rows = table.select(*[sketches.sketch(F.col(c)).alias(c) for c in "ab"]).withColumn("both", sketches.merged(F.array("a", "b"))).collect()
    low = [h for h in rows[0]["a"] + rows[0]["b"] if h < 2**64 // sketches.SHARE - 2**63]
    assert rows[0]["both"] == sorted(low or [min(rows[0]["a"] + rows[0]["b"])])
    assert rows[1]["both"] == rows[1]["b"] and rows[2]["both"] == []


def test_fingerprints_of_a_table(spark):
    rows = [(1, "One two", "x"), (2, "one  TWO", "y"), (2, "one  TWO", "y"), (3, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, sketch string")
    found = sorted((r["doc_id"], r["sketch"]) for r in sketches.fingerprints(table).collect())
    assert [i for i, _ in found] == [1, 2, 2, 3]
    assert found[0][1] == found[1][1] == found[2][1] != [] == found[3][1]
    assert sketches.fingerprints(table.limit(0)).count() == 0
