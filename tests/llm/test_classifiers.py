"""Held-out accuracy of the trained classifiers, on texts made up for the test."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from runway.llm import language_id, language_model, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "12 3 !"), (9005, "word " * 60_000), (9006, "x")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, y, "x") for i, t, y in rows], "key long, text string, label long, score string")


def halves(rows):
    return [r for r in rows if r[0] % 2], [r for r in rows if not r[0] % 2]


def prose(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa".split()):
    return [rng.choice(words) + rng.choice("abcdefgh") for _ in range(n)]


def test_quality(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w + "***" * (i % 3 == 0) for w in prose(rng, 80)), int(i % 3 != 0)) for i in range(400)]
    known, held = halves(rows)
    weights = quality.fit(frame(spark, known))
    found = {r["doc_id"]: r["score"] for r in quality.score(frame(spark, held + [(i, t, None) for i, t in ODD]), weights, "key").collect()}
    assert all((found[i] >= 0.5) == y for i, _, y in held)
    assert all(0 <= found[i] <= 1 for i, _ in ODD)


def test_toxicity(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(rng, rng.randrange(30, 200))
        for _ in range(2 * (i % 4 == 0)):
            words[rng.randrange(len(words))] = "vilest" + rng.choice("abcdefghijklm")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    known, held = [r for r in rows if r[0] % 3], [r for r in rows if not r[0] % 3]
    detector = toxicity.fit(frame(spark, known))
    test = frame(spark, held + [(i, t, None) for i, t in ODD])
    found = {r["doc_id"]: r["score"] for r in toxicity.score(test, detector, "key").collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in held]) > 0.97
    assert found[9001] == found[9002] == found[9003] == 0
    kept = toxicity.drop_toxic(test, detector)
    assert kept.columns == test.columns
    assert {r["key"] for r in kept.collect()} == {i for i, s in found.items() if s < 0.5}


def test_toxic_stem_at_the_end_of_unseen_words(spark):
    rng = random.Random(5)
    heads = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(7)) for _ in range(900)]
    rows = []
    for i in range(600):
        words = prose(rng, 60)
        for _ in range(2):
            words[rng.randrange(60)] = heads.pop() + "vilesten" if i % 4 == 0 and heads else rng.choice(heads or ["other"])[:6] + "harmless"
        rows.append((i, " ".join(words), int("vilesten" in " ".join(words))))
    known, held = [r for r in rows if r[0] % 3], [r for r in rows if not r[0] % 3]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, held), toxicity.fit(frame(spark, known)), "key").collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in held]) > 0.97


def test_no_text_is_toxic_when_nothing_was_learned(spark, scratch):
    documents = spark.createDataFrame([(i, f"some words {i}") for i in range(20)], "doc_id long, text string")
    for name, labels in (("none", []), ("absent", [(i, 1, i % 2) for i in range(100, 120)]), ("one", [(i, 1, 1) for i in range(20)])):
        documents.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.without_toxic(spark, documents, f"{scratch}/{name}").count() == 20
        assert {r["score"] for r in toxicity.document_toxicity(spark, f"{scratch}/{name}").collect()} == {0.0}


def test_languages(spark):
    rng = random.Random(3)
    kinds = {"aa": "thing that other house".split(), "bb": "über straße müde schön".split(), "cc": "señor año niño mañana".split()}
    rows = [(i, " ".join(prose(rng, 30, kinds[k])), k) for i in range(120) for k in [rng.choice(list(kinds))]]
    known, held = halves(rows)
    schema = "key long, text string, label string"
    languages = language_id.fit(spark.createDataFrame(known, schema), spark.createDataFrame(known, schema))
    out = language_id.identify(spark.createDataFrame(held + [(i, t, None) for i, t in ODD], schema), languages, "key").collect()
    found = {r["doc_id"]: r for r in out}
    assert all(found[i]["nearest"] == k for i, _, k in held)
    assert all(found[i]["nearest"] is None and not found[i]["accepted"] for i in (9001, 9002, 9003, 9004))


def test_language_model_is_a_distribution(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("a b c d e f".split()) for _ in range(rng.randrange(12))) for _ in range(200)]
    model = language_model.train(spark, spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    words = Counter(w for t in [*texts, ""] for w in [*t.split(), "end"])
    assert model.tokens == sum(words.values())
    # After "a", every known word, the end and one unknown word share all probability.
    rows = [(w, f"a {w}") for w in "abcdef"] + [("new", "a zz"), ("end", "a"), ("first", ""), ("wide", " A\t\n")]
    out = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()}
    tail = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame([(w, w) for w in "abcdef"] + [("new", "zz")], "doc_id string, text string"), model).collect()}
    assert out["wide"]["score"] == out["end"]["score"] and out["new"]["n_known"] == 2
    base = sum(math.log10((words[w] + 0.1) / (model.tokens + 0.1 * (len(words) + 1))) for w in ("a", "end"))
    assert abs(out["end"]["base_score"] - base) < 1e-9
    assert set(tail) == set("abcdef") | {"new"} and all(r["score"] < 0 for r in tail.values())


def test_model_of_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    model = language_model.train(spark, empty)
    row = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).withColumn("x", F.lit(1)).head()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)
