"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline


VOCABULARY = [a + b + c for a in ("al", "be", "ga", "de", "ze") for b in ("pha", "ta", "mma", "lta") for c in "abcdefgh"]


def _words(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "site", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_near_duplicates_and_benchmarks_are_judged_by_row(spark, scratch):
    rng = random.Random(8)
    clean, copied, other, passage = (_words(rng, 300) for _ in range(4))
    leaked = _words(rng, 50) + " " + passage
    rows = [(1, copied), (2, copied), (2, clean), (3, other), (3, other), (3, leaked), (4, None), (4, None), (5, ""), (None, leaked), (None, _words(rng, 300))]
    docs = _documents(spark, rows)
    left = corpus_pipeline.without_near_duplicates(spark, docs, scratch)
    assert left.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in left.collect()]
    # A missing id comes before all others, so of the two leaked copies that one stays.
    assert sorted(found, key=str) == sorted([(1, copied), (2, clean), (3, other), (None, leaked), (4, None), rows[-1]], key=str)

    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted([r for r in rows if r[1] != leaked], key=str)
    for step in (corpus_pipeline.without_near_duplicates, corpus_pipeline.without_benchmarks):
        assert step(spark, docs.limit(0), scratch).count() == 0


def test_whole_run(spark, scratch):
    rng = random.Random(9)
    passage, texts = _words(rng, 60), {i: _words(rng, 80) for i in range(600)}
    toxic = [i for i in texts if i % 4 == 0]
    for i in toxic:
        texts[i] = f"{_words(rng, 40)} vilest{rng.choice('abcd')} {_words(rng, 9)} vilest {_words(rng, 30)}"
    repeated = _words(rng, 60)
    texts |= {1001: texts[1] + "\n" + repeated, 1002: _words(rng, 80) + "\n" + repeated, 1003: passage + " " + _words(rng, 20), 1004: None}
    _documents(spark, list(texts.items())).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(texts) - set(toxic) - {1003}
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
