"""Classifiers that have no labelled texts to learn from, and empty tables."""

from runway.llm import language_id, quality


def _write(spark, folder, documents, labels=()):
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_without_labels_all_texts_are_good(spark, scratch):
    _write(spark, scratch, [(i, f"some words {i}", None) for i in range(20)] + [(20, None, None)], [(99, 1, 0)])
    found = quality.document_quality(spark, scratch).collect()
    assert len(found) == 21 and {(r["score"], r["predicted"]) for r in found} == {(0.5, 1)}


def test_without_known_languages_none_is_found(spark, scratch):
    _write(spark, scratch, [(i, "some words", None) for i in range(20)])
    found = language_id.document_languages(spark, scratch).collect()
    assert len(found) == 20 and {(r["lang_pred"], r["score"], r["accepted"]) for r in found} == {("und", 0.0, False)}


def test_empty_tables(spark, scratch):
    _write(spark, scratch, [])
    assert quality.document_quality(spark, scratch).count() == language_id.document_languages(spark, scratch).count() == 0
