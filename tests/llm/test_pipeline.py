"""Stages of the corpus pipeline on made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text), (2, text), (3, text + " end"), (7, "other words that stay here"), (7, "other words that stay here"), (None, text),
            (None, None), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, text), (7, "other words that stay here"), (None, text), (None, None), (9, None), (8, "")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
