"""Stages of the corpus pipeline on small made-up rows, odd ones included."""

import corpus_pipeline

PROSE = "the river runs under the old stone bridge and past seven quiet houses before it turns to the market road"
OTHER = "nobody had opened that green window since morning so the paper lay where the long wind had left it"


def test_one_document_of_each_group_stays(spark):
    rows = [(3, PROSE, "x"), (5, PROSE, "x"), (5, OTHER, "x"), (7, OTHER, "x"), (7, OTHER, "x"), (3, PROSE, "x"), (8, None, "x"), (9, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(3, PROSE), (5, OTHER), (8, None)]
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0
