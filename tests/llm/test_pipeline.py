"""The corpus pipeline over a small table with missing values, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_stay_where_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "1 + 2", None), (3, None, None), (4, "слово", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [1, 4]


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ or "TOKENIZER_DIR" not in os.environ, reason="no tables or tokenizers")
def test_stages_keep_columns_and_take_effect(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, folder), "test")
        assert after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert counts[0] >= counts[1] == counts[2] > counts[3] == counts[4]
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}
    assert pieces.agg(F.max("length")).first()[0] <= 2048
