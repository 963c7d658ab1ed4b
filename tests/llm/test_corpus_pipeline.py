"""The whole pipeline: every stage keeps its promise on what the stage before it left."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.exact_copies import drop_exact_copies
from tessera.llm.near_copies import drop_near_copies, near_copies


def test_stages_take_effect(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if name == "exact dedup":
            texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text) for r in docs.select("text").collect()]
            assert len(texts) == len(set(texts))
        if name == "n-gram Jaccard join":
            assert near_copies(docs).agg(F.max("links")).first()[0] == 0
        if i < 4:
            assert docs.columns == columns
        if i < 3:
            assert before // 2 < docs.count() < before
            before = docs.count()
    assert docs.columns == ["doc_id", "piece_ids", "n_pieces"] and docs.count() > before // 2


def test_dropping_keeps_rows_and_columns_as_they_are(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "a  b c", "y"), (None, "q", "z"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string")
    wanted = {(1, "a b c", "x"), (None, "q", "z"), (3, None, None)}
    exact = drop_exact_copies(docs)
    assert {tuple(r) for r in exact.collect()} == wanted and exact.count() == 3
    assert {tuple(r) for r in drop_near_copies(exact).collect()} == wanted


def test_texts_that_share_an_id_are_judged_apart(spark):
    # made-up texts: 0 and one of the texts of 1 are near copies, the other one is not
    words = [f"w{i}" for i in range(100)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:-1])), (1, "something else " * 30), (2, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)


def test_columns_of_the_caller_stay_as_they_are(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(50)
    clashing = docs.selectExpr("*", "-1.5 as perplexity", "'mine' as accepted", "doc_id as perplexity_limit", "1 as doc")
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, clashing, small)
        assert found.columns == clashing.columns
        assert found.where("perplexity <> -1.5 or accepted <> 'mine' or perplexity_limit <> doc_id").count() == 0
        assert found.count() > 0


def test_stages_take_missing_texts_and_empty_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (5, None, "en", None, 0), (5, "", None, "web", 0)], docs.schema)
    for rows in (odd, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, rows, small).count() <= 9
