"""Exact copies against a plain grouping of normalized texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_copies import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    long = "abcdefgh" * 9
    texts = [None, "", " ", "\t\n", "a", "a ", "a  ", "a\x0b", "a ", "𝒳é" * 7, "𝒳é" * 7]
    texts += [long, long + "x", long[:-1], long, "x" + long[1:], long[:8], long[:16], long[:16] + " "]
    texts += ["same words"] * 40
    return [(100 - i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_hash", [F.xxhash64, F.length], ids=["hash", "colliding hash"])
def test_groups_equal_plain_grouping(spark, rows, block_hash):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, name string, row int")
    assert found(exact_copies(docs, block_chars=4, block_hash=block_hash)) == expected(rows)


def test_whole_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert found(exact_copies(docs)) == expected(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (1, "b")], "doc_id long, text string")
    rows = [tuple(r)[:4] for r in exact_copies(docs).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True)], key=str
    )
    assert exact_copies(docs.where("false")).count() == 0
