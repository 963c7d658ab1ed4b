"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.near_copies import choose_bands, near_copies


def grams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows, similarity=0.8):
    sets = {}
    for i, text in rows:
        sets.setdefault(grams(text), []).append(i)
    group, links = {s: s for s in sets}, dict.fromkeys(sets, 0)
    keys = list(sets)

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    for a in range(len(keys)):
        for b in range(a):
            x, y = keys[a], keys[b]
            if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                continue
            if x and len(x & y) >= similarity * len(x | y):
                links[x] += 1
                links[y] += 1
                group[root(x)] = root(y)
    lowest = {}
    for s, ids in sets.items():
        lowest[root(s)] = min([*ids, lowest.get(root(s), min(ids))])
    return {i: (lowest[root(s)], len(ids), links[s]) for s, ids in sets.items() for i in ids}


def found(df):
    return {r.doc_id: (r.class_id, r.copies, r.links) for r in df.collect()}


@pytest.fixture(scope="module")
def edited():
    """Made-up texts: groups of near copies with more and more changed words, and odd rows."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = []
    for size in (30, 120, 400):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
                copy = list(base)
                for _ in range(edits * size // 120 + (edits > 0)):
                    copy[draw.randrange(size)] = word()
                texts.append(" ".join(copy))
    texts += [None, "", " \t", "one two", "One  two", "one two three", "x " * 40_000, "x " * 40_001]
    return list(enumerate(texts))


@pytest.mark.parametrize("group_weight", [1_000_000, 2_000])
def test_equals_all_pairs(spark, edited, group_weight):
    docs = spark.createDataFrame(edited, "doc_id long, text string").withColumn("links", F.lit("clash"))
    assert found(near_copies(docs, group_weight=group_weight)) == all_pairs(edited)


def test_blocks_without_texts_add_no_links(spark):
    # made-up texts: five pairs, each a group of its own that is cut into more blocks than it has texts
    word = lambda n: "".join("abcdefghij"[int(d)] for d in str(n))
    rows = []
    for i in range(5):
        base = [word(1000 * i + k) for k in range(600)]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join([*base, "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_copies(docs, group_weight=300)) == all_pairs(rows)


def test_whole_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert found(near_copies(docs)) == all_pairs([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "q r s t u v"), (2, "q r s t u v"), (None, "z")]
    out = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted(
        [(None, 1, 2, 0), (1, 1, 2, 0), (1, 1, 2, 0), (2, 1, 2, 0), (None, None, 1, 0)], key=str
    )
    assert near_copies(out.select("doc_id", F.lit("").alias("text")).where("false")).count() == 0


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.9995), (0.9, 0.99), (0.5, 0.95)):
        bands, rows = choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= 160
