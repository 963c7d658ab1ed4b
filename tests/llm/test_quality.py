"""The quality filter on held-out labels, and its probabilities against a plain version."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.context import materialize
from tessera.llm import quality
from tessera.llm.quality import PRIOR, build_models, count_grams, judge_quality, lesson, mark_repeats


def plain_kneser_ney(counts, context, symbol, size):
    """Textbook recursion over dictionaries of n-gram counts."""
    if context is None:
        return 1 / size
    by_count = defaultdict(int)
    for c in counts.values():
        by_count[c] += 1
    n = {k: max(1, by_count[k]) for k in (1, 2, 3, 4)}
    y = n[1] / (n[1] + 2 * n[2])
    discount = lambda c: 0 if not c else min(max(min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3) + 1] / n[min(c, 3)], 0.1), min(c, 3) - 0.1)
    lower = defaultdict(int)
    for gram in counts:
        lower[gram[1:]] += 1
    below = plain_kneser_ney(lower, context[1:] if context else None, symbol, size)
    here = {g[-1]: c for g, c in counts.items() if g[:-1] == context}
    total = sum(here.values())
    if not total:
        return below
    c = here.get(symbol, 0)
    return (c - discount(c) + below * sum(map(discount, here.values()))) / total


def test_perplexities_equal_the_plain_recursion(spark):
    # made-up texts; the last two have unseen characters, one above U+FFFF
    draw = np.random.default_rng(1)
    texts = ["".join(draw.choice(list("ab cé水"), 40, p=[0.3, 0.2, 0.2, 0.1, 0.1, 0.1])) for _ in range(8)]
    counts = Counter()
    for text in map(lesson, texts):
        padded = "   " + text
        counts.update(tuple(padded[i : i + 4]) for i in range(len(text)))
    size = len({g[-1] for g in counts}) + 1
    bits = lambda g: -math.log2(plain_kneser_ney(counts, g[:3], g[3], size))
    average = sum(n * bits(g) for g, n in counts.items()) / sum(counts.values())
    model = build_models(count_grams(spark.createDataFrame([("x", t) for t in texts], "lang string, text string")))["x"]
    assert model.average == pytest.approx(average, rel=1e-5)
    for text in [*texts[:2], "", "abba cab", "c𝒳é 水水", "zzz"]:
        padded = "   " + mark_repeats(text)
        total = sum(bits(tuple(padded[i : i + 4])) for i in range(len(padded) - 3))
        assert model.perplexity(text) == pytest.approx(2 ** ((total + PRIOR * average) / (len(padded) - 3 + PRIOR)), rel=1e-5)


def test_scrambled_text_in_a_large_alphabet_is_rejected(spark):
    # made-up words of 600 Chinese characters; bad texts have the same characters in any order
    draw = np.random.default_rng(2)
    letters = np.array([chr(0x4E00 + i) for i in range(600)])
    words = ["".join(draw.choice(letters, n)) for n in draw.integers(2, 4, 1500)]
    good = ["".join(draw.choice(words, 150)) for _ in range(600)]
    bad = ["".join(draw.permutation(list(t))) for t in good[:200]]
    rows = [(i, t, "zh") for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # labels of a quarter of the good texts are kept aside
    labels = docs.where("doc_id between 150 and 599").select("doc_id", F.lit(1).alias("quality"))
    judged = judge_quality(docs, labels).collect()
    assert np.mean([r.accepted for r in judged if r.doc_id < 150]) > 0.95
    assert np.mean([r.accepted for r in judged if r.doc_id >= 600]) < 0.05


def test_repeated_words_are_marked():
    assert mark_repeats("a b b b  c") == "a b \0 \0  c"
    assert lesson("a b b b  c") == "a b \0  c"


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = labels.where(F.xxhash64("doc_id") % 2 != 0)
    judged = judge_quality(docs.withColumn("accepted", F.lit("clash")), labels).select("doc_id", "accepted")
    right = judged.join(held, "doc_id").groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in right.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_limits_shuffle_no_texts(spark, monkeypatch):
    plans = []

    def keep(df, path):
        if {"model", "p"} <= set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, path)

    monkeypatch.setattr(quality, "materialize", keep)
    docs = spark.range(40).selectExpr("id as doc_id", "concat('some words ', id) as text", "'en' as lang")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert judge_quality(docs, docs.selectExpr("doc_id", "1 as quality")).count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_odd_rows_and_missing_labels(spark, small):
    # made-up texts: missing, empty, unknown language, characters outside every alphabet
    rows = [(None, None, None), (1, "", "en"), (2, "𝒳𝒳𝒳 \ud83d", "xx"), (3, "a" * 200_000, None)]
    rows = [(i, t.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if t else t, g) for i, t, g in rows]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_quality(docs.unionByName(odd), labels)
    assert judged.count() == docs.count() + len(rows)
    assert judged.where("perplexity is null or accepted is null").count() == 0
    assert judge_quality(odd, labels.where("false")).where("accepted").count() == len(rows)
    assert judge_quality(odd.where("false"), labels).count() == 0
