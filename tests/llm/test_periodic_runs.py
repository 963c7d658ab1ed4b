"""Periodic runs against a search through all starts and periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def plain_runs(words, min_length=24):
    """Every period is tried, smallest first; a stretch counts with the first one that gives it."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def noisy_repeats(draw):
    """Made-up words: nested repeats with few different words, some of them changed."""
    words = []
    while len(words) < draw.randint(30, 900):
        unit = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(1, 12)) * draw.randint(1, 9)
        unit += draw.choices("abxyz", k=draw.randint(0, 40))
        words += (unit * draw.randint(1, 6))[: draw.randint(1, 500)]
    for _ in range(draw.randint(0, 2)):
        words[draw.randrange(len(words))] = "q"
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_the_plain_search(seed):
    draw = random.Random(seed)
    for _ in range(25):
        words = noisy_repeats(draw)
        found = find_runs(np.array([ord(w) for w in words]), len(words))
        assert found == plain_runs(words), words


@pytest.mark.parametrize("period", [*range(1, 50), 63, 64, 65, 95, 96, 97, 150, 191, 192, 200])
def test_every_period_with_few_different_words(period):
    for unit in (["a"] * (period - 1) + ["b"], ["a", "b"] * (period // 2) + ["c"] * (period % 2), list(range(period))):
        words = [ord(w) if isinstance(w, str) else 1000 + w for w in unit] * 3
        words = [1, 2, *words, 3]
        assert find_runs(np.array(words), len(words)) == plain_runs(words), unit


def test_texts(spark, small):
    real = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    draw = random.Random(3)
    # made-up texts: missing, blank, other white space, repeats across texts, one very long
    odd = [None, "", " \t ", "a " * 23, "a " * 24, "a\x0b\n" * 30, "a", "A a " * 12, "b \x1c\xa0 " * 20]
    odd += [" ".join(noisy_repeats(draw)) for _ in range(40)] + ["x y z " * 100_000 + "end"]
    texts = odd + odd[:12] + real
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted(((r.doc_id or -1, r.text, [tuple(x) for x in r.runs], r.n_words) for r in collapse_runs(docs).collect()))
    wanted = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 300_000, 3)] if words[-1] == "end" else plain_runs(words)
        repeats = {k for s, n, p in runs for k in range(s + p, s + n)}
        wanted.append((i or -1, " ".join(w for k, w in enumerate(words) if k not in repeats), runs, len(words)))
    assert found == sorted(wanted)


def test_summary(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "c " + "d " * 36 + "e f " * 36), (2, None)], "doc_id int, text string")
    one, two = summarize_runs(collapse_runs(docs)).orderBy("doc_id").collect()
    # the two longest runs both hold their period 36 times
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 25, 36, 1, 36_000)
    lines = spark.sql("select sha2('0,24,2\\n25,36,1\\n61,72,2\\n', 256), sha2('a b c d e f', 256), sha2('', 256)").first()
    assert (one.runs_sha256, one.collapsed_sha256) == (lines[0], lines[1])
    assert tuple(two)[1:] == (0, None, None, None, None, lines[2], lines[2])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string").withColumn("runs", F.lit(1))
    assert summarize_runs(collapse_runs(none)).count() == 0
