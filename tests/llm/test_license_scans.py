"""Licence phrases against a plain search, and notices with words changed."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.license_scans import NOTICES, PHRASES, scan_licenses, summarize_licenses


def plain_summary(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label) for label, phrase in PHRASES for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def made_up_texts():
    """Made-up texts: phrases cut, joined and repeated, other scripts, one very long text."""
    draw = random.Random(8)
    parts = "under the mit license|apache license, version 2.0|CC BY-NC 4|the|MIT|cc by|nc|license|version|é日|K|\n--|2".split("|")
    texts = [" ".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(300)]
    return texts + [None, "", "--", "a", "cc by", "cc\x00by\x7fnc", "cc by ncé", "cc by nc " * 50_000, "UNDER THE MIT LİCENSE"]


def test_phrases_equal_a_plain_search(spark, small):
    real = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts = made_up_texts() + real
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(4)
    found = {r.doc_id: r for r in summarize_licenses(scan_licenses(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_summary(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert (r.score > 0) == (r.labels != "") and r.score <= 1


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_notices_with_changes(spark, number):
    label, notice = NOTICES[number]
    words = notice.split()
    longer = [*words[: len(words) // 2], "indeed", *words[len(words) // 2 :]]
    rows = [(1, f"x y {notice} z"), (2, " ".join(longer)), (3, " ".join(words[: len(words) // 2])),
            (4, " ".join(random.Random(1).sample(words, len(words)))), (5, f"{notice}. {notice}")]
    found = {r.doc_id: r.spans for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), phrases=()).collect()}
    assert [(s.label, s.first, s.share) for s in found[1]] == [(label, 2, 1.0)]
    assert [s.label for s in found[2]] == ([label] if len(words) >= 10 else [])
    assert found[3] == [] and found[4] == []
    assert [s.share for s in found[5]] == [1.0, 1.0]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "cc by nc"), (None, "cc by nc"), (None, "other"), (7, "cc by nc cc by nc"), (7, None)]
    found = summarize_licenses(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in found) == [(0, 1, 0), (0, 3, 1), (0, 3, 1), (7, 0, 0), (7, 6, 2)]


def test_short_templates_and_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(none).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(none, phrases=[("mit", "mit license")])
