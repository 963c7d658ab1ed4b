"""Mixes of sources against their targets, and the flow against exhaustive search."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixture import capped_shares, mix_sources, route


def test_shares_stop_at_three_times_the_size():
    shares = capped_shares({"a": 100, "b": 1, None: 99}, {"a": 1.0, "b": 3.0, None: 1.0})
    assert shares == pytest.approx({"a": 98.5, "b": 3.0, None: 98.5})
    assert capped_shares({"a": 0}, {"a": 1.0}) == {"a": 0.0}


def test_flow_costs_no_more_than_any_other_plan():
    patterns = {("a",): 3, ("a", "b"): 2, ("b", "c"): 2}
    quotas = {"a": 5, "b": 4, "c": 2}
    drawn = route(patterns, quotas)
    price = lambda n, size: sum(i // size for i in range(n))
    cost = sum(price(drawn[p], patterns[p]) for p in patterns)
    assert sum(drawn.values()) == sum(quotas.values())
    best = min(
        sum(price(n, size) for n, size in zip(plan, patterns.values()))
        for plan in itertools.product(range(10), range(7), range(7))
        if sum(plan) == 11
        # c is served by the last pattern alone, a by the first two
        and plan[2] >= 2 and plan[0] <= 5 and plan[0] + plan[1] >= 5 and plan[1] + plan[2] >= 6
    )
    assert cost == best


def test_sources_come_near_their_targets(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    mixed, totals = mix_sources(docs)
    mixed = mixed.select("doc.doc_id", "sources", "size", (F.col("copies") * F.col("size")).alias("taken"))
    rows, targets = mixed.collect(), {r.source: r for r in totals.collect()}
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    taken, longest = defaultdict(int), defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert r.taken in {k * r.size for k in range(4)}
        taken[r.sources[0]] += r.taken
        longest[r.sources[0]] = max(longest[r.sources[0]], r.size)
    for source, r in targets.items():
        assert abs(taken[source] - r.target) <= longest[source] / 2 + 1
    again = mix_sources(docs.repartition(5))[0].select("doc.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in again if r.copies} == {(r.doc_id, r.taken // r.size) for r in rows if r.taken}


def test_overlapping_missing_and_empty_sources(spark):
    rows = [(i, "w " * (1 + i % 5), ["a", "b"] if i % 2 else ["b"]) for i in range(400)]
    rows += [(None, None, ["c"]), (1, "w", ["a", "b"]), (7, "", ["b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags array<string>")
    docs = docs.withColumn("size", F.lit("clash")).withColumn("sources", F.lit(1))
    mixed, totals = mix_sources(docs, F.col("tags"), lambda names: {n: 1.0 for n in names})
    want = sum(r.target for r in totals.collect())
    assert mixed.count() == len(rows)
    assert mixed.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == pytest.approx(want, abs=8)
    none, totals = mix_sources(docs.where("false"), F.col("tags"))
    assert none.count() == 0 and totals.count() == 0


def test_a_null_source_is_a_source(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, "a b", "x")], "doc_id long, text string, source string")
    mixed, totals = mix_sources(docs)
    assert mixed.count() == 2 and {r.source for r in totals.collect()} == {None, "x"}
