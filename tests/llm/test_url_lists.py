"""Dated URL lists against a replay of the list for each capture."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.llm.url_lists import domains_of, judge_captures, url_host

DAY = datetime(2026, 1, 1)


@pytest.mark.parametrize(
    "url, host, domains",
    [
        ("HTTPS://User:pw@WWW.Shop.Example.com.:8080/a@b", "www.shop.example.com", 3),
        ("http://10.0.0.1/x", "10.0.0.1", 1),
        ("http://localhost", "localhost", 1),
        ("no url", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_hosts(spark, url, host, domains):
    row = spark.createDataFrame([(url,)], "url string").select(url_host(F.col("url")).alias("h"))
    row = row.select("h", domains_of(F.col("h")).alias("d")).first()
    assert (row.h, row.d and len(row.d)) == (host, domains)


def replay(url, time, entries):
    """Made for the test: go through the log in time order and see what is listed."""
    if time is None or url is None:
        return set()
    host, state = url.split("/")[2], {}
    for domain, category, at, listed in sorted((e for e in entries if None not in e), key=lambda e: (e[2], e[3])):
        if at <= time:
            state[domain.lower(), category] = listed
    return {(c, d) for (d, c), on in state.items() if on and (host == d or host.endswith("." + d))}


def test_equals_replaying_the_list(spark):
    draw = random.Random(8)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "x.org", "ba.com"]
    time = lambda: DAY + timedelta(days=draw.randrange(200), hours=draw.randrange(24))
    entries = [(draw.choice(hosts), draw.choice("pq"), time(), draw.random() < 0.6) for _ in range(60)]
    entries += [("A.com", "r", DAY, True), ("A.com", "r", DAY, False), (None, "p", DAY, True), ("a.com", None, None, None)]
    pages = [(i, f"http://{draw.choice(hosts)}/{i}", time()) for i in range(300)]
    pages += [(1, pages[1][1], pages[1][2]), (None, None, None), (500, "http://a.com/", None), (501, "http://a.com/", entries[0][2])]
    schema = "page_id long, url string, fetched_at timestamp"
    captures = spark.createDataFrame(pages, schema).withColumn("category", F.lit("clash"))
    log = spark.createDataFrame(entries, "domain string, category string, changed_at timestamp, listed boolean")
    found = judge_captures(captures, log).collect()
    wanted = []
    for page_id, url, at in pages:
        hits = replay(url, at, entries)
        longest = max((d for _, d in hits), key=len, default=None)
        wanted.append((page_id, sorted({c for c, _ in hits}), longest, bool(hits)))
    assert sorted(((r.page_id, r.categories, r.matched_domain, r.blocked) for r in found), key=str) == sorted(wanted, key=str)
    assert judge_captures(captures.where("false"), log).count() == 0
    assert judge_captures(captures, log.where("false")).where("blocked").count() == 0
