"""The seating model: counts and base scores by brute force, held-out gain, odd rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.context import checkpoint_root
from tessera.llm.seating_model import Seats, Totals, score_texts, seat


def plain_scores(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return {
        i: (held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
            sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)))
        for i, t in rows
    }


@pytest.mark.parametrize("shard_tokens", [3_000_000, 9_000])
def test_counts_and_held_out_gain(spark, small, shard_tokens):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    # made-up rows: missing text and id, other white space, one very long text
    rows += [(-1, None), (-2, ""), (-3, "A\x0bthe\x1c é"), (-4, "the of " * 60_000), (None, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in score_texts(docs.repartition(3), shard_tokens=shard_tokens).collect()}
    wanted = plain_scores(rows)
    assert found.keys() == wanted.keys()
    for i, want in wanted.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[:4], i
        assert r.base_score == pytest.approx(want[4])
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95
    assert all(r.score < 0 for r in found.values())


def test_words_that_share_half_a_hash_stay_apart(spark):
    # made-up words, of which some agree in the upper 32 bits of their hash
    words = [f"w{i}" for i in range(300_000)]
    half = np.array([xxhash.xxh3_64_intdigest(w) >> 32 for w in words])
    order = np.argsort(half, kind="stable")
    same = np.flatnonzero(np.diff(half[order]) == 0)
    assert len(same)
    held = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 7 == 2]
    learned = [i for i in range(1000) if i not in held]
    rows = [(learned[-1], " ".join(words[:20_000]))]
    for n, at in enumerate(same[:10]):
        rows += [(learned[n], words[order[at]]), (held[n], words[order[at + 1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    for i, want in plain_scores(rows).items():
        assert found[i].n_known == want[2] and found[i].base_score == pytest.approx(want[4])


def test_rare_words_are_contexts(spark):
    # made-up texts: each of 2,000 rare words is always followed by the same other word
    draw = np.random.default_rng(5)
    texts = [" ".join(f"a{k} b{k}" for k in draw.integers(0, 2000, 100)) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [r for r in score_texts(docs, shard_tokens=30_000).collect() if r.held_out]
    # half of the words are certain but for the discount, the others one of 2,000
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_stores_less_than_the_texts(spark):
    # made-up texts of words as unevenly frequent as in real ones
    draw = np.random.default_rng(9)
    texts = [" ".join(f"word{k}" for k in draw.zipf(1.3, 1000)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = Path(urlparse(checkpoint_root(spark)).path) / "tessera/seating-model"
    before = set(folder.glob("*"))
    assert score_texts(docs).count() == len(texts)
    (run,) = set(folder.glob("*")) - before
    assert sum(f.stat().st_size for f in run.rglob("*.parquet")) < 0.8 * sum(map(len, texts))


@pytest.mark.parametrize("shard_tokens", [3_000_000, 300])
def test_score_of_pairs_seen_once(spark, shard_tokens):
    # made-up texts without a repeated pair, so that each pair has one table in every sample
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 7 == 2]
    learned = [i for i in range(400) if i not in held][:40]
    texts = {i: [f"first{n}", *(f"w{n * k % 41}" for k in range(1, 41)), f"last{n}"] for n, i in enumerate(learned, 1)}
    seen, rows = set(), {}
    for i, words in texts.items():
        rows[i] = [w for k, w in enumerate(words) if k in (0, len(words) - 1) or (words[k - 1], w) not in seen]
        pairs = list(zip([None, *rows[i]], [*rows[i], None]))
        if len(set(pairs)) < len(pairs) or seen & set(pairs):
            del rows[i]
            continue
        seen |= set(pairs)
    assert len(rows) > 20
    uses = Counter(w for _, w in seen)
    once, twice = (sum(n == k for n in uses.values()) for k in (1, 2))
    d, total, dishes = min(0.95, max(0.1, once / (once + 2 * twice))), len(seen), len(uses)

    def plain(words):
        out = 0.0
        for u, w in zip([None, *words], [*words, None]):
            parent = (uses[w] - d if w in uses else 1 + d * dishes) / (1 + total)
            own = (1 - d) / (1 + uses[u]) if (u, w) in seen else 0.0
            out += math.log10(own + parent * ((1 + d * uses[u]) / (1 + uses[u]) if u in uses else 1.0))
        return out

    rows |= {held[0]: ["first1", "w5", "new", "w7"], held[1]: []}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, shard_tokens=shard_tokens).collect()}
    assert found == pytest.approx({i: plain(w) for i, w in rows.items()}, rel=1e-5)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_probabilities_of_a_context_sum_to_one():
    draw = np.random.default_rng(3)
    grid = draw.poisson(2.0, (40, 256)) * (draw.random((40, 256)) < 0.05)
    word, context = np.nonzero(grid[:, 1:])
    seats = Seats(grid[:, 0], word, context + 1, grid[word, context + 1])
    customers = np.append(0, grid.sum(axis=0)[1:])
    dishes = int((grid.sum(axis=1) > 0).sum())
    for i in range(3):
        tables = np.bincount(seats.pair_context, seats.tables, 256)
        totals = Totals(customers, tables, seats.at_parent().sum(), dishes, 0.6)
        table = totals.parent_share(seats.at_parent()[grid.sum(axis=1) > 0]).sum() + totals.parent_share(np.zeros(1))[0]
        assert table == pytest.approx(1)
        for c in range(1, 256):
            own = seats.pair_share(totals)[seats.pair_context == c].sum()
            assert own + totals.fresh()[c] == pytest.approx(1)
        seats.sweep(totals, i)
        assert (seats.tables <= seats.pair_count).all() and (seats.tables >= 1).all()


def test_seating_follows_the_restaurant_process():
    draw = np.random.default_rng(7)
    plain = []
    for _ in range(3000):
        tables = 1
        for seated in range(1, 20):
            tables += draw.random() < 2.0 / (2.0 + seated - 0.5 * tables)
        plain.append(tables)
    fast = seat(np.full(3000, 20), np.full(3000, 2.0), 0.5, draw)
    assert fast.mean() == pytest.approx(np.mean(plain), rel=0.03)
