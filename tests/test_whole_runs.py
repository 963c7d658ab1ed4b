"""Training, validation and scoring jobs against a plain Python replay of the same steps."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.context import run_dir
from tessera.plans import graph as G
from tessera.plans import ingest as I
from tessera.plans import learning as L
from tessera.plans import schedules as S
from tessera.plans import training as T
from test_components import plain_components


def margin(weights, row, init=lambda f: 0.0):
    return sum((weights[f] if f in weights else init(f)) * x for f, x in zip(row["index"], row.value))


def residual(row, m):
    z = row.label * m
    return -row.label * math.exp(-z) / (1 + math.exp(-z)) if z >= 0 else -row.label / (1 + math.exp(z))


def step(weights, rows, lr, init=lambda f: 0.0):
    """One update: all rows are scored on the same weights, and their gradients add up."""
    change = defaultdict(float)
    for row in rows:
        r = residual(row, margin(weights, row, init))
        for f, x in zip(row["index"], row.value):
            change[f] += r * x
    return weights | {f: (weights[f] if f in weights else init(f)) - lr * g for f, g in change.items()}


def errors(weights, rows, init=lambda f: 0.0):
    return sum(margin(weights, r, init) * r.label <= 0 for r in rows)


@pytest.fixture(scope="module")
def train(spark, small):
    rows = L.load_split(spark, small, "train").collect()
    return {r.example_id: r for r in rows}


@pytest.fixture(scope="module")
def holdout(spark, small):
    return L.load_split(spark, small, "holdout").collect()


@pytest.fixture(scope="module")
def start(spark, small):
    """Starting weights by feature; every feature of the holdout needs one too."""
    every = L.load_valid(spark, small).select(F.explode("index").alias("feature")).distinct()
    return {r.feature: r.w for r in every.select("feature", T.normal_init(42).alias("w")).collect()}.__getitem__


def batches(spark, small, train, size, steps):
    found = defaultdict(lambda: defaultdict(list))
    for r in S.batch_schedule(spark, small, size, steps).collect():
        found[r.shard][r.step].append(train[r.example_id])
    return found


def rounds(feed, local_steps, n_rounds, lr):
    """Every shard takes its steps on a copy of the last round's weights; changes add up."""
    weights, seen = {}, []
    for t in range(n_rounds):
        change = defaultdict(float)
        for steps in feed.values():
            own = dict(weights)
            for s in range(t * local_steps, (t + 1) * local_steps):
                own = step(own, steps[s], lr)
            for f, w in own.items():
                change[f] += w - weights.get(f, 0.0)
        weights = weights | {f: weights.get(f, 0.0) + d for f, d in change.items()}
        seen.append(weights)
    return seen


def test_synchronous_batches(spark, small, train, holdout, start):
    feed = batches(spark, small, train, 5, 8)
    weights, wanted = {}, []
    for s in range(1, 9):
        weights = step(weights, [r for steps in feed.values() for r in steps[s]], 0.1, start)
        if s % 4 == 0:
            wanted.append((s, len(holdout), errors(weights, holdout, start)))
    found = T.sync_batch_sgd_training(spark, small, steps=8, batch_size=5, every=4).collect()
    assert sorted(map(tuple, found)) == wanted


@pytest.mark.parametrize("batch", [False, True])
def test_asynchronous_rounds(spark, small, train, holdout, batch):
    if batch:
        feed = {k: {s - 1: rows for s, rows in v.items()} for k, v in batches(spark, small, train, 5, 6).items()}
        found = T.async_batch_sgd_training(spark, small, local_steps=2, rounds=3, batch_size=5, every=10)
        final = T.sgd_async_batch(spark, small, local_steps=2, rounds=3, batch_size=5)
    else:
        feed = defaultdict(dict)
        for r in S.epoch_schedule(spark, small, 6).collect():
            feed[r.shard][r.draw] = [train[r.example_id]]
        found = T.async_sgd_training(spark, small, local_steps=2, rounds=3, every=10, lr=0.1)
        final = T.sgd_async(spark, small, local_steps=2, rounds=3, lr=0.1)
    models = rounds(feed, 2, 3, 0.1)
    per_round = 2 * len(feed)
    wanted = {(t + 1) * per_round: errors(w, holdout) for t, w in enumerate(models)}
    rows = found.collect()
    assert {r.step for r in rows} == {-(-m // per_round) * per_round for m in range(10, 3 * per_round + 1, 10)}
    assert all(r.errors == wanted[r.step] and r.n_test == len(holdout) for r in rows)
    assert {r.feature: r.weight for r in final.collect()} == pytest.approx(models[-1])


def test_full_batch_run_stops_and_goes_on(spark, small, train, holdout):
    weights, wanted = {}, []
    for s in range(1, 7):
        weights = step(weights, train.values(), 0.1 / len(train))
        if s % 2 == 0:
            wanted.append((s, len(holdout), errors(weights, holdout)))
    folder = run_dir(spark, "full-batch-test")
    T.full_batch_training(spark, small, steps=6, folder=folder, stop_after=3)
    for _ in range(2):
        found = T.full_batch_training(spark, small, steps=6, folder=folder)
        assert sorted(map(tuple, found.collect())) == wanted
    assert len(spark.read.text(f"{folder}/error_log").collect()) == len(wanted)
    final = spark.read.parquet(f"{folder}/final_model").collect()
    assert {r.feature: r.weight for r in final} == pytest.approx(weights)


def test_cross_validation(spark, small, train):
    wanted = {}
    for shard in {r.shard for r in train.values()}:
        inside = [r for r in train.values() if r.shard != shard]
        held = [r for r in train.values() if r.shard == shard]
        weights = {}
        for _ in range(3):
            weights = step(weights, inside, 0.1 / len(inside))
        loss = sum(math.log1p(math.exp(-r.label * margin(weights, r))) for r in held) / len(held)
        wanted[shard] = (len(inside), len(held), errors(weights, held), pytest.approx(loss))
    found = L.shard_cross_validation(spark, small, steps=3).collect()
    assert {r.shard: tuple(r)[1:] for r in found} == wanted


def test_feed_scoring(spark, small):
    weights = {r.feature: r.weight for r in L.load_model(spark, small).collect()}
    folder = run_dir(spark, "feed-test")
    for _ in range(2):
        found = I.feed_scoring(spark, small, folder=folder).collect()
    usable = [
        r for r in I.example_decode(spark, small).collect()
        if len(r["index"]) == len(r.value) and all(0 <= f < 33762578 for f in r["index"])
    ]
    wanted = {(r.source_file, r.byte_offset): sum(weights.get(f, 0.0) * x for f, x in zip(r["index"], r.value)) for r in usable}
    assert len(found) == len(wanted)
    for r in found:
        m = wanted[r.source_file, r.byte_offset]
        assert r.margin == pytest.approx(m) and r.probability == pytest.approx(1 / (1 + math.exp(-m)))
        assert r.prediction == (m > 0) - (m < 0)
    frames = I.frame_check(spark, small).count()
    assert spark.read.parquet(f"{folder}/quarantine").count() == frames - len(found)


def test_components_of_the_people_graph(spark, small):
    edges = spark.read.parquet(f"{small}/edges.parquet").collect()
    people = [r.id for r in G.graph_build(spark, small).select("id").collect()]
    wanted = {p: p for p in people} | plain_components([(e.src, e.dst) for e in edges])
    found = G.graph_components(spark, small).collect()
    assert {r.id: r.component for r in found} == wanted and len(found) == len(people)
    sizes = defaultdict(int)
    for c in wanted.values():
        sizes[c] += 1
    assert all(r.size == sizes[r.component] for r in found)


def test_working_slice(spark, small, matches_sql):
    matches_sql(S.model_working_slice(spark, small), S.MODEL_WORKING_SLICE_SQL, small, ["shard", "chunk", "feature"])
