"""Streaming ingest and streaming training: batching, replays and restarts."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.context import checkpoint_root
from tessera.operators import sgd
from tessera.plans import ingest as I
from tessera.plans import learning as L
from tessera.plans import streams as S
from tessera.sources import snapshots
from tessera.sources.tables import read_table
from tessera.streaming import ingest as stream_ingest
from tessera.streaming import training as stream_training


def _scratch(spark) -> str:
    return f"{checkpoint_root(spark)}/stream-{uuid.uuid4().hex}"


def test_ingest_in_many_batches_equals_batch_ingest(spark, data_root):
    base = f"{data_root}/sf0.01"
    root = _scratch(spark)
    frames = read_table(spark, base, "record_frames")
    # The same frames spread over four files, plus every frame of one file again.
    frames.repartition(4).write.parquet(f"{root}/inbox")
    again = frames.filter(F.col("source_file") == "inbox/feed-000-01.rec")
    again.coalesce(1).write.mode("append").parquet(f"{root}/inbox")
    query = stream_ingest.start(spark, f"{root}/inbox", f"{root}/store", f"{root}/cp")
    query.awaitTermination()
    streamed = stream_ingest.accepted(spark, f"{root}/store").toPandas()
    batch = I.example_ingest(spark, base).toPandas()
    key = ["source_file", "byte_offset"]
    assert len(streamed) == len(batch)
    merged = streamed.merge(batch, on=key)
    assert len(merged) == len(batch) and (merged.record_no_x == merged.record_no_y).all()
    stored = spark.read.parquet(f"{root}/store/frames")
    assert stored.count() == stored.select(*key).distinct().count()
    # A restart on the same checkpoint finds nothing new.
    stream_ingest.start(spark, f"{root}/inbox", f"{root}/store", f"{root}/cp").awaitTermination()
    assert stream_ingest.accepted(spark, f"{root}/store").count() == len(batch)


def test_replayed_batch_stores_nothing_twice(spark, data_root):
    frames = read_table(spark, f"{data_root}/sf0.01", "record_frames")
    one = frames.filter(F.col("source_file") <= "inbox/feed-000-03.rec")
    two = frames.filter(F.col("source_file") >= "inbox/feed-000-02.rec")
    store = f"{_scratch(spark)}/store"
    stream_ingest.store_batch(one, 0, store)
    stream_ingest.store_batch(two, 1, store)
    stream_ingest.store_batch(two, 1, store)
    stored = spark.read.parquet(f"{store}/frames")
    key = ["source_file", "byte_offset"]
    assert stored.count() == stored.select(*key).distinct().count() == frames.select(*key).distinct().count()


def _hourly_descent(rows, lr):
    """Brute force: one full-batch step per UTC hour, in time order."""
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[int(r["arrived_at"].timestamp()) // 3600].append(r)
    w: dict[int, float] = {}
    for hour in sorted(by_hour):
        update: dict[int, float] = defaultdict(float)
        for r in by_hour[hour]:
            y = float(r["label"])
            xs = [float(x) for x in r["value"]]
            m = sum(w.get(f, 0.0) * x for f, x in zip(r["index"], xs))
            z = y * m
            res = -y * math.exp(-z) / (1 + math.exp(-z)) if z >= 0 else -y / (1 + math.exp(z))
            for f, x in zip(r["index"], xs):
                update[f] += res * x
        for f, g in update.items():
            w[f] = w.get(f, 0.0) - lr * g
    return w


def _training_rows(duck, base):
    return duck(base).sql(
        f"WITH {L.VALID_EXAMPLES_CTE} SELECT arrived_at, label, index, value FROM split WHERE split = 'train'"
    ).df().to_dict("records")


def _same_model(got, expected):
    assert set(got) == set(expected)
    assert max(abs(got[f] - expected[f]) / max(1.0, abs(expected[f])) for f in expected) < 1e-6


@pytest.mark.parametrize("order", ["by id", "latest first"])
def test_stream_training_ignores_order_files_and_restarts(spark, data_root, duck, order):
    base = f"{data_root}/sf0.001"
    root = _scratch(spark)
    examples = read_table(spark, base, "examples")
    shards = read_table(spark, base, "file_shards")
    if order == "by id":
        parts = [examples.filter(F.col("example_id") % 3 == i) for i in range(3)]
    else:
        at = F.col("arrived_at")
        parts = [examples.filter(at >= "2026-06-09"), examples.filter(at < "2026-06-09")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/inbox/part={i}")
        stream_training.start(spark, f"{root}/inbox/*", shards, f"{root}/run").awaitTermination()
    # a file that is delivered again changes nothing
    parts[0].coalesce(1).write.parquet(f"{root}/inbox/part=9")
    stream_training.start(spark, f"{root}/inbox/*", shards, f"{root}/run").awaitTermination()
    rows = _training_rows(duck, base)
    _same_model({r.feature: r.weight for r in stream_training.finish(spark, f"{root}/run").collect()}, _hourly_descent(rows, 0.1))
    hours = {int(r["arrived_at"].timestamp()) // 3600 for r in rows}
    assert set(snapshots.committed_versions(spark, f"{root}/run/model")) == hours


def test_hours_beyond_a_task_are_distributed(spark, data_root, duck, monkeypatch):
    base = f"{data_root}/sf0.001"
    batch = read_table(spark, base, "examples").filter("arrived_at < '2026-06-02'")
    root = _scratch(spark)
    monkeypatch.setattr(sgd.row_budget_chunks, "__defaults__", (3,))
    stream_training.stage_batch(batch, 0, read_table(spark, base, "file_shards"), root, 0.1)
    rows = [r for r in _training_rows(duck, base) if str(r["arrived_at"]) < "2026-06-02"]
    _same_model({r.feature: r.weight for r in stream_training.finish(spark, root).collect()}, _hourly_descent(rows, 0.1))


def test_stream_query_matches_hourly_descent(spark, data_root, duck):
    base = f"{data_root}/sf0.001"
    streamed = {r.feature: r.weight for r in S.stream_sgd_training(spark, base).collect()}
    _same_model(streamed, _hourly_descent(_training_rows(duck, base), 0.1))


def test_hours_share_a_task_by_their_entries():
    hours = {h: 500_000 for h in range(30)} | {30: 20_000_000}
    assert sgd.row_budget_chunks(hours) == [(0, 19, True), (20, 29, True), (30, 30, False)]
