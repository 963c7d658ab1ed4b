"""Blocks of examples: what they ask of a model, and descent over blocks that stay in place."""

from __future__ import annotations

import uuid

import pytest

from tessera.context import checkpoint_root
from tessera.operators import blocks
from tessera.operators import model as md

SCHEMA = "example_id bigint, label bigint, index array<bigint>, value array<float>"


@pytest.fixture
def examples(spark):
    """Two thousand examples that all use feature 7, the last one without entries."""
    rows = [(i, 1 if i % 3 else -1, [7, i % 5, 7], [1.0, 0.5, 0.25]) for i in range(1999)]
    return spark.createDataFrame([*rows, (1999, 1, [], [])], SCHEMA).repartition(4)


def test_a_block_asks_for_a_feature_once(spark, examples):
    model = spark.createDataFrame([(7, 2.0), (1, -1.0)], "feature bigint, weight double")
    stored, answers = blocks.ask_weights(examples, model)
    n_blocks = stored.select("block").distinct().count()
    assert answers.count() == answers.distinct().count() <= 6 * n_blocks
    scored = {r.example_id: r for r in md.score_examples(examples, model).collect()}
    assert len(scored) == 2000
    assert scored[1].weights == [2.0, -1.0, 2.0] and scored[1].margin == 2.0
    assert scored[2].weights == [2.0, 0.0, 2.0] and scored[1999].margin == 0.0


def test_null_entries_count_nothing(spark):
    rows = spark.createDataFrame([(1, 1, [3, None, 4], [1.0, 2.0, None])], SCHEMA)
    model = spark.createDataFrame([(3, 2.0), (4, 5.0)], "feature bigint, weight double")
    scored = md.score_examples(rows, model).first()
    assert scored.weights == [2.0, None, 5.0] and scored.margin == 2.0
    delta = {r.feature: r.delta for r in md.full_batch_delta(rows, model, 1.0).collect()}
    assert set(delta) == {3, 4} and delta[3] == pytest.approx(-0.11920292202211755) and delta[4] == 0.0


def test_a_step_moves_weights_and_sums_but_no_examples(spark, examples):
    work = f"{checkpoint_root(spark)}/blocks-{uuid.uuid4().hex}"
    plain = spark.createDataFrame([(f, 0.0) for f in (0, 1, 2, 3, 4, 7)], "feature bigint, weight double")
    for step, model in blocks.descend(examples, {"weight": 0.001}, work, 3):
        plain = md.scatter_update(plain, md.full_batch_delta(examples, plain, 0.001)).localCheckpoint()
        expected = {r.feature: r.weight for r in plain.collect()}
        assert {r.feature: r.weight for r in model.collect()} == pytest.approx(expected), step
    kept = blocks.in_blocks(examples).persist()
    assert kept.count() == 2000
    asked = spark.createDataFrame([(0, 7, 0.0)], "asker int, feature bigint, weight double")
    sums = kept.groupBy("block").cogroup(asked.groupBy("asker")).applyInArrow(
        blocks.block_gradient, "feature bigint, weight double"
    )
    plan = sums._jdf.queryExecution().executedPlan().toString()
    before_cache = plan.split("FlatMapCoGroupsInArrow", 1)[1].split("InMemoryRelation")[0]
    kept.unpersist()
    assert "Exchange" not in before_cache
