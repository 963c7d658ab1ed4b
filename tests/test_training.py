"""SGD modes on a six-feature fixture, and their properties on the test tables."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.context import checkpoint_root
from tessera.operators import sgd
from tessera.plans import training as T

W0 = {0: 0.5, 1: -0.5, 2: 0.25}

# Four examples on two shards: (example_id, shard, draw, label, index, value).
FIXTURE = [
    (0, 0, 0, 1, [0, 2], [1.0, 2.0]),
    (1, 0, 1, -1, [2, 3, 3], [1.0, 0.5, 0.5]),
    (2, 1, 0, -1, [1, 2], [1.0, 1.0]),
    (3, 1, 1, 1, [0, 1, 4], [2.0, 1.0, 1.0]),
]


def _init():
    col = F.lit(0.0)
    for f, w in W0.items():
        col = F.when(F.col("feature") == f, F.lit(w)).otherwise(col)
    return col


def _rows(spark, step_of, round_of=None):
    data = [
        (step_of(shard, draw), shard, float(y), idx, val, (round_of or (lambda s, d: 1))(shard, draw))
        for _, shard, draw, y, idx, val in FIXTURE
    ]
    return spark.createDataFrame(
        data, "step bigint, shard int, y double, index array<bigint>, value array<float>, round int"
    )


def _weights(df):
    got = {r.feature: r.weight for r in df.collect()}
    return [got.get(f, W0.get(f, 0.0)) for f in range(5)]


def _store(spark):
    return f"{checkpoint_root(spark)}/sgd-{uuid.uuid4().hex}"


def test_sync_one_and_two_steps(spark):
    rows = _rows(spark, lambda shard, draw: draw + 1)
    one = sgd.train_synchronous(rows, 0.1, _init(), _store(spark), 1, 2)
    assert np.allclose(_weights(one), [0.526894142, -0.543782350, 0.260005934, 0, 0], atol=1e-8)
    two = sgd.train_synchronous(rows, 0.1, _init(), _store(spark), 2, 2)
    assert np.allclose(
        _weights(two), [0.601932569, -0.506263136, 0.203542159, -0.056463775, 0.037519213], atol=1e-8
    )


def test_sync_batch_uses_each_label(spark):
    rows = _rows(spark, lambda shard, draw: 1)
    w = _weights(sgd.train_synchronous(rows, 0.1, _init(), _store(spark), 1, 4))
    assert np.allclose(w, [0.602402276, -0.506028283, 0.203788284, -0.056217650, 0.037754067], atol=1e-8)
    one_label = [0.409834714, -0.612435300, 0.260592392, 0.022270014, -0.056217650]
    assert not np.allclose(w, one_label, atol=1e-3)


def test_local_rounds(spark):
    rows = _rows(spark, lambda shard, draw: draw)
    out = sgd.train_local_rounds(rows, 0.1, _init(), _store(spark), 1)
    assert np.allclose(
        _weights(out), [0.604470839, -0.504994001, 0.202469101, -0.057536833, 0.038788349], atol=1e-8
    )


def test_one_local_step_per_round_equals_sync(spark):
    per_round = _rows(spark, lambda shard, draw: draw, lambda shard, draw: draw + 1)
    local = sgd.train_local_rounds(per_round, 0.1, _init(), _store(spark), 2)
    sync = sgd.train_synchronous(_rows(spark, lambda shard, draw: draw + 1), 0.1, _init(), _store(spark), 2, 2)
    assert np.allclose(_weights(local), _weights(sync), atol=1e-12)


def test_overflowing_margin_gives_zero_residual():
    r = sgd.residuals(np.array([1.0, -1.0, 1.0, -1.0]), np.array([800.0, -800.0, 0.0, 0.0]))
    assert np.allclose(r, [0.0, 0.0, -0.5, 0.5]) and np.isfinite(r).all()


@pytest.fixture(scope="module")
def short_runs(spark, data_root):
    base = f"{data_root}/sf0.01"
    return {
        "sync": T.sgd_sync(spark, base, steps=30).toPandas(),
        "batch1": T.sgd_sync_batch(spark, base, steps=3, batch_size=1).toPandas(),
        "async1": T.sgd_async(spark, base, local_steps=1, rounds=3).toPandas(),
        "sync0": T.sgd_sync(spark, base, steps=3).toPandas(),
    }


def test_runs_touch_drawn_features_only(short_runs):
    assert len(short_runs["sync"]) > len(short_runs["sync0"]) > 0


def test_resume_matches_unbroken_run(spark, data_root):
    base = f"{data_root}/sf0.001"
    whole = T.sync_sgd_training(spark, base, steps=60, every=20).toPandas().sort_values("step")
    resumed = T.training_resume(spark, base, steps=60, every=20, stop_after=20).toPandas().sort_values("step")
    assert whole.step.tolist() == [20, 40, 60]
    assert whole.values.tolist() == resumed.values.tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_init_weights_match_sql(spark, data_root, matches_sql, folder):
    base = f"{data_root}/{folder}"
    matches_sql(T.init_weights(spark, base), T.INIT_WEIGHTS_SQL, base, ["feature"])


def test_init_weights_look_standard_normal(spark, data_root):
    base = f"{data_root}/sf0.01"
    normal = T.init_weights(spark, base).toPandas()
    zeros = T.init_weights(spark, base, kind="zeros").toPandas()
    assert len(normal) == len(zeros) == normal["feature"].nunique() > 1000
    assert (zeros["weight"] == 0.0).all()
    assert abs(normal["weight"].mean()) < 0.1 and abs(normal["weight"].std() - 1.0) < 0.1
