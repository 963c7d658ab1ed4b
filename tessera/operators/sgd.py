"""Stochastic gradient descent for the sparse logistic model, in four modes.

All modes apply one update: for a set B of drawn examples scored on the same weights w,
``w[f] -= lr * sum over e in B and positions p with index[p] = f of r_e(w) * value[p]``,
with ``r = -y / (1 + exp(y * margin))``. Gradients are summed, never averaged.

Steps depend on each other, so a run is cut into chunks of consecutive steps (and, in the
asynchronous modes, into rounds). Per chunk, Spark gathers the weights of the features the
chunk touches (its working set) with a join, one task replays the chunk's steps over that
slice with NumPy, and the changed weights are merged back with a join and written out, so
no plan carries the lineage of earlier chunks. A chunk holds a bounded number of rows.

In the asynchronous modes every shard replays its own steps of a round in its own task,
starting from the weights of the previous round; the shards' net changes are summed. This
keeps stale reads and additive updates with staleness bounded by one round, and makes the
result deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize, ship_package
from tessera.functions.logistic import residuals
from tessera.operators.model import full_batch_delta
from tessera.sources import snapshots

ROWS_PER_TASK = 20_000
"""Upper bound on the drawn rows one task replays in a synchronous chunk."""

ENTRIES_PER_TASK = 10_000_000
"""Upper bound on the rows and entries one task replays where steps are cut by their size."""


def replay_steps(
    rows: pd.DataFrame, start: pd.DataFrame, lr: float, touched: list | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the steps of ``rows`` in order to the weights ``start``.

    ``rows`` has ``step``, ``y``, ``index`` and ``value``; all rows of one step are scored on
    the same weights. ``start`` has ``feature`` and ``weight`` for every feature the rows
    use. Returns the features, their starting weights and their final weights. ``touched``
    collects (step, features, weights) after each step for the features it changed.
    """
    features = start["feature"].to_numpy(dtype=np.int64)
    order = np.argsort(features, kind="stable")
    features = features[order]
    w0 = start["weight"].to_numpy(dtype=np.float64)[order]
    w = w0.copy()
    if len(rows) == 0:
        return features, w0, w
    rows = rows.sort_values("step", kind="stable")
    lengths = np.fromiter((len(a) for a in rows["index"]), dtype=np.int64, count=len(rows))
    flat_index = np.concatenate([np.asarray(a, dtype=np.int64) for a in rows["index"]] + [np.empty(0, np.int64)])
    flat_value = np.concatenate([np.asarray(a, dtype=np.float64) for a in rows["value"]] + [np.empty(0)])
    loc = np.searchsorted(features, flat_index)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    y = rows["y"].to_numpy(dtype=np.float64)
    steps = rows["step"].to_numpy()
    cuts = np.flatnonzero(np.diff(steps)) + 1
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(rows)]])
    for a, b in zip(starts, ends):
        lo, hi = bounds[a], bounds[b]
        if hi == lo:
            continue
        idx = loc[lo:hi]
        x = flat_value[lo:hi]
        owner = np.repeat(np.arange(b - a), lengths[a:b])
        margin = np.bincount(owner, weights=w[idx] * x, minlength=b - a)
        r = residuals(y[a:b], margin)
        np.subtract.at(w, idx, lr * r[owner] * x)
        if touched is not None:
            changed = np.unique(idx)
            touched.append((steps[a], features[changed], w[changed]))
    return features, w0, w


def _final_weights(lr: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        features, _, w = replay_steps(rows, start, lr)
        return pd.DataFrame({"feature": features, "new": w})

    return run


def _net_change(lr: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        features, w0, w = replay_steps(rows, start, lr)
        shard = rows["shard"].iloc[0] if len(rows) else start["shard"].iloc[0]
        return pd.DataFrame({"shard": shard, "feature": features, "delta": w - w0})

    return run


def drawn_rows(feed: DataFrame, examples: DataFrame) -> DataFrame:
    """The feed joined to its examples: ``feed`` columns plus ``y``, ``index``, ``value``."""
    return feed.join(
        examples.select(
            "example_id", F.col("label").cast("double").alias("y"), "index", "value"
        ),
        "example_id",
    )


def _slice(rows: DataFrame, model: DataFrame, init: Column | None, by: list[str]) -> DataFrame:
    """Starting weights of every feature ``rows`` use, per ``by`` group."""
    need = rows.select(*by, F.explode("index").alias("feature")).distinct()
    default = F.lit(0.0) if init is None else init
    return need.join(model, "feature", "left").select(
        *[F.col(c).alias(c) for c in by], "feature", F.coalesce(F.col("weight"), default).alias("weight")
    )


def replay_touched(rows: DataFrame, model: DataFrame, lr: float, init: Column | None) -> DataFrame:
    """``(step, feature, weight)``: the features each step of ``rows`` changed, after it.

    One task replays all steps, since each needs the weights of the one before; callers
    bound the number of rows.
    """
    chunk = rows.select(F.lit(0).alias("_g"), "step", "y", "index", "value")
    start = _slice(chunk, model, init, ["_g"])

    def run(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        touched: list = []
        replay_steps(rows, start, lr, touched)
        frames = [pd.DataFrame({"step": s, "feature": f, "weight": w}) for s, f, w in touched]
        return pd.concat(frames) if frames else pd.DataFrame({"step": [], "feature": [], "weight": []})

    grouped = chunk.groupBy("_g").cogroup(start.groupBy("_g"))
    return grouped.applyInPandas(run, "step bigint, feature bigint, weight double")


def replay_chunk(rows: DataFrame, model: DataFrame, lr: float, init: Column | None) -> DataFrame:
    """The model after replaying all steps of ``rows`` in one task, merged into ``model``."""
    chunk = rows.select(F.lit(0).alias("_g"), "step", "y", "index", "value")
    start = _slice(chunk, model, init, ["_g"])
    updated = (
        chunk.groupBy("_g")
        .cogroup(start.groupBy("_g"))
        .applyInPandas(_final_weights(lr), "feature bigint, new double")
    )
    return model.join(updated, "feature", "full").select("feature", F.coalesce("new", "weight").alias("weight"))


def distributed_update(
    rows: DataFrame, model: DataFrame, lr: float, init: Column | None, key: str
) -> DataFrame:
    """``(feature, weight)`` of the features that one step over ``rows`` changes, after it.

    Scores every row, keyed uniquely by ``key``, on ``model`` and subtracts the summed
    update, all as Spark joins and aggregations.
    """
    examples = rows.select(F.col(key).alias("example_id"), F.col("y").alias("label"), "index", "value")
    delta = full_batch_delta(examples, model, lr, init)
    default = F.lit(0.0) if init is None else init
    return delta.join(model, "feature", "left").select(
        "feature", (F.coalesce("weight", default) - F.col("delta")).alias("weight")
    )


def distributed_step(
    rows: DataFrame, model: DataFrame, lr: float, init: Column | None, key: str
) -> DataFrame:
    """The whole model after one step whose rows are too many for a task."""
    changed = distributed_update(rows, model, lr, init, key).withColumnRenamed("weight", "new")
    return model.join(changed, "feature", "full").select("feature", F.coalesce("new", "weight").alias("weight"))


def row_budget_chunks(counts: dict[int, int], budget: int = ENTRIES_PER_TASK) -> list[tuple[int, int, bool]]:
    """Cut steps, in order, into ``(first, last, replay)`` runs of at most ``budget``.

    ``counts`` gives the size of each step, its rows and entries. A larger step than ``budget`` forms a run of its own with ``replay`` false: it
    is applied as a distributed step instead of being replayed in one task.
    """
    runs: list[tuple[int, int, bool]] = []
    first = total = None
    last = None
    for step in sorted(counts):
        n = counts[step]
        if n > budget:
            if first is not None:
                runs.append((first, last, True))
                first = total = None
            runs.append((step, step, False))
            continue
        if first is not None and total + n > budget:
            runs.append((first, last, True))
            first = total = None
        if first is None:
            first, total = step, 0
        total += n
        last = step
    if first is not None:
        runs.append((first, last, True))
    return runs


def chunk_bounds(first: int, last: int, every: Iterable[int], rows_per_step: int) -> list[int]:
    """Chunk ends after step ``first``: every step in ``every`` and enough more to bound rows."""
    span = max(1, ROWS_PER_TASK // max(1, rows_per_step))
    ends = {s for s in every if first < s <= last}
    ends.update(range(first + span, last, span))
    ends.add(last)
    return sorted(ends)


def train_synchronous(
    rows: DataFrame,
    lr: float,
    init: Column | None,
    store: str,
    last_step: int,
    rows_per_step: int,
    snapshot_steps: Iterable[int] = (),
    start_step: int = 0,
    start_model: DataFrame | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Synchronous SGD over ``rows (step, y, index, value)`` for steps up to ``last_step``.

    After every chunk the touched part of the model is committed to ``store`` as version
    ``step``; chunks end at every step of ``snapshot_steps``. ``start_step`` and
    ``start_model`` resume a run from a committed snapshot. ``stop_after`` ends the run
    once the snapshot of that step is committed, as an interrupted run would.
    Returns the model after the last step: every feature drawn so far.
    """
    spark = rows.sparkSession
    ship_package(spark)
    model = start_model
    if model is None:
        model = spark.createDataFrame([], "feature bigint, weight double")
    previous = start_step
    for end in chunk_bounds(start_step, last_step, snapshot_steps, rows_per_step):
        chunk = rows.filter((F.col("step") > previous) & (F.col("step") <= end))
        if rows_per_step > ROWS_PER_TASK:
            keyed = chunk.withColumn("_row", F.monotonically_increasing_id())
            merged = distributed_step(keyed, model, lr, init, "_row")
        else:
            merged = replay_chunk(chunk, model, lr, init)
        snapshots.write_version(merged, store, end)
        model = snapshots.read_version(spark, store, end)
        previous = end
        if stop_after is not None and end >= stop_after:
            break
    return model


def train_local_rounds(
    rows: DataFrame,
    lr: float,
    init: Column | None,
    store: str,
    rounds: int,
    snapshot_rounds: Iterable[int] = (),
) -> DataFrame:
    """Asynchronous-style local SGD over ``rows (round, shard, step, y, index, value)``.

    In round t every shard replays its steps of round t, in ``step`` order, on its own copy
    of w(t-1); w(t) = w(t-1) + the sum of the shards' net changes. The model after each
    round in ``snapshot_rounds`` and after the last one is committed to ``store`` as version
    ``round``. Returns w(rounds): every feature drawn in any round.
    """
    spark = rows.sparkSession
    ship_package(spark)
    keep = set(snapshot_rounds) | {rounds}
    default = F.lit(0.0) if init is None else init
    model = spark.createDataFrame([], "feature bigint, weight double")
    for t in range(1, rounds + 1):
        current = rows.filter(F.col("round") == t).select("shard", "step", "y", "index", "value")
        start = _slice(current, model, init, ["shard"])
        change = (
            current.groupBy("shard")
            .cogroup(start.groupBy("shard"))
            .applyInPandas(_net_change(lr), "shard int, feature bigint, delta double")
            .groupBy("feature")
            .agg(F.sum("delta").alias("delta"))
        )
        merged = model.join(change, "feature", "full").select(
            "feature",
            (F.coalesce(F.col("weight"), default) + F.coalesce(F.col("delta"), F.lit(0.0))).alias("weight"),
        )
        if t in keep:
            snapshots.write_version(merged, store, t)
            model = snapshots.read_version(spark, store, t)
        else:
            model = materialize(merged, f"{store}/rounds/round={t}")
    return model
