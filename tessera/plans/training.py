"""Training jobs: the four SGD modes and their end-to-end runs with evaluation and logs.

Synchronous modes start from seeded standard-normal weights and asynchronous modes from
zeros. An end-to-end run quarantines invalid examples, splits the rest by file, trains,
commits a model snapshot at every evaluation step, scores each snapshot on the fixed test
set (the first ``test_rows`` holdout examples in file order), appends one line per
evaluation to the error log and writes the final model.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir
from tessera.functions.hashing import standard_normal
from tessera.operators import evaluation as ev
from tessera.operators import examples as ex
from tessera.operators import schedule as sc
from tessera.operators import sgd
from tessera.operators.blocks import descend
from tessera.sources import snapshots, textlog
from tessera.plans.learning import load_split, store_rows, zero_model
from tessera.plans.schedules import TRAIN_CTE
from tessera.sources.tables import read_table


def normal_init(seed: int = 42) -> Column:
    """Initial weight of a feature in the synchronous modes: a seeded standard normal."""
    return standard_normal(seed, F.col("feature"))


def init_weights(spark: SparkSession, base: str, kind: str = "normal", seed: int = 42) -> DataFrame:
    """``(feature, weight)``: the starting weight of every feature the training rows use.

    Trainers never store an initial model: a feature without a row takes its initial value
    when first read, a seeded standard normal (``kind="normal"``, the synchronous modes) or
    0 (``kind="zeros"``, the asynchronous modes). The value is a pure function of the
    feature id, so this job evaluates it on executors for the distinct features of the
    training examples, the part of the model training can reach.
    """
    if kind not in ("normal", "zeros"):
        raise ValueError(f"unknown initial weights: {kind}")
    train = ex.training_rows(_split(spark, base))
    features = train.select(F.explode("index").alias("feature")).distinct()
    init = normal_init(seed) if kind == "normal" else F.lit(0.0)
    return features.select("feature", init.alias("weight"))


def _split(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    if quarantine is not None:
        ex.quarantine_examples(read_table(spark, base, "examples"), quarantine)
    return load_split(spark, base)


def _per_example_rows(train: DataFrame, steps: int, folder: str) -> DataFrame:
    feed = sc.epoch_schedule(train, steps).withColumn("step", F.col("draw") + 1)
    return materialize(sgd.drawn_rows(feed, train), f"{folder}/feed")


def _batch_rows(train: DataFrame, steps: int, batch_size: int, seed: int, folder: str) -> DataFrame:
    feed = sc.batch_schedule(train, batch_size, steps, seed)
    return materialize(sgd.drawn_rows(feed, train), f"{folder}/feed")


def _n_shards(train: DataFrame) -> int:
    return train.select("shard").distinct().count()


def run_sgd_sync(
    spark: SparkSession,
    train: DataFrame,
    folder: str,
    steps: int,
    lr: float,
    seed: int,
    snapshot_steps=(),
    batch_size: int | None = None,
    stop_after: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Synchronous training over ``train`` with its run state kept under ``folder``."""
    store = f"{folder}/snapshots"
    if batch_size is None:
        rows = _per_example_rows(train, steps, folder) if not resume else spark.read.parquet(f"{folder}/feed")
        per_step = _n_shards(train)
    else:
        rows = _batch_rows(train, steps, batch_size, seed, folder) if not resume else spark.read.parquet(f"{folder}/feed")
        per_step = _n_shards(train) * batch_size
    start_step, start_model = 0, None
    if resume:
        done = [v for v in snapshots.committed_versions(spark, store) if v <= steps]
        if done:
            start_step = max(done)
            start_model = snapshots.read_version(spark, store, start_step)
    if start_step >= steps and start_model is not None:
        return start_model
    return sgd.train_synchronous(
        rows,
        lr,
        normal_init(seed),
        store,
        steps,
        per_step,
        snapshot_steps,
        start_step,
        start_model,
        stop_after,
    )


def sgd_sync(spark: SparkSession, base: str, steps: int = 20_000, lr: float = 0.01, seed: int = 42) -> DataFrame:
    """Synchronous per-example SGD: each step draws one example from every shard."""
    train = ex.training_rows(_split(spark, base))
    return run_sgd_sync(spark, train, run_dir(spark, "sgd_sync"), steps, lr, seed)


def sgd_sync_batch(
    spark: SparkSession,
    base: str,
    steps: int = 200,
    batch_size: int = 100,
    lr: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Synchronous mini-batch SGD: each step draws a shuffled batch from every shard."""
    train = ex.training_rows(_split(spark, base))
    return run_sgd_sync(spark, train, run_dir(spark, "sgd_sync_batch"), steps, lr, seed, batch_size=batch_size)


def _round_rows_per_example(train: DataFrame, local_steps: int, rounds: int, folder: str) -> DataFrame:
    feed = sc.epoch_schedule(train, local_steps * rounds).select(
        "shard",
        "example_id",
        (F.floor(F.col("draw") / local_steps) + 1).cast("int").alias("round"),
        F.col("draw").alias("step"),
    )
    return materialize(sgd.drawn_rows(feed, train), f"{folder}/feed")


def _round_rows_batch(
    train: DataFrame, local_steps: int, rounds: int, batch_size: int, seed: int, folder: str
) -> DataFrame:
    feed = sc.batch_schedule(train, batch_size, local_steps * rounds, seed).select(
        "shard",
        "example_id",
        (F.floor((F.col("step") - 1) / local_steps) + 1).cast("int").alias("round"),
        "step",
    )
    return materialize(sgd.drawn_rows(feed, train), f"{folder}/feed")


def sgd_async(
    spark: SparkSession, base: str, local_steps: int = 100, rounds: int = 40, lr: float = 0.01
) -> DataFrame:
    """Local SGD: shards take ``local_steps`` per-example steps per round on stale weights."""
    train = ex.training_rows(_split(spark, base))
    folder = run_dir(spark, "sgd_async")
    rows = _round_rows_per_example(train, local_steps, rounds, folder)
    return sgd.train_local_rounds(rows, lr, None, f"{folder}/snapshots", rounds)


def sgd_async_batch(
    spark: SparkSession,
    base: str,
    local_steps: int = 20,
    rounds: int = 2,
    batch_size: int = 100,
    lr: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Local SGD with a shuffled mini-batch per local step."""
    train = ex.training_rows(_split(spark, base))
    folder = run_dir(spark, "sgd_async_batch")
    rows = _round_rows_batch(train, local_steps, rounds, batch_size, seed, folder)
    return sgd.train_local_rounds(rows, lr, None, f"{folder}/snapshots", rounds)


def _evaluate(
    spark: SparkSession,
    split: DataFrame,
    store: str,
    versions: list[int],
    steps_of: dict[int, int],
    test_rows: int | None,
    init: Column | None,
    folder: str,
) -> DataFrame:
    """Score committed snapshots on the test set, log one line each, return the curve.

    Without ``test_rows`` the whole holdout is the test set.
    """
    tests = ex.holdout_rows(split)
    if test_rows is not None:
        tests = ex.test_set(tests, test_rows)
    weights = snapshots.read_committed(spark, store, versions)
    curve = ev.error_curve(tests, weights, init)
    mapping = spark.createDataFrame(list(steps_of.items()), "version bigint, step bigint")
    curve = curve.join(F.broadcast(mapping), "version").select("step", "n_test", "errors")
    curve = materialize(curve, f"{folder}/curve")
    textlog.append_lines(
        curve.select(textlog.error_line("step", "errors").alias("line")),
        f"{folder}/error_log",
        f"{folder}/staging",
    )
    return curve


def sync_sgd_training(
    spark: SparkSession,
    base: str,
    steps: int = 20_000,
    every: int = 2_000,
    test_rows: int = 10_000,
    lr: float = 0.01,
    seed: int = 42,
    batch_size: int | None = None,
    folder: str | None = None,
    stop_after: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """End-to-end synchronous training with a holdout error count every ``every`` steps."""
    folder = folder or run_dir(spark, "sync_sgd_training")
    split = _split(spark, base, f"{folder}/quarantine")
    train = ex.training_rows(split)
    evals = list(range(every, steps + 1, every))
    final = run_sgd_sync(
        spark, train, folder, steps, lr, seed, evals, batch_size, stop_after, resume
    )
    if stop_after is not None and stop_after < steps:
        return final
    final.write.mode("overwrite").parquet(f"{folder}/final_model")
    return _evaluate(
        spark, split, f"{folder}/snapshots", evals, {s: s for s in evals}, test_rows, normal_init(seed), folder
    )


def sync_batch_sgd_training(
    spark: SparkSession,
    base: str,
    steps: int = 200,
    batch_size: int = 100,
    every: int = 200,
    test_rows: int = 10_000,
    lr: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """End-to-end synchronous mini-batch training with an error count every ``every`` steps."""
    return sync_sgd_training(
        spark, base, steps, every, test_rows, lr, seed, batch_size,
        folder=run_dir(spark, "sync_batch_sgd_training"),
    )


def evaluated_rounds(steps_per_round: int, rounds: int, every: int) -> dict[int, int]:
    """``{round: global_step}`` of the first round at or past each multiple of ``every``."""
    last = steps_per_round * rounds
    chosen: dict[int, int] = {}
    for m in range(every, last + 1, every):
        r = -(-m // steps_per_round)
        chosen[r] = r * steps_per_round
    return chosen


def _async_training(
    spark: SparkSession,
    base: str,
    name: str,
    local_steps: int,
    rounds: int,
    every: int,
    test_rows: int,
    lr: float,
    batch_size: int | None,
    seed: int,
) -> DataFrame:
    folder = run_dir(spark, name)
    split = _split(spark, base, f"{folder}/quarantine")
    train = ex.training_rows(split)
    if batch_size is None:
        rows = _round_rows_per_example(train, local_steps, rounds, folder)
    else:
        rows = _round_rows_batch(train, local_steps, rounds, batch_size, seed, folder)
    chosen = evaluated_rounds(local_steps * _n_shards(train), rounds, every)
    store = f"{folder}/snapshots"
    final = sgd.train_local_rounds(rows, lr, None, store, rounds, chosen.keys())
    final.write.mode("overwrite").parquet(f"{folder}/final_model")
    return _evaluate(spark, split, store, sorted(chosen), chosen, test_rows, None, folder)


def async_sgd_training(
    spark: SparkSession,
    base: str,
    local_steps: int = 100,
    rounds: int = 40,
    every: int = 2_000,
    test_rows: int = 10_000,
    lr: float = 0.01,
) -> DataFrame:
    """End-to-end local SGD with an error count at every ``every`` global steps."""
    return _async_training(
        spark, base, "async_sgd_training", local_steps, rounds, every, test_rows, lr, None, 42
    )


def async_batch_sgd_training(
    spark: SparkSession,
    base: str,
    local_steps: int = 20,
    rounds: int = 2,
    batch_size: int = 100,
    every: int = 100,
    test_rows: int = 10_000,
    lr: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """End-to-end mini-batch local SGD with an error count at every ``every`` global steps."""
    return _async_training(
        spark, base, "async_batch_sgd_training", local_steps, rounds, every, test_rows, lr, batch_size, seed
    )


def training_resume(
    spark: SparkSession,
    base: str,
    steps: int = 20_000,
    every: int = 2_000,
    test_rows: int = 10_000,
    lr: float = 0.01,
    seed: int = 42,
    stop_after: int = 6_000,
) -> DataFrame:
    """A synchronous run stopped after the snapshot of ``stop_after``, then resumed.

    The stopped run leaves an uncommitted partial snapshot behind; the restart ignores it,
    continues from the last committed snapshot with the same draws and returns the whole
    error curve.
    """
    folder = run_dir(spark, "training_resume")
    sync_sgd_training(spark, base, steps, every, test_rows, lr, seed, folder=folder, stop_after=stop_after)
    leftover = spark.read.parquet(f"{folder}/feed").limit(1).select(
        F.lit(-1).cast("bigint").alias("feature"), F.lit(0.0).alias("weight"),
        F.lit(stop_after + every).cast("bigint").alias("version"),
    )
    leftover.write.partitionBy("version").parquet(f"{folder}/snapshots/data/write=wpartial")
    return sync_sgd_training(spark, base, steps, every, test_rows, lr, seed, folder=folder, resume=True)


def full_batch_training(
    spark: SparkSession,
    base: str,
    steps: int = 20,
    every: int = 2,
    rate: float = 0.1,
    folder: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """End-to-end full-batch training, with errors on the whole holdout every ``every`` steps.

    Every step commits an immutable snapshot under ``folder``; a run that finds some there
    goes on after the last complete one. ``stop_after`` ends a run after that step and
    returns its model, as a stopped run would leave it.
    """
    folder = folder or run_dir(spark, "full_batch_training")
    store = f"{folder}/snapshots"
    split = _split(spark, base, f"{folder}/quarantine")
    train = store_rows(load_split(spark, base, "train"), f"{folder}/train")
    lr = rate / max(1, train.count())
    done = max(snapshots.committed_versions(spark, store), default=0)
    model = snapshots.read_version(spark, store, done) if done else zero_model(train)
    work = f"{folder}/models/{uuid.uuid4().hex}"
    for step, model in descend(train, {"weight": lr}, work, steps, done, model if done else None):
        snapshots.write_version(model, store, step)
        if step == stop_after:
            return model
    model.write.mode("overwrite").parquet(f"{folder}/final_model")
    evals = list(range(every, steps + 1, every))
    return _evaluate(spark, split, store, evals, {s: s for s in evals}, None, None, folder)


def _md5_uniform_sql(tag: str, key: str, seed: int) -> str:
    return (
        f"((('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT"
        " + 0.5) / 4294967296.0)"
    )


INIT_WEIGHTS_SQL = f"""WITH {TRAIN_CTE},
features AS (SELECT DISTINCT unnest(index) AS feature FROM train)
SELECT feature,
       sqrt(-2.0 * ln({_md5_uniform_sql("a", "feature", 42)}))
       * cos(2.0 * pi() * {_md5_uniform_sql("b", "feature", 42)}) AS weight
FROM features"""
"""The seeded standard-normal starting weights: Box-Muller over two MD5-derived uniforms."""
