"""Blocks of examples, which meet a model once per feature instead of once per entry.

Entries outnumber the features they use many times over. A block therefore gets one weight for
each feature that its examples use, and returns one sum for each where a gradient is wanted. In a
descent of many steps the blocks stay where they are, so that no entry moves between steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir, ship_package
from tessera.functions.logistic import residuals

ENTRIES_PER_BLOCK = 4_000_000
"""About how many entries one block has at most; a task holds one block at a time."""

ROWS_PER_BLOCK = 20_000
"""How many examples one block has at most where a model is met only once."""


def ask_weights(examples: DataFrame, model: DataFrame, init: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored examples with their ``block``, and ``(asker, feature, weight)`` for each block.

    A feature missing from ``model`` weighs ``init`` (a column expression of ``feature``), 0 by
    default. No feature has more rows than there are blocks, however many examples use it.
    """
    ship_package(examples.sparkSession)
    block = F.floor(F.monotonically_increasing_id() / ROWS_PER_BLOCK)
    stored = materialize(examples.withColumn("block", block), f"{run_dir(examples.sparkSession, 'blocks')}/examples")
    used = stored.select("block", F.explode("index").alias("feature")).filter("feature is not null").distinct()
    weight = F.coalesce(F.col("weight"), F.lit(0.0) if init is None else init)
    return stored, used.join(model, "feature", "left").select(F.col("block").alias("asker"), "feature", weight.alias("weight"))


def weigh_examples(examples: DataFrame, model: DataFrame, init: Column | None = None) -> DataFrame:
    """``examples`` with ``weights``: the model's weight of every feature in ``index``, place by place."""
    stored, answers = ask_weights(examples, model, init)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    weighed = stored.groupBy("block").cogroup(answers.groupBy("asker"))
    return weighed.applyInArrow(attach_weights, f"{fields}, weights array<double>")


def sum_gradients(examples: DataFrame, model: DataFrame, init: Column | None = None) -> DataFrame:
    """``(feature, gradient)``: the sum of ``r * x`` over all examples, scored under ``model``."""
    rows = examples.select(F.col("label").cast("double").alias("y"), "index", "value", F.lit(-1).alias("left_out"))
    stored, answers = ask_weights(rows, model, init)
    sums = stored.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        block_gradient, "feature bigint, weight double"
    )
    return sums.groupBy("feature").agg(F.sum("weight").alias("gradient"))


def attach_weights(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The rows of one block with the weights of their features; a null feature has none."""
    index = rows["index"].combine_chunks()
    feature = index.flatten()
    known, weight = answers["feature"].to_numpy(), answers["weight"].to_numpy()
    order = np.argsort(known)
    place = np.searchsorted(known[order], feature.fill_null(0).to_numpy())
    missing = feature.is_null().to_numpy(False)
    # one more weight stands for features that are null
    found = np.append(weight[order], 0.0)[np.where(missing, len(known), place)]
    offsets = index.offsets.to_numpy()
    weights = pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), pa.array(found, mask=missing))
    return rows.drop_columns("block").append_column("weights", weights)


def in_blocks(rows: DataFrame) -> DataFrame:
    """``(block, y, index, value, left_out)``: distinct examples, each block whole in one partition.

    ``left_out`` is -1 for rows without that column.
    """
    spark = rows.sparkSession
    entries = rows.agg(F.sum(F.size("index"))).first()[0] or 0
    n = max(3 * spark.sparkContext.defaultParallelism, math.ceil(entries / ENTRIES_PER_BLOCK))
    partitions = max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(F.xxhash64("example_id"), F.lit(n)).cast("int")
    left_out = F.col("left_out") if "left_out" in rows.columns else F.lit(-1)
    dealt = rows.select(
        block.alias("block"), F.col("label").cast("double").alias("y"), "index", "value", left_out.alias("left_out")
    )
    return dealt.repartition(partitions, "block").sortWithinPartitions("block")


def flat_entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature and value of every entry whose feature and value aren't null."""
    index = rows["index"].combine_chunks()
    feature, x = index.flatten(), rows["value"].combine_chunks().flatten()
    owner = np.repeat(np.arange(len(index)), np.diff(index.offsets.to_numpy()))
    if feature.null_count or x.null_count:
        there = feature.is_valid().to_numpy(False) & x.is_valid().to_numpy(False)
        return owner[there], feature.filter(pa.array(there)).to_numpy(), x.filter(pa.array(there)).to_numpy()
    return owner, feature.to_numpy(), x.to_numpy()


def block_gradient(rows: pa.Table, weights: pa.Table) -> pa.Table:
    """The sum of ``r * x`` per feature over the examples of one block, for every model.

    ``weights`` has a column per model after ``asker`` and ``feature``. The model at place i
    learns nothing from rows whose ``left_out`` is i.
    """
    features = weights["feature"].to_numpy()
    order = np.argsort(features)
    owner, feature, x = flat_entries(rows)
    place = np.searchsorted(features[order], feature)
    y, left_out = rows["y"].to_numpy(), rows["left_out"].to_numpy()
    sums = {"feature": features[order]}
    for i, name in enumerate(weights.column_names[2:]):
        margin = np.bincount(owner, weights[name].to_numpy()[order][place] * x, len(rows))
        r = np.where(left_out == i, 0.0, residuals(y, margin))
        sums[name] = np.bincount(place, r[owner] * x, len(features))
    return pa.table(sums)


def descend(
    rows: DataFrame, rates: dict[str, float], work: str, last: int, done: int = 0, start: DataFrame | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Steps ``done + 1`` to ``last`` over all ``rows``: yields each step and its weights per feature.

    ``rates`` names a column of weights for every model to train and gives its learning rate.
    A row trains all of them but the one at place ``left_out``, where it has that column.
    Begins with the weights ``start``, or with 0 for every feature. Every model is stored under
    ``work``, which must be a folder of this run.
    """
    ship_package(rows.sparkSession)
    kept = in_blocks(rows).persist()
    try:
        used = kept.select("block", F.explode("index").alias("feature")).filter("feature is not null").distinct()
        model = used.groupBy("feature").agg(F.collect_list("block").alias("blocks"))
        if start is None:
            model = model.select("*", *[F.lit(0.0).alias(c) for c in rates])
        else:
            model = model.join(start, "feature")
        model = materialize(model, f"{work}/step={done}")
        for step in range(done + 1, last + 1):
            asked = model.select(F.explode("blocks").alias("asker"), "feature", *rates)
            sums = kept.groupBy("block").cogroup(asked.groupBy("asker")).applyInArrow(
                block_gradient, "feature bigint, " + ", ".join(f"{c} double" for c in rates)
            )
            total = sums.groupBy("feature").agg(*[F.sum(c).alias(f"sum_{c}") for c in rates])
            moved = model.join(total, "feature", "left").select(
                "feature", "blocks", *[(F.col(c) - r * F.coalesce(f"sum_{c}", F.lit(0.0))).alias(c) for c, r in rates.items()]
            )
            model = materialize(moved, f"{work}/step={step}")
            yield step, model.select("feature", *rates)
    finally:
        kept.unpersist()
