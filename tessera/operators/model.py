"""The sparse logistic model: weight lookup, margins, residuals, gradients and updates.

A model is a table ``(feature, weight)``; a feature without a row has its initial value
(0 unless a trainer says otherwise). Stored snapshots live in ``weights(version, feature,
weight)``, where rows repeated by a replayed write are exact copies.

Examples meet the model in blocks, which ask for each of their features once: what moves is
a block's features and their weights, not every entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.logistic import residual as residual_expr
from tessera.operators.blocks import sum_gradients, weigh_examples


def distinct_weights(weights: DataFrame) -> DataFrame:
    """Stored weights with replayed copies removed: one row per (version, feature)."""
    return weights.dropDuplicates(["version", "feature"])


def latest_version(weights: DataFrame) -> DataFrame:
    """A one-row table holding the highest stored version."""
    return weights.agg(F.max("version").alias("version"))


def model_at(weights: DataFrame, version: int | None = None) -> DataFrame:
    """Version ``version`` (default: the highest) as ``(feature, weight double)``."""
    if version is None:
        chosen = weights.join(F.broadcast(latest_version(weights)), "version")
    else:
        chosen = weights.filter(F.col("version") == F.lit(version))
    return chosen.select("feature", F.col("weight").cast("double").alias("weight")).dropDuplicates(
        ["feature"]
    )


def gather_weights(weighed: DataFrame) -> DataFrame:
    """Entries with a feature, each with the model weight of that feature.

    ``weighed`` are examples with their ``weights``. Repeated features within an example each
    get the weight.
    """
    entries = F.arrays_zip(F.col("index").alias("feature"), F.col("value").alias("x"), F.col("weights").alias("weight"))
    return (
        weighed.select("example_id", F.posexplode(entries).alias("pos", "entry"))
        .filter(F.col("entry.feature").isNotNull())
        .select("example_id", "pos", "entry.feature", F.col("entry.x").cast("double").alias("x"), "entry.weight")
    )


def _add_up(products: Column) -> Column:
    """The sum of an array; null elements count as 0."""
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + F.coalesce(p, F.lit(0.0)))


def score_examples(examples: DataFrame, model: DataFrame, init: Column | None = None) -> DataFrame:
    """``examples`` with ``y``, ``weights`` and ``margin``: the sparse dot product, 0 for an empty example.

    A feature missing from ``model`` weighs ``init`` (0 by default).
    """
    products = F.zip_with("weights", "value", lambda w, x: w * x.cast("double"))
    y = F.col("label").cast("double").alias("y")
    return weigh_examples(examples, model, init).select("*", y, _add_up(products).alias("margin"))


def example_margins(entries: DataFrame, model: DataFrame, init: Column | None = None) -> DataFrame:
    """``(example_id, y, margin)`` of examples given entry by entry, which are gathered first."""
    entry = F.when(F.col("feature").isNotNull(), F.struct("feature", "x"))
    gathered = entries.groupBy("example_id", "y").agg(F.collect_list(entry).alias("entry"))
    examples = gathered.select(
        "example_id", F.col("y").alias("label"), F.col("entry.feature").alias("index"), F.col("entry.x").alias("value")
    )
    return score_examples(examples, model, init).select("example_id", "y", "margin")


def with_residual(margins: DataFrame) -> DataFrame:
    """Adds ``residual = -y / (1 + exp(y * margin))``, computed without overflow."""
    return margins.withColumn("residual", residual_expr(F.col("y"), F.col("margin")))


def entry_gradients(residuals: DataFrame, lr: float) -> DataFrame:
    """``(example_id, pos, feature, delta = lr * residual * x)`` for every entry with a feature."""
    entries = F.arrays_zip(F.col("index").alias("feature"), F.col("value").alias("x"))
    return (
        residuals.select("example_id", "residual", F.posexplode(entries).alias("pos", "entry"))
        .filter(F.col("entry.feature").isNotNull())
        .select(
            "example_id",
            "pos",
            "entry.feature",
            (F.lit(lr) * F.col("residual") * F.col("entry.x").cast("double")).alias("delta"),
        )
    )


def feature_gradient(gradients: DataFrame) -> DataFrame:
    """Sum of entry deltas per feature (summed, never averaged)."""
    return gradients.groupBy("feature").agg(F.sum("delta").alias("delta"))


def scatter_update(model: DataFrame, delta: DataFrame, init: Column | None = None) -> DataFrame:
    """``weight = old - delta`` per feature in either input; absent values count as 0.

    A feature missing from ``model`` starts from ``init`` (0 by default).
    """
    default = F.lit(0.0) if init is None else init
    return model.join(delta, "feature", "full").select(
        "feature",
        (
            F.coalesce(F.col("weight"), default) - F.coalesce(F.col("delta"), F.lit(0.0))
        ).alias("weight"),
    )


def sign_prediction(margin: Column) -> Column:
    """-1, 0 or +1: the sign of the margin. A zero margin predicts 0, which is never right."""
    return F.signum(margin).cast("int")


def predictions(examples: DataFrame, margins: DataFrame) -> DataFrame:
    """``(example_id, label, margin, prediction, correct)`` for scored examples."""
    return (
        examples.select("example_id", "label")
        .join(margins.select("example_id", "margin"), "example_id")
        .withColumn("prediction", sign_prediction(F.col("margin")))
        .withColumn("correct", F.col("prediction").cast("bigint") == F.col("label"))
    )


def error_count(preds: DataFrame) -> DataFrame:
    """One row: ``n_test`` scored examples and ``errors``, those not correct."""
    return preds.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(~F.col("correct")).alias("errors"),
    )


def active_norm(weighed: DataFrame) -> DataFrame:
    """``(example_id, sq_norm)``: the sum of squared weights over an example's positions."""
    return weighed.select("example_id", _add_up(F.transform("weights", lambda w: w * w)).alias("sq_norm"))


def full_batch_delta(examples: DataFrame, model: DataFrame, lr: float, init: Column | None = None) -> DataFrame:
    """The summed update ``lr * sum(r * x)`` per feature of one full-batch step.

    Each example is scored once under ``model``, and a block of them returns one sum per feature.
    """
    return sum_gradients(examples, model, init).select("feature", (F.lit(lr) * F.col("gradient")).alias("delta"))
