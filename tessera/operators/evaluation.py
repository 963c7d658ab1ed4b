"""Scoring every stored model version on a set of examples.

Joining the examples' entries with all versions' weights gives a margin for every
(version, example) pair that shares at least one feature. A pair that shares none has
margin 0, so instead of forming the full version-by-example grid, every report adds such
pairs back as counts: per version, the examples not scored are known from the totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.logistic import log1p_exp, sigmoid
from tessera.operators.examples import sparse_entries
from tessera.operators.model import distinct_weights, sign_prediction
from tessera.operators.ordering import prefix_sums


def versions(weights: DataFrame) -> DataFrame:
    """The distinct stored versions."""
    return weights.select("version").distinct()


def version_margins(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(version, example_id, y, margin)`` for pairs sharing at least one feature."""
    entries = sparse_entries(examples).filter(F.col("feature").isNotNull())
    stored = distinct_weights(weights).select(
        "version", "feature", F.col("weight").cast("double").alias("weight")
    )
    return (
        entries.join(stored, "feature")
        .groupBy("version", "example_id", "y")
        .agg((F.sum(F.col("weight") * F.col("x")) + F.lit(0.0)).alias("margin"))
    )


def _label_totals(examples: DataFrame) -> tuple[int, int, int]:
    row = examples.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == -1).alias("neg"),
    ).first()
    return int(row["n"]), int(row["pos"]), int(row["neg"])


def error_curve(examples: DataFrame, weights: DataFrame, init: Column | None = None) -> DataFrame:
    """``(version, n_test, errors)``: wrong signs per version; a zero margin is an error.

    A feature a version does not store weighs ``init`` (0 by default). With an ``init``,
    every example gets a base margin under the initial weights, and versions only add the
    difference of the weights they store, so unscored pairs still need no grid.
    """
    n_test, _, _ = _label_totals(examples)
    if init is None:
        correct = (
            version_margins(examples, weights)
            .filter(sign_prediction(F.col("margin")).cast("double") == F.col("y"))
            .groupBy("version")
            .agg(F.count(F.lit(1)).alias("_correct"))
        )
    else:
        entries = sparse_entries(examples)
        base = entries.groupBy("example_id", "y").agg(
            F.coalesce(F.sum(F.col("x") * init), F.lit(0.0)).alias("base")
        )
        right = sign_prediction(F.col("base")).cast("double") == F.col("y")
        base_correct = base.filter(right).count()
        shifted = weights.select(
            "version", "feature", (F.col("weight").cast("double") - init).alias("weight")
        )
        moved = version_margins(examples, shifted).join(base.select("example_id", "base"), "example_id")
        now = sign_prediction(F.col("base") + F.col("margin")).cast("double") == F.col("y")
        before = sign_prediction(F.col("base")).cast("double") == F.col("y")
        correct = moved.groupBy("version").agg(
            (F.lit(base_correct) + F.sum(now.cast("long") - before.cast("long"))).alias("_correct")
        )
        return versions(weights).join(correct, "version", "left").select(
            "version",
            F.lit(n_test).cast("bigint").alias("n_test"),
            (F.lit(n_test) - F.coalesce(F.col("_correct"), F.lit(base_correct))).cast("bigint").alias("errors"),
        )
    return versions(weights).join(correct, "version", "left").select(
        "version",
        F.lit(n_test).cast("bigint").alias("n_test"),
        (F.lit(n_test) - F.coalesce(F.col("_correct"), F.lit(0))).cast("bigint").alias("errors"),
    )


def log_loss(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(version, n_test, log_loss)``: mean ln(1 + exp(-y m)), overflow-safe."""
    n_test, _, _ = _label_totals(examples)
    scored = (
        version_margins(examples, weights)
        .groupBy("version")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(log1p_exp(-F.col("y") * F.col("margin"))).alias("_loss"),
        )
    )
    unscored = F.lit(n_test) - F.coalesce(F.col("_n"), F.lit(0))
    total = F.coalesce(F.col("_loss"), F.lit(0.0)) + unscored * F.lit(math.log(2.0))
    return versions(weights).join(scored, "version", "left").select(
        "version",
        F.lit(n_test).cast("bigint").alias("n_test"),
        (total / F.lit(n_test)).alias("log_loss") if n_test else F.lit(None).cast("double").alias("log_loss"),
    )


def auc(examples: DataFrame, weights: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``(version, n_pos, n_neg, auc)``: P(positive margin > negative margin), ties half.

    Margins are counted per distinct value, and the negatives below each value come from a
    bucketed prefix sum, so no pair of examples is ever formed.
    """
    _, n_pos, n_neg = _label_totals(examples)
    scored = version_margins(examples, weights).select(
        "version",
        "margin",
        (F.col("y") > 0).cast("long").alias("pos"),
        (F.col("y") < 0).cast("long").alias("neg"),
    )
    seen = scored.groupBy("version").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_q"))
    unscored = versions(weights).join(seen, "version", "left").select(
        "version",
        F.lit(0.0).alias("margin"),
        (F.lit(n_pos) - F.coalesce("_p", F.lit(0))).alias("pos"),
        (F.lit(n_neg) - F.coalesce("_q", F.lit(0))).alias("neg"),
    )
    hist = (
        scored.unionByName(unscored)
        .groupBy("version", "margin")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    ranked = prefix_sums(hist, ["version"], "margin", ["neg"], n_buckets)
    wins = ranked.groupBy("version").agg(
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") * F.lit(0.5))).alias("_wins")
    )
    pairs = float(n_pos) * float(n_neg)
    value = F.col("_wins") / F.lit(pairs) if pairs > 0 else F.lit(None).cast("double")
    return versions(weights).join(wins, "version", "left").select(
        "version",
        F.lit(n_pos).cast("bigint").alias("n_pos"),
        F.lit(n_neg).cast("bigint").alias("n_neg"),
        value.alias("auc"),
    )


def confusion_counts(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(version, label, prediction, n)`` for every combination that occurs."""
    _, n_pos, n_neg = _label_totals(examples)
    scored = version_margins(examples, weights).select(
        "version",
        F.col("y").cast("bigint").alias("label"),
        sign_prediction(F.col("margin")).alias("prediction"),
    )
    counted = scored.groupBy("version", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    seen = counted.groupBy("version").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n"))).alias("_p"),
        F.sum(F.when(F.col("label") == -1, F.col("n"))).alias("_q"),
    )
    unscored = (
        versions(weights)
        .join(seen, "version", "left")
        .select(
            "version",
            F.explode(
                F.array(
                    F.struct(
                        F.lit(1).cast("bigint").alias("label"),
                        (F.lit(n_pos) - F.coalesce("_p", F.lit(0))).alias("n"),
                    ),
                    F.struct(
                        F.lit(-1).cast("bigint").alias("label"),
                        (F.lit(n_neg) - F.coalesce("_q", F.lit(0))).alias("n"),
                    ),
                )
            ).alias("u"),
        )
        .select("version", "u.label", F.lit(0).cast("int").alias("prediction"), "u.n")
    )
    return (
        counted.unionByName(unscored)
        .groupBy("version", "label", "prediction")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )


def calibration_table(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(version, bucket, n, mean_p, pos_rate)`` over ten probability bands."""
    n_test, n_pos, _ = _label_totals(examples)
    scored = (
        version_margins(examples, weights)
        .withColumn("p", sigmoid(F.col("margin")))
        .select(
            "version",
            F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bucket"),
            F.lit(1).cast("long").alias("n"),
            "p",
            (F.col("y") > 0).cast("long").alias("pos"),
        )
    )
    seen = scored.groupBy("version").agg(F.sum("n").alias("_n"), F.sum("pos").alias("_pos"))
    rest = F.lit(n_test) - F.coalesce("_n", F.lit(0))
    unscored = versions(weights).join(seen, "version", "left").select(
        "version",
        F.lit(5).alias("bucket"),
        rest.alias("n"),
        (rest * F.lit(0.5)).alias("p"),
        (F.lit(n_pos) - F.coalesce("_pos", F.lit(0))).alias("pos"),
    )
    return (
        scored.unionByName(unscored)
        .groupBy("version", "bucket")
        .agg(F.sum("n").alias("n"), F.sum("p").alias("_p"), F.sum("pos").alias("_pos"))
        .filter(F.col("n") > 0)
        .select(
            "version",
            "bucket",
            F.col("n").cast("bigint").alias("n"),
            (F.col("_p") / F.col("n")).alias("mean_p"),
            (F.col("_pos") / F.col("n")).alias("pos_rate"),
        )
    )
