"""Feature usage statistics: exact counts, heavy hitters and sketches.

All of them explode examples into features inside the scan and aggregate with map-side
partial aggregation, so a feature present in most rows costs one partial row per task,
not one shuffled row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import ship_package


def feature_frequency(valid: DataFrame) -> DataFrame:
    """``(feature, n_examples, n_entries, n_positive)`` over distinct valid examples.

    One explode carries every list position (an entry) and, separately, each distinct
    feature of the example once (an example occurrence), so one aggregation gives both.
    """
    marks = F.concat(
        F.transform(F.col("index"), lambda f: F.struct(f.alias("f"), F.lit(1).alias("entry"), F.lit(0).alias("ex"))),
        F.transform(F.array_distinct(F.col("index")), lambda f: F.struct(f.alias("f"), F.lit(0).alias("entry"), F.lit(1).alias("ex"))),
    )
    return (
        valid.select((F.col("label") == 1).cast("long").alias("positive"), F.explode(marks).alias("m"))
        .groupBy(F.col("m.f").alias("feature"))
        .agg(
            F.sum("m.ex").cast("bigint").alias("n_examples"),
            F.sum("m.entry").cast("bigint").alias("n_entries"),
            F.sum(F.col("m.ex") * F.col("positive")).cast("bigint").alias("n_positive"),
        )
    )


def top_features(frequency: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` features used by most examples, ties to the smaller feature.

    ``orderBy().limit()`` plans as a distributed top-k: every task keeps its own best ``k``.
    """
    best = frequency.orderBy(F.col("n_examples").desc(), F.col("feature").asc()).limit(k)
    return best.select(
        F.row_number()
        .over(Window.orderBy(F.col("n_examples").desc(), F.col("feature").asc()))
        .cast("int")
        .alias("rank"),
        "feature",
        "n_examples",
    )


def approx_distinct_features(split: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(split, n_examples, distinct_features)``, the latter by HyperLogLog++."""
    exploded = split.select("split", F.explode_outer("index").alias("feature"), "example_id")
    sketches = exploded.groupBy("split").agg(
        F.approx_count_distinct("feature", rsd).cast("bigint").alias("distinct_features")
    )
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_examples"))
    return counts.join(sketches, "split").select("split", "n_examples", "distinct_features")


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Mergeable frequent-items summary of one partition (Misra-Gries with ``capacity``).

    Each Arrow batch is counted exactly and merged into the running summary; whenever the
    summary holds more than ``capacity`` counters, the (capacity+1)-th largest count is
    subtracted from all and non-positive counters are dropped. Every count is then too low
    by at most rows_seen / (capacity + 1), and summaries of partitions add up.
    """
    counts = pd.Series(dtype="int64")
    for pdf in batches:
        counts = counts.add(pdf["feature"].value_counts(), fill_value=0).astype("int64")
        if len(counts) > capacity:
            values = counts.to_numpy()
            cut = int(np.partition(values, len(values) - capacity - 1)[len(values) - capacity - 1])
            counts = counts - cut
            counts = counts[counts > 0]
    yield pd.DataFrame({"feature": counts.index.astype("int64"), "count": counts.to_numpy(dtype="int64")})


def approx_top_features(valid: DataFrame, phi: float = 0.01, tolerance: float = 0.0005) -> DataFrame:
    """Features held by at least a ``phi`` share of the examples, with estimated counts.

    Each partition keeps at most ``capacity`` counters and summaries add up per feature.
    The capacity is chosen from the number of feature occurrences so that no estimate is
    more than ``tolerance * N`` too low; the report keeps every feature whose estimate
    reaches ``phi * N`` minus that bound.
    """
    per_example = valid.select(F.size(F.array_distinct("index")).alias("k"))
    totals = per_example.agg(F.count(F.lit(1)).alias("n"), F.sum("k").alias("occ")).first()
    n, occ = int(totals["n"]), int(totals["occ"] or 0)
    capacity = max(1000, int(np.ceil(occ / max(tolerance * n, 1.0))))
    undercount = occ / (capacity + 1)
    occurrences = valid.select(F.explode(F.array_distinct("index")).alias("feature"))
    ship_package(valid.sparkSession)
    summary = occurrences.mapInPandas(
        lambda it: _misra_gries(it, capacity), "feature bigint, count bigint"
    )
    return (
        summary.groupBy("feature")
        .agg(F.sum("count").alias("est_examples"))
        .filter(F.col("est_examples") >= F.lit(phi * n - undercount))
        .select("feature", F.col("est_examples").cast("bigint"))
    )


def length_quantiles(
    split: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``(split, q, length)``: approximate quantiles of the entries per example."""
    agg = split.groupBy("split").agg(
        F.percentile_approx(F.size("index"), list(qs), accuracy).alias("lengths")
    )
    return agg.select(
        "split",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lengths").alias("length"))),
    ).select("split", F.col("q").cast("double"), F.col("length").cast("bigint"))


def file_profile(examples: DataFrame, status: F.Column) -> DataFrame:
    """Per source file: rows, distinct examples, valid ones by label, entries, arrival span.

    Status and length are worked out in the scan, so that no list is shuffled.
    """
    flat = examples.select(
        "example_id", "source_file", "label", "arrived_at", F.size("index").alias("length"), (status == F.lit("ok")).alias("_ok")
    )
    per_example = flat.groupBy("example_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("source_file").alias("source_file"),
        F.first("label").alias("label"),
        F.first("length").alias("length"),
        F.first("_ok").alias("_ok"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return (
        per_example.groupBy("source_file")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("examples"),
            F.count_if(F.col("_ok")).alias("valid"),
            F.count_if(F.col("_ok") & (F.col("label") == 1)).alias("positives"),
            F.count_if(F.col("_ok") & (F.col("label") == -1)).alias("negatives"),
            F.coalesce(F.sum(F.when(F.col("_ok"), F.col("length"))), F.lit(0)).cast("bigint").alias("entries"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
