"""Ordered operations that stay distributed when one group holds most of the rows.

A window partitioned by a grouping key runs each group in one task, so a group holding a
third of the data serializes the job. These helpers cut every group into ordered buckets,
compute per-bucket totals on a small table, and finish inside buckets of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_BUCKET = 1_000_000
"""Rows of a group that one task orders; larger groups are cut into more buckets."""


def bucket_number(df: DataFrame, by: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many buckets the largest group of ``df`` needs."""
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0]
    return max(1, math.ceil((largest or 0) / rows_per_bucket))


def quantile_bucket(
    df: DataFrame, by: Sequence[str], value: str, n_buckets: int | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Adds ``bucket``: the rank of ``value`` among approximate quantiles within ``by``.

    The bucket is a non-decreasing function of ``value`` inside each group, so equal values
    share a bucket, and buckets hold roughly equal numbers of rows. Their number follows
    from the largest group unless it is given.
    """
    n_buckets = n_buckets or bucket_number(df, by)
    if n_buckets == 1:
        return df.withColumn("bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(F.col(value), probs, max(accuracy, 10 * n_buckets)).alias("_bounds")
    )
    return (
        df.join(bounds, list(by), "left")
        .withColumn(
            "bucket",
            F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value))).cast("int"),
        )
        .drop("_bounds")
    )


def positions(
    df: DataFrame,
    group: Sequence[str],
    coarse: Sequence[str],
    order: Sequence[str | Column],
    bucket: str = "bucket",
    name: str = "position",
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within ``group``.

    Rows are ordered by ``coarse``, then ``bucket``, then ``order``; ``bucket`` must not
    decrease along ``order`` within a ``coarse`` value. Bucket sizes are counted on a small
    table and turned into offsets there; only the ``row_number`` inside one bucket runs as
    a window over data rows.
    """
    key = [*group, *coarse, bucket]
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group)
                .orderBy(*coarse, bucket)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    within = Window.partitionBy(*key).orderBy(*order)
    return (
        df.join(offsets, key)
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_offset")
    )


def prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    n_buckets: int | None = None,
    prefix: str = "below_",
) -> DataFrame:
    """Adds ``below_<v>``: the sum of ``v`` over rows of the group with a smaller ``order``.

    Rows must be unique in ``(group, order)``; ``order`` must be numeric.
    """
    bucketed = quantile_bucket(df, group, order, n_buckets)
    key = [*group, "bucket"]
    totals = bucketed.groupBy(*key).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    inside = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(offsets, key)
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))
        )
    return out.drop("bucket", *[f"_o_{v}" for v in values])


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Column,
    n_spread: int = 64,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based ``rank``.

    Each group is first cut into ``n_spread`` slices by ``spread`` (for example a hash of
    a key); every slice keeps its own top ``k``, and the final ranking runs over at most
    ``k * n_spread`` rows per group. ``order`` must be a total order within a group.
    """
    sliced = df.withColumn("_slice", F.pmod(spread, F.lit(n_spread)))
    local = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    ).filter(F.col("_r") <= k)
    return (
        local.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .filter(F.col(rank) <= k)
        .drop("_slice", "_r")
    )
