"""A model table keyed by feature that is updated by keyed merges instead of rewrites.

The table is a base and a log of changes. A merge appends only the features whose weight
changed, appeared or disappeared (with a null weight); a reader takes each feature's newest
entry. Entries count once their write is committed, so a merge that fails halfway changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import materialize
from tessera.sources import snapshots


def create(model: DataFrame, path: str) -> None:
    """Write ``model (feature, weight)`` as a new table at ``path``."""
    snapshots.write_version(model.select("feature", F.col("weight").cast("double").alias("weight")), path, 0)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows as ``(feature, weight)``."""
    newest = snapshots.read_committed(spark, path).groupBy("feature").agg(F.max_by("weight", "version").alias("weight"))
    return newest.filter(F.col("weight").isNotNull())


def merge(target: DataFrame, path: str, staging: str) -> int:
    """Make the table at ``path`` equal ``target (feature, weight)``; returns features changed.

    Features whose weight changed are updated, new features inserted and missing ones
    deleted. Repeating a merge with the same target writes nothing. ``staging`` must be a
    folder that nothing else uses.
    """
    spark = target.sparkSession
    wanted = target.select("feature", F.col("weight").cast("double").alias("new"))
    changed = (
        read(spark, path)
        .join(wanted, "feature", "full")
        .filter(~F.col("weight").eqNullSafe(F.col("new")))
        .select("feature", F.col("new").alias("weight"))
    )
    changed = materialize(changed, staging, mode="errorifexists")
    n = changed.count()
    if n:
        snapshots.write_version(changed, path, max(snapshots.committed_versions(spark, path)) + 1)
    return n
