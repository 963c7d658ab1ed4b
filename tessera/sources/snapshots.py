"""Versioned model snapshots with atomic replacement, written and read through Spark only.

A store is a folder with two parts. ``data/write=<id>/version=<v>`` holds the Parquet rows
of one write, and ``commits`` is an append-only JSON log of ``(version, write_id,
committed_at)`` records. A version becomes visible only when its commit record lands, which
happens after its data job has committed; the newest record of a version wins. A write that
stops part-way leaves data without a commit record, which readers never see, so a rewrite
replaces a version whole and readers never mix two writes.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, write_id string, committed_at bigint"


def write_versions(df: DataFrame, store: str, versions: list[int] | None = None) -> str:
    """Write ``df`` (with a ``version`` column) and commit each of its versions.

    ``versions`` lists the versions present in ``df``; it is computed when not given.
    Returns the write id.
    """
    spark = df.sparkSession
    write_id = f"w{uuid.uuid4().hex}"
    df.write.partitionBy("version").parquet(f"{store}/data/write={write_id}")
    if versions is None:
        versions = [r[0] for r in df.select("version").distinct().collect()]
    stamp = time.time_ns()
    records = [(int(v), write_id, stamp) for v in versions]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{store}/commits"
    )
    return write_id


def write_version(df: DataFrame, store: str, version: int) -> str:
    """Write one version of a model ``(feature, weight)`` and commit it."""
    return write_versions(df.withColumn("version", F.lit(version).cast("bigint")), store, [version])


def commits(spark: SparkSession, store: str) -> DataFrame:
    """The winning commit of every version: ``(version, write_id, committed_at)``."""
    log = spark.read.schema(COMMIT_SCHEMA).json(f"{store}/commits")
    latest = log.groupBy("version").agg(
        F.max_by(F.struct("write_id", "committed_at"), F.col("committed_at")).alias("c")
    )
    return latest.select("version", "c.write_id", "c.committed_at")


def committed_versions(spark: SparkSession, store: str) -> list[int]:
    """Sorted list of committed versions (a small list: one entry per version)."""
    try:
        rows = commits(spark, store).select("version").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted(int(r[0]) for r in rows)


def read_version(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The rows of one committed version, without the ``version`` column."""
    row = commits(spark, store).filter(F.col("version") == version).first()
    if row is None:
        raise KeyError(f"version {version} is not committed in {store}")
    return spark.read.parquet(f"{store}/data/write={row['write_id']}/version={version}")


def read_committed(spark: SparkSession, store: str, versions: list[int] | None = None) -> DataFrame:
    """Rows of every committed version (or of ``versions``), with a ``version`` column."""
    data = spark.read.option("basePath", f"{store}/data").parquet(f"{store}/data")
    winners = commits(spark, store).select("version", F.col("write_id").alias("write"))
    if versions is not None:
        winners = winners.filter(F.col("version").isin(list(versions)))
    return data.join(F.broadcast(winners), ["write", "version"], "left_semi").drop("write")
