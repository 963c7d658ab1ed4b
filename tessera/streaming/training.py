"""Keeping the model current from a stream of arriving examples.

The model takes one full-batch step per UTC calendar hour of arrivals, in time order: all
examples of an hour are scored on the weights after the previous hour, and their summed
update is subtracted. An example delivered twice is used only the first time.

Each micro-batch stages its new training rows by hour. It then applies its earliest hour
and every later one again, starting from the model before them, so a row that is read late
still takes part in its own hour. Each hour is committed as one model version that holds
the features it touched; the model at an hour has every feature's newest weight up to it.
The result depends neither on the order in which rows are read nor on their files, and a
replayed micro-batch writes the same versions again.

Hours are replayed together in one task, up to a bounded number of entries; an hour with more
of them is applied as a distributed step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import NUM_FEATURES
from tessera.context import materialize, ship_package
from tessera.operators import examples as ex
from tessera.operators import sgd
from tessera.sources import snapshots


def model_at_hour(spark: SparkSession, folder: str, hour: int | None = None) -> DataFrame:
    """``(feature, weight)`` after ``hour`` (hours since 1970, UTC), or after the last one."""
    versions = snapshots.committed_versions(spark, f"{folder}/model")
    versions = [v for v in versions if hour is None or v <= hour]
    if not versions:
        return spark.createDataFrame([], "feature bigint, weight double")
    stored = snapshots.read_committed(spark, f"{folder}/model", versions)
    return stored.groupBy("feature").agg(F.max_by("weight", "version").alias("weight"))


def _apply_from(spark: SparkSession, folder: str, first: int, lr: float) -> None:
    """Apply hour ``first`` and all later ones; commit one version per hour."""
    scratch = f"{folder}/work/{uuid.uuid4().hex}"
    staged = spark.read.parquet(f"{folder}/pending").filter(F.col("hour") >= first)
    rows = staged.select(F.col("hour").cast("bigint").alias("step"), "example_id", "y", "index", "value")
    size = F.sum(F.size("index") + 1).alias("n")
    counts = {int(r["step"]): int(r["n"]) for r in rows.groupBy("step").agg(size).collect()}
    model = materialize(model_at_hour(spark, folder, first - 1), f"{scratch}/before")
    for start, end, replay in sgd.row_budget_chunks(counts):
        part = rows.filter((F.col("step") >= start) & (F.col("step") <= end))
        if replay:
            touched = sgd.replay_touched(part, model, lr, None)
        else:
            touched = sgd.distributed_update(part, model, lr, None, "example_id").withColumn("step", F.lit(start))
        touched = materialize(touched, f"{scratch}/touched-{end}")
        hours = [h for h in counts if start <= h <= end]
        snapshots.write_versions(touched.withColumnRenamed("step", "version"), f"{folder}/model", hours)
        newest = touched.groupBy("feature").agg(F.max_by("weight", "step").alias("new"))
        merged = model.join(newest, "feature", "full").select("feature", F.coalesce("new", "weight").alias("weight"))
        model = materialize(merged, f"{scratch}/through-{end}")


def _staged_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder}/pending").filter(F.col("batch_id") < batch_id)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def stage_batch(batch: DataFrame, batch_id: int, file_shards: DataFrame, folder: str, lr: float) -> None:
    """Stage the new training rows of one micro-batch and renew the versions they change."""
    spark = batch.sparkSession
    assigned = ex.shard_split(ex.usable_rows(batch, NUM_FEATURES), file_shards)
    train = ex.dedupe_examples(ex.training_rows(assigned)).select(
        "example_id",
        F.floor(F.unix_seconds(F.col("arrived_at")) / 3600).cast("bigint").alias("hour"),
        F.col("label").cast("double").alias("y"),
        "index",
        "value",
    )
    earlier = _staged_before(spark, folder, batch_id)
    if earlier is not None:
        # copies of an example arrive in the same hour, so only equal hours are compared
        train = train.join(earlier.select("example_id", "hour"), ["example_id", "hour"], "left_anti")
    # few files per hour, and more than one task for an hour that holds most rows
    train.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{folder}/pending/batch_id={batch_id}")
    new = _staged_before(spark, folder, batch_id + 1)
    first = new and new.filter(F.col("batch_id") == batch_id).agg(F.min("hour")).first()[0]
    if first is not None:
        _apply_from(spark, folder, int(first), lr)


def start(spark: SparkSession, source: str, file_shards: DataFrame, folder: str, lr: float = 0.1, files_per_trigger: int = 1000):
    """Start the training stream over the example files at ``source`` (a folder or glob)."""
    ship_package(spark)
    schema = "example_id bigint, source_file string, record_no bigint, arrived_at timestamp, label bigint, index array<bigint>, value array<float>"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: stage_batch(df, bid, file_shards, folder, lr))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def finish(spark: SparkSession, folder: str) -> DataFrame:
    """The model after the last hour of all that has been read."""
    return model_at_hour(spark, folder)
