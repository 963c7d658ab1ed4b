"""Training feeds: the endless per-shard example stream laid out as numbered draws.

A shard's feed cycles over its training rows. The per-example feed repeats them in file
order; the batch feed reshuffles every epoch by a seeded hash and cuts the sequence into
batches. Positions inside a shard are computed by ``ordering.positions``, so a shard or a
file holding most of the rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_hash
from tessera.operators.ordering import bucket_number, positions, quantile_bucket

def shard_sizes(train: DataFrame) -> DataFrame:
    """``(shard, size)``: training rows per shard, one row per shard that has rows."""
    return train.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))


def files_in_reach(train: DataFrame, n_draws: int) -> DataFrame:
    """Training rows of the files that the first ``n_draws`` draws of their shard can reach."""
    earlier = Window.partitionBy("shard").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = train.groupBy("shard", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    reached = files.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).filter(F.col("_before") < n_draws)
    return train.join(reached.select("shard", "source_file"), ["shard", "source_file"], "left_semi")


def file_order_positions(train: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Training rows with ``position``: their 0-based rank within the shard in file order."""
    rows = train.select("shard", "source_file", "record_no", "example_id")
    bucketed = quantile_bucket(rows, ["shard", "source_file"], "record_no", n_buckets)
    return positions(bucketed, ["shard"], ["source_file"], ["record_no", "example_id"])


def epoch_schedule(train: DataFrame, n_draws: int = 20_000) -> DataFrame:
    """``(shard, draw, epoch, example_id)`` for draws 0 to ``n_draws - 1`` of every shard.

    Draw k of a shard is the row at position k mod size, in epoch k div size. Each row
    expands directly into the draws it serves, so no shard is ever processed in one task.
    """
    ranked = file_order_positions(files_in_reach(train, n_draws)).join(shard_sizes(train), "shard")
    ranked = ranked.filter(F.col("position") < n_draws)
    last_epoch = (F.lit(n_draws - 1) - F.col("position")) / F.col("size")
    return ranked.select(
        F.col("shard").cast("int").alias("shard"),
        "position",
        "size",
        "example_id",
        F.explode(F.sequence(F.lit(0), F.floor(last_epoch).cast("int"))).alias("epoch"),
    ).select(
        "shard",
        (F.col("epoch") * F.col("size") + F.col("position")).cast("bigint").alias("draw"),
        F.col("epoch").cast("int").alias("epoch"),
        "example_id",
    )


def shuffled_file_feed(train: DataFrame, epochs: int = 3, seed: int = 42) -> DataFrame:
    """``(shard, draw, epoch, example_id)``: whole epochs, each with a file order of its own.

    The rows of a file stay together and in order. Where a file starts in an epoch is summed
    up on the table of files; rows only add their place in the file.
    """
    files = train.groupBy("shard", "source_file").agg(F.count("*").alias("_n"))
    in_order = Window.partitionBy("shard").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("shard")
    files = files.select(
        "shard", "source_file", "_n",
        F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_first"),
        F.sum("_n").over(whole).alias("_size"),
    ).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    drawn = Window.partitionBy("shard", "epoch").orderBy(keyed_hash(seed, "file", F.col("epoch"), F.col("source_file")), "source_file")
    before = F.coalesce(F.sum("_n").over(drawn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("shard", "source_file", "epoch", (F.col("epoch") * F.col("_size") + before - F.col("_first")).alias("_shift"))
    rows = file_order_positions(train).select("shard", "source_file", "example_id", "position")
    return rows.join(starts, ["shard", "source_file"]).select(
        F.col("shard").cast("int").alias("shard"),
        (F.col("position") + F.col("_shift")).cast("bigint").alias("draw"),
        F.col("epoch").cast("int").alias("epoch"),
        "example_id",
    )


def batch_schedule(
    train: DataFrame, batch_size: int = 100, n_steps: int = 200, seed: int = 42
) -> DataFrame:
    """``(shard, step, slot, epoch, example_id)`` for steps 1 to ``n_steps`` of every shard.

    Within each shard and epoch, rows are ordered by ``(h(seed:batch:epoch:id), id)``;
    epochs are concatenated and draw k fills slot k mod batch_size of step
    k div batch_size + 1. The hash is uniform, so its leading bits give balanced buckets.
    """
    needed = n_steps * batch_size
    sized = train.select("shard", "example_id").join(shard_sizes(train), "shard")
    epochs = F.sequence(F.lit(0), F.ceil(F.lit(needed) / F.col("size")).cast("int") - 1)
    expanded = sized.select("shard", "size", "example_id", F.explode(epochs).alias("epoch"))
    keyed = expanded.withColumn("_key", keyed_hash(seed, "batch", F.col("epoch"), F.col("example_id")))
    bits = (bucket_number(train, ["shard"]) - 1).bit_length()
    keyed = keyed.withColumn("bucket", F.shiftright(F.col("_key"), 32 - bits).cast("int"))
    ranked = positions(keyed, ["shard", "epoch"], [], ["_key", "example_id"])
    draw = F.col("epoch") * F.col("size") + F.col("position")
    return (
        ranked.withColumn("draw", draw)
        .filter(F.col("draw") < needed)
        .select(
            F.col("shard").cast("int").alias("shard"),
            (F.floor(F.col("draw") / batch_size) + 1).cast("bigint").alias("step"),
            F.pmod(F.col("draw"), F.lit(batch_size)).cast("int").alias("slot"),
            F.col("epoch").cast("int").alias("epoch"),
            "example_id",
        )
    )


def working_set(schedule: DataFrame, examples: DataFrame) -> DataFrame:
    """``(shard, step, feature)``: each feature once per shard and step that needs it."""
    return (
        schedule.select("shard", "step", "example_id")
        .join(examples.select("example_id", "index"), "example_id")
        .select("shard", "step", F.explode("index").alias("feature"))
        .distinct()
    )


def step_counter(train: DataFrame, local_steps: int = 100, rounds: int = 40) -> DataFrame:
    """``(round, steps, global_step)``: updates per round over all shards with rows."""
    shards = train.agg(F.countDistinct("shard").alias("n_shards"))
    return shards.select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(rounds).cast("bigint"))).alias("round"),
        (F.lit(local_steps) * F.col("n_shards")).cast("bigint").alias("steps"),
    ).select("round", "steps", (F.col("round") * F.col("steps")).cast("bigint").alias("global_step"))
