"""Jobs that lay out the training feeds and their model working sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import examples as ex
from tessera.operators import schedule as sc
from tessera.plans.learning import VALID_EXAMPLES_CTE, load_model, load_split


def load_train(spark: SparkSession, base: str) -> DataFrame:
    return load_split(spark, base, "train")


def epoch_schedule(spark: SparkSession, base: str, n_draws: int = 20_000) -> DataFrame:
    """Per-example feed: draws 0 to ``n_draws - 1`` of every shard, cycling in file order."""
    return sc.epoch_schedule(load_train(spark, base), n_draws)


def shuffled_file_feed(spark: SparkSession, base: str, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Whole training epochs of every shard, with its files in a new order in each."""
    return sc.shuffled_file_feed(load_train(spark, base), epochs, seed)


def batch_schedule(
    spark: SparkSession, base: str, batch_size: int = 100, n_steps: int = 200, seed: int = 42
) -> DataFrame:
    """Batch feed: shuffled batches of ``batch_size`` for steps 1 to ``n_steps`` per shard."""
    return sc.batch_schedule(load_train(spark, base), batch_size, n_steps, seed)


def working_set(
    spark: SparkSession, base: str, batch_size: int = 100, n_steps: int = 200, seed: int = 42
) -> DataFrame:
    """Distinct features each shard needs at each step of the batch feed.

    With ``batch_size`` 1 the feed is the per-example one, in file order, with
    step = draw + 1.
    """
    train = load_train(spark, base)
    if batch_size == 1:
        feed = sc.epoch_schedule(train, n_steps).withColumn("step", F.col("draw") + 1)
    else:
        feed = sc.batch_schedule(train, batch_size, n_steps, seed)
    return sc.working_set(feed, train)


def model_working_slice(
    spark: SparkSession, base: str, version: int | None = None, chunk_steps: int = 20
) -> DataFrame:
    """Weights of the features that each shard needs in each run of ``chunk_steps`` steps."""
    chunk = (F.floor((F.col("step") - 1) / chunk_steps) + 1).alias("chunk")
    needed = working_set(spark, base).select("shard", chunk, "feature").distinct()
    return needed.join(load_model(spark, base, version), "feature", "left").select(
        "shard", "chunk", "feature", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )


def step_counter(
    spark: SparkSession, base: str, local_steps: int = 100, rounds: int = 40
) -> DataFrame:
    """Updates per round over all shards and the running global step."""
    return sc.step_counter(load_train(spark, base), local_steps, rounds)


TRAIN_CTE = f"""{VALID_EXAMPLES_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
sizes AS (SELECT shard, count(*) AS size FROM train GROUP BY shard)"""

EPOCH_SCHEDULE_SQL = f"""WITH {TRAIN_CTE},
ranked AS (SELECT shard, example_id, row_number() OVER (PARTITION BY shard
             ORDER BY source_file, record_no, example_id) - 1 AS pos FROM train),
draws AS (SELECT shard, size, unnest(range(20000)) AS draw FROM sizes)
SELECT d.shard, d.draw, CAST(d.draw // d.size AS INTEGER) AS epoch, r.example_id
FROM draws d JOIN ranked r ON r.shard = d.shard AND r.pos = d.draw % d.size"""

BATCH_FEED_CTE = f"""{TRAIN_CTE},
expanded AS (SELECT t.shard, t.example_id, s.size,
                    unnest(range(CAST(ceil(20000 / s.size) AS BIGINT))) AS epoch
             FROM train t JOIN sizes s USING (shard)),
keyed AS (SELECT *, CAST(concat('0x', substr(md5(concat_ws(':', '42', 'batch', epoch, example_id)),
                                              1, 8)) AS BIGINT) AS h FROM expanded),
ranked AS (SELECT *, epoch * size + row_number() OVER (PARTITION BY shard, epoch
                                                      ORDER BY h, example_id) - 1 AS draw
           FROM keyed),
feed AS (SELECT shard, draw // 100 + 1 AS step, CAST(draw % 100 AS INTEGER) AS slot,
                CAST(epoch AS INTEGER) AS epoch, example_id
         FROM ranked WHERE draw < 20000)"""
"""The batch feed with batch size 100, 200 steps and seed 42."""

BATCH_SCHEDULE_SQL = f"WITH {BATCH_FEED_CTE} SELECT * FROM feed"

WORKING_SET_SQL = f"""WITH {BATCH_FEED_CTE}
SELECT DISTINCT f.shard, f.step, unnest(t.index) AS feature
FROM feed f JOIN train t USING (example_id)"""

STEP_COUNTER_SQL = f"""WITH {TRAIN_CTE}
SELECT r AS round, 100 * n AS steps, r * 100 * n AS global_step
FROM (SELECT count(DISTINCT shard) AS n FROM train), range(1, 41) AS t(r)"""


MODEL_WORKING_SLICE_SQL = f"""WITH needed AS (
  SELECT DISTINCT shard, (step - 1) // 20 + 1 AS chunk, feature FROM ({WORKING_SET_SQL}))
SELECT n.shard, n.chunk, n.feature, coalesce(m.weight, 0.0) AS weight
FROM needed n LEFT JOIN (
  SELECT DISTINCT feature, CAST(weight AS DOUBLE) AS weight FROM weights
  WHERE version = (SELECT max(version) FROM weights)) m USING (feature)"""

SHUFFLED_FILE_FEED_SQL = f"""WITH {TRAIN_CTE},
epochs AS (SELECT unnest(range(3)) AS epoch),
keyed AS (SELECT shard, epoch, source_file, record_no, example_id,
                 ('0x' || substr(md5('42:file:' || epoch || ':' || source_file), 1, 8))::UBIGINT AS h
          FROM train, epochs)
SELECT shard::INTEGER AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY epoch, h, source_file, record_no, example_id) - 1 AS draw,
       epoch::INTEGER AS epoch, example_id
FROM keyed"""
