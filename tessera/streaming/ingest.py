"""Continuous ingest of framed record files as they arrive.

Each micro-batch is decoded and checked, and every frame whose key no earlier batch
stored is written under ``frames/batch_id=<n>``; a replayed batch overwrites only its own
folder, so nothing is stored twice. Progress lives in the stream checkpoint, so a restart
resumes with the first unprocessed files. ``record_no`` depends on every frame of a file,
whichever batch brought it, so the accepted table numbers the stored frames when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ingest as ing
from tessera.sources.frames import decode_frames

FRAME_SCHEMA = "source_file string, byte_offset bigint, frame binary"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Check one micro-batch and store the frames not stored by an earlier batch."""
    spark = batch.sparkSession
    checked = ing.classify(decode_frames(batch))
    earlier = _stored(spark, f"{store}/frames")
    if earlier is not None:
        keys = earlier.filter(F.col("batch_id") < batch_id).select(*ing.KEY)
        checked = checked.join(keys, ing.KEY, "left_anti")
    checked.write.mode("overwrite").parquet(f"{store}/frames/batch_id={batch_id}")


def start(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_trigger: int = 1000
):
    """Start the ingest stream over the frame files at ``source`` (a folder or glob)."""
    frames = (
        spark.readStream.schema(FRAME_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    return (
        frames.writeStream.foreachBatch(lambda df, bid: store_batch(df, bid, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def accepted(spark: SparkSession, store: str) -> DataFrame:
    """The accepted examples of every frame stored so far, numbered within their file."""
    frames = spark.read.parquet(f"{store}/frames").drop("batch_id")
    return ing.accepted_rows(frames)


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    """Every stored frame that was rejected, with its reason."""
    frames = spark.read.parquet(f"{store}/frames")
    return frames.filter(F.col("reason") != "accepted").select(
        *ing.KEY, "payload_bytes", "status", "reason"
    )
