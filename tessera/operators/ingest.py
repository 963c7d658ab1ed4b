"""Turning decoded record frames into accepted examples, with rejects quarantined.

Accepted frames are appended to an examples store keyed by ``(source_file, byte_offset)``
and rejected ones to a quarantine store with their reason; both appends skip keys already
stored, so ingesting the same files again adds nothing. ``record_no`` is a frame's rank by
offset among all distinct frames of its file, rejected ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import NUM_FEATURES
from tessera.operators.ordering import positions, quantile_bucket
from tessera.sources.frames import acceptance

KEY = ["source_file", "byte_offset"]
ACCEPTED_COLUMNS = ["source_file", "byte_offset", "record_no", "label", "index", "value"]


def with_record_numbers(frames: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Adds ``record_no``: the 0-based rank of each frame by offset within its file.

    Offsets are bucketed by approximate quantiles per file, so a file holding most of the
    frames is still numbered by many tasks. Frames must be distinct by key.
    """
    bucketed = quantile_bucket(frames, ["source_file"], "byte_offset", n_buckets)
    return positions(bucketed, ["source_file"], [], ["byte_offset"], name="record_no").drop("bucket")


def classify(decoded: DataFrame) -> DataFrame:
    """Decoded frames with ``reason``: 'accepted' or why the frame is rejected."""
    return decoded.withColumn("reason", acceptance(NUM_FEATURES))


def accepted_rows(classified: DataFrame) -> DataFrame:
    numbered = with_record_numbers(classified)
    return numbered.filter(F.col("reason") == "accepted").select(*ACCEPTED_COLUMNS)


def _stored_keys(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*KEY)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], "source_file string, byte_offset bigint")
        raise


def append_new(rows: DataFrame, path: str) -> None:
    """Append the rows whose key the store at ``path`` does not hold yet."""
    fresh = rows.join(_stored_keys(rows.sparkSession, path), KEY, "left_anti")
    fresh.write.mode("append").parquet(path)


def ingest(decoded: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Append accepted frames to ``store`` and rejects to ``quarantine``; return ``store``."""
    classified = classify(decoded)
    append_new(accepted_rows(classified), store)
    rejected = classified.filter(F.col("reason") != "accepted").select(
        *KEY, "payload_bytes", "status", "reason"
    )
    append_new(rejected, quarantine)
    return decoded.sparkSession.read.parquet(store)
