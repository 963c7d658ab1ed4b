"""Labelled sparse examples: de-duplication, validation, sharding and flattening.

An example row carries ``label`` (+1 or -1), ``index`` (feature ids) and ``value`` (their
values, paired by position). Delivery may repeat a record; rows that share an
``example_id`` are copies, so one of them stands for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import NUM_FEATURES

EXAMPLE_COLUMNS = ("example_id", "source_file", "record_no", "arrived_at", "label", "index", "value")

STATUS_OK = "ok"
# Validation outcomes, in the order they are tested; the first that applies is the status.
STATUS_ORDER = ("missing_label", "bad_label", "length_mismatch", "index_out_of_range", "ok")


def dedupe_examples(examples: DataFrame) -> DataFrame:
    """One row per ``example_id``; the copies of an id are identical, so any one is kept."""
    return examples.dropDuplicates(["example_id"])


def example_status(num_features: int = NUM_FEATURES) -> F.Column:
    """The validity status of an example row as a column expression."""
    out_of_range = F.exists(F.col("index"), lambda f: (f < 0) | (f >= F.lit(num_features)))
    return (
        F.when(F.col("label").isNull(), F.lit("missing_label"))
        .when(~F.col("label").isin(1, -1), F.lit("bad_label"))
        .when(F.size("index") != F.size("value"), F.lit("length_mismatch"))
        .when(out_of_range, F.lit("index_out_of_range"))
        .otherwise(F.lit(STATUS_OK))
    )


def validate_examples(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Distinct examples with a ``status`` column; see ``STATUS_ORDER``.

    The status is worked out in the scan: copies of an id have the same one, and a caller
    that needs no lists then shuffles none.
    """
    return dedupe_examples(examples.withColumn("status", example_status(num_features)))


def valid_examples(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Distinct examples whose status is 'ok'."""
    return dedupe_examples(usable_rows(examples, num_features))


def usable_rows(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Delivered rows whose status is 'ok', copies included."""
    return examples.filter(example_status(num_features) == STATUS_OK)


def quarantine_examples(examples: DataFrame, path: str, num_features: int = NUM_FEATURES) -> None:
    """Write every rejected example once, with its status.

    Copies have the same status, so the few rejects are found before copies are dropped.
    """
    judged = examples.withColumn("status", example_status(num_features))
    dedupe_examples(judged.filter(F.col("status") != STATUS_OK)).write.mode("overwrite").parquet(path)


def shard_split(valid: DataFrame, file_shards: DataFrame) -> DataFrame:
    """Attach ``split`` and ``shard`` from the file assignment; unlisted files are dropped.

    ``file_shards`` lists files, so it is small; the planner broadcasts it by its size.
    """
    assignment = file_shards.select("source_file", "split", F.col("shard").cast("int"))
    return valid.join(assignment, "source_file", "inner")


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "holdout")


def sparse_entries(valid: DataFrame) -> DataFrame:
    """One row per list position: ``(example_id, y, pos, feature, x)``.

    An empty example keeps one row with null ``pos``, ``feature`` and ``x`` so that it still
    reaches scoring (its margin is 0). Lists are assumed validated to equal length.
    """
    zipped = F.arrays_zip(F.col("index").alias("feature"), F.col("value").alias("x"))
    return valid.select(
        "example_id",
        F.col("label").cast("double").alias("y"),
        F.posexplode_outer(zipped).alias("pos", "entry"),
    ).select(
        "example_id",
        "y",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.feature").alias("feature"),
        F.col("entry.x").cast("double").alias("x"),
    )


def test_set(holdout: DataFrame, test_rows: int) -> DataFrame:
    """The first ``test_rows`` holdout examples by (source_file, record_no, example_id).

    A top-k: each partition keeps its first ``test_rows`` rows before the final merge.
    """
    return holdout.orderBy("source_file", "record_no", "example_id").limit(test_rows)
