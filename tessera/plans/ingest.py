"""Jobs that check, decode and ingest incoming framed record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import NUM_FEATURES
from tessera.context import materialize, run_dir
from tessera.functions.logistic import sigmoid
from tessera.operators import ingest as ing
from tessera.operators.model import score_examples, sign_prediction
from tessera.plans.learning import load_model
from tessera.sources.frames import decode_frames
from tessera.sources.record_scan import numbered_records, scan_files
from tessera.sources.tables import read_table


def frame_check(spark: SparkSession, base: str) -> DataFrame:
    """Structure and checksum status of every distinct frame."""
    decoded = decode_frames(read_table(spark, base, "record_frames"))
    return decoded.select("source_file", "byte_offset", "payload_bytes", "status")


def example_decode(spark: SparkSession, base: str) -> DataFrame:
    """Label, index and value lists of every sound frame, as stored."""
    decoded = decode_frames(read_table(spark, base, "record_frames"))
    return decoded.filter(F.col("status") == "ok").select(
        "source_file", "byte_offset", "n_labels", "label", "index", "value"
    )


def example_ingest(
    spark: SparkSession, base: str, store: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Accepted examples of the incoming frames, appended to an examples store."""
    folder = run_dir(spark, "example_ingest")
    # decoded once: numbering, acceptance and quarantine all read the stored result
    decoded = materialize(decode_frames(read_table(spark, base, "record_frames")), f"{folder}/decoded")
    return ing.ingest(decoded, store or f"{folder}/examples", quarantine or f"{folder}/quarantine")


def record_scan(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every sound record of the raw files; ranges that belong to none go to a gaps table."""
    folder = folder or run_dir(spark, "record_scan")
    scanned = materialize(scan_files(read_table(spark, base, "record_files"), folder), f"{folder}/scanned")
    gaps = scanned.filter(F.col("payload").isNull()).drop("payload")
    gaps.write.mode("overwrite").parquet(f"{folder}/gaps")
    return numbered_records(scanned)


def feed_scoring(
    spark: SparkSession, base: str, version: int | None = None, folder: str | None = None
) -> DataFrame:
    """Class probability of every usable frame under a stored model, whatever its label.

    Predictions go to a table under ``folder`` and unusable frames, with their reason, to a
    quarantine table; a rerun adds nothing to either.
    """
    folder = folder or run_dir(spark, "feed_scoring")
    decoded = decode_frames(read_table(spark, base, "record_frames"))
    out_of_range = F.exists("index", lambda f: (f < 0) | (f >= NUM_FEATURES))
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.size("index") != F.size("value"), "length_mismatch")
        .when(out_of_range, "index_out_of_range")
    )
    checked = decoded.select(*ing.KEY, "index", "value", reason.alias("reason"))
    checked = materialize(checked, f"{run_dir(spark, 'feed_scoring_frames')}/checked")
    ing.append_new(checked.filter("reason is not null").select(*ing.KEY, "reason"), f"{folder}/quarantine")

    frame = F.struct(*ing.KEY).alias("example_id")
    rows = checked.filter("reason is null").select(frame, F.lit(1).alias("label"), "index", "value")
    margins = score_examples(rows, load_model(spark, base, version))
    scored = margins.select(
        "example_id.*", "margin", sigmoid(F.col("margin")).alias("probability"), sign_prediction(F.col("margin")).alias("prediction")
    )
    ing.append_new(scored, f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")
