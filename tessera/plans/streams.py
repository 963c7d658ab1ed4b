"""Streaming jobs: continuous ingest of record frames and continuous model updates.

Each job reads its table as a file stream, runs until the files present are consumed
(``availableNow``) and returns the state it keeps, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.context import run_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming import ingest as stream_ingest
from tessera.streaming import training as stream_training


def stream_source(base: str, name: str) -> str:
    """A file-stream path for table ``name``: a glob matching its file or folder."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_example_ingest(
    spark: SparkSession, base: str, folder: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    """Accepted examples of the frame files, ingested as a stream."""
    folder = folder or run_dir(spark, "stream_example_ingest")
    query = stream_ingest.start(
        spark, stream_source(base, "record_frames"), f"{folder}/store", f"{folder}/checkpoint", files_per_trigger
    )
    query.awaitTermination()
    return stream_ingest.accepted(spark, f"{folder}/store")


def stream_sgd_training(
    spark: SparkSession, base: str, lr: float = 0.1, folder: str | None = None
) -> DataFrame:
    """The model kept current from the example stream, one step per hour of arrivals."""
    folder = folder or run_dir(spark, "stream_sgd_training")
    query = stream_training.start(
        spark, stream_source(base, "examples"), read_table(spark, base, "file_shards"), folder, lr
    )
    query.awaitTermination()
    return stream_training.finish(spark, folder)
