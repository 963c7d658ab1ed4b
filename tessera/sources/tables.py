"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "examples",
    "record_frames",
    "file_shards",
    "weights",
    "matrices",
    "matrix_cells",
    "vertices",
    "edges",
)
"""Tables this library reads, one Parquet file or folder each under a data folder."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``base``."""
    return spark.read.parquet(table_path(base, name))
