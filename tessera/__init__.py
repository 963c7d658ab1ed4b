"""Sparse learning, block-matrix algebra and property graphs as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames. Jobs in ``tessera.plans``
read the Parquet tables of one data folder and return the result DataFrame of one report.
"""

NUM_FEATURES = 33_762_578
"""Size of the sparse feature space: valid feature indices lie in [0, NUM_FEATURES)."""

__all__ = ["NUM_FEATURES"]
