"""Logistic loss pieces, safe from overflow, as column expressions and for NumPy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def residual(y: Column, margin: Column) -> Column:
    """d/dm ln(1 + exp(-y m)) = -y / (1 + exp(y m)).

    Written through the sigmoid of -|y m| so that it never overflows: the result tends to 0
    for a large positive y*m and to -y for a large negative one; at m = 0 it is -y/2.
    """
    z = y * margin
    e = F.exp(-F.abs(z))
    # For z >= 0: -y * e / (1 + e); for z < 0: -y / (1 + e).
    return F.when(z >= 0, -y * e / (F.lit(1.0) + e)).otherwise(-y / (F.lit(1.0) + e)) + F.lit(0.0)


def log1p_exp(z: Column) -> Column:
    """ln(1 + exp(z)) without overflow: max(z, 0) + ln(1 + exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) without overflow."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))


def residuals(y: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """-y / (1 + exp(y * margin)) without overflow."""
    z = y * margin
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, -y * e / (1.0 + e), -y / (1.0 + e))
