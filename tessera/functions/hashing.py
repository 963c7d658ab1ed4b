"""Seeded hashing and randomness as column expressions.

``rand(seed)`` depends on how rows are partitioned, so every random value here is a pure
function of a seed and a key: the first 8 hex digits of an MD5, read as an unsigned 32-bit
integer. The same recipe is easy to state in SQL, so other engines can reproduce the values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def md5_u32(s: Column) -> Column:
    """First 8 hex digits of MD5(UTF-8 of s), as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(s.cast("string")), 1, 8), 16, 10).cast("bigint")


def keyed_hash(*parts) -> Column:
    """``md5_u32`` of the parts written in decimal and joined by colons."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return md5_u32(F.concat_ws(":", *[c.cast("string") for c in cols]))


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform value in (0, 1) determined by (seed, tag, key)."""
    return (keyed_hash(seed, tag, key) + F.lit(0.5)) / F.lit(TWO_32)


def standard_normal(seed: int, key: Column) -> Column:
    """A standard normal value for ``key`` by the Box-Muller transform of two uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(uniform(seed, "a", key))) * F.cos(
        F.lit(2.0 * math.pi) * uniform(seed, "b", key)
    )
