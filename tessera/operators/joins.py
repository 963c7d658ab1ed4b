"""An equi-join to a table keyed by a unique id that stays balanced under hot keys.

A shuffle join sends every row of one key to one task, so a key held by a large share of
the rows (a hub person, a feature in most examples) stalls the job. ``keyed_lookup``
counts the keys first: keys holding at least ``hot_share`` of the rows are at most
``1 / hot_share`` in number, so their dimension rows have a proven size bound and are
broadcast to the rows that need them, wherever those rows are. All other rows take the
ordinary shuffle join, whose partitions the hot keys no longer dominate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Keys of ``facts`` held by at least ``hot_share`` of its rows (at most 1/hot_share)."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = facts.count()
    return counts.filter(F.col("_n") >= F.lit(max(1.0, hot_share * total))).select(key)


def keyed_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    hot_share: float = 0.001,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``facts`` joined to ``dim`` on ``facts[fact_key] == dim[dim_key]``.

    ``dim`` must hold each key at most once. ``how`` is 'inner' or 'left'. The result has
    the columns of ``facts`` followed by those of ``dim`` except ``dim_key``. ``hot`` may
    pass keys found earlier by ``hot_keys`` when the same facts are joined repeatedly.
    """
    if hot is None:
        hot = hot_keys(facts, fact_key, hot_share)
    hot = F.broadcast(hot.withColumnRenamed(fact_key, "_hot"))
    keyed = dim.withColumnRenamed(dim_key, "_key")
    dim_cols = [c for c in keyed.columns if c != "_key"]
    tagged = facts.join(hot, F.col(fact_key) == F.col("_hot"), "left").withColumn(
        "_is_hot", F.col("_hot").isNotNull()
    ).drop("_hot")
    hot_dim = keyed.join(hot, F.col("_key") == F.col("_hot"), "left_semi")
    hot_part = tagged.filter(F.col("_is_hot")).join(
        F.broadcast(hot_dim), F.col(fact_key) == F.col("_key"), how
    )
    cold_part = tagged.filter(~F.col("_is_hot")).join(keyed, F.col(fact_key) == F.col("_key"), how)
    columns = [*facts.columns, *dim_cols]
    return hot_part.select(*columns).unionByName(cold_part.select(*columns))
