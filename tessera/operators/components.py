"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``low``, the smallest b that a has; hubs are combined map-side."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each round hangs the neighbours of a node on the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star. Links may repeat
    and point either way; a link with a null end is ignored. The number of rounds grows
    with the logarithm of the longest path, and every round's links are stored.
    """
    work = run_dir(edges.sparkSession, "components")
    edges = edges.where("a is not null and b is not null")
    loops = edges.where("a = b").select("a", "b")
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), f"{work}/links")
    seen, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _lowest_neighbour(both).where("b > a")
        hung = larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = _lowest_neighbour(hung)
        hung = smaller.select("a", F.col("low").alias("b")).unionByName(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        edges = materialize(hung.distinct(), f"{work}/round-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    alone = loops.select(F.col("a").alias("node")).join(found, "node", "left_anti")
    return found.unionByName(alone.withColumn("component", F.col("node"))).distinct()
