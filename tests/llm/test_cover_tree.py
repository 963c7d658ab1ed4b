"""Top-k search against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.cover_tree import build_tree, dual_search, nearest_vectors


def brute_force(rows, k, step):
    points = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    out = set()
    for q in (i for i in points if i % step == 0):
        scores = [(-sum(a * b for a, b in zip(points[q], v)), i) for i, v in points.items() if i != q]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("blocks", [(4096, 8192), (7, 30)])
def test_equals_brute_force(spark, small, blocks):
    table = spark.read.parquet(f"{small}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 20, 64, *blocks)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 20, 20)


def test_ties_faulty_vectors_and_few_rows(spark):
    rows = [(i, [0.5, 0.5]) for i in range(8)] + [(0, [0.5, 0.5])]
    odd = [(20, None), (21, [1.0, None]), (22, [float("nan"), 1.0]), (23, [float("inf"), 1.0]), (None, [9.0, 9.0]), (24, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    found = nearest_vectors(table, F.col("vec_id") % 4 == 0, k=3)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 3, 4)
    assert nearest_vectors(table, F.col("vec_id") == 0).count() == 7
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_clustered_points_are_split_and_searched_exactly():
    draw = np.random.default_rng(5)
    centers = draw.integers(-4000, 4000, (12, 6))
    data = centers[draw.integers(0, 12, 9000)] + draw.integers(-9, 9, (9000, 6))
    queries = centers[draw.integers(0, 12, 1500)] + draw.integers(-9, 9, (1500, 6))
    assert build_tree(data.astype(float)).children
    for shift in (1, 2**17):
        best = dual_search(queries * shift, np.arange(1500) + 10**6, data * shift, np.arange(9000), 5)
        scores = queries @ data.T
        order = np.lexsort((np.broadcast_to(np.arange(9000), scores.shape), -scores), axis=1)[:, :5]
        assert (best.ids == order).all()
        assert (best.scores == np.take_along_axis(scores, order, 1) * shift**2).all()
