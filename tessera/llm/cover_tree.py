"""Exact top-k search by inner product with two cover trees, one over queries, one over data.

Both sides are cut into blocks; every pair of a query block and a data block is one task.
A task indexes both blocks in cover trees and walks them together. A pair of nodes is
skipped when even the largest product that the covering radii allow is below the worst
k-th score among the node's queries.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.context import materialize, run_dir, ship_package

LEAF = 512
#: Below any score, and safe to negate.
NOTHING = np.iinfo(np.int64).min + 2


@dataclass
class Node:
    """Points that lie within ``radius`` of ``center``."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """A cover tree in which each child covers at most half its parent's radius.

    A node stays whole when it is small, or when half the radius covers so few points that
    children would be mere single points, as among points spread evenly in many dimensions.
    """
    members = np.arange(len(points)) if members is None else members
    center = points[members[0]]
    away = np.linalg.norm(points[members] - center, axis=1)
    node = Node(members, center, float(away.max()))
    if len(members) <= LEAF or node.radius == 0:
        return node
    groups, left = [], members
    while len(left):
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= node.radius / 2
        groups.append(left[near])
        left = left[~near]
        if len(groups) > 8 and len(members) - len(left) < len(groups) * LEAF / 8:
            return node
    node.children = [build_tree(points, group) for group in groups]
    return node


class TopScores:
    """The best k (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NOTHING)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, members: np.ndarray) -> int:
        return int(self.scores[members, -1].min())

    def offer(self, members: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of ``members`` (rows) with ``ids`` (columns, ascending)."""
        if scores.shape[1] > self.k:
            least = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1 : self.k]
            bar = np.maximum(least, self.scores[members, -1:])
        else:
            bar = np.full((len(members), 1), NOTHING + 1)
        rows, columns = np.nonzero((scores >= bar) & (scores != NOTHING))
        rows = np.concatenate([rows, np.repeat(np.arange(len(members)), self.k)])
        new_scores = np.concatenate([scores[rows[: len(columns)], columns], self.scores[members].ravel()])
        new_ids = np.concatenate([ids[columns], self.ids[members].ravel()])
        order = np.lexsort((new_ids, -new_scores, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order, rows, place = (x[place < self.k] for x in (order, rows, place))
        self.scores[members[rows], place] = new_scores[order]
        self.ids[members[rows], place] = new_ids[order]


def dual_search(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
) -> TopScores:
    """The k best data rows of every query, its own id left out; ids must not repeat.

    Vectors hold whole numbers. Products are exact in floating point below 2**53; larger
    vectors are multiplied as integers.
    """
    order = np.argsort(data_ids)
    data, data_ids = data[order], data_ids[order]
    best = TopScores(len(queries), k)
    q_points, d_points = queries.astype(np.float64), data.astype(np.float64)
    longest = np.linalg.norm(q_points, axis=1).max() * np.linalg.norm(d_points, axis=1).max()
    exact = longest < 2**52

    def bound(q: Node, d: Node) -> float:
        q_norm, d_norm = np.linalg.norm(q.center), np.linalg.norm(d.center)
        most = q.center @ d.center + q.radius * d_norm + d.radius * q_norm + q.radius * d.radius
        return float(most + 1e-9 * longest + 1e-6)

    q_root, d_root = build_tree(q_points), build_tree(d_points)
    turn = count()
    agenda = [(-bound(q_root, d_root), next(turn), q_root, d_root)]
    while agenda:
        most, _, q, d = heapq.heappop(agenda)
        if -most < best.worst(q.members):
            continue
        if q.children or d.children:
            # the wider side is opened first
            open_q = bool(q.children) and (not d.children or q.radius >= d.radius)
            pairs = [(c, d) for c in q.children] if open_q else [(q, c) for c in d.children]
            for a, b in pairs:
                heapq.heappush(agenda, (-bound(a, b), next(turn), a, b))
            continue
        for start in range(0, len(d.members), 4 * LEAF):
            part = np.sort(d.members)[start : start + 4 * LEAF]
            if exact:
                scores = np.rint(q_points[q.members] @ d_points[part].T).astype(np.int64)
            else:
                scores = queries[q.members] @ data[part].T
            scores[query_ids[q.members][:, None] == data_ids[part][None, :]] = NOTHING
            best.offer(q.members, scores, data_ids[part])
    return best


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    scale: int = 64,
    query_block: int = 4096,
    data_block: int = 8192,
) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``vectors`` has vec_id and embedding; components count as floor(``scale`` * x).
    ``queries`` says which rows are queries. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and fewer rows than ``k`` are all returned. Rows
    without an id, and vectors that are null or hold null, NaN or infinite components, take
    no part. Of rows that repeat a vec_id the smallest vector counts. Vectors are compared
    with those of equal length only. Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    work = run_dir(vectors.sparkSession, "nearest-vectors")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    infinite = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~infinite)
        .select("vec_id", whole.alias("point"), queries.alias("asks"))
        .groupBy("vec_id")
        .agg(F.min("point").alias("point"), F.max("asks").alias("asks"))
        .withColumn("length", F.size("point"))
        .where("length > 0")
    )
    points = materialize(points, f"{work}/points")
    n_data, n_queries = points.agg(F.count("*"), F.count_if("asks")).first()
    q_blocks, d_blocks = 1 + n_queries // query_block, 1 + n_data // data_block

    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = points.where("asks").withColumn("q", place(q_blocks)).withColumn("d", every(d_blocks))
    held = points.withColumn("asks", F.lit(False)).withColumn("d", place(d_blocks)).withColumn("q", every(q_blocks))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, rows = block["vec_id"].to_numpy(np.int64), np.stack(block["point"].to_numpy())
        best = dual_search(rows[asks], ids[asks], rows[~asks], ids[~asks], k)
        found = best.scores != NOTHING
        return pd.DataFrame(
            {
                "query_id": np.repeat(ids[asks], found.sum(axis=1)),
                "vec_id": best.ids[found],
                "score": best.scores[found],
            }
        )

    found = asked.unionByName(held).groupBy("q", "d", "length").applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
