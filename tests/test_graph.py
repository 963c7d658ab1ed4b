"""The people graph: completion with defaults, triplets, sentences, checks and ranking."""

from __future__ import annotations

import pytest

from tessera.context import materialize, run_dir
from tessera.operators import graph as gr
from tessera.plans import graph as G

CASES = [
    (G.graph_build, G.GRAPH_VERTICES_SQL, ["id"]),
    (G.graph_triplets, G.GRAPH_TRIPLETS_SQL, None),
    (G.graph_fact_sentences, G.FACT_SENTENCES_SQL, None),
    (G.dangling_edges, G.DANGLING_EDGES_SQL, None),
    (G.graph_triangles, G.GRAPH_TRIANGLES_SQL, ["id"]),
    (G.vertex_conflicts, G.VERTEX_CONFLICTS_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, matches_sql, job, sql, key, folder):
    base = f"{data_root}/{folder}"
    matches_sql(job(spark, base), sql, base, key)


def _literal_graph(spark):
    vertices = spark.createDataFrame(
        [(2, "istoica", "prof"), (3, "rxin", "student"), (5, "franklin", "prof"),
         (7, "jgonzal", "postdoc"), (9, "solo", "guest"), (11, None, "guest")],
        "id bigint, name string, role string",
    )
    edges = spark.createDataFrame(
        [(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"), (5, 7, "pi"),
         (5, 0, "mentor"), (3, 7, "collab"), (2, 2, "editor"), (11, 3, None)],
        "src bigint, dst bigint, rel string",
    )
    return vertices, edges


def test_literal_graph_sentences(spark):
    vertices, edges = _literal_graph(spark)
    graph = gr.graph_vertices(vertices, edges)
    facts = sorted(r.fact for r in gr.fact_sentences(gr.triplets(edges, graph)).collect())
    assert facts == sorted([
        "rxin is the collab of jgonzal", "rxin is the collab of jgonzal",
        "franklin is the advisor of rxin", "istoica is the colleague of franklin",
        "franklin is the pi of jgonzal", "franklin is the mentor of John Doe",
        "istoica is the editor of istoica", "null is the null of rxin",
    ])
    people = {r.id: (r.name, r.role, r.defaulted) for r in graph.collect()}
    assert people[0] == ("John Doe", "Missing", True)
    assert people[9] == ("solo", "guest", False)
    assert people[11] == (None, "guest", False)


def test_kept_attributes_prefer_null_then_smallest(spark):
    vertices = spark.createDataFrame(
        [(1, "b", "x"), (1, None, "z"), (1, "a", "y"), (2, "a", "b"), (2, "a", None)],
        "id bigint, name string, role string",
    )
    kept = {r.id: (r.name, r.role) for r in gr.kept_attributes(vertices).collect()}
    assert kept == {1: (None, "z"), 2: ("a", None)}


def test_pagerank_of_a_small_graph(spark):
    # 1 -> 2 twice, 1 -> 3, 2 -> 3; 3 has no relation of its own and spreads its rank evenly
    edges = spark.createDataFrame([(1, 2, "a"), (1, 2, "b"), (1, 3, "a"), (2, 3, "a")], "src bigint, dst bigint, rel string")
    people = spark.createDataFrame([(i, "n", "r") for i in (1, 2, 3)], "id bigint, name string, role string")
    rank = dict.fromkeys((1, 2, 3), 1 / 3)
    for _ in range(4):
        base = 0.15 / 3 + 0.85 * rank[3] / 3
        rank = {1: base, 2: base + 0.85 * rank[1] * 2 / 3, 3: base + 0.85 * (rank[1] / 3 + rank[2])}
    found = gr.pagerank(people, edges, run_dir(spark, "pagerank-test"), 0.85, 4).collect()
    assert {r.id: r["rank"] for r in found} == pytest.approx(rank)


def test_pagerank_never_broadcasts_its_ranks(spark, monkeypatch):
    people = spark.createDataFrame([(i, "n", "r") for i in range(4)], "id bigint, name string, role string")
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (0, 3)], "src bigint, dst bigint")
    plans = []

    def keep_plan(df, path, mode="overwrite"):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, path, mode)

    monkeypatch.setattr(gr, "materialize", keep_plan)
    folder = run_dir(spark, "test_pagerank")
    ranks = gr.pagerank(people, edges, folder, iterations=2).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-12
    assert all(p.count("strategy=merge") >= 3 for p in plans[-2:])
