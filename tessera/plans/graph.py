"""Jobs over the people graph: completion, triplets, sentences, data checks and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir
from tessera.operators import graph as gr
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "vertices"), read_table(spark, base, "edges")


def graph_build(spark: SparkSession, base: str) -> DataFrame:
    """Every person: listed ones with their kept attributes, unknown endpoints defaulted."""
    vertices, edges = _inputs(spark, base)
    return gr.graph_vertices(vertices, edges)


def graph_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Every relation with the attributes of both people."""
    vertices, edges = _inputs(spark, base)
    return gr.triplets(edges, gr.graph_vertices(vertices, edges))


def graph_fact_sentences(spark: SparkSession, base: str) -> DataFrame:
    """One sentence per relation: '<source> is the <rel> of <destination>'."""
    return gr.fact_sentences(graph_triplets(spark, base))


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Relations with an endpoint that no vertex row lists."""
    vertices, edges = _inputs(spark, base)
    return gr.dangling_edges(vertices, edges)


def vertex_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """People listed with conflicting attributes, and the attributes kept."""
    vertices, _ = _inputs(spark, base)
    return gr.vertex_conflicts(vertices)


def graph_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How many neighbours every person has, and how many of these know each other."""
    vertices, edges = _inputs(spark, base)
    edges = materialize(edges.select("src", "dst"), f"{run_dir(spark, 'graph_triangles')}/edges")
    return gr.triangles(gr.graph_vertices(vertices, _inputs(spark, base)[1]).select("id"), edges)


def graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Every person with the smallest id and the size of the group they are linked to."""
    vertices, edges = _inputs(spark, base)
    people = gr.graph_vertices(vertices, edges).select("id")
    linked = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    groups = people.join(linked.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "id"))
    groups = materialize(groups, f"{run_dir(spark, 'graph_components')}/groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").select("id", "component", "size")


def graph_pagerank(
    spark: SparkSession, base: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """PageRank of every person over the directed relations."""
    vertices, edges = _inputs(spark, base)
    graph = gr.graph_vertices(vertices, edges)
    return gr.pagerank(graph, edges, run_dir(spark, "graph_pagerank"), damping, iterations)


GRAPH_CTE = """
kept AS (SELECT id, name, role FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST,
                                        role ASC NULLS FIRST) AS rn FROM vertices) WHERE rn = 1),
listed AS (SELECT id, name, role, false AS defaulted FROM kept),
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
people AS (SELECT * FROM listed
           UNION ALL
           SELECT id, 'John Doe', 'Missing', true FROM ends WHERE id NOT IN (SELECT id FROM listed))"""
"""Common SQL: the completed vertex set with its default person."""

GRAPH_VERTICES_SQL = f"WITH {GRAPH_CTE} SELECT * FROM people"

GRAPH_TRIPLETS_SQL = f"""WITH {GRAPH_CTE}
SELECT e.src, s.name AS src_name, s.role AS src_role, e.rel, e.dst, d.name AS dst_name,
       d.role AS dst_role
FROM edges e JOIN people s ON s.id = e.src JOIN people d ON d.id = e.dst"""

FACT_SENTENCES_SQL = f"""WITH t AS ({GRAPH_TRIPLETS_SQL})
SELECT coalesce(src_name, 'null') || ' is the ' || coalesce(rel, 'null') || ' of '
       || coalesce(dst_name, 'null') AS fact FROM t"""

DANGLING_EDGES_SQL = """WITH ids AS (SELECT DISTINCT id FROM vertices),
flagged AS (SELECT e.*, e.src IN (SELECT id FROM ids) AS s, e.dst IN (SELECT id FROM ids) AS d
            FROM edges e)
SELECT src, dst, rel, CASE WHEN NOT s AND NOT d THEN 'both' WHEN NOT s THEN 'src' ELSE 'dst' END
       AS missing
FROM flagged WHERE NOT (s AND d)"""

VERTEX_CONFLICTS_SQL = f"""WITH {GRAPH_CTE},
counts AS (SELECT id, count(*) AS n_rows,
                  count(DISTINCT {{'name': name, 'role': role}}) AS n_variants
           FROM vertices GROUP BY id)
SELECT c.id, c.n_rows, c.n_variants, k.name AS kept_name, k.role AS kept_role
FROM counts c JOIN kept k USING (id) WHERE c.n_variants >= 2"""

GRAPH_TRIANGLES_SQL = f"""WITH {GRAPH_CTE},
near AS (SELECT DISTINCT src AS a, dst AS b FROM
         (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges) WHERE src <> dst),
degree AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (SELECT x.a, count(*) AS n FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = x.a AND z.b = y.b
           WHERE x.b < y.b GROUP BY x.a)
SELECT id, coalesce(d.n, 0) AS neighbours, coalesce(c.n, 0) AS triangles,
       CASE WHEN d.n >= 2 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0.0 END AS clustering
FROM people LEFT JOIN degree d ON d.a = id LEFT JOIN closed c ON c.a = id"""
