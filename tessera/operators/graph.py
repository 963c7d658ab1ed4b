"""A property graph of people and directed relations, as vertex and edge tables.

``vertices(id, name, role)`` may list an id more than once; ``edges(src, dst, rel)`` may
name ids no vertex row lists, and keeps parallel edges and self-loops. A few hub people
take part in a large share of the edges, so edge-to-vertex joins go through
``joins.keyed_lookup``, which broadcasts the hubs' rows and shuffles only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize
from tessera.operators.joins import hot_keys, keyed_lookup

DEFAULT_PERSON = ("John Doe", "Missing")
"""Name and role given to a person who appears in a relation but in no vertex row."""


def kept_attributes(vertices: DataFrame) -> DataFrame:
    """``(id, name, role)``: the smallest (name, role) pair of each listed id.

    Pairs compare by name first, then role, by code points, with null below any string.
    """
    return (
        vertices.groupBy("id")
        .agg(F.min(F.struct("name", "role")).alias("kept"))
        .select("id", "kept.name", "kept.role")
    )


def graph_vertices(
    vertices: DataFrame, edges: DataFrame, default: tuple[str, str] = DEFAULT_PERSON
) -> DataFrame:
    """``(id, name, role, defaulted)``: every listed id and every relation endpoint."""
    listed = kept_attributes(vertices).withColumn("defaulted", F.lit(False))
    endpoints = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    missing = endpoints.join(listed.select("id"), "id", "left_anti").select(
        "id",
        F.lit(default[0]).alias("name"),
        F.lit(default[1]).alias("role"),
        F.lit(True).alias("defaulted"),
    )
    return listed.unionByName(missing)


def triplets(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """One row per edge with the name and role of both endpoints.

    The people who take part in many relations are found on the relations themselves.
    """
    people = graph.select("id", "name", "role")
    with_src = keyed_lookup(
        edges.select("src", "rel", "dst"),
        people.withColumnRenamed("name", "src_name").withColumnRenamed("role", "src_role"),
        "src",
        "id",
    )
    both = keyed_lookup(
        with_src,
        people.withColumnRenamed("name", "dst_name").withColumnRenamed("role", "dst_role"),
        "dst",
        "id",
        hot=hot_keys(edges, "dst", 0.001),
    )
    return both.select("src", "src_name", "src_role", "rel", "dst", "dst_name", "dst_role")


def fact_sentences(trips: DataFrame) -> DataFrame:
    """``<source name> is the <rel> of <destination name>``; a null prints as 'null'."""
    def text(c: str):
        return F.coalesce(F.col(c), F.lit("null"))

    return trips.select(
        F.concat(text("src_name"), F.lit(" is the "), text("rel"), F.lit(" of "), text("dst_name")).alias("fact")
    )


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with an endpoint missing from ``vertices``, and which end is missing."""
    known = vertices.select("id").distinct().withColumn("_known", F.lit(True))
    edges = edges.select("src", "dst", "rel")
    src = keyed_lookup(edges, known.withColumnRenamed("_known", "_s"), "src", "id", "left")
    # popular people are counted on the edges themselves, not after the first join
    popular = hot_keys(edges, "dst", 0.001)
    both = keyed_lookup(src, known.withColumnRenamed("_known", "_d"), "dst", "id", "left", hot=popular)
    src_missing, dst_missing = F.col("_s").isNull(), F.col("_d").isNull()
    missing = (
        F.when(src_missing & dst_missing, F.lit("both"))
        .when(src_missing, F.lit("src"))
        .when(dst_missing, F.lit("dst"))
    )
    return both.select("src", "dst", "rel", missing.alias("missing")).filter(F.col("missing").isNotNull())


def triangles(people: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` of every row of ``people (id)``.

    Each pair of neighbours is kept once, pointing from the person with fewer neighbours to the
    one with more. Nobody then points to more than sqrt(2 * pairs) others, so that the pairs of
    a hub's many neighbours are never formed.
    """
    pairs = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours"))
    ranked = pairs.join(degree.select(F.col("id").alias("a"), F.col("neighbours").alias("_na")), "a")
    ranked = ranked.join(degree.select(F.col("id").alias("b"), F.col("neighbours").alias("_nb")), "b")
    a, b = F.struct(F.col("_na").alias("n"), F.col("a").alias("id")), F.struct(F.col("_nb").alias("n"), F.col("b").alias("id"))
    links = ranked.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    first, second = links.withColumnRenamed("high", "u"), links.withColumnRenamed("high", "v")
    wedges = first.join(second, "low").filter(F.col("u") < F.col("v"))
    closed = wedges.join(links.select(F.col("low").alias("u"), F.col("high").alias("v")), ["u", "v"])
    corners = closed.select(F.explode(F.array("low.id", "u.id", "v.id")).alias("id"))
    counted = people.join(degree, "id", "left").join(corners.groupBy("id").agg(F.count("*").alias("triangles")), "id", "left")
    n, t = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    share = F.when(n >= 2, t / (n * (n - 1) / 2)).otherwise(0.0)
    return counted.select("id", n.alias("neighbours"), t.alias("triangles"), share.alias("clustering"))


def vertex_conflicts(vertices: DataFrame) -> DataFrame:
    """Ids listed with at least two distinct (name, role) pairs, and the pair kept."""
    return (
        vertices.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct("name", "role")).alias("n_variants"),
            F.min(F.struct("name", "role")).alias("kept"),
        )
        .filter(F.col("n_variants") >= 2)
        .select(
            "id",
            F.col("n_rows").cast("bigint"),
            F.col("n_variants").cast("bigint"),
            F.col("kept.name").alias("kept_name"),
            F.col("kept.role").alias("kept_role"),
        )
    )


def pagerank(
    graph: DataFrame,
    edges: DataFrame,
    work: str,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """``(id, name, role, rank)``: PageRank over the relation graph; ranks sum to 1.

    Parallel edges count with their multiplicity. The rank of people without outgoing
    relations is spread evenly over everyone. Each iteration is written out, so the plan
    of iteration k does not carry the lineage of the earlier ones. Ranks are joined by
    shuffles: broadcast anew in every iteration, they would all pass through the driver.
    """
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("m"))
    out = links.groupBy("src").agg(F.sum("m").alias("out"))
    links = materialize(
        links.join(out, "src").select("src", "dst", (F.col("m") / F.col("out")).alias("share")),
        f"{work}/links",
    )
    people = materialize(
        graph.select("id").join(out.withColumnRenamed("src", "id"), "id", "left"),
        f"{work}/people",
    )
    n = people.count()
    hubs = materialize(hot_keys(links, "src", 0.001), f"{work}/hubs")
    ranks = materialize(people.select("id", "out", F.lit(1.0 / n).alias("rank")), f"{work}/rank=0")
    for it in range(1, iterations + 1):
        # Rank held by people without outgoing relations, as a scalar subquery of this
        # iteration's plan rather than a separate job read back by the driver.
        dangling = ranks.filter(F.col("out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        sent = keyed_lookup(links, ranks.select("id", F.col("rank").alias("r")).hint("merge"), "src", "id", hot=hubs)
        received = sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("share")).alias("inflow"))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        updated = ranks.select("id", "out").hint("merge").join(received.hint("merge"), "id", "left").select(
            "id", "out", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        ranks = materialize(updated, f"{work}/rank={it}")
    return ranks.join(graph.select("id", "name", "role"), "id").select("id", "name", "role", "rank")
