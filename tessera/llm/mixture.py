"""Mixing overlapping sources to target weights by a min-cost flow over membership patterns.

Documents with the same set of sources are one pattern. A pattern offers its words once for
free and again at a rising cost, up to a number of copies; a flow routes them to the quotas
of its sources at the lowest total cost. A seeded choice of documents then takes up what
the flow draws from each pattern.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.context import materialize, run_dir

WORD = r"[^\x20\x09-\x0D]+"


def capped_shares(
    sizes: dict[str | None, int], weights: dict[str | None, float], most: float = 3.0
) -> dict[str | None, float]:
    """Targets that share the total size by weight, none above ``most`` times its size.

    What a source can't hold is shared again among the others by weight.
    """
    total = float(sum(sizes.values()))
    targets: dict[str | None, float] = {}
    open_sources = [s for s in sizes if weights[s] > 0]
    while open_sources:
        left = total - sum(targets.values())
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weights[s] for s in open_sources}
            break
        targets |= {s: most * sizes[s] for s in full}
        open_sources = [s for s in open_sources if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def rotating_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(1 + i % 3) for i, s in enumerate(ordered)}


def route(
    patterns: dict[tuple, int], quotas: dict[str | None, int], copies: int = 3
) -> dict[tuple, int]:
    """Words to draw from each pattern so that quotas are met at the lowest cost.

    The k-th copy of a pattern's words costs k - 1 a word. Cheapest paths from patterns to
    quotas are filled one after another; they may take words back from a quota that another
    pattern can serve.
    """
    start, end = ("start",), ("end",)
    arcs: dict[tuple, dict[tuple, list]] = defaultdict(dict)

    def add(a: tuple, b: tuple, room: int, cost: int) -> None:
        arcs[a][b], arcs[b][a] = [room, cost], [0, -cost]

    for pattern, size in patterns.items():
        for k in range(copies):
            add(start, ("copy", pattern, k), size, k)
            add(("copy", pattern, k), ("pattern", pattern), size, 0)
        for source in pattern:
            add(("pattern", pattern), ("source", source), copies * size, 0)
    for source, quota in quotas.items():
        add(("source", source), end, quota, 0)

    while True:
        best, came, waiting, queued = {start: 0}, {}, deque([start]), {start}
        while waiting:
            a = waiting.popleft()
            queued.discard(a)
            for b, (room, cost) in arcs[a].items():
                if room > 0 and best[a] + cost < best.get(b, float("inf")):
                    best[b], came[b] = best[a] + cost, a
                    if b not in queued:
                        waiting.append(b)
                        queued.add(b)
        if end not in came:
            break
        path = [end]
        while path[-1] != start:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(arcs[a][b][0] for a, b in steps)
        for a, b in steps:
            arcs[a][b][0] -= flow
            arcs[b][a][0] += flow
    drawn = lambda p: sum(arcs["copy", p, k][start][0] for k in range(copies))
    return {pattern: drawn(pattern) for pattern in patterns}


def mix_sources(
    docs: DataFrame,
    sources: Column | None = None,
    weigh: Callable[[Sequence[str | None]], dict[str | None, float]] = rotating_weights,
    copies: int = 3,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """How often a mix with given source weights takes each document.

    ``sources`` is an array column of the sources a document belongs to; by default its
    ``source`` alone, where null is a source of its own. Sources share as many words as the
    documents have, by the weights that ``weigh`` gives them, none above ``copies`` times
    its own size. Words are runs of characters other than ASCII white space; null texts
    have none. Documents are taken whole, so a source misses its quota by at most half a
    document. Rows that repeat a doc_id are taken together.

    Returns two tables: one row per input row with ``doc`` (all its columns), sources, size
    (words) and copies, and one row per source with source_size and target. Reruns agree.
    The driver gets one row per set of sources that occurs, and per source.
    """
    spark = docs.sparkSession
    listed = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    dealt = docs.select(
        F.struct("*").alias("doc"),
        listed.alias("sources"),
        count.alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )
    # draws are signed 64-bit numbers: the top ten bits give a bucket from -512 to 511
    sized = dealt.select("sources", "size", "draw", F.shiftright("draw", 54).alias("bucket"))
    sized = materialize(sized, f"{run_dir(spark, 'mixture')}/sized")

    patterns = {tuple(r.sources): r.size for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] += size
    targets = capped_shares(sizes, weigh(list(sizes)), copies)
    drawn = route(patterns, {s: round(t) for s, t in targets.items()}, copies)

    plan = {p: divmod(drawn[p], size) if size else (0, 0) for p, size in patterns.items()}
    bars = _draw_bars(sized, {p: rest for p, (_, rest) in plan.items() if rest})
    chosen = spark.createDataFrame(
        [(list(p), whole, bars.get(p)) for p, (whole, _) in plan.items()],
        "pattern array<string>, whole int, bar long",
    )
    extra = F.coalesce(F.col("draw") < F.col("bar"), F.lit(False)).cast("int")
    # one row per set of sources, all of which the driver has just held
    mixed = dealt.join(F.broadcast(chosen), dealt.sources == chosen.pattern)
    totals = spark.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes],
        "source string, source_size long, target double",
    )
    return mixed.select("doc", "sources", "size", (F.col("whole") + extra).alias("copies")), totals


def _draw_bars(sized: DataFrame, rests: dict[tuple, int]) -> dict[tuple, int]:
    """For each pattern, the draw below which its documents hold about ``rests`` words.

    Sums per bucket of draws show in which bucket the rest ends; only that bucket's
    documents are put in order.
    """
    rest = sized.sparkSession.createDataFrame([(list(p), n) for p, n in rests.items()], "sources array<string>, rest long")
    by_bucket = Window.partitionBy("sources").orderBy("bucket")
    buckets = sized.groupBy("sources", "bucket").agg(F.sum("size").alias("n"))
    buckets = buckets.withColumn("before", F.sum("n").over(by_bucket) - F.col("n")).join(rest, "sources")
    last = buckets.where("before < rest and rest <= before + n").drop("n")
    in_order = Window.partitionBy("sources").orderBy("draw")
    upto = F.col("before") + F.sum("size").over(in_order)
    ordered = sized.join(last, ["sources", "bucket"]).withColumn("taken", upto - F.col("size") / 2 <= F.col("rest"))
    bars = ordered.groupBy("sources").agg(
        F.max(F.when(F.col("taken"), F.col("draw") + 1)).alias("bar"), F.min("draw").alias("first")
    )
    return {tuple(r.sources): r.first if r.bar is None else r.bar for r in bars.collect()}
