"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tessera.operators.components import connected_components


def plain_components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_paths_hubs_loops_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)]
    links += [(1000, 1001 + i) for i in range(300)] + [(5000, 5000), (1000, 1000), (7, 3), (3, 7)]
    links += [(draw.randrange(2000, 2600), draw.randrange(2000, 2600)) for _ in range(280)]
    draw.shuffle(links)
    edges = spark.createDataFrame([*links, (None, 1), (1, None)], "a long, b long")
    found = [tuple(r) for r in connected_components(edges).collect()]
    assert len(found) == len(dict(found)) and dict(found) == plain_components(links)
    assert connected_components(edges.where("false")).count() == 0
