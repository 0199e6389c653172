"""Connected components compared with a plain union-find."""

import random

from offersieve.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(450)]
    hub = [(1000, i) for i in range(1001, 1400)]
    edges = chain + hub + [(1, 0), (5, 6)]
    random.Random(3).shuffle(edges)
    assert found(spark, edges) == union_find(edges)


def test_random_graph(spark):
    rng = random.Random(7)
    edges = [(a, b) for a, b in ((rng.randrange(300), rng.randrange(300)) for _ in range(220)) if a != b]
    assert found(spark, edges) == union_find(edges)


def test_no_edges_and_self_loops(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, 4), (None, 2)]) == {}
