from __future__ import annotations

import random

from chainmart.operators.graph import connected_components


def union_find(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_in_random_order_is_one_component(spark):
    order = list(range(500))
    random.Random(5).shuffle(order)
    assert set(components(spark, list(zip(order, order[1:]))).values()) == {0}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(900, 900), (5, 6), (5, 6)]
    assert components(spark, edges) == union_find(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}
