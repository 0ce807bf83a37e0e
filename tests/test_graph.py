"""Connected components against a plain union-find, on shapes that are hard for label propagation."""

import random

import pytest

from vaxlake.operators.graph import component_labels, connected_components


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


rng = random.Random(5)
GRAPHS = {
    "chain of 2000": [(i, i + 1) for i in range(2000)],
    "star with a hot centre": [(500, i) for i in range(1500)],
    "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    "repeats and loops": [(3, 3), (1, 2), (2, 1), (1, 2), (7, 8)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_labels_match_union_find(spark, name):
    edges = spark.createDataFrame(GRAPHS[name], "src long, dst long")
    rows = component_labels(edges).collect()
    assert {r.node: r.label for r in rows} == brute(GRAPHS[name])
    assert len(rows) == len(brute(GRAPHS[name]))


def test_hot_signature_links_all_its_nodes(spark):
    nodes = spark.range(3000).withColumnRenamed("id", "node")
    pairs = nodes.selectExpr("node", "if(node % 3 = 0, 'hot', cast(node as string)) as sig")
    labels = {r.node: r.label for r in connected_components(nodes, pairs).collect()}
    assert labels == {i: 0 if i % 3 == 0 else i for i in range(3000)}
