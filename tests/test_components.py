"""Connected components against a plain union-find on random graphs and known chains."""

from __future__ import annotations

import random

import pytest

from hexlane.operators.components import connected_components, edge_state


def smallest_reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("edges", [
    [(0, 4), (4, 3), (3, 2), (2, 1)],
    [(i, i + 1) for i in range(40)],
    [(7, i) for i in range(50) if i != 7],
    [(5, 6), (6, 5), (5, 6), (9, 8)],
])
def test_known_graphs(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == smallest_reachable(edges)


def test_random_graphs_side_by_side(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randrange(60), rnd.randrange(60)) for g in range(12) for _ in range(20 + 4 * g)]
    out = connected_components(spark.createDataFrame(rows, "g int, u long, v long"), ("g",)).collect()
    for g in range(12):
        expected = smallest_reachable([(u, v) for k, u, v in rows if k == g and u != v])
        assert {r.node: r.component for r in out if r.g == g} == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "u long, v long")).collect() == []


def test_state_of_very_many_edges(spark):
    edges = spark.range(20_000_000).selectExpr("id AS u", "id + 1 AS v")
    state = edge_state(edges, [])
    assert state[0] == 20_000_000
    assert state != edge_state(edges.selectExpr("u", "IF(u = 7, 3, v) AS v"), [])
