"""Connected components against a small union-find."""

from __future__ import annotations

import random

import pytest

from cachewise.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent) if find(x) != x}


def _random_edges():
    rng = random.Random(5)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]


@pytest.mark.parametrize(
    "edges",
    [
        [(i, i + 1) for i in range(120)],
        [(0, i) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7)],
        _random_edges(),
    ],
    ids=["long chain", "one hub and repeats", "random"],
)
def test_matches_union_find(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
