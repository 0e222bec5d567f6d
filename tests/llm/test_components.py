"""Connected components against components found by hand."""

import random

import pytest

from envmart.llm import components


def roots(edges):
    """Smallest node that edges lead to, for every node."""
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_chains_and_repeated_edges(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(40)] + [(rng.randrange(100, 180), rng.randrange(100, 180)) for _ in range(60)] + [(-5, 200), (200, 200), (300, 300)]
    rng.shuffle(edges)
    found = components.connected(spark.createDataFrame(edges * 3, "a long, b long")).collect()
    assert len(found) == len(roots(edges))
    assert dict(map(tuple, found)) == roots(edges)


@pytest.mark.parametrize("edges", [[], [(1, 5), (7, 1), (1, 9), (2, 3), (2, 3)]])
def test_stars_are_left_as_they_are(spark, monkeypatch, edges):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, name, stored=components.stored: tables.append(name) or stored(df, name))
    found = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(map(tuple, found)) == roots(edges)
    assert len(tables) == 2  # the edges and each node's neighbours
