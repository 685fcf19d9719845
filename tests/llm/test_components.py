"""Connected components against a plain search, on small graphs."""

from __future__ import annotations

import random

import pytest

from listinglens.llm.components import connected_components


def plain_components(edges):
    least = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("links_per_task", [3, 1 << 18])
def test_components_equal_a_plain_search(spark, links_per_task):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(-5, i) for i in range(200, 260)]
    others = [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(50)]
    edges = [*path, *star, *others, *path[:9], (7, 7), (9, 8), (8, 9)]
    rng.shuffle(edges)
    table = spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)
    found = [tuple(row) for row in connected_components(table, links_per_task).select("node", "component").collect()]
    assert len(found) == len(dict(found)) and dict(found) == plain_components(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
