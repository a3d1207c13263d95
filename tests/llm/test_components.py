"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from dailypanel.llm.common import connected_components


def plain_components(links):
    groups = {}
    for a, b in links:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def shuffled_path(length):
    nodes = list(range(-length // 2, length // 2))
    random.Random(3).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize("links", [
    shuffled_path(400),
    [(0, x) for x in range(-200, 200)],
    [(random.Random(x).randrange(500), random.Random(-x - 1).randrange(500)) for x in range(240)],
    [(5, 5), (7, 9), (9, 7), (7, 9)],
], ids=["path", "hub", "random", "repeated"])
def test_smallest_node_reachable(spark, links):
    table = spark.createDataFrame(links, "x long, y long").repartition(12)
    found = connected_components(table, "x", "y").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == plain_components(links)


def test_no_links_and_nulls(spark):
    links = spark.createDataFrame([(None, 1), (2, None)], "x long, y long")
    assert connected_components(links, "x", "y").collect() == []
