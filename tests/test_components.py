"""Component search on shapes that stress it: long chains, hubs, repeated and NULL links."""

import random

from paddock.operators import graph
from paddock.operators.graph import linked_components


def _labels(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in linked_components(df, "a", "b").collect()}


def test_long_chain_in_random_order(spark):
    ids = list(range(1500))
    random.Random(7).shuffle(ids)
    assert _labels(spark, list(zip(ids, ids[1:]))) == {i: 0 for i in ids}


def test_hub_repeated_links_and_nulls(spark):
    links = [(50, i) for i in range(10, 40)] * 2 + [(5, 5), (None, 3), (7, None), (1, 2), (2, 1)]
    want = {i: 10 for i in [*range(10, 40), 50]} | {1: 1, 2: 1}
    assert _labels(spark, links) == want


def test_no_links(spark):
    assert _labels(spark, []) == {}


def test_random_links_match_a_plain_search(spark):
    rng = random.Random(11)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    root = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert _labels(spark, links) == root


def test_links_that_are_stars_are_stored_once(spark, monkeypatch):
    stored, plain = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df, label: stored.append(label) or plain(df, label))
    assert _labels(spark, [(9, 1), (1, 8), (5, 4)]) == {9: 1, 8: 1, 1: 1, 5: 4, 4: 4}
    assert len(stored) == 1
