"""Connected components of long chains, stars and repeated or looping edges."""

import random

from skyledger.operators import graph


def test_long_shuffled_chain_settles_in_few_rounds(spark, monkeypatch):
    names = list(range(10_000))
    random.Random(1).shuffle(names)
    edges = [*zip(names[:-1], names[1:])]
    rounds = []
    one_round = graph._round
    monkeypatch.setattr(graph, "_round", lambda e: rounds.append(1) or one_round(e))
    out = graph.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert out.count() == 10_000 and out.where("component != 0").count() == 0
    assert len(rounds) <= 20


def test_components_of_odd_edges(spark):
    edges = [(5, 5), (1, 2), (2, 1), (2, 1), (None, 3), (9, 8), (8, 7), *[(100, k) for k in range(101, 150)]]
    nodes = spark.createDataFrame([(42,), (None,), (1,)], "node long")
    out = {r.node: r.component for r in graph.connected_components(
        spark.createDataFrame(edges, "src long, dst long"), nodes=nodes).collect()}
    assert out == {5: 5, 1: 1, 2: 1, 7: 7, 8: 7, 9: 7, 42: 42, 100: 100, **{k: 100 for k in range(101, 150)}}
