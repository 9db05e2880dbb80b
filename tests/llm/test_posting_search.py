"""Posting-list search against all inner products."""

import numpy as np
import pytest

from skyledger.llm import posting_search as search


def answers(spark, rows, every, k, schema="vec_id long, embedding array<float>"):
    vectors = search.usable_vectors(spark.createDataFrame(rows, schema).repartition(4))
    out = {}
    for r in search.nearest(vectors, vectors.where(f"id % {every} = 0"), k).collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return {q: sorted(found) for q, found in out.items()}


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_and_scores(spark, monkeypatch, clusters):
    monkeypatch.setattr(search, "LIST_ROWS", 40)
    monkeypatch.setattr(search, "SHARD_ROWS", 300)
    monkeypatch.setattr(search, "QUERY_ROWS", 50)
    rng = np.random.default_rng(clusters)
    x = rng.normal(size=(clusters, 16))[rng.integers(0, clusters, 3000)] * 2 + rng.normal(size=(3000, 16))
    x = (x * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    x[1000:2000] = x[7]  # a third of all vectors are copies
    got = answers(spark, [(i, v) for i, v in enumerate(x.tolist())], 20, 10)
    x, hits = x.astype(float), 0
    for q in range(0, 3000, 20):
        score = (x * x[q]).sum(1)
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-score[i], i))[:10]
        found = [i for _, i, _ in got[q]]
        assert [rank for rank, _, _ in got[q]] == list(range(1, 11)) and q not in found
        assert [s for _, _, s in got[q]] == [score[i] for i in found]
        assert found == sorted(found, key=lambda i: (-score[i], i))
        hits += len(set(best) & set(found))
    assert hits >= 0.93 * 1500


def test_odd_vectors_and_small_tables(spark):
    odd = [(100, None), (120, [0.0, 0.0]), (140, [1.0, None]), (160, [float("nan"), 1.0]), (180, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (200, [1.0, 2.0, 3.0]), (220, [])]
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, -0.0]), (20, [-1.0, 1.0])]
    got = answers(spark, rows + odd, 20, 5)
    assert got == {0: [(1, 1, 2.0), (2, 2, 1.0), (3, 20, -1.0)], 20: [(1, 0, -1.0), (2, 2, -1.0), (3, 1, -2.0)]}
    assert answers(spark, rows[:1], 20, 5) == {} and answers(spark, odd[:3], 20, 5) == {}


def test_graph_finds_the_nearest_lists():
    rng = np.random.default_rng(3)
    centres = search.balanced_centres(rng.normal(size=(8000, 12)), 1000)
    graph = search.CentreGraph.build(centres, 1.0)
    points = rng.normal(size=(300, 12))
    found = np.concatenate([np.array(part) for part in graph.search(points, 1.0, 4)], axis=1)
    apart = ((points[:, None] - centres) ** 2).sum(2)
    nearest = np.argsort(apart, axis=1)[:, :4]
    hits = sum(len(set(found[1, found[0] == q].astype(int)) & set(nearest[q])) for q in range(300))
    assert hits >= 0.97 * 1200
