"""Exact top-k against brute force; language prediction on held-out made-up texts."""

import random

import numpy as np
import pytest

from skyledger.llm import language_id, topk_search


@pytest.mark.parametrize("spread", [2, 300])
def test_top_k_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(topk_search, "CANDIDATE_ROWS", 150)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(1)
    x = rng.integers(-spread, spread, (600, 5))
    x[50:300] = x[0]  # many ties
    rows = [(i, [float(c) / 64 for c in v]) for i, v in enumerate(x.tolist())]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5),
           (1010, [1.0, 2.0])]
    vectors = topk_search.whole_components(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in topk_search.top_k(vectors, vectors.where("id % 10 = 0"), 7).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = {}
    for q in range(0, 600, 10):
        score = x @ x[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-score[i], i))[:7]
        want[q] = [(n, i, int(score[i])) for n, i in enumerate(best, 1)]
    assert {q: sorted(v) for q, v in got.items()} == want


def test_top_k_stops_early_and_returns_all_of_few():
    x = np.arange(-5000, 5000)[:, None]
    query, found, score = topk_search.threshold_search(np.arange(10_000), x, np.array([-1]), np.array([[3]]), 2)
    assert found.tolist() == [9999, 9998] and score.tolist() == [14997, 14994]
    query, found, _ = topk_search.threshold_search(np.arange(3), x[:3], np.array([1]), np.array([[1]]), 20)
    assert found.tolist() == [2, 0]


#: Invented words built from typical letter groups.
GROUPS = {"en": ["th", "ing", "sh", "ou", "wh"], "de": ["sch", "ung", "ei", "ß", "tz"],
          "fr": ["eau", "eux", "é", "qu", "oi"], "es": ["ción", "ñ", "ll", "ado", "ue"]}


def made_up_text(rng, lang):
    return " ".join("".join(rng.choices(GROUPS[lang] + ["a", "e", "n"], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(made_up_text(rng, lang), lang) for lang in GROUPS for _ in range(120)]
    rows += [(None, "en"), ("123 !!", "en"), ("text", None)]
    machines = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert machines.languages == sorted(GROUPS)
    new = [(i, made_up_text(rng, lang), lang) for i, lang in enumerate(list(GROUPS) * 40)]
    new += [(900, None, "und"), (901, "", "und"), (902, "12 .. 3", "und"), (903, made_up_text(rng, "de") * 9000, "de")]
    out = language_id.predict_language(spark.createDataFrame(new, "doc_id long, text string, want string"), machines).collect()
    assert len(out) == len(new) and all(0 <= r.score <= 1 for r in out)
    assert sum(r.lang_pred == r.want for r in out) >= 0.97 * len(out)
    assert all(r.lang_pred == r.want for r in out if r.doc_id >= 900)


def test_without_labelled_texts_all_is_undetermined(spark):
    machines = language_id.train(spark.createDataFrame([("abc", None)], "text string, lang string"))
    out = language_id.predict_language(spark.createDataFrame([("abc",)], "text string"), machines).collect()
    assert [(r.lang_pred, r.score) for r in out] == [("und", 0.0)]
