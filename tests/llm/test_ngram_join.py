"""Near duplicates against brute force over all pairs of small made-up texts."""

import random
import re

from skyledger.llm import ngram_join


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_up_documents():
    """Families of edited copies, exact copies, chains of ever more edits, and odd texts."""
    rng = random.Random(7)
    texts = []
    for family in range(12):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
            if rng.random() < 0.1:
                words = copy
    texts += [texts[0].upper(), texts[-1], None, None, "", "...", "one two", "One, two!", "two one"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_classes_and_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 16)  # families take several tiles
    rows = made_up_documents()
    sets = {i: shingles(t) for i, t in rows}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    want = {}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        want[i] = min(group), len(links[i])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == want


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == {(None, None, None), (1, 1, 0)}
    assert ngram_join.near_duplicates(docs.where("doc_id > 5")).collect() == []


def test_dropping_needs_a_small_posterior():
    assert ngram_join.least_matches(16, 0.8, 1e-6) < ngram_join.least_matches(96, 0.8, 1e-6) < 0.8 * 96
