"""Repeated passages and benchmark passages against brute force on small made-up texts."""

import random
import re

from skyledger.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from skyledger.llm.passage_dedup import remove_repeated_passages


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Texts from few words, so that windows repeat; with odd ones among them."""
    rng = random.Random(seed)
    words = ["a", "B", "c,", "dé", "E1", "the", "ß.", "x-y"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 12, 13, 14, 60]))) for _ in range(n)]
    texts += [None, "", " \t\n ", "one", texts[-1], texts[-1] + " tail", "\x00 \x1f a b " * 9, "long " * 40_000]
    return texts


def brute_removed(rows, size):
    first = {}
    windows = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows[doc] = words, [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        for w in windows[doc][1]:
            first[w] = min(first.get(w, doc), doc)
    for doc, (words, own) in windows.items():
        gone = {k for i, w in enumerate(own) if first[w] < doc for k in range(i, i + size)}
        yield doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)


def test_repeated_passages_match_brute_force(spark):
    rows = list(enumerate(made_up_texts(1, 120)))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("w", docs_extra()).repartition(3)
    for size, cells in ((4, 1 << 10), (13, 1 << 16)):  # the small sketch is full, so nearly all goes to the exact pass
        got = {tuple(r) for r in remove_repeated_passages(docs, size=size, cells=cells).collect()}
        assert got == set(brute_removed(rows, size))


def docs_extra():
    from pyspark.sql import functions as F

    return F.lit("a column whose name the operator also uses")


def test_passages_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty, cells=1 << 10).collect() == []
    assert find_benchmark_passages(empty, empty.withColumnRenamed("doc_id", "item_id")).collect() == []


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_match_brute_force(spark):
    docs = list(enumerate(made_up_texts(3, 80)))
    items = [(k, t) for k, t in enumerate(made_up_texts(4, 12))] + [(50, "the a"), (51, "never seen words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (3, 10):
        windows = {}
        for item, text in items:
            words = plain_words(text)
            for i in range(max(len(words) - size, 0) + 1) if words else ():
                windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
        want = {}
        for doc, text in docs:
            words, hit, owners = plain_words(text), set(), set()
            for length in {len(w) for w in windows}:
                for i in range(len(words) - length + 1):
                    if (found := windows.get(tuple(words[i:i + length]))):
                        hit.update(range(i, i + length))
                        owners |= found
            want[doc] = len(words), len(hit), sorted(owners)
        got = {r.doc_id: (r.n_words, sum(s["to"] - s["from"] for s in r.spans), r["items"])
               for r in find_benchmark_passages(documents, table, size).collect()}
        assert got == want


def test_several_passes_find_the_same(spark, monkeypatch):
    from skyledger.llm import decontamination

    items = spark.createDataFrame(list(enumerate(made_up_texts(4, 12)[:14])), "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(made_up_texts(3, 30)[:-1])), "doc_id long, text string")
    once = sorted(find_benchmark_passages(documents, items).collect())
    monkeypatch.setattr(decontamination, "PASS_CHARS", 500)
    assert sorted(find_benchmark_passages(documents, items).collect()) == once


def test_passages_are_cut_out_and_clean_texts_stay(spark):
    secret = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"
    docs = [(1, f"Before, {secret.upper()}! After."), (2, "Nothing  here."), (3, None)]
    out = remove_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame([(7, secret)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before, \n! After.", 2: "Nothing  here.", 3: None}


def test_passages_are_cut_by_the_worker_that_finds_them(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "some text")], "item_id string, text string")
    plan = remove_benchmark_passages(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
