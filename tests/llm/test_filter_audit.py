"""Filter interactions against applying the filters one by one in every order."""

import random
import re
from itertools import permutations

import numpy as np

from skyledger.llm import filter_audit


def brute_force(documents, labels):
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}

    def fails(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": any((t or "") == text and i < doc_id for i, t, _ in documents)}
        return {letter for letter, failed in out.items() if failed}

    parts = {}
    for doc_id, text, lang in documents:
        parts.setdefault(lang or "", []).append((doc_id, fails(doc_id, text)))
    rows = {}
    for part, docs in parts.items():
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [(d, f) for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                failing = sum(letter in f for _, f in docs)
                share[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in docs),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return rows


def test_matches_filters_applied_one_by_one(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(400)] + ["A", "BIG", "Ünder", "a|b", "x y"]
    texts = [None, "", " \t\r\n ", "\x0bone\x0ctwo ", "ABC" * 50]
    for _ in range(60):
        n = rng.choice([3, 99, 100, 101, 150])
        texts.append(rng.choice([" ", "  ", "\n"]).join(rng.choices(vocabulary[:rng.choice([90, 400, 405])], k=n)))
    documents = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in rng.sample(range(1000), 200)]
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d, _, _ in documents[:120]]
    labels += [(5000, 1, 1), (None, 1, 1)]
    spread = spark.createDataFrame([(*d, "extra", 7) for d in documents],
                                   "doc_id long, text string, lang string, failed string, good int").repartition(5)
    out = filter_audit.audit(spread, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    got = {(r.part, r.filter_order, r.step): [*r[3:]] for r in out}
    assert len(out) == len(got) and got == brute_force(documents, labels)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{n}" for n in range(100))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, lang string"
    rows = [(1, text, "en"), (1, text, "en"), (2, text, "en"), (None, text, "en"), (None, "one", "fr")]
    out = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(spark.createDataFrame(rows, schema), labels).collect()}
    first = out["en", "EABCD", 1]  # both rows of document 1 stay; a missing id comes last
    assert (first.kept, first.removed, first.good_lost) == (2, 2, 0)
    assert out["fr", "EABCD", 1].removed == 0 and out["fr", "ABCDE", 1].removed == 1
    assert filter_audit.audit(spark.createDataFrame([], schema), labels).count() == 0


def test_positional_popcount():
    words = np.random.default_rng(2).integers(0, 2 ** 32, 5003, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 100, 5003):
        want = [(int(sum((int(w) >> bit) & 1 for w in words[:n]))) for bit in range(32)]
        assert filter_audit.positional_popcount(words[:n]).tolist() == want
