"""Personal data spans against plain regular expressions; all addresses and numbers are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import personal_data
from skyledger.llm.personal_data import personal_spans, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def strict(text):
    for no, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "card" and not (
                    14 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            yield m.start(), no, m.end(), kind


def test_strict_spans_match_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a.b@mail.example.com", "x@y", "@", "é👩", " ", " ", "\n", "4111 1111 1111 1111", "4111111111111112", "-", "1.2.3.4",
             "300.1.1.1", ".", "+1 (555) 010-9999", "+", "12", "7", "00255.0.0.1", "word", "_", "(", "a@b.c_d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [None, "", "9" * 30_000, "a" * 50_000 + "@", "1 " * 20_000, "+" + "1" * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in personal_spans(docs).collect()}
    for i, text in enumerate(texts):
        want = sorted(strict(text))
        assert [tuple(s) for s in out[i].base] == want, text[:200]
        assert set(map(tuple, out[i].spans)) >= set(want)


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "Ask é a.b@mail.example.com or +1 (555) 010-9999.", "x"), (2, "Clean 12.", None), (3, None, "y")],
                                 "doc_id long, text string, spans string")
    out = {r.doc_id: r.text for r in redact(docs).collect()}
    assert out == {1: "Ask é [EMAIL] or [PHONE].", 2: "Clean 12.", 3: None}


def test_loosely_written_data_is_found_among_keys(spark):
    """All names, numbers and keys are made up for the test."""
    rng = random.Random(7)
    rows, want = [], {}
    for i in range(900):
        name, host = ("".join(rng.choices("abcdefghij", k=6)) for _ in range(2))
        a, b, c = rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
        key = "".join(rng.choices("0123456789abcdef", k=40))
        text, found = [(f"{name}@{host}.example.com", None), (f"+1 ({a}) {b}-{c}", None), (key, None),
                       (f"{name} (at) {host} (dot) org", "email"), (f"({a}) {b}-{c}", "phone")][i % 5 if i % 3 else i % 3]
        rows.append((i, f"Please write {text} and wait."))
        want[i] = [(13, 13 + len(text), found)] if found else []
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.stop, s.kind) for s in r.spans if s not in r.base] for r in personal_spans(docs).collect()}
    assert got == want


@pytest.mark.parametrize("find", [personal_spans, redact])
def test_the_trees_learn_from_a_large_table_whole(spark, monkeypatch, find):
    """All addresses and numbers are made up for the test; each text has one proposal."""
    learned, fit = [], personal_data.GBTClassifier.fit

    def counting_fit(self, examples):
        learned.append(examples.count())
        return fit(self, examples)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counting_fit)
    n = 30_000
    text = F.when(F.col("id") % 2 == 0, F.format_string("Ask n%d@mail.example.com now", "id")).otherwise(
        F.format_string("Ask (555) 010-%d now", F.col("id") % 9000 + 1000))
    find(spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"))).count()
    assert learned == [n]


def test_the_least_scores_are_set_by_all_proposals(spark, monkeypatch):
    """All addresses and numbers are made up for the test; each text has one proposal."""
    counted, threshold = [], personal_data._threshold

    def counting_threshold(scored):
        counted.append((sum(s[1] for s in scored), sum(s[2] for s in scored)))
        return threshold(scored)

    monkeypatch.setattr(personal_data, "_threshold", counting_threshold)
    text = F.when(F.col("id") % 3 == 0, F.format_string("Ask n%d@mail.example.com now", "id")).otherwise(
        F.format_string("Ask (555) 010-%d now", F.col("id") + 1000))
    personal_spans(spark.range(600).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert counted == [(200, 0), (0, 0), (0, 0), (0, 400)]


def test_addresses_look_alike_whatever_their_names(spark):
    """All addresses are made up for the test."""
    texts = ["Ask ann (at) shop (dot) org now", "Ask bartholomew (at) mail (dot) example (dot) com now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    proposals = personal_data.find_spans(docs).select(F.explode("proposals").alias("p"))
    first, second = (r.features for r in personal_data._features(proposals).collect())
    assert first == second
