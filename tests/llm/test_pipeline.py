"""The corpus pipeline end to end on a few texts; names and numbers are made up for the test."""

import hashlib
import os
import random

import tiktoken

import corpus_pipeline
from skyledger.llm import byte_bpe, decontamination, personal_data


def test_pipeline_keeps_cleans_and_encodes(spark, tmp_path):
    body = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    leak = "this is a secret benchmark question that nobody should ever learn"
    rows = [(1, f"First. {body}", "en"), (2, f"first {body}!", "en"), (3, None, "en"), (4, "12 34", "en"),
            (5, f"Before: {leak}. After", "en"), (6, "Write to a.b@mail.example.com now", "de"), (7, "Clean text stays.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'s' source", "cast(length(text) as long) n_chars",
        "doc_id score", "'kept' items", "-doc_id n_words", "doc_id _id", "'x' spans")  # names that the stages use themselves
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: whole.decode(r.tokens) for r in out}
    assert got == {1: rows[0][1], 5: "Before: \n. After", 6: "Write to [EMAIL] now", 7: "Clean text stays."}
    assert {r.doc_id: r.decoded_sha256 for r in out} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in got.items()}
    assert all(r.n_tokens == len(r.tokens) for r in out)


def test_columns_of_any_name_stay_as_they_are(spark):
    body = " ".join(f"word{n}" for n in range(30))
    docs = spark.createDataFrame(
        [(1, f"Write to a.b@mail.example.com {body}", "en", 7, "x", 9, 3, "a")],
        "doc_id long, text string, lang string, score int, items string, n_words int, _id int, `a.b` string")
    benchmark = spark.createDataFrame([(1, body)], "item_id long, text string")
    for out in (corpus_pipeline.keep_known_languages(spark, docs, ""),
                decontamination.remove_benchmark_passages(docs, benchmark), personal_data.redact(docs)):
        assert out.columns == docs.columns and [tuple(r)[2:] for r in out.collect()] == [("en", 7, "x", 9, 3, "a")]


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "Clean text stays.", None), (2, "12 34", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_texts_that_fit_no_labelled_language_are_dropped(spark):
    """All words are made up for the test; the last two texts are deliberately noise."""
    rng = random.Random(5)
    groups = {"en": ["th", "ing", "sh", "ou", "wh"], "de": ["sch", "ung", "ei", "tz", "ch"], "fr": ["eau", "eux", "qu", "oi", "ais"]}
    rows = [(i, " ".join("".join(rng.choices(groups[lang] + ["a", "e"], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(list(groups) * 200)]
    noise = [(1000, "x7#" * 60, None), (1001, "".join(rng.choices("#%&0123456789zxkvj~^", k=400)), None)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows}
