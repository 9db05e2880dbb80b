"""Distributed encoding and counting against the tokenizer libraries on whole texts."""

import os
import random
import subprocess
import sys

import pytest
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm import byte_bpe
from skyledger.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd white space, contractions, scripts, special strings, none at all, and long ones."""
    rng = random.Random(5)
    parts = ["the", "Straße", "  ", "\n\n", "it's", "'S", "1234", "!!", " ", "<|endoftext|>", "日本語", "é", "👩‍👧", "\t", "a"]
    mixed = [" ".join(rng.choices(parts, k=k)) for k in (1, 3, 30, 400, 3000)]
    return [None, "", " ", "x", "   \n", *mixed, mixed[2], "ab" * 4000, "".join(rng.choices(parts, k=900)), "word " * 3000]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")


def test_byte_bpe_matches_the_library_and_decodes(spark, texts, tmp_path):
    rows(spark, texts).write.parquet(str(tmp_path / "docs"))
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(spark.read.parquet(str(tmp_path / "docs")), ranks), ranks).collect()
    assert {r.doc_id: (r.tokens, bytes(r.decoded)) for r in out} == {
        i: (whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_byte_bpe_with_words_that_travel_in_many_packs(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PACKED_WORDS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        test_byte_bpe_matches_the_library_and_decodes(spark, texts, tmp_path)
        rows(spark, [None, "", None]).write.parquet(str(tmp_path / "no_words"))
        assert [r.tokens for r in byte_bpe.encode(spark.read.parquet(str(tmp_path / "no_words")), {b"a": 0}).collect()] == [[]] * 3
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_tasks_that_digest_tokens_load_no_other_operators():
    loaded = subprocess.run([sys.executable, "-c", "import sys, skyledger.llm.token_digests; print(*sys.modules)"],
                            check=True, capture_output=True, text=True).stdout.split()
    assert not {"pandas", "tokenizers", "skyledger.llm.queries"} & set(loaded)


def test_byte_bpe_of_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(empty, {b"a": 0}).collect() == []


@pytest.mark.parametrize("chunk, overlap", [(20_000, 200), (64, 4)])
def test_spliced_counts_match_whole_texts(spark, texts, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows(spark, texts), path, chunk, overlap).collect()}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
