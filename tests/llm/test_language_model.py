"""Base scores against plain counting; the network's distributions sum to one and beat the base on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language_model
from skyledger.llm.words import LOWER_WORDS, pieces


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up_texts(seed, n):
    """Made-up sentences in which the next word depends on the one before."""
    rng = random.Random(seed)
    follow = {"The": ["red", "old"], "red": ["hen", "sky"], "old": ["hen", "Man"], "hen": ["sat", "."], "sky": ["."], "Man": ["sat"], "sat": ["."],
              ".": ["The"]}
    for _ in range(n):
        word, out = "The", []
        for _ in range(rng.randint(1, 50)):
            out.append(word if rng.random() > 0.05 else f"x{rng.randint(0, 99)}")
            word = rng.choice(follow[word])
        yield " ".join(out)


def score_by_definition(model, text, counts):
    """Token by token: the chance of its symbol after the two before, times its smoothed share of the symbol."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    piece = next(pieces(pa.array([lower]), LOWER_WORDS))
    hashes = [*piece.hashes, language_model.END]
    endings = [int.from_bytes(w.encode()[-2:], "big") for w in words(text)[:-1]] + [0]
    score, before = 0.0, [model.symbols.size] * 2
    for word, w, ending in zip(words(text), hashes, endings):
        symbol = int(model.symbols.of(np.array([w]), np.array([ending]))[0])
        score += model.network.log_chances(*(np.array([b]) for b in before), np.array([symbol]))[0]
        score += math.log10(counts[word] + 1) - model.log_total[symbol]
        before = [before[1], symbol]
    return score


def test_vocabulary_grows_and_rare_words_share_symbols(spark):
    def own_words(n):
        texts = [(f"common{i % 400} common{i % 400} rare{i}",) for i in range(n)]
        return language_model._frequent_words(language_model.count_words(spark.createDataFrame(texts, "text string")), n // 4)

    assert 150 < len(own_words(800)) < 250 < len(own_words(1600)) <= 401


def test_scores(spark, tmp_path):
    train, held = [*made_up_texts(1, 300), None, ""], [*made_up_texts(2, 60), None, " ", "é ñ unseen"]
    model = language_model.fit(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    counts = Counter(w for t in train for w in words(t))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    symbols = np.unique(np.r_[model.symbols.word_numbers, model.symbols.ending_numbers])
    for before in ([model.symbols.size] * 2, symbols[:2], symbols[-2:]):
        two, one = (np.full(len(symbols), b) for b in before)
        assert (10 ** model.network.log_chances(two, one, symbols)).sum() == pytest.approx(1, abs=1e-4)
    spark.createDataFrame(list(enumerate(held)), "doc_id long, text string").repartition(2).write.parquet(str(tmp_path / "d"))
    out = {r.doc_id: r for r in language_model.score_texts(spark.read.parquet(str(tmp_path / "d")), model).collect()}
    assert len(out) == len(held)
    for i, text in enumerate(held):
        tokens = words(text)
        assert (out[i].n_tokens, out[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert out[i].base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in tokens))
        assert out[i].score == pytest.approx(score_by_definition(model, text, counts), rel=1e-4)
    assert sum(r.score for r in out.values()) > 0.8 * sum(r.base_score for r in out.values())


def test_learning_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit(empty)
    assert model.tokens == 0 and language_model.score_texts(empty, model).collect() == []
