"""Predict a text's language: first its family, then the language within the family.

Features are a text's byte trigrams, lower-cased and hashed to ``FEATURES``
columns, as shares of the text. A linear support vector machine for each
family against the rest picks the family; within a family one for each pair
of languages votes. All are linear, so a whole text is scored by summing the
weights of its trigrams, piece by piece, at any length.

The classifiers are fitted on a bounded sample of labelled texts, up to
``SAMPLE_TEXTS`` different ones of each language, chosen by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import LOWER_WORDS, text_buffers

#: Languages that descend from a common one; any other language is a family of its own.
FAMILIES = {"germanic": ["en", "de", "nl", "da", "sv", "no"], "romance": ["fr", "es", "it", "pt", "ro", "ca"],
            "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"]}

FEATURES = 1 << 12
SAMPLE_TEXTS = 700

#: Bytes of text scored together.
PIECE_BYTES = 1 << 20

UNDETERMINED = "und"

#: A text is in none of the languages if its score is hardly above 0.25, which machines without an opinion give.
#: Texts of fewer characters than ``SHORT_TEXT`` say too little to be judged so.
LEAST_SCORE, SHORT_TEXT = 0.3, 50


@dataclass
class Machines:
    """Weights of all machines, a row for each trigram column and one of biases last.

    ``duels`` has, for each machine after the families', its two languages' numbers.
    """

    languages: list[str]
    family_of: np.ndarray
    weights: np.ndarray
    duels: list[tuple[int, int]]


def _columns(data: np.ndarray) -> np.ndarray:
    """The feature column of the trigram that begins at each byte but the last two."""
    low = LOWER_WORDS[data].astype(np.uint32)
    code = low[:-2] | (low[1:-1] << 8) | (low[2:] << 16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - (FEATURES.bit_length() - 1))


def trigram_sums(texts: pa.Array, weights: np.ndarray | None = None) -> np.ndarray:
    """For each text the mean weights of its trigrams or, without weights, the share of each column."""
    data, offsets = text_buffers(texts)
    n = len(offsets) - 1
    total = np.zeros((n, FEATURES if weights is None else weights.shape[1]))
    for i in range(n) if weights is None else ():
        if (size := offsets[i + 1] - offsets[i] - 2) > 0:
            total[i] = np.bincount(_columns(data[offsets[i]:offsets[i + 1]]), minlength=FEATURES) / size
    if weights is None:
        return total
    for a in range(int(offsets[0]), int(offsets[-1]) - 2, PIECE_BYTES):
        b = min(a + PIECE_BYTES, int(offsets[-1]) - 2)
        column = _columns(data[a:b + 2])
        first, last = np.searchsorted(offsets, a, side="right") - 1, np.searchsorted(offsets, b, side="left")
        low = np.clip(offsets[first:last], a, b) - a
        high = np.clip(offsets[first + 1:last + 1] - 2, a, b) - a
        for k in range(weights.shape[1]):
            sums = np.r_[0.0, np.cumsum(weights[:, k][column])]
            total[first:last, k] += np.where(high > low, sums[high] - sums[np.minimum(low, high)], 0)
    return total / np.maximum(np.diff(offsets) - 2, 1)[:, None]


def _fit(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both classes weighing the same), bias last."""
    y = np.where(positive, 1, -1).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w, ahead = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype)
    curve, size = np.ones(x.shape[1], x.dtype), 1.0
    for _ in range(20):  # power iteration for the loss's largest curvature
        curve = x.T @ (share * (x @ (curve / size)))
        size = np.linalg.norm(curve)
    rate = 1 / (2.2 * size + penalty)
    for k in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = (ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))).astype(x.dtype)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _weights(x: np.ndarray, lang: np.ndarray, family_of: np.ndarray, duels: list[tuple[int, int]]) -> np.ndarray:
    """A column of weights for each family and each duel, fitted on the trigram shares of labelled texts."""
    scale = (1 / np.sqrt(x.mean(0) + 1e-5)).astype(np.float32)  # rare trigrams tell languages apart as well as frequent ones
    x = np.c_[x * scale, np.ones(len(x), np.float32)]
    weights = [_fit(x, family_of[lang] == f) for f in range(family_of.max() + 1)]
    for a, b in duels:
        own = (lang == a) | (lang == b)
        weights.append(_fit(x[own], lang[own] == a))
    return np.array(weights, np.float64).T * np.r_[scale, 1][:, None]


def train(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> Machines:
    """Fit the machines on (text, lang) rows; rows without either, or without a letter, are left out.

    Each language gives up to ``sample`` different texts, those with the
    smallest hashes, however many copies or other languages there are. One
    task fits all machines on this bounded sample.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where(
        r"lang is not null and text rlike '\\p{L}'")
    smallest = usable.select("lang", "hash").distinct()
    for group in (["lang", F.pmod("hash", F.lit(256))], ["lang"]):  # a language may hold most texts, so in two steps
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        smallest = smallest.withColumn("place", place).where(F.col("place") <= sample)
    last = {r.lang: r.last for r in smallest.groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    if not last:
        return Machines([], np.zeros(0, np.int64), np.zeros((FEATURES + 1, 0)), [])
    languages = sorted(last)
    names = {member: family for family, members in FAMILIES.items() for member in members}
    families = [names.get(code, code) for code in languages]
    family_of = np.unique(families, return_inverse=True)[1]
    duels = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = trigram_sums(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([row.tobytes() for row in shares], pa.binary())], names=["lang", "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("lang", "ascending"), ("x", "ascending")])
        x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
        lang = np.searchsorted(languages, rows.column("lang").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([_weights(x, lang, family_of, duels).tobytes()], pa.binary())], names=["w"])

    upto = F.create_map(*[F.lit(v) for pair in last.items() for v in pair])
    chosen = usable.where(F.col("hash") <= upto[F.col("lang")]).select("text", "lang").distinct()
    weights = chosen.mapInArrow(features, "lang string, x binary").repartition(1).mapInArrow(fit, "w binary").first()["w"]
    return Machines(languages, family_of, np.frombuffer(weights).reshape(FEATURES + 1, -1), duels)


def _decide(machines: Machines, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's language number and score: the family's confidence times that of its language's votes."""
    sure = 1 / (1 + np.exp(-2 * np.clip(margins, -20, 20)))
    n_families = int(machines.family_of.max()) + 1
    family = margins[:, :n_families].argmax(1)
    votes, rivals = np.zeros((len(margins), len(machines.languages))), np.zeros(len(machines.languages))
    for k, (a, b) in enumerate(machines.duels, n_families):
        votes[:, a] += sure[:, k]
        votes[:, b] += 1 - sure[:, k]
        rivals[[a, b]] += 1
    votes = np.where(rivals, votes / np.maximum(rivals, 1), 1.0)
    votes[machines.family_of != family[:, None]] = -1
    best = votes.argmax(1)
    rows = np.arange(len(margins))
    return best, sure[rows, family] * votes[rows, best]


def predict_language(documents: DataFrame, machines: Machines) -> DataFrame:
    """Add lang_pred and score (0 to 1); ``und`` with score 0 for a text that is null or has no letter."""
    model = documents.sparkSession.sparkContext.broadcast(machines)
    names = documents.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = model.value
        for batch in batches:
            if machines.languages:
                margins = trigram_sums(batch.column("text"), machines.weights[:-1]) + machines.weights[-1]
                best, score = _decide(machines, margins)
                found = np.array(machines.languages, object)[best]
            else:
                found, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(score)],
                                             names=[*names, "lang_pred", "score"])

    schema = documents.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.mapInArrow(predict, schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})
