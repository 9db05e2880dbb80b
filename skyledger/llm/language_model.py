"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Tokens are lower-case words and one end of text. Frequent words have a vector
of their own, and their number grows with the cube root of the training
tokens. Rarer words share one symbol with all words of the same last two
bytes, and rare endings share the last one. The network adds up the vectors of
the two symbols before a token, one map for each place, and takes inner
products with the vectors of what may follow. Symbols lie in groups, about as
many as a group has members, so that a token's probability is that of its
group times its own within the group: two small matrix products normalise it.
A small share of plain frequency keeps every probability above zero. Within
its symbol a token has its smoothed share, and shared symbols keep a part for
unseen words.

The network first learns from a sample of bounded size in one task. Then
several tasks go on from there, each with all texts of its own part, and their
networks are averaged. Every token is learnt from; its noise is set against an
eighth of the contexts, where all noise tokens count by their known frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import LOWER_WORDS, Piece, pack_numbers, pieces, unpack_numbers
from skyledger.session import staged

#: Words with a vector of their own: at most this times the cube root of the training tokens, each seen twice or more.
WORDS_PER_ROOT = 8
#: Endings with a symbol of their own.
ENDINGS = 255

VECTOR_SIZE = 24
#: Noise samples for each token.
NOISE = 10
#: Noise is set against every so many of a batch's contexts, which come in random order.
NOISE_ROWS = 8
#: The part of each probability that is the symbol's plain frequency.
PLAIN_SHARE = 0.02

BATCH_TOKENS = 16384
#: The first sample's tokens (on average), and the batches learnt from it.
SAMPLE_TOKENS, SAMPLE_STEPS = 1_000_000, 300
SAMPLE_RATE, RATE = 0.02, 0.004
#: Tokens for each task that goes on: this times the cube root of all, so that networks take much less room than texts.
TASK_TOKENS_PER_ROOT = 1 << 14

#: Stands for the end of a text among the words' hashes.
END = np.uint64(1)
_REGION = 1 << 16


@dataclass
class Symbols:
    """Numbers of the words (sorted hashes) and endings that have a symbol, in ``groups`` groups of ``members``."""

    words: np.ndarray
    word_numbers: np.ndarray
    ending_numbers: np.ndarray
    groups: int
    members: int

    @classmethod
    def of_ranked(cls, words: np.ndarray, endings: np.ndarray) -> Symbols:
        """Deal words and endings, the most frequent first, and one symbol for the rest over the groups in turn."""
        n = len(words) + len(endings) + 1
        groups = int(np.ceil(np.sqrt(n)))
        members = -(-n // groups)
        turn, group = np.divmod(np.arange(n), groups)
        numbers = group * members + turn
        order = np.argsort(words)
        ending_numbers = np.full(1 << 16, numbers[-1])
        ending_numbers[endings] = numbers[len(words):-1]
        return cls(words[order], numbers[:len(words)][order], ending_numbers, groups, members)

    @property
    def size(self) -> int:
        return self.groups * self.members

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        found = self.ending_numbers[endings]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            found = np.where(self.words[at] == words, self.word_numbers[at], found)
        return found


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, with the places where it does."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    for rows in np.split(order, starts[1:]) if len(order) else []:
        yield int(groups[rows[0]]), rows


def _log_shares(vectors: np.ndarray, out: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The normalised log probability of the wanted column in each row."""
    score = vectors @ out.T
    np.minimum(score, 80, out=score)  # the largest that can be raised in single precision
    chosen = score[np.arange(len(wanted)), wanted]
    return chosen - np.log(np.exp(score, out=score).sum(1))


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    order = np.argsort(at.astype(np.uint16) if len(total) <= 1 << 16 else at, kind="stable")  # short numbers sort faster
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    total[at[order[starts]]] += np.add.reduceat(rows[order], starts)


def _towards_tokens(vectors: np.ndarray, out: np.ndarray, noise: np.ndarray, wanted: np.ndarray,
                    slopes: np.ndarray) -> np.ndarray:
    """Slopes of the loss over real tokens: adds those by ``out`` and returns those by the vectors."""
    own = out[wanted]
    odds = np.einsum("ij,ij->i", vectors, own) - np.log(NOISE * noise[wanted])
    slope = (-1 / (1 + np.exp(np.clip(odds, -30, 30))))[:, None]
    _add_rows(slopes, wanted, slope * vectors)
    return slope * own


def _off_noise(vectors: np.ndarray, out: np.ndarray, noise: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss over noise tokens, by the vectors and by ``out``; each row stands for ``weight`` rows."""
    against = -out
    against[:, -1] += np.log(NOISE * noise)
    slope = vectors @ against.T
    with np.errstate(over="ignore"):
        np.exp(slope, out=slope)
    slope += 1  # one over the chance that a token isn't noise
    np.divide(np.float32(NOISE * weight) * noise, slope, out=slope)
    return slope @ out, slope.T @ vectors


class Network:
    """Vectors and maps, and the plain frequency of every symbol (zero for numbers without one)."""

    def __init__(self, frequency: np.ndarray, groups: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        d, self.groups, self.members = VECTOR_SIZE, groups, len(frequency) // groups
        self.frequency = frequency.astype(np.float32)
        by_group = self.frequency.reshape(groups, -1)
        self.group_noise = by_group.sum(1)
        self.noise = np.maximum(by_group / self.group_noise[:, None], np.float32(1e-12))
        shapes = {"words": (len(frequency) + 1, d), "far": (d, d), "near": (d, d), "group_out": (groups, d + 1),
                  "out": (groups, self.members, d + 1)}
        self.p = {n: rng.normal(0, 0.3 / np.sqrt(d), s).astype(np.float32) for n, s in shapes.items()}
        self.p["group_out"][:, -1], self.p["out"][..., -1] = np.log(self.group_noise), np.log(self.noise)

    def vectors(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """What the two symbols before predict, and a constant for the last column of what may follow."""
        found = np.ones((len(two), VECTOR_SIZE + 1), np.float32)
        found[:, :-1] = self.p["words"][two] @ self.p["far"] + self.p["words"][one] @ self.p["near"]
        return found

    def log_chances(self, two: np.ndarray, one: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 P(symbol | the two symbols before it)."""
        found = np.empty(len(symbols))
        for k in range(0, len(symbols), BATCH_TOKENS):
            part = slice(k, k + BATCH_TOKENS)
            vectors = self.vectors(two[part], one[part])
            group, member = np.divmod(symbols[part], self.members)
            chance = _log_shares(vectors, self.p["group_out"], group)
            for g, rows in _by_group(group):
                chance[rows] += _log_shares(vectors[rows], self.p["out"][g], member[rows])
            found[part] = chance
        return np.log10((1 - PLAIN_SHARE) * np.exp(found) + PLAIN_SHARE * self.frequency[symbols])

    def _slopes(self, two: np.ndarray, one: np.ndarray, symbols: np.ndarray) -> dict[str, np.ndarray]:
        p, slopes = self.p, {n: np.zeros_like(v) for n, v in self.p.items()}
        vectors, group = self.vectors(two, one), symbols // self.members
        back = _towards_tokens(vectors, p["group_out"], self.group_noise, group, slopes["group_out"])
        back += _towards_tokens(vectors, p["out"].reshape(-1, VECTOR_SIZE + 1), self.noise.reshape(-1), symbols,
                                slopes["out"].reshape(-1, VECTOR_SIZE + 1))
        some = slice(None, None, NOISE_ROWS)
        inner, outer = _off_noise(vectors[some], p["group_out"], self.group_noise, len(group) / len(group[some]))
        back[some] += inner
        slopes["group_out"] += outer
        for g, rows in _by_group(group):
            weight, rows = len(rows) / len(rows[some]), rows[some]
            inner, outer = _off_noise(vectors[rows], p["out"][g], self.noise[g], weight)
            back[rows] += inner
            slopes["out"][g] += outer
        back = back[:, :-1]
        for place, before in (("far", two), ("near", one)):
            slopes[place] = p["words"][before].T @ back
            _add_rows(slopes["words"], before, back @ p[place].T)
        return slopes

    def learn(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float) -> None:
        """Follow the loss down by Adam, one step for each batch."""
        mean, square = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        for step, batch in enumerate(batches, 1):
            for n, slope in self._slopes(*batch).items():
                slope /= len(batch[0])
                mean[n] += 0.1 * (slope - mean[n])
                square[n] += 0.01 * (slope * slope - square[n])
                self.p[n] -= np.float32(rate / (1 - 0.9 ** step)) * mean[n] / (
                    np.sqrt(square[n] / np.float32(1 - 0.99 ** step)) + np.float32(1e-8))

    def flat(self) -> np.ndarray:
        return np.concatenate([v.reshape(-1) for v in self.p.values()])

    def take(self, flat: np.ndarray) -> None:
        cuts = np.cumsum([v.size for v in self.p.values()])
        self.p = {n: part.reshape(v.shape).astype(np.float32)
                  for (n, v), part in zip(self.p.items(), np.split(flat, cuts))}


@dataclass
class LanguageModel:
    """Word counts, and what tasks need: symbols, the network and log10 of each symbol's total."""

    counts: DataFrame
    symbols: Symbols
    tokens: int
    distinct: int
    network: Network
    log_total: np.ndarray


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens, each text's end included, and where each text begins."""
    last = LOWER_WORDS[piece.data[piece.end - 1]].astype(np.int64)
    before = np.where(piece.end - piece.start > 1, LOWER_WORDS[piece.data[piece.end - 2]], 0).astype(np.int64)
    ends = piece.bounds[1:]
    return (np.insert(piece.hashes, ends, END), np.insert(last | before << 8, ends, 0),
            piece.bounds + np.arange(len(piece.bounds)))


def _before(symbols: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols two places and one place before each token; ``start`` stands before a text's first token."""
    one, two = np.r_[start, symbols[:-1]], np.r_[start, start, symbols[:-2]][:len(symbols)]
    first = bounds[:-1]
    one[first] = two[first] = start
    two[first[np.diff(bounds) > 1] + 1] = start
    return two, one


def count_words(texts: DataFrame) -> DataFrame:
    """(w, ending, n): how often each token occurs in the texts, by its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(piece)[:2] for piece in pieces(batch.column("text"), LOWER_WORDS)]
            if parts:
                code, words = pd.factorize(np.concatenate([w for w, _ in parts]))
                ending = np.zeros(len(words), np.int64)
                ending[code] = np.concatenate([e for _, e in parts])
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ending.astype(np.int32)),
                                                  pa.array(np.bincount(code))], names=["w", "ending", "n"])

    return texts.select("text").mapInArrow(count, "w long, ending int, n long").groupBy("w").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _examples(batches: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each piece's tokens with the two before them."""
    for batch in batches:
        for piece in pieces(batch.column("text"), LOWER_WORDS):
            words, endings, bounds = _tokens(piece)
            found = symbols.of(words, endings)
            yield *_before(found, bounds, symbols.size), found


def _mixed(examples: tuple[np.ndarray, ...], rng: np.random.Generator) -> Iterator[tuple[np.ndarray, ...]]:
    order = rng.permutation(len(examples[0]))
    for k in range(0, len(order), BATCH_TOKENS):
        yield tuple(column[order[k:k + BATCH_TOKENS]] for column in examples)


def _train(texts: DataFrame, symbols: Symbols, network: Network, tokens: int) -> None:
    """Fit the network to a sample, then to all texts."""
    context = texts.sparkSession.sparkContext
    schema = "region long, tokens long, vectors binary"

    def regions(network: Network, tokens: int) -> pa.RecordBatch:
        flat = network.flat()
        parts = [flat[k:k + _REGION].tobytes() for k in range(0, len(flat), _REGION)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(np.full(len(parts), tokens)),
                                           pa.array(parts, pa.binary())], names=["region", "tokens", "vectors"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rng, network = list(_examples(batches, shared.value[0])), np.random.default_rng(1), shared.value[1]
        if parts:
            sample = tuple(np.concatenate(column) for column in zip(*parts))

            def steps() -> Iterator[tuple[np.ndarray, ...]]:
                left = SAMPLE_STEPS
                while left > 0:
                    for batch in _mixed(sample, rng):
                        yield batch
                        left -= 1

            network.learn(steps(), SAMPLE_RATE)
            yield regions(network, len(sample[0]))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rng, network = 0, np.random.default_rng(2), shared.value[1]

        def steps() -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal seen
            for examples in _examples(batches, shared.value[0]):
                seen += len(examples[0])
                yield from _mixed(examples, rng)

        network.learn(steps(), RATE)
        if seen:
            yield regions(network, seen)

    def average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, region = 0.0, 0, None
        for batch in parts:
            for region, n, vectors in zip(*(batch.column(c) for c in ("region", "tokens", "vectors"))):
                total = total + n.as_py() * np.frombuffer(vectors.as_buffer(), np.float32).astype(float)
                seen += n.as_py()
        yield pa.RecordBatch.from_arrays([pa.array([region.as_py()]), pa.array([seen]), pa.array(
            [(total / seen).astype(np.float32).tobytes()], pa.binary())], names=["region", "tokens", "vectors"])

    def take(learnt: DataFrame) -> None:
        found = sorted((r.region, r.vectors) for r in learnt.collect())  # one network
        if found:
            network.take(np.frombuffer(b"".join(v for _, v in found), np.float32))

    shared = context.broadcast((symbols, network))
    take(texts.select("text").where(F.rand(0) < SAMPLE_TOKENS / max(tokens, 1)).repartition(1).mapInArrow(begin, schema))
    shared = context.broadcast((symbols, network))
    tasks = max(1, round(tokens ** (2 / 3) / TASK_TOKENS_PER_ROOT))
    take(texts.select("text").coalesce(tasks).mapInArrow(go_on, schema).groupBy("region").applyInArrow(average, schema))


def _frequent_words(counts: DataFrame, most: int) -> np.ndarray:
    """Hashes of about the ``most`` most frequent words, most frequent first, of those seen twice or more.

    They are chosen by steps of frequency; of the last step a share is taken by hash.
    """
    step, left = F.floor(F.log2("n") * 16), most
    chosen = F.lit(False)
    for row in sorted(counts.where("n > 1").groupBy(step.alias("step")).count().collect(), reverse=True):
        share = min(1.0, left / row["count"])
        if share < 1:
            chosen = (step > row["step"]) | ((step == row["step"]) & (F.pmod(F.xxhash64("w"), F.lit(10_000)) < int(10_000 * share)))
            break
        chosen, left = step >= row["step"], left - row["count"]
    found = counts.where((F.col("n") > 1) & chosen).select("w", "n").toPandas()
    return found.sort_values(["n", "w"], ascending=[False, True])["w"].to_numpy(np.int64).view(np.uint64)


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts``; null texts are empty and only have an end."""
    counts = staged(count_words(texts))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = _frequent_words(counts, int(WORDS_PER_ROOT * tokens ** (1 / 3)))
    own = Symbols.of_ranked(words, np.zeros(0, np.int64))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = own.of(batch.column("w").to_numpy().view(np.uint64), batch.column("ending").to_numpy())
            yield batch.filter(pa.array(found == own.ending_numbers[0]))

    endings = counts.mapInArrow(rare, counts.schema).groupBy("ending").agg(F.sum("n").alias("n"))
    endings = [r.ending for r in endings.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()]
    symbols = Symbols.of_ranked(words, np.array(endings, np.int64))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = symbols.of(batch.column("w").to_numpy().view(np.uint64), batch.column("ending").to_numpy())
            n, distinct = np.bincount(found, batch.column("n").to_numpy(), symbols.size), np.bincount(found, minlength=symbols.size)
            at = np.flatnonzero(distinct)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at].astype(np.int64)), pa.array(distinct[at])],
                                             names=["symbol", "n", "distinct"])

    n, total = np.zeros(symbols.size), np.zeros(symbols.size)
    shared = np.unique(symbols.ending_numbers)
    n[symbols.word_numbers], n[shared], total[shared] = 1, 1, 1  # the share of unseen words
    for symbol, seen, different in counts.mapInArrow(add_up, "symbol long, n long, distinct long").groupBy("symbol").agg(
            F.sum("n"), F.sum("distinct")).collect():
        n[symbol] += seen
        total[symbol] += seen + different
    network = Network(n / n.sum(), symbols.groups)
    _train(texts, symbols, network, tokens)
    return LanguageModel(counts, symbols, tokens, distinct, network, np.log10(np.maximum(total, 1)))


def score_texts(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score): log10 probabilities by smoothed word shares and by the network.

    ``documents`` is read twice and must give the same rows in the same order,
    as a stored table does. Rows that share an id stay separate.
    """
    docs = documents.select(F.col(id_column).alias("id"), "text")
    id_type = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((model.symbols, model.network, model.log_total))
    log_base = float(np.log10(model.tokens + model.distinct + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list, np.ndarray, np.ndarray]]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            parts = [_tokens(piece) for piece in pieces(batch.column("text"), LOWER_WORDS)]
            if parts:
                yield (block, batch, parts, *pd.factorize(np.concatenate([p[0] for p in parts])))
                block += 1

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, _, words in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)),
                                              pa.array(words.view(np.int64))], names=["block", "number", "w"])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, net, log_total = shared.value
        for block, batch, parts, code, _ in blocks(batches):
            lengths, network = [], []
            for words, endings, bounds in parts:
                found = symbols.of(words, endings)
                chance = net.log_chances(*_before(found, bounds, symbols.size), found) - log_total[found]
                network.append(np.add.reduceat(chance, bounds[:-1]))
                lengths.append(np.diff(bounds))
            rows = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.ListArray.from_arrays(rows, batch.column("id")),
                pa.ListArray.from_arrays(rows, pa.array(np.concatenate(lengths).astype(np.int64))),
                pa.ListArray.from_arrays(rows, pa.array(np.concatenate(network))),
                pa.array([pack_numbers(code.astype(np.int32))], pa.binary())],
                names=["block", "ids", "lengths", "network", "words"])

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        n = np.zeros(words.num_rows, np.int64)
        n[words.column("number").to_numpy()] = words.column("n").to_numpy()
        lengths = texts.column("lengths")[0].values.to_numpy()
        code = unpack_numbers(texts.column("words")[0].as_py(), int(lengths.sum()))
        first = np.cumsum(lengths) - lengths
        seen = np.add.reduceat(np.log10(n + 1.0)[code], first)
        return pa.table({"id": texts.column("ids")[0].values, "n_tokens": lengths,
                         "n_known": np.add.reduceat((n > 0).astype(np.int64)[code], first),
                         "base_score": seen - lengths * log_base,
                         "score": seen + texts.column("network")[0].values.to_numpy()})

    counted = (docs.mapInArrow(vocabulary, "block long, number int, w long").join(model.counts.select("w", "n"), "w", "left")
               .select("block", "number", F.coalesce("n", F.lit(0).cast("long")).alias("n")))
    placed = docs.mapInArrow(
        sequences, f"block long, ids array<{id_type}>, lengths array<long>, network array<double>, words binary")
    return placed.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        put_together, f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    ).withColumnRenamed("id", id_column)
