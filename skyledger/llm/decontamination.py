"""Find and remove benchmark passages in documents with an FM-index of each shard.

A window is ``size`` consecutive words of a benchmark item; an item with fewer
words, but not none, is one window. Words are runs of ASCII letters and digits
and non-ASCII characters, in lower case.

A shard is a piece of consecutive documents. Only runs of words that the
benchmark also uses, at least as long as its shortest window, can hold a
window; the shard's index is built over these runs. All windows are searched
backwards at once through the ranks of a wavelet matrix, and each occurrence
is located by walking back to a sampled suffix position.

The benchmark's windows go to every task. Their size is checked first: a
larger benchmark is searched in groups of items, one pass after the other,
each adding to what the passes before it found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import keeping_columns
from skyledger.llm.words import PLAIN_WORDS, Piece, covered, pieces

WINDOW_WORDS = 10

#: Characters of benchmark text that are searched in one pass.
PASS_CHARS = 50_000_000

#: Every so many words a suffix position is kept.
SAMPLE_EVERY = 8

#: Documents that are searched and sent on together.
BATCH_ROWS = 1000


@dataclass
class Phrases:
    """Distinct windows as rows of word codes (from 1; 0 fills up short ones) and the items that have them."""

    vocabulary: np.ndarray
    codes: np.ndarray
    length: np.ndarray
    item_of: np.ndarray
    item_from: np.ndarray
    items: list[str]


def phrases_of(items: list[tuple[str, str]], size: int) -> Phrases:
    """Windows of (item id, text) pairs; texts without words have none."""
    hashes, rows, owners = [np.zeros(0, np.uint64)], [], []
    for piece in pieces(pa.array([text or "" for _, text in items], pa.string()), PLAIN_WORDS):
        base = sum(map(len, hashes))
        hashes.append(piece.hashes)
        for i in range(piece.last - piece.first):
            a, b = piece.bounds[i], piece.bounds[i + 1]
            for k in range(a, max(b - size, a) + 1 if b > a else a):
                rows.append((base + k, min(size, b - a)))
                owners.append(piece.first + i)
    vocabulary, code = np.unique(np.concatenate(hashes), return_inverse=True)
    code = np.r_[code + 1, np.zeros(size, np.int64)]
    at, length = np.array(rows, np.int64).reshape(-1, 2).T
    codes = code[at[:, None] + np.arange(size)] * (np.arange(size) < length[:, None])
    codes, which = np.unique(codes, axis=0, return_inverse=True)
    pairs = np.unique(np.c_[which.reshape(-1), np.array(owners, np.int64)], axis=0)
    return Phrases(vocabulary, codes, (codes > 0).sum(1), pairs[:, 1],
                   np.searchsorted(pairs[:, 0], np.arange(len(codes) + 1)), [str(i) for i, _ in items])


class ShardIndex:
    """FM-index of a sequence of word codes in which every 0 is an end marker of its own."""

    def __init__(self, sequence: np.ndarray) -> None:
        n = self.n = len(sequence)
        marks = sequence == 0
        n_marks = int(marks.sum())
        rank = np.where(marks, np.cumsum(marks) - 1, sequence + n_marks)
        order, step = np.argsort(rank, kind="stable"), 1
        while True:  # double the sorted length until every suffix has its own rank
            ranked = rank[order]
            new = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            follower = np.zeros(n, np.int64)
            follower[:n - step] = rank[step:] + 1
            rank = rank * (n + 1) + follower
            order, step = np.argsort(rank, kind="stable"), step * 2
        last = sequence[order - 1]  # the word before each suffix
        self.before = np.where(order > 0, last, 0)
        self.first = np.r_[0, np.cumsum(np.bincount(sequence))]
        self.bits = max(int(sequence.max()).bit_length(), 1)
        self.levels, level = [], self.before
        for bit in range(self.bits - 1, -1, -1):
            one = (level >> bit) & 1
            self.levels.append(np.r_[0, np.cumsum(one)])
            level = np.r_[level[one == 0], level[one == 1]]
        self.starts = self._starts()
        kept = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.kept, self.position = kept, np.where(kept, order, -1)

    def _starts(self) -> np.ndarray:
        """Where each word's block begins on the wavelet matrix's lowest level."""
        code = np.arange(len(self.first) - 1)
        return self._down(code, np.zeros(len(code), np.int64))

    def _down(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones in zip(range(self.bits - 1, -1, -1), self.levels):
            before = ones[at]
            at = np.where((code >> bit) & 1, self.n - ones[-1] + before, at - before)
        return at

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word precedes the first ``at`` suffixes."""
        return self._down(code, at) - self.starts[code]

    def search(self, codes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all phrases, searched together from their last words to their first."""
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), self.n)
        high[(codes >= len(self.first) - 1).any(1)] = 0
        for k in range(codes.shape[1]):
            live = np.flatnonzero((length > k) & (high > low))
            code = codes[live, length[live] - 1 - k]
            low[live] = self.first[code] + self.rank(code, low[live])
            high[live] = self.first[code] + self.rank(code, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back word by word to one whose position was kept."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walk := np.flatnonzero(~self.kept[rows])):
            code = self.before[rows[walk]]
            rows[walk] = self.first[code] + self.rank(code, rows[walk])
            steps[walk] += 1
        return self.position[rows] + steps


def occurrences(piece: Piece, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(word number, phrase number) of every occurrence of a phrase in a shard."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(piece.hashes) or not len(phrases.codes):
        return none
    slot = np.minimum(np.searchsorted(phrases.vocabulary, piece.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[slot] == piece.hashes
    edge = np.zeros(len(known) + 1, bool)
    edge[piece.bounds] = True
    starts = np.flatnonzero(known & (np.r_[True, ~known[:-1]] | edge[:-1]))
    ends = np.flatnonzero(known & (np.r_[~known[1:], True] | edge[1:])) + 1
    long = ends - starts >= phrases.length.min()
    starts, size = starts[long], (ends - starts)[long]
    if not len(starts):
        return none
    begin = np.cumsum(size + 1) - size - 1  # each run is followed by an end marker
    word = np.repeat(starts - begin, size + 1) + np.arange((size + 1).sum())
    sequence = np.r_[slot, 0][np.minimum(word, len(slot))] + 1
    sequence[begin + size] = 0
    index = ShardIndex(sequence)
    low, high = index.search(phrases.codes, phrases.length)
    phrase = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
    return word[index.locate(rows)], phrase


def _pass(phrases: Broadcast, names: list[str], then: Callable[[pa.RecordBatch], pa.RecordBatch] | None):
    """One pass over the documents: add the hits of one group of items to those found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = phrases.value
        for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, len(b), BATCH_ROWS)):
            n_words, spans, items = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for piece in pieces(batch.column("text"), PLAIN_WORDS):
                n_words.extend(np.diff(piece.bounds).tolist())
                at, phrase = occurrences(piece, found)
                if not len(at):
                    continue
                hit = covered(at, found.length[phrase], len(piece.hashes))
                text = np.searchsorted(piece.bounds, at, side="right") - 1
                for i in np.unique(text).tolist():
                    a, b = piece.bounds[i], piece.bounds[i + 1]
                    old = spans[piece.first + i]
                    mine = hit[a:b].copy()
                    for span in old:
                        mine[span["from"]:span["to"]] = True
                    change = np.diff(mine.astype(np.int8), prepend=0, append=0)
                    spans[piece.first + i] = [{"from": x, "to": y} for x, y in zip(
                        np.flatnonzero(change > 0).tolist(), np.flatnonzero(change < 0).tolist())]
                    owners = {found.items[k] for p in np.unique(phrase[text == i]).tolist()
                              for k in found.item_of[found.item_from[p]:found.item_from[p + 1]].tolist()}
                    items[piece.first + i] = sorted(owners.union(items[piece.first + i]))
            new = {"n_words": pa.array(n_words, pa.int64()),
                   "spans": pa.array(spans, batch.column("spans").type),
                   "items": pa.array(items, batch.column("items").type)}
            out = pa.RecordBatch.from_arrays(
                [new[name] if name in new else batch.column(name) for name in names], names=names)
            yield then(out) if then else out

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, item_id: str = "item_id",
                            then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """Add n_words, spans (merged runs of hit words) and items (ids with occurring windows, sorted as strings).

    Null texts have no words. Items with a null or empty text have no window;
    items without an id count for the spans, under the name ``null``. The
    columns of ``documents`` stay as they are; it must have ``text`` and none of the added names.
    ``then`` changes the values of each finished batch where it was searched, so that no other
    Python worker has to take the texts in.
    """
    spark = documents.sparkSession
    wanted = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                              F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    out = (documents.withColumn("n_words", F.lit(0).cast("long"))
           .withColumn("spans", F.expr("cast(array() as array<struct<`from`:int,`to`:int>>)"))
           .withColumn("items", F.expr("cast(array() as array<string>)")))
    for k in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        phrases = spark.sparkContext.broadcast(phrases_of([tuple(r) for r in rows], size))
        out = out.mapInArrow(_pass(phrases, out.columns, then if k == passes - 1 else None), out.schema)
    return out


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    spans = batch.column("spans").to_pylist()
    hit = np.flatnonzero([bool(x) for x in spans])
    if not len(hit):
        return batch
    texts = batch.column("text").to_pylist()
    for i in hit.tolist():
        raw = texts[i].encode()
        piece, = pieces(pa.array([texts[i]]), PLAIN_WORDS)
        kept, at = [], 0
        for span in spans[i]:
            kept.append(raw[at:piece.start[span["from"]]])
            at = piece.end[span["to"] - 1]
        texts[i] = b"\n".join([*kept, raw[at:]]).decode()
    return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents, same columns, with every benchmark passage cut out of its text.

    A cut runs from the first hit word to the last; a line break marks it.
    Other texts stay as they are, null ones included.
    """
    return keeping_columns(documents, ["text"], lambda docs: find_benchmark_passages(docs, benchmark, size, then=_cut))
