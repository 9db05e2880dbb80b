"""Byte-level BPE encoding and decoding that merges each distinct word once.

Texts are split into pre-tokens by a pattern. Each block of documents keeps
its pre-tokens' positions as numbers into the block's own list of distinct
words; only these words are shuffled, by word, so that each is encoded once
for all blocks. The token ids go back to the blocks, where every document is
put together again by position. Decoding looks each id up in the table of
token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import pack_numbers, unpack_numbers

#: How the rank files split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: UTF-8 bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 32 << 20

#: Merged words that are sorted by block together, to travel packed.
PACKED_WORDS = 100_000

#: Rows of token ids that travel together.
BATCH_ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list[np.ndarray], _Numbers]]:
    """Blocks of whole documents: number, rows, each row's word numbers, and the words."""
    split = regex.compile(PATTERN).findall
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(int(np.searchsorted(sizes, done + BLOCK_BYTES, side="right")), first + 1)
            rows = batch.slice(first, last - first)
            words, coded = _Numbers(), []
            for text in rows.column("text"):
                found = split(text.as_py() or "")
                coded.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            yield block, rows, coded, words
            pa.default_memory_pool().release_unused()
            first, block = last, block + 1


def encode(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """(id, tokens): the token ids of every text, as an array. Null and empty texts have an empty one.

    Rows that share an id stay separate. ``documents`` is read twice and must
    give the same rows in the same order, as a stored table does.
    """
    table = documents.sparkSession.sparkContext.broadcast(ranks)
    kind = np.uint16 if max(ranks.values(), default=0) < 1 << 16 else np.int32
    docs = documents.select(F.col(id_column).alias("id"), "text")
    id_type = docs.schema["id"].dataType.simpleString()

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, coded, words in _blocks(batches):
            bounds, n_words = pa.array([0, len(coded)], pa.int32()), len(words)
            words.clear()  # the next block shall not find this one's words still in memory
            lengths = pa.array([len(c) for c in coded], pa.int32())
            numbers = np.concatenate(coded)
            coded.clear()
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([n_words]), pa.ListArray.from_arrays(bounds, rows.column("id")),
                pa.ListArray.from_arrays(bounds, lengths), pa.array([pack_numbers(numbers)], pa.binary())],
                names=["block", "n_words", "ids", "lengths", "words"])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, coded, words in _blocks(batches):
            coded.clear()
            found = pa.array(words, pa.string(), size=len(words))
            words.clear()
            for k in range(0, len(found), 100_000):
                part = found[k:k + 100_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part), block)), pa.array(np.arange(k, k + len(part), dtype=np.int32)), part],
                    names=["block", "number", "word"])

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by word, so equal words follow each other. A block's words leave as one row of packed arrays."""
        merge = _encoding(table).encode_ordinary
        last, tokens = None, b""
        places, out = [], []
        for batch in batches:
            for word in batch.column("word").to_pylist():
                if word != last:
                    last, tokens = word, np.array(merge(word), kind).tobytes()
                out.append(tokens)
            places.append((batch.column("block").to_numpy(), batch.column("number").to_numpy()))
            if len(out) >= PACKED_WORDS:
                yield packed(places, out)
                places, out = [], []
        if out:
            yield packed(places, out)

    def packed(places: list[tuple[np.ndarray, np.ndarray]], tokens: list[bytes]) -> pa.RecordBatch:
        block, number = map(np.concatenate, zip(*places))
        size = np.fromiter(map(len, tokens), np.int32, len(tokens)) // np.int32(np.dtype(kind).itemsize)
        order = np.lexsort((number, block))
        groups = np.split(order, np.flatnonzero(np.diff(block[order])) + 1)
        return pa.RecordBatch.from_arrays([
            pa.array([block[g[0]] for g in groups], pa.int64()), pa.array([len(g) for g in groups], pa.int32()),
            pa.array([pack_numbers(number[g]) for g in groups], pa.binary()),
            pa.array([pack_numbers(size[g]) for g in groups], pa.binary()),
            pa.array([b"".join(map(tokens.__getitem__, g.tolist())) for g in groups], pa.binary())],
            names=["block", "n", "numbers", "sizes", "tokens"])

    def reassemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        def unpacked(name: str) -> np.ndarray:
            parts = zip(words.column(name).to_pylist(), words.column("n").to_pylist())
            return np.concatenate([np.zeros(0, np.int32), *(unpack_numbers(part, n) for part, n in parts)])

        order, size = np.argsort(unpacked("numbers")), unpacked("sizes")
        if texts.column("n_words").to_pylist() != [len(order)]:
            raise RuntimeError("the documents changed between two readings; store them first")
        start = (np.cumsum(size, dtype=np.int64) - size)[order]
        size = size[order]
        ids = np.frombuffer(b"".join(words.column("tokens").to_pylist()), kind)
        bounds = np.r_[0, np.cumsum(texts.column("lengths")[0].values.to_numpy())]
        coded = unpack_numbers(texts.column("words")[0].as_py(), int(bounds[-1]))
        ends = [0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            ends.append(ends[-1] + int(size[coded[a:b]].sum()))
        flat = np.empty(ends[-1], np.int32)
        for a, b, first, last in zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:]):
            n = size[coded[a:b]]
            flat[first:last] = ids[np.arange(last - first) + np.repeat(start[coded[a:b]] - np.cumsum(n) + n, n)]
        whole = pa.table({"id": texts.column("ids")[0].values,
                          "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})
        return pa.Table.from_batches(whole.to_batches(max_chunksize=BATCH_ROWS), whole.schema)

    merged = (docs.mapInArrow(distinct_words, "block long, number int, word string")
              .repartition("word").sortWithinPartitions("word")
              .mapInArrow(merge_words, "block long, n int, numbers binary, sizes binary, tokens binary"))
    placed = docs.mapInArrow(
        positions, f"block long, n_words long, ids array<{id_type}>, lengths array<int>, words binary")
    return (placed.groupBy("block").cogroup(merged.groupBy("block"))
            .applyInArrow(reassemble, f"id {id_type}, tokens array<int>")
            .withColumnRenamed("id", id_column))


def decode(encoded: DataFrame, ranks: dict[bytes, int], then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
           columns: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``tokens``; null tokens give null.

    ``then`` turns each decoded batch into one with ``columns`` (a schema string) where it was
    decoded, for uses that need the texts only in passing and would otherwise send them on.
    """
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(pieces)
    names = encoded.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = table.value.__getitem__
        for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, len(b), BATCH_ROWS)):
            decoded = [None if t.values is None else b"".join(map(get, t.values.to_numpy().tolist()))
                       for t in batch.column("tokens")]
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*names, "decoded"])
            yield then(out) if then else out

    return encoded.mapInArrow(join, columns if then else encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
