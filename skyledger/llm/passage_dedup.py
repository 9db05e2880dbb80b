"""Remove passages that an earlier document already has.

A window is ``size`` consecutive words of one document. A word goes when a
window over it also begins in a document with a smaller id.

Two passes find these windows. The first counts windows in a count-min
sketch: each batch of documents sends the cells it hits, by regions of the
sketch, and each region is merged by adding up its cells. Neighbouring
windows share a key (the smallest hash among the shorter word runs inside
them), so the sketch takes about a quarter of the insertions, and a window's
estimate is never below its true count. The second pass groups exactly those
windows whose estimate is two or more, so none is lost.

The merged sketch says, by one bit a cell, whether the cell was hit twice. Its
size is fixed by ``cells``; beyond that many keys more windows go to the exact
pass, which stays an ordinary distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import EXACT_WORDS, Piece, covered, pieces, windows
from skyledger.session import checkpoint_root

#: Words a window has, and words of the runs whose smallest hash stands for it in the sketch.
WINDOW_WORDS = 13
KEY_WORDS = 7

#: Rows of the sketch, cells of a row, cells merged by one group and cells sent as one row of 16-bit numbers.
SKETCH_ROWS = 2
SKETCH_CELLS = 1 << 27
REGION_CELLS = 1 << 21
PART_CELLS = 1 << 16


def _window_keys(piece: Piece, size: int, key_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows' first words and hashes, and the sketch key of each window."""
    at, hashes = windows(piece, size)
    runs_at, runs = windows(piece, min(key_size, size))
    if not len(at):
        return at, hashes, hashes
    by_word = np.full(len(piece.hashes), np.iinfo(np.uint64).max, np.uint64)
    by_word[runs_at] = runs
    least = by_word[at]
    for k in range(1, size - min(key_size, size) + 1):
        np.minimum(least, by_word[at + k], out=least)
    return at, hashes, least


def _cell(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell that each key has in one row of the sketch."""
    return ((keys >> np.uint64(32 * row)) & np.uint64(cells - 1)).astype(np.int64)


def repeated_cells(documents: DataFrame, size: int, cells: int) -> np.ndarray:
    """The merged sketch, a row each: one bit for each cell says whether it was hit at least twice."""
    region_cells, part_cells = min(REGION_CELLS, cells), min(PART_CELLS, cells)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            for piece in pieces(batch.column("text"), EXACT_WORDS):
                at, _, least = _window_keys(piece, size, KEY_WORDS)
                if len(at):  # windows that follow each other in one text count their common key once
                    text = np.searchsorted(piece.bounds, at, side="right")
                    keys.append(least[np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]])
            all_keys = np.concatenate(keys)
            for row in range(SKETCH_ROWS):
                cell = np.sort(_cell(all_keys, row, cells)) + row * cells
                keep = np.ones(len(cell), bool)
                keep[2:] = cell[2:] != cell[:-2]  # two hits say as much as more
                cell = cell[keep]
                bounds = np.flatnonzero(np.diff(cell // part_cells, prepend=-1, append=-1))
                low = (cell % part_cells).astype(np.uint16)
                first = cell[bounds[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(first // region_cells), pa.array(first % region_cells // part_cells),
                    pa.array([low[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    names=["region", "part", "hits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(region_cells, np.int64)
        for batch in batches:
            low = batch.column("hits").to_pylist()
            part = np.repeat(batch.column("part").to_numpy(), [len(x) // 2 for x in low])
            cell = part * part_cells + np.frombuffer(b"".join(low), np.uint16)
            count += np.bincount(cell, minlength=region_cells)
            region = batch.column("region")[:1]
        yield pa.RecordBatch.from_arrays(
            [region, pa.array([np.packbits(count >= 2).tobytes()], pa.binary())], names=["region", "bits"])

    merged = (documents.mapInArrow(hits, "region long, part long, hits binary")
              .groupBy("region").applyInArrow(merge, "region long, bits binary"))
    bits = np.zeros((SKETCH_ROWS * cells // region_cells, region_cells // 8), np.uint8)
    for region, found in merged.collect():  # at most SKETCH_ROWS * cells bits
        bits[region] = np.frombuffer(found, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", size: int = WINDOW_WORDS,
                             cells: int = SKETCH_CELLS) -> DataFrame:
    """(id, text, n_words, n_removed): each document's words that stay, joined by one space.

    Words are runs of anything but ASCII white space. A null text has no words.
    A document without an id never loses words and takes none from others. Rows
    that share an id are one document for the comparison and stay separate rows.
    ``cells`` is a power of two.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(docs.where("id is not null"), size, cells))

    def estimated_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            for piece in pieces(batch.column("text"), EXACT_WORDS):
                at, hashes, keys = _window_keys(piece, size, KEY_WORDS)
                hit = np.arange(len(at))
                for row in range(SKETCH_ROWS):
                    cell = _cell(keys[hit], row, cells)
                    hit = hit[(bits[row][cell >> 3] << (cell & 7).astype(np.uint8)) & 0x80 > 0]
                text = np.searchsorted(piece.bounds, at[hit], side="right") - 1 + piece.first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text)), pa.array(hashes[hit].view(np.int64))], names=["id", "w"])

    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.where("id is not null").mapInArrow(estimated_repeated, f"id {id_type}, w long")
    shared = found.groupBy("w").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = (found.join(shared.select("w", "first"), "w").where("id > first")
             .groupBy("id").agg(F.collect_set("w").alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch.column("gone")
            kept, n_words, n_removed = [], [], []
            for piece in pieces(batch.column("text"), EXACT_WORDS):
                at, hashes = windows(piece, size)
                text_at = np.searchsorted(at, piece.bounds)
                raw = piece.data.tobytes()
                for i in range(piece.last - piece.first):
                    words = raw[piece.offsets[i]:piece.offsets[i + 1]].split()
                    n_words.append(len(words))
                    mine = gone[piece.first + i]
                    if mine.is_valid:
                        a, b = text_at[i], text_at[i + 1]
                        hit = np.isin(hashes[a:b].view(np.int64), mine.values.to_numpy())
                        out = covered(at[a:b][hit] - piece.bounds[i], size, len(words))
                        words = [w for w, x in zip(words, out.tolist()) if not x]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["id", "text", "n_words", "n_removed"])

    return (docs.join(later, "id", "left").select("id", "text", "gone")
            .mapInArrow(cut, f"id {id_type}, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_column))
