"""Words of many UTF-8 texts at once, as 64-bit hashes in NumPy arrays.

An Arrow column holds its texts in one byte buffer. A 256-entry table folds
each byte (0 marks a separator), and every word's hash comes from prefix sums
over that buffer, so no text is turned into Python strings. Two different
words share a 64-bit hash with a probability of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def fold_table(lower: bool, letters_and_digits: bool) -> np.ndarray:
    """Byte folding: white space separates words, or everything but ASCII letters, digits and non-ASCII."""
    fold = np.arange(256, dtype=np.uint8)
    fold[0] = 0xFF  # a NUL belongs to a word; the byte FF never occurs in UTF-8
    if lower:
        fold[65:91] += 32
    if letters_and_digits:
        keep = np.zeros(256, bool)
        keep[48:58] = keep[65:91] = keep[97:123] = keep[128:] = True
        fold[~keep] = 0
    else:
        fold[[9, 10, 11, 12, 13, 32]] = 0
    return fold


EXACT_WORDS = fold_table(lower=False, letters_and_digits=False)
LOWER_WORDS = fold_table(lower=True, letters_and_digits=False)
PLAIN_WORDS = fold_table(lower=True, letters_and_digits=True)


@dataclass
class Piece:
    """Consecutive texts ``first`` to ``last`` (exclusive) of a column and their words.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``first + i`` are those numbered ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


class _Powers:
    """Powers of an odd number modulo 2^64, extended when a longer piece comes."""

    def __init__(self, base: int) -> None:
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, PIECE_BYTES + (PIECE_BYTES >> 2)), self.base)
            steps[0] = 1
            self.values = np.cumprod(steps)
        return self.values[:n]


_up, _down = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at.astype(np.int64)


def pieces(texts: pa.Array, fold: np.ndarray, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a string column into pieces of whole texts and find their words."""
    data, offsets = text_buffers(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield _piece(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], fold)
        first = last


def _piece(first: int, last: int, data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> Piece:
    n = len(data)
    folded = fold[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = folded != 0
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < n]  # a text's first byte begins a word even right after another text
    begins[edges] = inside[1:-1][edges]
    before = edges[edges > 0] - 1
    ends[before] = inside[1:-1][before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(folded * _up.upto(n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _down.upto(n)[start])
    return Piece(first, last, data, offsets, hashes, start, end, np.searchsorted(start, offsets))


def windows(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that begin a window of ``size`` words of one text, and the windows' hashes."""
    n = len(piece.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = piece.hashes
    rolled = h[:n - size + 1].copy()
    for k in range(1, size):
        rolled = rolled * _STEP + h[k:n - size + 1 + k]
    left = np.repeat(piece.bounds[1:], np.diff(piece.bounds))[:n - size + 1] - np.arange(n - size + 1)
    at = np.flatnonzero(left >= size)
    return at, mix(rolled[at])


def covered(at: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window beginning at one of the words ``at``."""
    change = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + size, minlength=n + 1)[:n + 1]
    return np.cumsum(change)[:n] > 0


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers byte by byte place; most are small."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd"), np.uint8)
    return places.reshape(4, n).T.copy().view(np.int32).reshape(-1)
