"""Count the tokens of every document, splicing huge ones from overlapping chunks.

A document of up to ``chunk`` characters is encoded word by word, each distinct
word of many documents once. A longer one is encoded in chunks that overlap. Where both encodings of an overlap begin a
token right behind white space, they agree for good: this tokenizer splits at
white space before it merges, so nothing on one side of such a place can
change the tokens on the other. The chunks are spliced there. An overlap
without such a place is widened, up to the last splice, and if that doesn't
help, the chunk itself grows. Memory follows the chunk, not the document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200

#: Characters of text whose new words are encoded by one call of the tokenizer.
BATCH_CHARS = 1_000_000

#: Characters of words whose counts a task remembers before it starts afresh.
KNOWN_CHARS = 4_000_000

WHITE_SPACE = " \t\n\r\v\f"


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, made once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return Tokenizer.from_str(definition)


def count_long_text(text: str, encode: Callable[[str], Encoding], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text from overlapping chunks, each encoded by itself."""
    count, begin, end = 0, 0, min(chunk, len(text))
    left, left_at, first = encode(text[:end]), 0, 0  # the chunk, where it starts, and its first token that counts
    while end < len(text):
        lap, size = overlap, max(chunk, end - begin)
        while True:
            start = max(end - lap, begin)
            right = encode(text[start:end + size])
            splice = _common_boundary(text, left, left_at, right, start, begin, end)
            if splice or start == begin:
                break
            lap *= 2
        if splice:
            begin, before, after = splice
            count += before - first
            first = after
        else:  # the new chunk begins at the last splice, and takes the old one's place
            first = 0
        left, left_at, end = right, start, min(end + size, len(text))
    return count + len(left) - first


def _common_boundary(text: str, left: Encoding, left_at: int, right: Encoding, right_at: int, begin: int,
                     end: int) -> tuple[int, int, int] | None:
    """The last place in an overlap where both chunks begin a token behind white space, and those tokens' numbers."""
    for at in range(end - 1, max(right_at, begin), -1):
        if text[at - 1] in WHITE_SPACE and text[at] not in WHITE_SPACE:
            before, after = left.char_to_token(at - left_at), right.char_to_token(at - right_at)
            if before is not None and after is not None and (
                    left.token_to_chars(before)[0] + left_at == right.token_to_chars(after)[0] + right_at == at):
                return at, before, after
    return None


class WordCounts:
    """Tokens of texts, added up from those of their words.

    Spaces and line breaks are safe places to cut, and most words have been seen before.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}
        self.chars = 0

    def count(self, texts: list[str]) -> list[int]:
        if self.chars > KNOWN_CHARS:
            self.known.clear()
            self.chars = 0
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words) - self.known.keys())
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, found)))
        self.chars += sum(map(len, new))
        return [sum(map(self.known.__getitem__, own)) for own in words]


def count_tokens(documents: DataFrame, tokenizer_file: str, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add n_tokens, the number of tokens the tokenizers library gives for ``text``.

    No begin, end or padding tokens are added; special strings inside a text
    count as the library takes them by default. A null or empty text has none.
    ``tokenizer_file`` is read where the query is planned, not by the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    names = documents.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)

        def encode(text: str) -> Encoding:
            return tokenizer.encode(text, add_special_tokens=False)

        words = WordCounts(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = np.zeros(len(texts), np.int64)
            waiting: list[int] = []
            chars = 0
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    counts[i] = count_long_text(text, encode, chunk, overlap)
                    continue
                waiting.append(i)
                chars += len(text)
                if chars > BATCH_CHARS:
                    counts[waiting] = words.count([texts[k] for k in waiting])
                    waiting, chars = [], 0
            counts[waiting] = words.count([texts[k] for k in waiting])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], names=[*names, "n_tokens"])

    return documents.mapInArrow(count, documents.withColumn("n_tokens", F.lit(0).cast("long")).schema)
