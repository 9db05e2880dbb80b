"""How the filters of a corpus interact: what each removes in every order of applying them.

Every document becomes one 32-bit word. Bit s is set if the document survives
the subset s of the five filters. Sums of single bits over many words
(positional popcounts, by carry-save addition) give the number of survivors of
every subset, for each part of the corpus and each label. All orders, steps
and shares follow from these 32 numbers, so documents are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import staged

#: Filters by letter. A document fails one that has too few words (A), too few different words (B), too many
#: capital letters (C), symbols of markup or code (D), or the text of a document with a smaller id (E).
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
_REPEATED = 1 << FILTERS.index("E")

#: The survival word of each set of failed filters.
WORDS = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)],
                 np.uint32)

#: All orders of the filters, and the subsets applied before and after each of their steps.
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_STEP_FILTER = np.array([FILTERS.index(letter) for order in ORDERS for letter in order])
_AFTER = np.cumsum(1 << _STEP_FILTER.reshape(len(ORDERS), -1), axis=1).ravel()
_BEFORE = _AFTER - (1 << _STEP_FILTER)

COUNTS = ("documents", "good", "toxic")
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails. Words are separated by ASCII white space."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {"A": n_words < 100, "B": n_distinct.cast("long") * 100 < n_words.cast("long") * 80,
              "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 10, "D": text.rlike(r"[#$%&*|]")}
    bits = [F.when(fails, F.lit(1 << FILTERS.index(letter))).otherwise(F.lit(0)) for letter, fails in failed.items()]
    return sum(bits[1:], bits[0])


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) of each document: its language, bits of the filters it fails, and its labels.

    A null text counts as empty and a null language as the empty one. A null
    id counts as larger than all others. Of repeated labels of a document, one
    that is set is enough; documents without labels are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    judged = staged(documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest")))
    first = judged.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first_id"))
    marked = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeated = F.when(F.col("of").isNull(), F.lit(_REPEATED)).otherwise(F.lit(0))
    return (judged.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .join(marked, F.col("doc_id") == F.col("labelled_id"), "left")
            .select("part", (F.col("failed") + repeated).alias("failed"),
                    *(F.coalesce(label, F.lit(0)).alias(label) for label in ("good", "toxic"))))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Full adders take three words of one weight to a sum word of that weight
    and a carry word of twice the weight, for all 32 positions at once.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * n:]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        part = parts.indices.to_numpy()
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(len(parts.dictionary) + 1))
        words = WORDS[batch.column("failed").to_numpy()][order]
        marks = [batch.column(label).to_numpy()[order] == 1 for label in ("good", "toxic")]
        counts = np.array([[positional_popcount(w) for w in (words[a:b], *(words[a:b][m[a:b]] for m in marks))]
                           for a, b in zip(bounds[:-1], bounds[1:])], np.int64).reshape(-1, len(COUNTS), SUBSETS)
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary.take(pa.array(np.repeat(np.arange(len(counts)), SUBSETS))),
             pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(counts))),
             *(pa.array(counts[:, n].ravel()) for n in range(len(COUNTS)))], names=["part", "subset", *COUNTS])


def subset_survivors(failed: DataFrame) -> DataFrame:
    """(part, subset, documents, good, toxic): documents surviving each of the 32 sets of filters, by bits."""
    counted = failed.select("part", "failed", "good", "toxic").mapInArrow(
        _count_batches, "part string, subset int, documents long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(name).alias(name) for name in COUNTS))


def _order_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            kept, good, toxic = (np.array(batch.column(name)[row].as_py(), np.int64) for name in COUNTS)
            removed = kept[_BEFORE] - kept[_AFTER]
            failing = kept[0] - kept[1 << _STEP_FILTER]
            only = kept[(SUBSETS - 1) - (1 << _STEP_FILTER)] - kept[SUBSETS - 1]
            total = np.bincount(_STEP_FILTER, weights=removed).astype(np.int64)
            steps = len(FILTERS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("part")[row].as_py()] * len(_AFTER), pa.string()),
                 pa.array(np.repeat(ORDERS, steps).tolist(), pa.string()),
                 pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))),
                 *map(pa.array, (kept[_AFTER], removed, failing - removed, only, good[_BEFORE] - good[_AFTER],
                                 toxic[_BEFORE] - toxic[_AFTER], total[_STEP_FILTER]))],
                names=[field.split()[0] for field in RESULT.split(", ")])


def filter_orders(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the survivors of all subsets.

    ``removed`` goes at this step; ``redundant`` fails the step's filter but
    went earlier; ``unique_fails`` fails no other filter; ``shapley`` is what
    the filter removes, summed over all orders. An empty corpus has no parts
    and gives no rows.
    """
    by_subset = F.array_sort(F.collect_list(F.struct("subset", *COUNTS)))
    table = survivors.groupBy("part").agg(by_subset.alias("counts"))
    return table.select("part", *(F.col(f"counts.{name}").alias(name) for name in COUNTS)).mapInArrow(
        _order_batches, RESULT)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them (see ``filter_orders``)."""
    return filter_orders(subset_survivors(failures(documents, labels)))
