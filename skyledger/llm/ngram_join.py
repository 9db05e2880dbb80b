"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with the same shingle set are one class and take part once. MinHash
bands tie documents that may be similar into families; a pair at the threshold
shares no band with a probability of about 3 in a million. Within a family all
pairs are compared, in tiles of bounded size: MinHash values are compared a
few at a time, and a pair is dropped as soon as the posterior probability that
it reaches the threshold, given the matches so far and a uniform prior, is
below ``TOLERANCE``. The pairs that are left are verified with their shingles.
A tile returns a row for each document, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import PLAIN_WORDS, mix, pieces, windows
from skyledger.operators.graph import connected_components
from skyledger.session import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6

BANDS, BAND_VALUES = 24, 4
#: MinHash values compared before a pair is judged again.
STEP_VALUES = 16

#: Documents of a family on each side of a tile.
TILE_ROWS = 512

_VALUES = BANDS * BAND_VALUES
_RANDOM = mix(np.arange(1, _VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
_FLIP, _TURN = (_RANDOM >> np.uint64(32)).astype(np.uint32), _RANDOM.astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. Fewer words, but not none, are one shingle."""
    for piece in pieces(texts, PLAIN_WORDS):
        at, hashes = windows(piece, size)
        bounds = np.searchsorted(at, piece.bounds)
        for i in range(piece.last - piece.first):
            words = piece.hashes[piece.bounds[i]:piece.bounds[i + 1]]
            if 0 < len(words) < size:
                yield mix(np.array([np.bitwise_xor.reduce(mix(words + np.arange(len(words), dtype=np.uint64)))]))
            else:
                yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of many hash functions."""
    out = np.full(_VALUES, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(shingles), 2048):
        low = shingles[k:k + 2048].astype(np.uint32)
        np.minimum(out, ((low ^ _FLIP) * _TURN).min(1), out=out)
    return out


def least_matches(values: int, threshold: float, tolerance: float) -> int:
    """Matches among so many values below which a pair is dropped.

    With a uniform prior, the chance that the similarity is at least t after m
    of n matches is that of at most m successes in n + 1 trials of chance t.
    """
    chance = 0.0
    for m in range(values + 1):
        chance += comb(values + 1, m) * threshold ** m * (1 - threshold) ** (values + 1 - m)
        if chance >= tolerance:
            return m
    return values


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], left_hash: np.ndarray, right_hash: np.ndarray,
                  threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """A matrix that says which pairs of shingle sets reach the threshold."""
    a, b = np.divmod(np.arange(len(left) * len(right)), len(right))
    matches = np.zeros(len(a), np.int16)
    for k in range(0, _VALUES, STEP_VALUES):
        for v in range(k, k + STEP_VALUES):
            matches += left_hash[a, v] == right_hash[b, v]
        keep = matches >= least_matches(k + STEP_VALUES, threshold, tolerance)
        a, b, matches = a[keep], b[keep], matches[keep]
    similar = np.zeros((len(left), len(right)), bool)
    if not len(a):
        return similar
    sizes = np.array([len(s) for s in right])
    all_right, starts = np.concatenate(right), np.cumsum(sizes) - sizes
    known, code = np.unique(all_right, return_inverse=True)
    for i in np.unique(a):
        partners = b[a == i]
        at = np.minimum(np.searchsorted(known, left[i]), len(known) - 1)
        mine = np.zeros(len(known), np.int32)
        mine[at[known[at] == left[i]]] = 1
        if 4 * len(partners) > len(right):
            shared = np.add.reduceat(mine[code], starts)[partners]
        else:
            shared = np.array([mine[code[starts[p]:starts[p] + sizes[p]]].sum() for p in partners])
        similar[i, partners] = shared >= threshold * (len(left[i]) + sizes[partners] - shared) - 1e-9
    return similar


def _compare(threshold: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Links of each document with those of the other side, and the smallest id it is tied to in this tile."""
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]
        values = np.array([minhash(s) for s in sets])
        first = tile.column("chunk").to_numpy() == tile.column("low")[0].as_py()
        one_side = tile.column("low")[0] == tile.column("high")[0]
        a, b = np.flatnonzero(first), np.flatnonzero(first if one_side else ~first)
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        if len(a) and len(b):
            similar = similar_pairs([sets[i] for i in a], [sets[i] for i in b], values[a], values[b], threshold)
            if one_side:
                np.fill_diagonal(similar, False)
            links[a] += similar @ copies[b]
            if not one_side:
                links[b] += similar.T @ copies[a]
            while True:  # pass the smallest id along the links until nothing changes
                new = root.copy()
                new[a] = np.minimum(new[a], np.where(similar, new[b], np.iinfo(np.int64).max).min(1))
                new[b] = np.minimum(new[b], np.where(similar, new[a][:, None], np.iinfo(np.int64).max).min(0))
                if (new == root).all():
                    break
                root = new
        return pa.table({"id": ids, "links": links, "root": root})

    return compare


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", threshold: float = THRESHOLD,
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """(id, class_id, n_links) for every document: the smallest id it is tied to, and how many documents are similar.

    Words are lower-case runs of letters and digits. A document without words
    (or with a null text) has no links and is a class of its own. Rows that share
    an id count as one document in classes. A row without an id has neither class nor links.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), "text")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands = [], []
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles):
                    keys.append(shingles.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(shingles)).tobytes())
                    values = minhash(shingles).reshape(BANDS, BAND_VALUES).astype(np.uint64)
                    band = np.arange(BANDS, dtype=np.uint64)
                    for v in range(BAND_VALUES):
                        band = mix(band ^ values[:, v])
                    bands.append(band.view(np.int64))
                else:
                    keys.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], names=["id", "key", "bands"])

    prints = staged(docs.mapInArrow(fingerprint, "id long, key binary, bands array<long>"))
    classes = prints.where("key is not null and id is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
    classes = staged(classes)

    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    maybe = banded.join(shared, "band").where("first != least").select("first", "least").distinct()
    families = staged(connected_components(maybe, "first", "least"))
    sizes = families.groupBy("component").agg(((F.count(F.lit(1)) - 1) / TILE_ROWS + 1).cast("int").alias("chunks"))
    members = families.join(sizes, "component").join(classes.select("first", "copies"), F.col("node") == F.col("first"))
    members = members.select(F.col("node").alias("id"), "component", "copies", "chunks",
                             F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int").alias("chunk"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            columns = [*(batch.column(c) for c in ("id", "component", "copies", "chunks", "chunk")), sets]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "copies", "chunks", "chunk", "shingles"])

    tiles = docs.join(members, "id").mapInArrow(
        shingle, "id long, component long, copies long, chunks int, chunk int, shingles binary")
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "id", "component", "copies", "chunk", "shingles", F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"))
    compared = staged(tiles.groupBy("component", "low", "high").applyInArrow(
        _compare(threshold), "id long, links long, root long"))

    tied = connected_components(compared.where("id != root"), "id", "root")
    links = compared.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    found = (classes.select("key", "first", "copies").join(links, "first", "left")
             .join(tied.withColumnRenamed("node", "first"), "first", "left")
             .select("key", F.coalesce("component", "first").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return prints.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_column), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0).cast("long"))).alias("n_links"))
