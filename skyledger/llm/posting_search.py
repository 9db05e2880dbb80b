"""Approximate search for the vectors with the highest inner products, by posting lists.

A sample of the vectors is cut into clusters of equal size. Every vector is
then filed in the list of its nearest centre, and near a border also in those
of the next ones. A graph over the centres, small enough for every task's
memory, finds the lists near a vector or a query. A query reads all lists whose
centre is at most ``reach`` times as far as the nearest one. The reach is set
on the table itself: exact answers of a few hundred queries tell how far their
neighbours' lists lie.

A vector gets one more component, which brings all to the same length; then the
nearest vector is the one with the highest inner product. Equal vectors are
searched once, and their ids are put back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.whitening import same_length
from skyledger.session import staged

#: Vectors of a list on average, up to the number of lists that a task's memory holds; then lists grow.
LIST_ROWS = 256
MOST_LISTS = 16_384

#: Vectors that the centres are learned from, at most.
SAMPLE_ROWS = 16 * MOST_LISTS

#: A vector is filed in up to ``COPIES`` lists, no more than ``BORDER`` times as far as the nearest.
COPIES, BORDER = 4, 1.1

#: Queries answered exactly to set the reach, and the share of their neighbours that it must cover.
TRIAL_QUERIES, TARGET = 256, 0.97

#: Vectors and queries that one task compares.
SHARD_ROWS, QUERY_ROWS = 16_384, 2_048

_LINKS, _BEAM, _PAIRS = 16, 16, 1 << 16


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, x) of the vectors that are neither null nor zero and hold no null or non-finite component."""
    finite = F.forall("x", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    plain = F.transform(vector_column, lambda c: F.when(c == 0, F.abs(c)).otherwise(c))  # no negative zeros
    return vectors.select(F.col(id_column).alias("id"), plain.alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull() & finite & F.exists("x", lambda c: c != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(column), len(numbers) // max(len(column), 1)).astype(float)


def balanced_centres(x: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` clusters of equal size, neighbours in space mostly next to each other."""
    centres, todo = [], [(np.arange(len(x)), count)]
    while todo:
        rows, parts = todo.pop()
        if parts == 1:
            centres.append(x[rows].mean(0))
            continue
        inside = x[rows]
        a, b = inside[0], inside[np.argmax(((inside - inside[0]) ** 2).sum(1))]
        for _ in range(8):  # two means; the cut across their line then makes equal shares
            side = inside @ (b - a) > (b @ b - a @ a) / 2
            if side.all() or not side.any():
                break
            a, b = inside[~side].mean(0), inside[side].mean(0)
        order = np.argsort(inside @ (b - a), kind="stable")
        cut = len(rows) * (parts // 2) // parts
        todo += [(rows[order[cut:]], parts - parts // 2), (rows[order[:cut]], parts // 2)]
    return np.array(centres)


def points(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors brought to the longest one's length, given squared, by one more component."""
    return np.c_[x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))]


@dataclass
class CentreGraph:
    """Centres of the lists, each linked to near ones in different directions; ``longest`` is as for ``points``."""

    centres: np.ndarray
    links: np.ndarray
    longest: float

    @staticmethod
    def build(centres: np.ndarray, longest: float) -> CentreGraph:
        count = len(centres)
        near, own = min(4 * _LINKS, count - 1), np.arange(count)
        links = np.repeat(own[:, None], _LINKS + 2, axis=1)
        links[:, -1], links[:, -2] = np.roll(own, 1), np.roll(own, -1)  # a ring keeps the graph connected
        square = (centres ** 2).sum(1)
        for at in range(0, count if near else 0, 256):
            block = own[at:at + 256]
            apart = square - 2 * centres[block] @ centres.T
            apart[np.arange(len(block)), block] = np.inf
            nearest = np.argpartition(apart, near - 1, axis=1)[:, :near]
            nearest = np.take_along_axis(nearest, np.argsort(np.take_along_axis(apart, nearest, 1), axis=1), 1)
            there = centres[nearest]
            to_block = ((there - centres[block][:, None]) ** 2).sum(2)
            between = (there ** 2).sum(2)[:, :, None] + (there ** 2).sum(2)[:, None] - 2 * there @ there.transpose(0, 2, 1)
            kept, used = np.zeros(nearest.shape, bool), np.zeros(len(block), int)
            for k in range(near):  # skip a centre that is nearer to a linked one
                fresh = (~kept | (between[:, k] > to_block[:, k, None])).all(1) & (used < _LINKS)
                kept[fresh, k] = True
                links[block[fresh], used[fresh]] = nearest[fresh, k]
                used += fresh
        return CentreGraph(centres, links, longest)

    def aims(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the same length, for which the nearest point has the highest inner product."""
        return np.c_[queries * np.sqrt(self.longest / (queries * queries).sum(1))[:, None], np.zeros(len(queries))]

    def search(self, targets: np.ndarray, reach: float, fewest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of (target number, list, distance as a multiple of the nearest), for all lists within reach.

        From a few entries, the search follows the links of every centre that
        is within reach or among the nearest so far. A target gets at least the
        ``fewest`` nearest lists.
        """
        count = len(self.centres)
        for first in range(0, len(targets), step := max((1 << 22) // count, 1)):
            block = targets[first:first + step]
            apart = np.full((len(block), count), np.inf)
            followed = np.zeros(apart.shape, bool)
            wanted = np.zeros(apart.shape, bool)
            wanted[:, ::max(count // _BEAM, 1)] = True
            while wanted.any():
                row, centre = np.nonzero(wanted)
                for at in range(0, len(row), _PAIRS):
                    r, c = row[at:at + _PAIRS], centre[at:at + _PAIRS]
                    apart[r, c] = np.sqrt(((block[r] - self.centres[c]) ** 2).sum(1))
                bound = np.maximum(reach * apart.min(1), np.partition(apart, min(_BEAM, count) - 1, axis=1)[:, min(_BEAM, count) - 1])
                row, centre = np.nonzero((apart <= bound[:, None]) & ~followed & np.isfinite(apart))
                followed[row, centre] = True
                wanted = np.zeros(apart.shape, bool)
                wanted[np.repeat(row, self.links.shape[1]), self.links[centre].ravel()] = True
                wanted &= np.isinf(apart)
            nearest = np.maximum(apart.min(1), 1e-9 * np.sqrt(self.longest))
            few = min(fewest, count) - 1
            bound = np.maximum(reach * nearest, np.partition(apart, few, axis=1)[:, few])
            row, centre = np.nonzero((apart <= bound[:, None]) & np.isfinite(apart))
            yield first + row, centre, apart[row, centre] / nearest[row]


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """(key, x, ids): every different vector with its smallest ids; more than ``ids`` never come up in an answer."""
    smallest = F.dense_rank().over(Window.partitionBy("x").orderBy("id"))
    return vectors.withColumn("_place", smallest).where(F.col("_place") <= ids).groupBy("x").agg(
        F.sort_array(F.collect_set("id")).alias("ids")).select(F.xxhash64("x").alias("key"), "x", "ids")


def _lists(row: np.ndarray, value: np.ndarray, rows: int) -> pa.ListArray:
    """``value`` by its row, as a column of lists; rows are in order."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value))


def file_vectors(distinct: DataFrame, graph: CentreGraph) -> DataFrame:
    """Add ``lists``: the lists that each vector is filed in."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0))]
            found += [np.array(part) for part in graph.search(points(_matrix(batch.column("x")), graph.longest), BORDER, 1)]
            row, centre, apart = np.concatenate(found, axis=1)
            order = np.lexsort((centre, apart, row))
            row, centre = row[order].astype(int), centre[order].astype(np.int32)
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = place < COPIES
            yield batch.append_column("lists", _lists(row[keep], centre[keep], batch.num_rows))

    ids = distinct.schema["ids"].dataType.simpleString()
    x = distinct.schema["x"].dataType.simpleString()
    return distinct.mapInArrow(assign, f"key long, x {x}, ids {ids}, lists array<int>")


def measured_reach(filed: DataFrame, queries: DataFrame, graph: CentreGraph, k: int) -> float:
    """The least reach that covers ``TARGET`` of the exact ``k`` nearest vectors of some queries."""
    trial = _matrix(queries.orderBy(F.xxhash64("key")).limit(TRIAL_QUERIES).select("x").toArrow().column("x"))
    if not len(trial):
        return 1.0
    aims = graph.aims(trial)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.sqrt(np.maximum((aims ** 2).sum(1)[:, None] + (graph.centres ** 2).sum(1) - 2 * aims @ graph.centres.T, 0))
        apart /= np.maximum(apart.min(1, keepdims=True), 1e-9 * np.sqrt(graph.longest))
        for batch in batches:
            if not batch.num_rows:
                continue
            score = trial @ _matrix(batch.column("x")).T
            best = np.argpartition(-score, min(k, score.shape[1] - 1), axis=1)[:, :k]
            lists = batch.column("lists")
            bounds, flat = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
            needed = np.minimum.reduceat(apart[:, flat], bounds[:-1], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(trial)), best.shape[1])), pa.array(np.take_along_axis(score, best, 1).ravel()),
                 pa.array(np.take_along_axis(needed, best, 1).ravel())], names=["query", "score", "needed"])

    found = filed.select("x", "lists").mapInArrow(nearest, "query long, score double, needed double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "needed"))
    needed = found.withColumn("place", place).where(F.col("place") <= k).select("needed").toArrow().column("needed")
    return float(np.quantile(needed.to_numpy(), TARGET, method="higher")) * (1 + 1e-9)


@dataclass
class Shards:
    """How lists are dealt to tasks: small lists share a shard, a large one is split into parts."""

    shard: np.ndarray
    parts: np.ndarray

    @staticmethod
    def of(sizes: np.ndarray) -> Shards:
        shard, parts, at, held = np.zeros(len(sizes), np.int32), np.ones(len(sizes), np.int32), 0, 0
        for number, size in enumerate(sizes):
            if held and held + size > SHARD_ROWS:
                at, held = at + 1, 0
            shard[number], held = at, held + size
            parts[number] = max(-(-int(size) // SHARD_ROWS), 1)
        return Shards(shard, parts)

    def deal(self, row: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
        """Row number, shard, its parts and the lists in it, for every shard that a row's lists lie in."""
        shard = self.shard[lists]
        order = np.lexsort((lists, shard, row))
        row, shard, lists = row[order], shard[order], lists[order].astype(np.int32)
        first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shard[1:] != shard[:-1])][:len(row)])
        offsets = pa.array(np.r_[first, len(row)].astype(np.int32))
        return row[first], pa.array(shard[first]), pa.array(self.parts[lists[first]]), pa.ListArray.from_arrays(offsets, pa.array(lists))


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best vectors among those in its lists, ties to the smallest id."""
    q, x = _matrix(queries.column("x")), _matrix(vectors.column("x"))
    lists = [table.column("lists").combine_chunks() for table in (queries, vectors)]
    names, at = np.unique(np.concatenate([part.flatten().to_numpy() for part in lists]), return_inverse=True)
    member = [np.zeros((len(part), len(names)), np.float32) for part in lists]
    row = [np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()) for part in lists]
    member[0][row[0], at[:len(row[0])]] = 1
    member[1][row[1], at[len(row[0]):]] = 1
    score = np.where(member[0] @ member[1].T > 0, q @ x.T, -np.inf)
    kth = np.partition(score, max(score.shape[1] - k, 0), axis=1)[:, max(score.shape[1] - k, 0)]
    slack = 1e-12 * np.sqrt((q * q).sum(1) * (x * x).sum(1).max())
    query, found = np.nonzero((score >= (kth - slack)[:, None]) & np.isfinite(score))
    exact = np.concatenate([np.zeros(0)] + [(q[query[a:a + _PAIRS]] * x[found[a:a + _PAIRS]]).sum(1)  # the same in every task
                                            for a in range(0, len(query), _PAIRS)])
    ids = vectors.column("ids").combine_chunks()
    smallest = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
    order = np.lexsort((smallest[found], -exact, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return pa.table({"query": queries.column("key").take(pa.array(query[order])), "score": exact[order],
                     "key": vectors.column("key").take(pa.array(found[order])), "ids": ids.take(pa.array(found[order]))})


def _search(filed: DataFrame, queries: DataFrame, graph: CentreGraph, reach: float, k: int) -> DataFrame:
    """(query, found): the ``k`` best (score, id, key) of each query vector in the lists within reach."""
    sizes = np.zeros(len(graph.centres), np.int64)
    for number, size in filed.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[number] = size
    shards = Shards.of(sizes)
    x, ids = (filed.schema[name].dataType.simpleString() for name in ("x", "ids"))

    def dealt(batch: pa.RecordBatch, row: np.ndarray, lists: np.ndarray, columns: list[str]) -> pa.RecordBatch:
        row, shard, parts, inside = shards.deal(row.astype(int), lists.astype(int))
        taken = [batch.column(name).take(pa.array(row)) for name in columns]
        return pa.RecordBatch.from_arrays([shard, parts, inside, *taken], names=["shard", "parts", "lists", *columns])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lists, _ in graph.search(graph.aims(_matrix(batch.column("x"))), reach, COPIES):
                yield dealt(batch, row, lists, ["key", "x"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            yield dealt(batch, row, lists.flatten().to_numpy(), ["key", "x", "ids"])

    asked = staged(queries.select("key", "x").mapInArrow(ask, f"shard int, parts int, lists array<int>, key long, x {x}"))
    groups = F.broadcast(asked.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("groups")))

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    left = asked.join(groups, "shard").withColumn("group", F.pmod("key", F.col("groups")).cast("int")).withColumn(
        "part", every(F.col("parts")))
    right = (filed.mapInArrow(file, f"shard int, parts int, lists array<int>, key long, x {x}, ids {ids}")
             .join(groups, "shard").withColumn("part", F.pmod("key", F.col("parts")).cast("int"))
             .withColumn("group", every(F.col("groups"))))
    id_type = filed.schema["ids"].dataType.elementType.simpleString()

    def compare(wanted: pa.Table, vectors: pa.Table) -> pa.Table:
        if wanted.num_rows and vectors.num_rows:
            return _best(wanted, vectors, k)
        return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()),
                         "key": pa.array([], pa.int64()), "ids": vectors.column("ids").slice(0, 0)})

    tile = ["shard", "part", "group"]
    found = left.select(*tile, "lists", "key", "x").groupBy(*tile).cogroup(
        right.select(*tile, "lists", "key", "x", "ids").groupBy(*tile)).applyInArrow(
        compare, f"query long, score double, key long, ids array<{id_type}>")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("least"), "ids", "key"))), 1, k)
    rows = F.flatten(F.transform("best", lambda b: F.transform(b["ids"], lambda i: F.struct(
        b["least"].alias("least"), i.alias("id"), b["key"].alias("key")))))
    return found.groupBy("query").agg(best.alias("best")).select("query", F.slice(F.array_sort(rows), 1, k).alias("found"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` highest inner products of each query, ties to the smaller id.

    Both inputs have (id, x), as ``usable_vectors`` gives them, and every query
    is one of the vectors; a query doesn't find its own row. Rows equal in id
    and vector count once. Only vectors of the most frequent length take part.
    A table without vectors gives no rows, and a query with fewer than ``k``
    candidates gets all of them if they are in one list.
    """
    vectors, n, size = same_length(vectors)
    distinct = staged(distinct_vectors(vectors, k + 1))
    asking = staged(queries.where(F.size("x") == size).select("id", "x").distinct().withColumn("key", F.xxhash64("x")))
    different = asking.groupBy("key").agg(F.first("x").alias("x"))
    count, longest = distinct.agg(F.count("*"), F.max(F.aggregate(
        "x", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))).first()
    share = F.pmod(F.hash("key"), F.lit(1 << 20)) < int(min(SAMPLE_ROWS / max(count, 1), 1) * (1 << 20))
    sample = _matrix(distinct.where(share).limit(2 * SAMPLE_ROWS).select("x").toArrow().column("x"))
    sample = points(sample, longest) if len(sample) else np.zeros((1, size + 1))
    lists = min(max(count // LIST_ROWS, 1), MOST_LISTS, len(sample))
    graph = CentreGraph.build(balanced_centres(sample, lists), longest or 1.0)
    filed = staged(file_vectors(distinct, graph))
    answers = staged(_search(filed, different, graph, measured_reach(filed, different, graph, k), k + 1))
    others = F.slice(F.filter("found", lambda f: ~((f["id"] == F.col("id")) & (f["key"] == F.col("key")))), 1, k)
    return asking.join(answers, F.col("key") == F.col("query")).select(
        F.col("id").alias("query_id"), F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("vec_id"), (-F.col("col.least")).alias("score"))
