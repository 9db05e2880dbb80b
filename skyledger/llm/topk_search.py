"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Candidates are dealt into blocks. A block keeps, for every dimension, the list
of its vectors sorted by that component. All queries of a block read the lists
from both ends at growing depth, because a negative query component prefers
small values. Vectors that come up are scored in full. The components at the
present depth bound the score of any vector not yet seen; once a query's k-th
best score is above its bound, the query stops. The blocks' answers are merged
by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries.
CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048

#: List depth of the first round; every round goes twice as deep.
FIRST_DEPTH = 16


def whole_components(vectors: DataFrame, scale: int = 64, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """(id, v): components times ``scale``, rounded down. Vectors that are null or hold null or non-finite parts go."""
    x = F.transform(vector_column, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector_column).isNotNull() & F.col(id_column).isNotNull()).where(finite).select(
        F.col(id_column).alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    v = table.column("v").combine_chunks()
    return table.column("id").to_numpy(), v.flatten().to_numpy().reshape(len(v), -1)


def threshold_search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, score) of each query's k best vectors but itself, ties to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    ids, x = ids[by_id], x[by_id]
    if len(x) and np.abs(x).max() * max(np.abs(queries).max(), 1) * x.shape[1] < 2 ** 53:
        x, queries = x.astype(np.float64), queries.astype(np.float64)  # still exact, and faster to multiply
    n = len(x)
    lists = np.argsort(x, axis=0, kind="stable")
    rank = np.empty_like(lists)
    np.put_along_axis(rank, lists, np.arange(n)[:, None], axis=0)
    seen_at = np.minimum(rank, n - 1 - rank).min(1) if x.shape[1] else np.zeros(n, np.int64)
    order = np.argsort(seen_at, kind="stable")  # vectors as they come up
    depth_of = seen_at[order]
    least = -(2 ** 62)  # below any score, and safe to negate
    top_score = np.full((len(queries), k), least, np.int64)
    top_row = np.full((len(queries), k), n, np.int64)
    live, done, depth = np.arange(len(queries)), 0, FIRST_DEPTH
    while len(live) and done < n:
        upto = int(np.searchsorted(depth_of, depth, side="left"))
        rows = np.sort(order[done:upto])
        score = (queries[live] @ x[rows].T).astype(np.int64)
        own = np.searchsorted(ids[rows], query_ids[live])
        for shift in range(int(np.unique(ids[rows], return_counts=True)[1].max(initial=0))):  # ids may repeat
            at = np.minimum(own + shift, len(rows) - 1)
            hit = ids[rows[at]] == query_ids[live]
            score[np.flatnonzero(hit), at[hit]] = least
        score = np.c_[top_score[live], score]
        row = np.c_[top_row[live], np.broadcast_to(rows, (len(live), len(rows)))]
        if score.shape[1] > 4 * k:  # drop what is below the k-th score before sorting ties
            kth = np.partition(score, -k, axis=1)[:, -k]
            keep = int((score >= kth[:, None]).sum(1).max())
            part = np.argpartition(-score, min(keep, score.shape[1] - 1), axis=1)[:, :keep]
            score, row = np.take_along_axis(score, part, 1), np.take_along_axis(row, part, 1)
        best = np.lexsort((row, -score), axis=1)[:, :k]
        top_score[live], top_row[live] = np.take_along_axis(score, best, 1), np.take_along_axis(row, best, 1)
        done = upto
        if 2 * depth < n:
            high = x[lists[n - 1 - depth], np.arange(x.shape[1])]
            low = x[lists[depth], np.arange(x.shape[1])]
            bound = np.maximum(queries[live], 0) @ high + np.minimum(queries[live], 0) @ low
            live = live[top_score[live, -1] <= bound]
        depth *= 2
    query, place = np.nonzero(top_score > least)
    return query, ids[top_row[query, place]], top_score[query, place]


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner products of each query, exactly.

    Both inputs have (id, v), as ``whole_components`` gives them. A query
    doesn't find rows with its own id; vectors of another length aren't compared.
    """
    n_candidates, n_queries = candidates.count(), queries.count()
    blocks, groups = n_candidates // CANDIDATE_ROWS + 1, n_queries // QUERY_ROWS + 1
    key = F.xxhash64("id", "v")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = candidates.select("id", "v", F.size("v").alias("dims"), F.pmod(key, F.lit(blocks)).alias("block"),
                             every(groups).alias("group"))
    right = queries.select("id", "v", F.size("v").alias("dims"), F.pmod(key, F.lit(groups)).alias("group"),
                           every(blocks).alias("block"))

    def search(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        if not vectors.num_rows or not wanted.num_rows:
            query = found = score = np.zeros(0, np.int64)
        else:
            ids, x = _matrix(vectors)
            query_ids, q = _matrix(wanted)
            query, found, score = threshold_search(ids, x, query_ids, q, k)
            query = query_ids[query]
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    keys = ["block", "group", "dims"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
