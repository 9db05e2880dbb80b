"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are held in whole steps, so that their sums and means are exact. Their
centred scatter matrix, summed by Spark, is factored by a pivoted Cholesky
decomposition. One-sided Jacobi rotations then make the columns of the
triangular factor orthogonal: their squared norms are the scatter's
eigenvalues, the normalised columns its eigenvectors. The scatter matrix is
never formed again from the factor, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps

#: Steps beyond this size would lose digits as doubles.
_LARGEST_STEP = 2.0 ** 53

#: Numbers of a batch that are centred together.
_SLICE = 1 << 20


@dataclass
class Whitening:
    """Means and components of ``n`` vectors.

    ``mean`` is ``base`` (whole steps) plus ``rest / n``, exactly. Row k of
    ``components`` is the unit eigenvector of the k-th largest eigenvalue.
    """

    n: int
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base).astype(float) - self.rest / self.n


def in_steps(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000, id_column: str = "vec_id",
             vector_column: str = "embedding") -> DataFrame:
    """(id, x): each component c as the whole number floor(scale * c) + shift.

    Vectors are left out if they are null, or hold a null or non-finite
    component or one beyond 2^53 steps, which double precision can't hold.
    """
    def steps(c: Column) -> Column:
        c = c.cast("double") * scale
        return F.when(~F.isnan(c) & (F.abs(c) < _LARGEST_STEP), F.floor(c) + F.lit(shift).cast("long"))

    return vectors.select(F.col(id_column).alias("id"), F.transform(vector_column, steps).alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda x: x.isNotNull()))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = scatter, triangular in the order of its pivots, with a column per rank."""
    size = len(scatter)
    left, factor = np.diag(scatter).copy(), np.zeros((size, size))
    least = size * _EPS * max(left.max(initial=0.0), 0.0)
    open_rows = np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, left, -np.inf)))
        if left[pivot] <= least:
            return factor[:, :k]
        open_rows[pivot] = False
        root = np.sqrt(left[pivot])
        rest = scatter[open_rows, pivot] - factor[open_rows, :k] @ factor[pivot, :k]
        factor[pivot, k], factor[open_rows, k] = root, rest / root
        left[open_rows] -= factor[open_rows, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each round turns disjoint pairs at once, as in a tournament."""
    columns = factor.T.copy()
    count = len(columns)
    players = np.arange(count + count % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(players) - 1):
            p, q = players[:len(players) // 2], players[len(players) // 2:][::-1]
            p, q = p[(p < count) & (q < count)], q[(p < count) & (q < count)]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turn = np.abs(ab) > _EPS * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                a, b, p, q = a[turn], b[turn], p[turn], q[turn]
                zeta = (bb[turn] - aa[turn]) / (2 * ab[turn])
                tan = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cos = (1 / np.hypot(1.0, tan))[:, None]
                sin = cos * tan[:, None]
                columns[p], columns[q] = cos * a - sin * b, sin * a + cos * b
            players[1:] = np.roll(players[1:], 1)
        if not turned:
            break
    return columns.T


def _matrix(column: pa.Array) -> np.ndarray:
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(column), len(numbers) // max(len(column), 1))


def _summed_products(vectors: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of ``rows(x)`` with itself; a partition gives one matrix."""
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("x"))
            step = max(_SLICE // max(x.shape[1], 1), 1)
            for at in range(0, len(x), step):
                part = rows(x[at:at + step])
                total += part.T @ part
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "s"])

    sums = vectors.select("x").mapInArrow(products, "i long, j long, s double").groupBy("i", "j").agg(
        F.sum("s").alias("s")).toArrow()
    out = np.zeros((size, size))
    i, j, s = (sums.column(name).to_numpy() for name in ("i", "j", "s"))
    out[i, j] = out[j, i] = s
    return out


def same_length(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The vectors of the most frequent length (of equally frequent ones, the longest), their number and length."""
    lengths = vectors.groupBy(F.size("x").alias("size")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    n, size = (top["count"], top["size"]) if top else (0, 0)
    return vectors.where(F.size("x") == size), n, size


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """Learn up to ``most`` components from all vectors of (id, x), as ``in_steps`` gives them.

    Directions without variance have no component. Repeated vectors count as
    often as they occur.
    """
    vectors, n, size = same_length(vectors)
    sums = [0] * size
    for place, total in vectors.select(F.posexplode("x")).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(20,0)"))).collect():
        sums[place] = int(total)
    base = np.array([total // n for total in sums], np.int64) if n else np.zeros(size, np.int64)
    rest = np.array([total % n for total in sums], float) if n else np.zeros(size)
    model = Whitening(n, base, rest, np.zeros((0, size)), np.zeros(0), np.zeros(0))
    if not n or not size:
        return model
    scatter = _summed_products(vectors, size, model.centred)
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((columns * columns).sum(0))
    order = np.argsort(-norms, kind="stable")[:most]
    model.components = (columns[:, order] / norms[order]).T
    model.eigenvalues = norms[order] ** 2 / n
    model.explained = norms[order] ** 2 / max(np.trace(scatter), np.finfo(float).tiny)
    if len(order):
        covariance = _summed_products(vectors, len(order), model.whitened) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(order))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) of each vector of (id, x) that has the model's length.

    ``deviation`` is the exact squared distance to the mean in units of 1 / n
    steps, null where it exceeds 64 bits.
    """
    id_type = vectors.schema["id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            far = (model.centred(x) ** 2).sum(1) * float(model.n) ** 2 > 0.999 * 2.0 ** 63
            apart = np.where(far[:, None], 0, x - model.base) * model.n - np.where(far[:, None], 0, model.rest.astype(np.int64))
            white = model.whitened(x)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((apart * apart).sum(1), mask=far),
                 pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], names=["id", "deviation", "whitened"])

    return vectors.where(F.size("x") == len(model.base)).select("id", "x").mapInArrow(
        transform, f"id {id_type}, deviation long, whitened array<double>")
