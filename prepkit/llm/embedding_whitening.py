"""Whitens embeddings: removes their mean and scales their main directions to equal spread.

Tasks add up the centred products of their vectors, Spark adds up the tasks' matrices, and only the
covariance, whose size is that of one vector squared, reaches the driver. There Householder
reflections make it tridiagonal, bisection by Sturm counts finds the largest eigenvalues, and inverse
iteration their directions; directions whose eigenvalues lie close together are kept at right angles.
Every task then projects its vectors on the broadcast directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
_LONG_MAX = float(2 ** 63)


def usable(vector: str) -> Column:
    """True for a vector that isn't null or empty and whose entries are all present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as rows of a matrix; whole numbers stay whole."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``measure`` gives for a block of them, as one flat array."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "value"])

    parts = vectors.mapInArrow(partial, f"place int, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of ``q.T @ matrix @ q``, and ``q``, by Householder reflections."""
    a, q = matrix.astype(float, copy=True), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues of a tridiagonal matrix, falling, to double precision.

    The signs of the pivots of ``T - x`` count the eigenvalues below ``x``; all wanted ones are
    bracketed at once and their brackets halved until they can't shrink.
    """
    n, reach = len(diagonal), np.abs(np.r_[0, side]) + np.abs(np.r_[side, 0])
    bound = max(np.max(np.abs(diagonal) + reach), 1e-100)
    below = n - 1 - np.arange(min(most, n))
    low, high = np.full(len(below), -bound * 1.01), np.full(len(below), bound * 1.01)
    squares = np.r_[0, side ** 2]
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= _EPS * bound / 4)):
            return middle
        count, pivot = np.zeros(len(below), dtype=int), np.ones(len(below))
        for d, s in zip(diagonal, squares, strict=True):
            pivot = d - middle - s / pivot
            pivot[np.abs(pivot) < _EPS ** 2 * bound] = -_EPS ** 2 * bound
            count += pivot < 0
        above = count > below
        high[above], low[~above] = middle[above], middle[~above]


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of a tridiagonal matrix for its given falling eigenvalues."""
    n, rng = len(diagonal), np.random.default_rng(1)
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = max(np.abs(t).sum(axis=1).max(), np.finfo(float).tiny)
    found = np.zeros((n, len(values)))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            first = i
        near = found[:, first:i]
        # A shift just beside the eigenvalue keeps the matrix regular, also for repeated ones.
        shifted = t - (value + (i - first + 1) * 4 * _EPS * scale) * np.eye(n)
        x = rng.standard_normal(n)
        for _ in range(5):
            x = np.linalg.solve(shifted, x)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        found[:, i] = x
    return found


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors fitted, their main directions as columns, and the variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def _fitting(vector: str, length: int) -> Column:
    return usable(vector) & (F.size(vector) == length)


def fit(df: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """The main directions of a table's vectors, at most ``components``, by falling variance.

    Every row counts, repeated ones too, but for vectors that aren't :func:`usable` or not of the most
    frequent length. Directions in which the vectors don't differ are left out. A table without any
    usable vector gives None.
    """
    lengths = df.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return None
    vectors = df.where(_fitting(vector, usual.length)).select(vector)
    whole = dict(vectors.dtypes)[vector] in ("array<bigint>", "array<int>")
    first = _added(vectors, lambda m: np.r_[len(m), m.sum(axis=0)], "bigint" if whole else "double")
    n, sums = int(first[0]), first[1:]
    mean = sums / n

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    covariance = _added(vectors, products, "double").reshape(len(mean), -1) / n
    covariance = (covariance + covariance.T) / 2
    diagonal, side, q = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, side, components)
    # What rounding alone can make of a direction without any spread.
    values = values[values > max(len(mean) * 8 * _EPS * values[0], (8 * _EPS * np.abs(mean).max()) ** 2, 1e-99)]
    return Whitening(n, sums, q @ eigenvectors(diagonal, side, values), values, float(np.trace(covariance)))


def identity_error(df: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the fitted table's whitened vectors is from the identity, at most."""
    def products(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)
        return white.T @ white

    k = len(model.variances)
    if not k:
        return 0.0
    vectors = df.where(_fitting(vector, len(model.sums))).select(vector)
    return float(np.abs(_added(vectors, products, "double").reshape(k, k) / model.n - np.eye(k)).max())


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared lengths of ``n * vector - sums`` for whole numbers; None if beyond 64 bits."""
    apart = vectors * n - sums
    about = (apart.astype(float) ** 2).sum(axis=1)
    if not len(about) or about.max() < _LONG_MAX / 2:
        return (apart ** 2).sum(axis=1).tolist()
    exact = [sum(int(x) ** 2 for x in row) for row in apart]
    return [x if x < 2 ** 63 else None for x in exact]


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Adds ``whitened``, a vector's position along each direction in standard deviations, and, for
    vectors of whole numbers, ``deviation``: the squared distance from the mean times ``n * n``, exact,
    null if it takes over 64 bits. Both are null for vectors that aren't :func:`usable` or not as long as
    the fitted ones. Columns already so named are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def project(column: pa.Array) -> pa.Array:
        m, known = shared.value, column.drop_null()
        vectors = _matrix(known).reshape(len(known), len(m.sums))
        white = m.apply(vectors)
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        whole = np.issubdtype(vectors.dtype, np.integer)
        squares = _deviations(vectors, m.n, m.sums) if whole else [None] * len(vectors)
        found = pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                                            pa.array(squares, pa.int64())], ["whitened", "deviation"])
        valid = column.is_valid().to_numpy(zero_copy_only=False)
        return found.take(pa.array(np.cumsum(valid) - 1, mask=~valid))

    found = project(F.when(_fitting(vector, len(model.sums)), F.col(vector)))
    return df.withColumns({"whitened": found["whitened"], "deviation": found["deviation"]})
