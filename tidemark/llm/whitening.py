"""Whitening of embeddings: projection on their leading components, each scaled to variance 1.

Every distinct vector counts once. All partitions add up the products of their centred
vectors, so only a square matrix with a side of one vector's length reaches the driver.
There, Householder reflections bring it to three diagonals. Sturm counts, which tell how
many eigenvalues lie below a value, close in on the largest ones by bisection. Inverse
iteration finds their vectors, kept at right angles where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import with_columns, written
from tidemark.llm.vectors import in_steps, matrix

CLOSE = 1e-3            # eigenvalues this near each other, against the largest, form a cluster
LEVELS = "__levels"


@dataclass(frozen=True)
class Whitening:
    count: int                  # distinct vectors
    sums: np.ndarray            # their sum, whole numbers
    components: np.ndarray      # a column for each component
    variances: np.ndarray       # of the vectors along each component, falling
    total_variance: float
    identity_error: float       # largest difference of the whitened covariance from the identity

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and orthogonal Q with ``matrix`` = Q T Q', by reflections."""
    a, n = matrix.astype(float).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        if not np.any(v[1:]):
            continue
        v /= np.abs(v).max()                       # so that no square is lost
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of ``values``: the negative pivots."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - values - s * (s / pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, to the last bit that bisection can tell."""
    around = np.abs(np.concatenate([side, [0]])) + np.abs(np.concatenate([[0], side]))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    high += np.abs(high) * 1e-12 + np.finfo(float).tiny
    rank = len(diagonal) - np.arange(count)                    # so many lie below anything greater
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, side, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def solve(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """x with (T - value) x = right, by elimination that puts the larger pivot first."""
    n = len(diagonal)
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    rows = np.zeros((n, 3))                                    # pivot and the two entries right of it
    rows[:, 0], rows[:-1, 1], x = diagonal - value, side, right.astype(float).copy()
    for i in range(n - 1):
        below = np.array([side[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            below, rows[i] = rows[i].copy(), below
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1, :2] = below[1:] - factor * rows[i, 1:]
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:1 + n - 1 - i] @ x[i + 1:i + 3]) / rows[i, 0]
    return x


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from zero are left out."""
    n, draw = len(covariance), np.random.default_rng(1)
    scale = np.abs(covariance).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, side, q = tridiagonal(covariance / scale)
    values = largest_eigenvalues(diagonal, side, min(most, n))
    values = values[values > n * np.finfo(float).eps * values[0]]
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        cluster = [v for v, other in zip(found, values) if other - value < CLOSE * values[0]]
        x = draw.standard_normal(n)
        for _ in range(5):
            x = solve(diagonal, side, value, x / np.linalg.norm(x))
            for _ in range(2):                                 # once more for what rounding left
                for v in cluster:
                    x -= (v @ x) * v
                x /= np.linalg.norm(x)
        found.append(x)
    return values * scale, q @ np.stack(found, axis=1)


def _added(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], length: int, kind: str) -> np.ndarray:
    """The sum of ``make(vectors)``, a small table of numbers, over all batches of all partitions."""
    dtype, arrow = (np.int64, pa.int64()) if kind == "long" else (np.float64, pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = make(matrix(batch[0], length))
                total = part if total is None else total + part
        if total is not None:
            cells = total.astype(dtype).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells, type=arrow)], ["at", "value"])

    sums = rows.select(LEVELS).mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()], dtype=dtype)


def fit(levels: DataFrame, length: int, components: int = 4) -> Whitening:
    """Learn the whitening of the vectors in column ``__levels``, each distinct one counted once."""
    distinct = written(levels.select(LEVELS).distinct(), "distinct-vectors")
    count = distinct.count()
    sums = _added(distinct, lambda x: x.sum(axis=0), length, "long")
    mean = sums / count

    def products(centred: np.ndarray) -> np.ndarray:
        return centred.T @ centred

    covariance = _added(distinct, lambda x: products(x - mean), length, "double").reshape(length, length) / count
    variances, directions = leading_components(covariance, components)
    model = Whitening(count, sums, directions, variances, float(np.trace(covariance)), 0.0)
    kept = len(variances)
    if not kept:
        return model
    again = _added(distinct, lambda x: products(model.whiten(x)), length, "double").reshape(kept, kept) / count
    return Whitening(count, sums, directions, variances, model.total_variance, float(np.abs(again - np.eye(kept)).max()))


def project(levels: DataFrame, model: Whitening) -> DataFrame:
    """``levels`` with whitened, the vector's place along each component, and deviation,
    the squared distance of count times the vector from the sums: exact, null if it
    takes more than 63 bits."""
    length = len(model.sums)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = matrix(batch[LEVELS], length)
        places = model.whiten(vectors)
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * places.shape[1]
        apart = model.count * vectors - model.sums
        # Whole numbers wrap around without harm as long as the true sum fits.
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel())),
                pa.array((apart * apart).sum(axis=1), mask=~fits)]

    return with_columns(levels, {"whitened": "array<double>", "deviation": "long"}, make)


def whiten(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",), steps: int = 256,
           components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """Whiten the vectors of ``rows``, first rounded down to whole steps of 1/``steps``.

    Returns the columns ``keep`` with whitened and deviation, and the fitted whitening.
    Rows without a finite vector are left out, repeated rows and ids stay, other columns
    play no part. Where the vectors vary in fewer directions than ``components``, there
    are fewer; equal vectors have none. Without any vector, the whitening is None."""
    levels, length = in_steps(rows, vector, steps, LEVELS, list(keep))
    if not length:
        return levels.select(*keep, F.array().cast("array<double>").alias("whitened"),
                             F.lit(0).cast("long").alias("deviation")).limit(0), None
    model = fit(levels, length, components)
    return project(levels, model).drop(LEVELS), model
