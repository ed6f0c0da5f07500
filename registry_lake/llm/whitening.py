"""Whiten embeddings with a distributed Golub-Kahan-Lanczos bidiagonalisation.

The rows of the centred data matrix X stay where they are. Each step sends one
direction to them: every task multiplies its rows with it, then the result with the
rows again, and only the sum over all tasks returns. A vector u as long as the table
is never stored: it is kept as the short w with u = Xw, which is enough to make each
new one orthogonal to all before it. The steps yield a small bidiagonal matrix, whose
singular values and vectors lead to those of X.

Entries are put on a grid of 1/64 first. Their sums are then exact integers, and
the mean takes nothing from the precision of centred values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.tables import ship_package, stored

GRID = 64
LARGEST = 1 << 30  # in grid steps; sums of eight billion such entries fit into 64 bits
BLOCK_BYTES = 1 << 19
PART_BYTES, PARTS = 32 << 20, 4096
PRECISION = 1e-14


@dataclass
class Whitening:
    """A fitted whitening: ``n`` different vectors with the sums ``sums``, and the leading components.

    ``components`` has one unit vector a row, ``variances`` their variances in grid
    steps, ``total`` the variance of all dimensions together, and ``identity_error``
    the largest entry by which the whitened vectors' covariance misses the identity.
    """

    n: int = 0
    sums: list[int] = field(default_factory=list)
    components: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.empty(0))
    total: float = 0.0
    identity_error: float = 0.0


def _on_grid(vector: str) -> Column:
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double") * GRID, F.lit(-float(LARGEST))), F.lit(float(LARGEST))))
    return F.transform(vector, step)


def _usable(vector: str) -> Column:
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch.column(0))
            size = max(1, BLOCK_BYTES // (8 * rows.shape[1]))
            for lo in range(0, len(rows), size):
                yield pa.record_batch([pa.array([rows[lo: lo + size].tobytes()], pa.binary())], ["block"])


def _sum_over_rows(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows; each task sends the sum of its own."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, dims))
        if not isinstance(total, int):
            yield pa.record_batch([pa.array([total])], ["total"])

    # One short row a task, and never more than PARTS tasks.
    return np.sum([r["total"] for r in blocks.mapInArrow(partial, f"total array<{kind}>").collect()], axis=0)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows less the mean; whole numbers are subtracted first, so no digits are lost."""
    whole = sums // n
    return (rows - whole.astype(np.int64)) - ((sums - whole * n) / n).astype(np.float64)


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, norm2: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (rows) and singular values of a matrix X, the largest ``wanted`` first.

    ``product(w)`` returns Xᵀu and u·u for u = Xw. ``norm2`` is the sum of X's squared
    entries. The steps end when the wanted values have converged and what is left of
    X is too small to hide another one as large, or when all of X is used up.
    """
    rng = np.random.default_rng(5)
    right, left, images = np.empty((0, dims)), np.empty((0, dims)), np.empty((0, dims))
    small, b = 1e-12 * np.sqrt(norm2), np.zeros((dims, dims))
    v, beta, sigma, qt = np.zeros(dims), 0.0, np.empty(0), np.empty((0, 0))
    for k in range(dims):
        if beta <= small:
            # What the earlier directions reach is used up: go on with another mix of the rows.
            v, beta = product(rng.standard_normal(dims))[0], 0.0
            reach = np.linalg.norm(v)
            v = v - right.T @ (right @ v)
            if np.linalg.norm(v) <= 1e-11 * reach:
                break
        for _ in range(3):
            v = v / np.linalg.norm(v)
            v = v - right.T @ (right @ v)
        v = v / np.linalg.norm(v)
        w = v - beta * left[-1] if k else v
        image, square = product(w)
        overlap = left @ image
        w, image, alpha = w - left.T @ overlap, image - images.T @ overlap, np.sqrt(max(square - overlap @ overlap, 0.0))
        if alpha <= small:
            break
        right, left, images = np.vstack([right, v]), np.vstack([left, w / alpha]), np.vstack([images, image / alpha])
        b[k, k] = alpha
        if k:
            b[k - 1, k] = beta
        p, sigma, qt = np.linalg.svd(b[: k + 1, : k + 1])
        v = images[-1] - right.T @ (right @ images[-1])
        beta = float(np.linalg.norm(v))
        if k + 1 >= wanted and np.all(beta * np.abs(p[-1, :wanted]) <= PRECISION * sigma[0]):
            if norm2 - np.sum(sigma**2) < sigma[wanted - 1] ** 2 * (1 - 1e-9):
                break
    return qt @ right, sigma


def _usual_length(df: DataFrame, vector: str) -> tuple[int, int]:
    """The most frequent vector length, and how many vectors have it."""
    lengths = df.filter(_usable(vector)).groupBy(F.size(vector).alias("n")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return (most["n"], most["count"]) if most else (0, 0)


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening:
    """Fit a whitening to the different vectors of ``df``; a repeated vector counts once.

    Rows without a vector, or with null, NaN or infinite entries, are left out, and so
    are vectors that don't have the usual length. Directions without variance give
    no component, so there can be fewer than asked for. Entries over 2**24 count as 2**24.
    """
    ship_package(df.sparkSession)
    dims, rows = _usual_length(df, vector_col)
    if not rows:
        return Whitening()
    vectors = df.filter(_usable(vector_col) & (F.size(vector_col) == dims)).select(_on_grid(vector_col).alias("x")).distinct()
    parts = min(PARTS, max(df.sparkSession.sparkContext.defaultParallelism, rows * dims * 8 // PART_BYTES))
    blocks = stored(vectors.mapInArrow(_blocks, "block binary").coalesce(parts))
    counted = _sum_over_rows(blocks, dims, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    sums, n = np.array([int(s) for s in counted[:-1]], dtype=object), int(counted[-1])
    centred = lambda rows: _centred(rows, n, sums)
    norm2 = float(_sum_over_rows(blocks, dims, lambda rows: np.array([np.sum(centred(rows) ** 2)]))[0])
    if norm2 == 0:
        return Whitening(n, list(sums))

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(rows: np.ndarray) -> np.ndarray:
            x = centred(rows)
            u = x @ w
            return np.append(x.T @ u, u @ u)

        total = _sum_over_rows(blocks, dims, part)
        return total[:-1], float(total[-1])

    found, sigma = bidiagonalise(product, dims, norm2, min(components, dims))
    keep = np.flatnonzero(sigma[:components] > 1e-10 * sigma[0])
    model = Whitening(n, list(sums), found[keep], sigma[keep] ** 2 / n, norm2 / n)
    scale = (model.components / np.sqrt(model.variances)[:, None]).T

    def spread(rows: np.ndarray) -> np.ndarray:
        white = centred(rows) @ scale
        return (white.T @ white).ravel() / n

    size = len(keep)
    model.identity_error = float(np.abs(_sum_over_rows(blocks, dims, spread).reshape(size, size) - np.eye(size)).max())
    return model


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The rows that have a vector of the model's length, with ``whitened`` and ``deviation``.

    ``whitened`` (an array of doubles) is the centred vector along each component,
    over that component's deviation. ``deviation`` is the exact sum over dimensions of
    (n·x - S)², for x in grid steps and S its sum over the n fitted vectors. Repeated
    rows stay. Columns of ``df`` with one of the two names are replaced.
    """
    ship_package(df.sparkSession)
    n, sums, dims = model.n, np.array(model.sums, dtype=object), len(model.sums)
    scale = (model.components / np.sqrt(model.variances)[:, None]).T if len(model.variances) else np.empty((dims, 0))

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_centred(np.stack(vectors), n, sums) @ scale)) if len(vectors) else vectors

    kept = df.filter(_usable(vector_col) & (F.size(vector_col) == dims))
    grid = _on_grid(vector_col)
    times_n = lambda x: x.cast("decimal(19,0)") * F.lit(Decimal(n))
    off = F.zip_with(grid, F.array(*[F.lit(Decimal(s)) for s in model.sums]), lambda x, s: (times_n(x) - s).cast("decimal(28,0)"))
    square = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return kept.drop("whitened", "deviation").withColumns({"whitened": project(grid), "deviation": square})
