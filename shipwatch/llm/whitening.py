"""Whitening embeddings along their principal components.

The covariance matrix is never formed.  Spark multiplies it with a few vectors
at a time: every task centres its own rows and adds up their share, and only
the summed product, as large as those vectors, reaches the driver.  The leading
eigenvectors come from the Jacobi-Davidson method.  The best approximations
within a growing search space are corrected by solving a projected equation
with some steps of MINRES, and locked once their residual is down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """A fitted transform: ``vectors`` has one unit eigenvector per column, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def even_lengths(vectors: DataFrame, column: str) -> DataFrame:
    """Fill up shorter arrays of a column with zeros, so that all have the length of the longest."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(vectors.schema[column].dataType.elementType), F.lit(width) - F.size(column))
    return vectors.withColumn(column, F.concat(column, zeros))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _blocks(batches):
    """Pack each batch of vectors into one binary row, which the many products read faster than arrays."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column("values").flatten()
            yield pa.record_batch({"width": pa.array([len(values) // batch.num_rows], pa.int32()),
                                   "rows": pa.array([values.to_numpy().tobytes()])})


def _summed(table: DataFrame, width: int, share: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up an array that ``share`` computes from each batch of rows, first within every task."""
    def run(batches):
        total = None
        for batch in batches:
            for block in batch.column("rows"):
                part = share(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(total.size), pa.int32()), "value": pa.array(total.ravel())})

    found = table.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(found.num_rows, found["value"].type.to_pandas_dtype())
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out


def _orthonormal(columns: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``others``."""
    for _ in range(2):  # the second pass removes what rounding left
        columns = columns - others @ (others.T @ columns)
        norms = np.linalg.norm(columns, axis=0)
        columns = columns[:, norms > 0] / norms[norms > 0]
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > 1e-8]
    return basis - others @ (others.T @ basis)


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one symmetric system per column."""
    length = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x > 0, x, 1.0)
    solution, now, before = np.zeros_like(right), right / safe(length), np.zeros_like(right)
    beta, left = np.zeros_like(length), length.copy()
    cosine, sine, old_cosine, old_sine = (np.full_like(length, x) for x in (1.0, 0.0, 1.0, 0.0))
    step, old_step = np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        image = product(now) - beta * before
        alpha = (now * image).sum(0)
        image -= alpha * now
        following = np.linalg.norm(image, axis=0)
        # Two earlier plane rotations act on this column of the tridiagonal matrix, a new one clears its last entry.
        third, second = old_sine * beta, old_cosine * beta
        second, first = cosine * second + sine * alpha, -sine * second + cosine * alpha
        size = safe(np.hypot(first, following))
        old_cosine, old_sine, cosine, sine = cosine, sine, first / size, following / size
        step, old_step = (now - second * step - third * old_step) / size, step
        solution += cosine * left * step
        left = -sine * left
        before, now, beta = now, image / safe(following), following
    return solution


def leading_eigenpairs(product: Product, width: int, count: int, inner_steps: int = 4, space: int = 12,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns of an array.  The
    search space holds at most ``space`` times ``count`` vectors before it is
    cut back to the best ones.
    """
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, count)))[0]
    image = product(basis)
    locked, values, residue = np.zeros((width, 0)), np.zeros(0), np.inf
    while True:
        inside, turn = np.linalg.eigh(basis.T @ image)
        inside, basis, image = inside[::-1], basis @ turn[:, ::-1], image @ turn[:, ::-1]
        wanted = count - len(values)
        residuals = image[:, :wanted] - basis[:, :wanted] * inside[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        whole = basis.shape[1] + len(values) == width  # nothing is left to search; only rounding remains
        done = sizes <= np.finfo(float).eps * width * max(inside[0], values.max(initial=0))
        ready = wanted if whole or done.all() else int(done.argmin())
        locked, values = np.c_[locked, basis[:, :ready]], np.r_[values, inside[:ready]]
        basis, image, inside = basis[:, ready:], image[:, ready:], inside[ready:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        wanted -= ready
        if basis.shape[1] + wanted > space * count:
            basis, image, inside = (x[..., :2 * count] for x in (basis, image, inside))
        near = np.c_[locked, basis[:, :wanted]]
        outside = lambda x: x - near @ (near.T @ x)
        shifted = lambda x: outside(product(outside(x)) - inside[:wanted] * outside(x))
        more = _minres(shifted, -outside(residuals[:, ready:]), inner_steps)
        more = _orthonormal(more, np.c_[locked, basis])
        if not more.shape[1]:
            more = _orthonormal(np.random.default_rng(seed + basis.shape[1]).normal(size=(width, 1)), np.c_[locked, basis])
        basis, image = np.c_[basis, more], np.c_[image, product(more)]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit the transform on every distinct vector of ``vectors``.

    ``values`` is an array of longs without nulls, of one length in all rows
    (see :func:`even_lengths`); other columns are ignored.  Rows are centred
    in whole numbers, as count * x - sum, so large common offsets cost no
    digits; count times the largest entry must stay below 2**63.  Components
    without any variance are left out, so an empty table, or one with equal
    vectors only, gives a transform without components.
    """
    table = saved(vectors.select("values").distinct().mapInArrow(_blocks, "width int, rows binary"), "whitening")
    width, size = table.agg(F.coalesce(F.max("width"), F.lit(0)), F.coalesce(F.sum(F.length("rows")), F.lit(0))).first()
    count = size // 8 // max(width, 1)
    if not count:
        return Whitening(count, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    sums = _summed(table, width, lambda x: x.sum(0), "long")

    def centred(rows: np.ndarray) -> np.ndarray:
        return (count * rows - sums) / count

    def product(columns: np.ndarray) -> np.ndarray:
        return _summed(table, width, lambda x: centred(x).T @ (centred(x) @ columns)).reshape(width, -1) / count

    trace = float(_summed(table, width, lambda x: (centred(x)**2).sum(keepdims=True))[0]) / count
    if trace == 0:
        return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    values, found = leading_eigenpairs(product, width, components)
    real = values > 1e-12 * trace
    values, found = values[real], found[:, real]
    scaled = found / np.sqrt(values)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = centred(rows) @ scaled
        return np.r_[white.sum(0)[None], white.T @ white]

    total = _summed(table, width, moments).reshape(-1, len(values)) / count
    error = total[1:] - np.outer(total[0], total[0]) - np.eye(len(values))
    return Whitening(count, sums, found, values, trace, float(np.abs(error).max()))


def whitened(values: str | Column, model: Whitening) -> Column:
    """A vector's centred projections on the components, each divided by its standard deviation."""
    scaled, count, sums = model.vectors / np.sqrt(model.values), model.count, model.sums

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        white = (count * _rows(column, len(sums)) - sums) / max(count, 1) @ scaled
        return pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))

    return project(F.col(values) if isinstance(values, str) else values)
