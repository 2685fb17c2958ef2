"""Whitening vectors along the strongest directions of their covariance.

The directions are eigenvectors of the covariance matrix, which is never built:
the Jacobi-Davidson solver only asks for its products with a few columns, and
each such product is one pass of Spark over the centred vectors. The driver
holds a small subspace of columns, as long as a vector and a few dozen wide.

1. The best approximations inside the subspace are found (Rayleigh-Ritz).
2. Directions whose residual has reached double precision are locked.
3. For each of the others a correction is computed with MINRES. All corrections
   advance together, so a step costs one pass however many are open.
4. The corrections widen the subspace, and the search goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

# A residual counts as zero below this many rounding errors of the largest eigenvalue.
ROUNDINGS = 256
# MINRES steps of a correction. More make fewer, better corrections; every step is a pass over the vectors.
INNER_STEPS = 3
# Columns of the subspace for each wanted direction, before it shrinks to the best ones.
WIDTH = 12
MOST_ROUNDS = 500


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    rows: int
    shift: np.ndarray  # a rough mean
    rest: np.ndarray  # what is left to the mean; added to ``shift`` it would be rounded off
    directions: np.ndarray  # unit columns, strongest first
    variances: np.ndarray  # along the directions
    total_variance: float
    identity_error: float = 0.0  # largest difference between the whitened rows' covariance and the identity

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance along each direction."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.shift) - self.rest) @ (self.directions / np.sqrt(self.variances))

    def column(self, vector: str | Column) -> Column:
        """The whitened entries of an array column; NULL for vectors that the fit would have left out."""

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            usable = [v is not None and len(v) == len(self.shift) and np.isfinite(np.asarray(v, float)).all() for v in vectors]
            rows = iter(self.apply(np.stack(vectors[usable].to_numpy()).astype(float)) if any(usable) else ())
            return pd.Series([next(rows) if u else None for u in usable], dtype=object)

        return whitened(vector)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is an array without NULL, NaN or infinite entries, of the most frequent length."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = vectors.where(finite & (F.size("vector") > 0))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == (length["length"] if length else 0))


def _sums(vectors: DataFrame, rows: int, columns: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the ``rows`` x ``columns`` matrices that ``add`` makes of each batch of vectors.

    Each task sends one matrix. They are added up on the executors, so that the driver gets a single one.
    """
    names = [f"c{k}" for k in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            if batch.num_rows:
                total += add(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows)), *map(pa.array, np.ascontiguousarray(total.T))], names=["row", *names])

    parts = vectors.select("vector").mapInArrow(run, ", ".join(["row long", *[f"{c} double" for c in names]]))
    out = np.zeros((rows, columns))
    for row, *values in parts.groupBy("row").agg(*[F.sum(c) for c in names]).collect():
        out[row] = values
    return out


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``new`` outside ``basis``, as orthonormal columns; what lies inside is dropped."""
    kept = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        left = np.linalg.norm(column)
        if size > 0 and left > 1e-10 * size:
            column = column / left
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, basis.shape[1] :]


def _corrections(product, best: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (V - value) t = -residual outside the columns ``best``, one for each residual.

    Plain MINRES on every column; one product serves a step of all of them.
    """
    outside = lambda x: x - best @ (best.T @ x)
    r = outside(-residuals)
    beta = np.linalg.norm(r, axis=0)
    tiny = np.finfo(float).tiny
    v_old, v = np.zeros_like(r), r / np.maximum(beta, tiny)
    t, w_old, w = np.zeros_like(r), np.zeros_like(r), np.zeros_like(r)
    eta, c_old, c, s_old, s = beta.copy(), np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # One Lanczos step of the projected operator.
        av = outside(product(v) - v * values)
        alpha = (v * av).sum(axis=0)
        av = outside(av - alpha * v - beta * v_old)
        beta_new = np.linalg.norm(av, axis=0)
        # Two earlier rotations, then the one that clears the new entry.
        delta = c * alpha - c_old * s * beta
        gamma = s * alpha + c_old * c * beta
        epsilon = s_old * beta
        rho = np.maximum(np.hypot(delta, beta_new), tiny)
        c_old, c, s_old, s = c, delta / rho, s, beta_new / rho
        w_old, w = w, (v - epsilon * w_old - gamma * w) / rho
        t = t + c * eta * w
        eta = -s * eta
        v_old, v, beta = v, av / np.maximum(beta_new, tiny), beta_new
    return t


def strongest_directions(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, steps: int = INNER_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix V >= 0.

    ``product(columns)`` returns V @ columns. All residuals are at rounding level.
    """
    count = min(count, size)
    # A few more than wanted, so that the last one has neighbours to be told from.
    block = min(size, count + 4)
    basis = _orthonormal(np.random.default_rng(7).standard_normal((size, block)), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ images
        values, within = np.linalg.eigh((inner + inner.T) / 2)
        values, within = values[::-1], within[:, ::-1]
        found, moved = basis @ within, images @ within
        residuals = moved[:, :count] - found[:, :count] * values[:count]
        limit = ROUNDINGS * np.finfo(float).eps * max(values[0], 0.0)
        open_ = np.flatnonzero(np.linalg.norm(residuals, axis=0) > limit)
        if not len(open_):
            return values[:count], found[:, :count]
        if basis.shape[1] + len(open_) > max(WIDTH * count, 2 * block) and basis.shape[1] > block:
            basis, images = found[:, :block], moved[:, :block]
        new = _corrections(product, found[:, :count], values[open_], residuals[:, open_], steps)
        # Residuals are the corrections' first approximation, and serve where the corrections gave nothing.
        wider = _orthonormal(np.column_stack([new, residuals[:, open_]]), basis)[:, : max(len(open_), 1)]
        if not wider.shape[1]:
            # The subspace holds all there is; what remains is the rounding of this matrix.
            return values[:count], found[:, :count]
        basis, images = np.column_stack([basis, wider]), np.column_stack([images, product(wider)])
    raise ArithmeticError(f"no convergence after {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening | None:
    """Learn to whiten along the ``count`` strongest directions of ``vectors`` (vector, an array of numbers).

    Rows that :func:`usable_vectors` leaves out take no part; repeated rows count each time.
    Directions without variance are not returned. None without any vector. The sign of a
    direction is such that its largest entry is positive.
    """
    vectors = usable_vectors(vectors).select(F.col("vector").cast("array<double>").alias("vector"))
    first = vectors.first()
    if first is None:
        return None
    size, rows = len(first["vector"]), vectors.count()
    shift = _sums(vectors, size, 1, lambda x: x.sum(axis=0)[:, None])[:, 0] / rows
    rest = _sums(vectors, size, 1, lambda x: (x - shift).sum(axis=0)[:, None])[:, 0] / rows

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            offsets = pa.array(np.arange(0, x.size + 1, size), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, ((x - shift) - rest).ravel())], names=["vector"])

    # Every pass of the solver reads these rows again.
    centred = checkpoint(vectors.mapInArrow(centre, "vector array<double>"))
    total = float(_sums(centred, size, 1, lambda x: (x * x).sum(axis=0)[:, None]).sum() / rows)

    def product(columns: np.ndarray) -> np.ndarray:
        return _sums(centred, size, columns.shape[1], lambda x: x.T @ (x @ columns)) / rows

    variances, directions = strongest_directions(product, size, count)
    real = variances > ROUNDINGS * np.finfo(float).eps * total
    variances, directions = variances[real], directions[:, real]
    if not len(variances):
        return Whitening(rows, shift, rest, directions, variances, total)
    directions = directions * np.sign(np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], axis=0))
    scaled = directions / np.sqrt(variances)
    # Products of the whitened entries, with a row of ones for their sums.
    joint = _sums(centred, len(variances) + 1, len(variances), lambda x: np.column_stack([x @ scaled, np.ones(len(x))]).T @ (x @ scaled)) / rows
    error = np.abs(joint[:-1] - np.outer(joint[-1], joint[-1]) - np.eye(len(variances))).max()
    return replace(Whitening(rows, shift, rest, directions, variances, total), identity_error=float(error))


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """``vectors`` with one row for each usable vector and direction.

    Adds component (from 1, by falling variance), whitened (the vector's distance from the mean
    along that direction, in standard deviations) and explained (the direction's share of the
    total variance). Columns of these names in ``vectors`` are an error. Without a vector or
    without any variance the result is empty.
    """
    fitted = fit_whitening(vectors, count)
    return whitened_rows(vectors, fitted)


def whitened_rows(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """The rows of :func:`whiten` from directions that are already known."""
    if fitted is None or not len(fitted.variances):
        return vectors.select("*", F.lit(0).alias("component"), F.lit(0.0).alias("whitened"), F.lit(0.0).alias("explained")).limit(0)
    shares = F.array(*map(F.lit, fitted.explained.tolist()))
    each = vectors.select("*", F.posexplode(fitted.column("vector")).alias("component", "whitened"))
    return each.withColumn("explained", F.get(shares, F.col("component"))).withColumn("component", F.col("component") + 1)
