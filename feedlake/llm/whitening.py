"""Whitening of vectors: uncorrelated components of unit variance, strongest first.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace iteration.
The covariance itself is never formed: each pass over the vectors multiplies it with a
narrow block of directions, so a task and the driver hold only that block.  A Chebyshev
polynomial of the covariance damps the directions of small variance; QR and a Rayleigh-Ritz
step then turn the block towards the eigenvectors.  This repeats until the residual of every
wanted eigenvector certifies it.  Where the spectrum is too flat for the block, the block
grows, at last to all dimensions, where one step is exact.

Defined results: null vectors and those with a null or non-finite entry are not fitted and
give null; so do vectors of another length than most have; zero vectors count.  Directions
without variance have no component, so equal vectors, a single one or none give no
components.  Repeated vectors count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import materialize

GUARD = 20            # directions beyond the wanted ones
DEGREE = 10           # of the polynomial: passes for each turn of the block
CERTIFIED = 1e-14     # residual of an eigenvector, as a share of the largest eigenvalue
TURNS_BEFORE_GROWTH = 8
NO_VARIANCE = 1e-12   # as a share of the largest eigenvalue
BLOCK_BYTES = 4 << 20


@dataclass
class Model:
    n: int
    mean: np.ndarray
    drift: np.ndarray        # what rounding the mean left over
    variances: np.ndarray    # eigenvalues, falling
    directions: np.ndarray   # unit eigenvectors, one a column
    total_variance: float
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.directions / np.sqrt(self.variances)


def complete(vector: Column | str) -> Column:
    """True unless the vector is null or empty or has a null or non-finite entry."""
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def _rows(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _blocks(length: int):
    """Vectors as rows of doubles in binary blocks, so that later passes only read them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * length))
        for batch in batches:
            for at in range(0, len(batch), step):
                rows = _rows(batch.column(0).slice(at, step), length)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])

    return pack


class _Vectors:
    """Sums over all vectors, each by one pass."""

    def __init__(self, vectors: DataFrame):
        lengths = vectors.where(complete("vector")).groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
        common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
        self.length, self.n = (common.length, common.n) if common else (0, 0)
        if self.n:
            usable = vectors.where(complete("vector") & (F.size("vector") == self.length)).select(F.col("vector").cast("array<double>"))
            self.blocks = materialize(usable.mapInArrow(_blocks(self.length), "block binary"), "vector-blocks")
            self.mean = self.drift = np.zeros(self.length)
            self.mean = self.sum(lambda x: x.sum(axis=0), self.length) / self.n
            self.drift = self.sum(lambda x: x.sum(axis=0), self.length) / self.n

    def sum(self, of, *shape: int) -> np.ndarray:
        """The sum of ``of(centred rows)``, an array of ``shape``, over all blocks."""
        length, mean, drift = self.length, self.mean, self.drift

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column(0):
                    total += of(np.frombuffer(block.as_buffer()).reshape(-1, length) - mean - drift)
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "value"])

        parts = self.blocks.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(shape)
        total.ravel()[parts["place"].to_numpy()] = parts["value"].to_numpy()
        return total

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        return self.sum(lambda x: x.T @ (x @ directions), *directions.shape) / self.n


def _damped(multiply, block: np.ndarray, product: np.ndarray, cut: float, largest: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: of size 1 at most for
    eigenvalues up to ``cut`` against growth beyond it.  Scaled to 1 at the largest
    eigenvalue, so that no step overflows.  ``product`` is the covariance times ``block``."""
    half = cut / 2
    first = scale = half / (largest - half)
    before, now = block, (product - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(multiply, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their eigenvectors of the symmetric matrix without
    negative eigenvalues that ``multiply`` applies."""
    wanted = min(wanted, length)
    width = min(length, wanted + GUARD)
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((length, width)))[0]
    best, turns = np.inf, 0
    while True:
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        largest = max(values[0], 0.0)
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        if width == length or residual <= CERTIFIED * largest * np.sqrt(length):
            return values[:wanted], block[:, :wanted]
        turns += 1
        if turns == TURNS_BEFORE_GROWTH:
            width, turns = min(length, 2 * width), 0
            block = np.linalg.qr(np.hstack([block, random.standard_normal((length, width - block.shape[1]))]))[0]
            continue
        cut = values[-1]
        if 0 < cut < largest:
            block = _damped(multiply, block, product, cut, largest)
        else:
            block = product
        block = np.linalg.qr(block)[0]


def fit(vectors: DataFrame, components: int) -> Model | None:
    """Fit up to ``components`` components to the column ``vector``; None without vectors."""
    rows = _Vectors(vectors)
    if not rows.n:
        return None
    total = float(rows.sum(lambda x: np.array([(x * x).sum()]), 1)[0]) / rows.n
    values, directions = leading_eigenvectors(rows.covariance_times, rows.length, components)
    kept = values > max(NO_VARIANCE * values[0], 0.0)
    model = Model(rows.n, rows.mean, rows.drift, values[kept], directions[:, kept], total)
    if kept.any():
        width = int(kept.sum())
        mean = rows.sum(lambda x: model.project(x).sum(axis=0), width) / rows.n
        covariance = rows.sum(lambda x: (y := model.project(x) - mean).T @ y, width, width) / rows.n
        model.identity_error = float(np.abs(covariance - np.eye(width)).max())
    return model


def whiten(vector: Column, model: Model | None) -> Column:
    """The components of a vector, as an array of doubles."""
    if model is None or not len(model.variances):
        return F.lit(None).cast("array<double>")
    length = len(model.mean)

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        found = model.project(_rows(vectors.drop_null(), length) - model.mean - model.drift)
        missing = vectors.is_null().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(~missing)) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(missing, False)), pa.array(found.ravel()))

    return apply(F.when(complete(vector) & (F.size(vector) == length), vector.cast("array<double>")))
