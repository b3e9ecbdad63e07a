"""Whitening of vectors: uncorrelated components of variance one, in order of the variance they explain.

Components are put on a grid of ``1 / steps``, so that all sums are sums of integers and exact however
Spark deals the rows.  Covariances come from variances alone: ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.
One pass adds up the squares of every centred dimension and of every centred sum of two dimensions; what
is collected depends on the number of dimensions, never on that of the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import read_table

STEPS = 64
COMPONENTS = 32
# Numbers of a matrix that are worked on at a time.
SLICE_VALUES = 1 << 19

Measure = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What whitens a vector: its grid values less ``sums / n``, projected on the rows of ``axes``.

    ``axes`` are unit eigenvectors of the covariance, by falling eigenvalue ``variances``; ``explained``
    is each one's share of the whole variance.
    """

    steps: int
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid values less the whole part of their mean, and the mean's remainder in parts of ``n``."""
        return grid - np.array([total // self.n for total in self.sums]), np.array([total % self.n for total in self.sums])

    def apply(self, grid: np.ndarray) -> np.ndarray:
        values, rest = self.centred(grid)
        return (values - rest / self.n) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, grid: np.ndarray) -> np.ndarray:
        """Per vector the exact sum over dimensions of ``(n * value - sum) ** 2``."""
        values, rest = self.centred(grid)
        scaled = _exact(values, self.n, values.shape[1]) * self.n - rest
        return (scaled * scaled).sum(axis=1)


def complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _grids(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches and their vectors' grid values."""
    for whole in batches:
        width = len(whole["vector"][0]) if whole.num_rows else 1
        for start in range(0, whole.num_rows, max(1, SLICE_VALUES // width)):
            batch = whole.slice(start, max(1, SLICE_VALUES // width))
            values = np.floor(steps * batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            if np.abs(values).max() >= 2.0**62:
                raise OverflowError("components are too large for a grid of 64-bit integers")
            yield batch, values.astype(np.int64).reshape(batch.num_rows, -1)


def _exact(values: np.ndarray, factor: int, terms: int) -> np.ndarray:
    """The values, as Python's integers if ``terms`` squares of them times ``factor`` pass 64 bits."""
    if values.dtype != np.int64:
        return values
    largest = (int(np.abs(values).max(initial=0)) + 1) * factor
    return values if largest * largest * terms < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, steps: int, measure: Measure, kind: str) -> np.ndarray:
    """The sum over all vectors of ``measure``, which sums up one matrix of grid values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, grid in _grids(batches, steps):
            part = measure(grid).astype(float if kind == "double" else object)
            total = part if total is None else total + part
        if total is not None:
            numbers = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), numbers], ["place", "total"])

    sums = vectors.select("vector").mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    found = [row["total"] for row in sorted(sums.collect())]
    return np.array(found) if kind == "double" else np.array([int(total) for total in found], object)


def squares(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of the square of every column, then of every sum of two columns."""
    values = _exact(values, 2, len(values))
    pairs = [values[:, i + 1 :] + values[:, i : i + 1] for i in range(values.shape[1] - 1)]
    return np.concatenate([(part * part).sum(axis=0) for part in (values, *pairs)])


def doubled_products(totals: np.ndarray, width: int) -> np.ndarray:
    """Twice the sums of products of every two columns, from the sums that ``squares`` gives."""
    single, at = totals[:width], width
    out = np.diag(2 * single)
    for i in range(width - 1):
        both = totals[at : at + width - 1 - i]
        out[i, i + 1 :] = out[i + 1 :, i] = both - single[i] - single[i + 1 :]
        at += len(both)
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> Whitening | None:
    """The whitening of complete ``vectors``; None without any."""
    found = _totals(vectors, steps, lambda grid: np.append(_exact(grid, 1, len(grid)).sum(axis=0), len(grid)), "decimal(38,0)")
    if not len(found):
        return None
    *sums, n = found
    fit = Whitening(steps, n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    # Values are centred on a whole number next to the mean; what the mean has beyond it is taken off exactly.
    totals = _totals(vectors, steps, lambda grid: squares(fit.centred(grid)[0]), "decimal(38,0)")
    rest = np.array([total % n for total in sums], object)
    covariance = ((doubled_products(totals, len(sums)) * n - 2 * np.outer(rest, rest)) / (2 * n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    # A component without variance can't be given one.
    order = order[variances[order] > 1e-12 * max(np.trace(covariance), 1e-300)]
    fit.axes, fit.variances, fit.explained = axes.T[order], variances[order], variances[order] / np.trace(covariance)
    return fit


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """One row per vector and component: ``whitened``, with what was measured over all vectors.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are ignored.  Vectors that are null or empty,
    or hold a null or non-finite component, are left out, all others must have the same number of
    components.  Repeated rows count and come out as often as they are there.  ``component`` goes from 1, by
    falling variance, up to ``components``; components without variance are left out.  ``n`` is the number of
    vectors, ``deviation`` the vector's exact sum over dimensions of ``(n * value - sum) ** 2`` on the grid,
    ``explained`` the component's share of the whole variance, and ``identity_error`` how far the covariance
    of all whitened components is from the identity at most.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = vectors.where(complete(F.col("vector"))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    fit = fit_whitening(vectors, components, steps)
    width = len(fit.variances) if fit else 0
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    # Whitened values are centred already.
    spread = doubled_products(_totals(vectors, steps, lambda grid: squares(fit.apply(grid)), "double"), width) / (2 * fit.n)
    error = float(np.abs(spread - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, grid in _grids(batches, steps):
            rows = pa.array(np.repeat(np.arange(len(grid)), width))
            deviations = pa.array(fit.deviations(grid).tolist(), pa.decimal128(38, 0))
            columns = [
                batch["vec_id"].take(rows),
                pa.array(np.tile(np.arange(1, width + 1), len(grid)), pa.int32()),
                pa.array(np.full(len(rows), fit.n)),
                deviations.take(rows),
                pa.array(fit.apply(grid).ravel()),
                pa.array(np.tile(fit.explained, len(grid))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``.

    ``deviation`` is null where it passes 64 bits, as it may from some ten million vectors on.
    """
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
