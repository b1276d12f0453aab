"""FEAST contour-integral solver for a covariance matrix's leading eigenpairs, with one task per spectral interval.

Inertia counts slice the spectrum into intervals and give the number of eigenvalues in each. A quadrature of complex
shifted solves around an interval projects onto its eigenspace, and Rayleigh-Ritz extracts the eigenpairs. See Polizzi,
"Density-matrix-based algorithm for solving eigenvalue problems", Physical Review B, 2009.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from gleanery.llm.arrays import to_list_array

# Eigenvalues are normalised by the trace. Values below this are indistinguishable from rounding error.
EIGENVALUE_TOLERANCE = 1e-11
# An interval is split while its search subspace is larger than this, unless it is too narrow to have clear gaps.
SEARCH_SPACE = 48
_MIN_INTERVAL_WIDTH = 1e-9

# With this many nodes on the upper half circle, the filter response at t radii from the centre is 1 / (1 + t^16).
_QUADRATURE_POINTS = 8
_MAX_SWEEPS = 40


@dataclass(frozen=True)
class Interval:
    """An interval with ``count`` eigenvalues, none at its endpoints, and ``nearby`` within 1.5 radii of its centre."""

    low: float
    high: float
    count: int
    nearby: int


class Inertia:
    """Counts eigenvalues without computing them, using Sylvester's law of inertia.

    The matrix is reduced to tridiagonal form once by Householder reflections. Pivots then take linear time per shift.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        reduced = matrix.copy()
        self._couplings = np.zeros(len(matrix))
        for row in range(1, len(matrix)):
            reflector = reduced[row:, row - 1].copy()
            submatrix = reduced[row:, row:]
            self._couplings[row] = reflector @ reflector
            if self._couplings[row] > 1e-200:
                reflector[0] += np.copysign(np.sqrt(self._couplings[row]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update = 2 * (update - (reflector @ update) * reflector)
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )
        self._diagonal = reduced.diagonal().copy()

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues above each shift by counting the shifted matrix's positive pivots."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < 1e-200] = -1e-200
            counts += pivots > 0
        return counts

    def gap(self, low: float, high: float) -> float:
        """Find a point in a spectral gap between the bounds. With more bins than eigenvalues, one must be empty."""
        num_eigenvalues = -np.diff(self.above(np.array([low, high])))[0]
        bin_edges = np.linspace(low, high, num_eigenvalues + 2)
        empty_bin_centres = (bin_edges[:-1] + bin_edges[1:])[
            np.diff(self.above(bin_edges)) >= 0
        ] / 2
        return float(
            empty_bin_centres[np.abs(empty_bin_centres - (low + high) / 2).argmin()]
        )


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``wanted`` largest non-negligible eigenvalues, descending, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal eigenbasis.
    """
    trace = np.trace(covariance)
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / trace
    inertia = Inertia(matrix)
    intervals = list(leading_intervals(inertia, wanted))

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            vectors = eigenvectors_in_interval(matrix, intervals[index]).T.ravel()
            yield pa.record_batch(
                {
                    "vector": to_list_array(
                        vectors, np.arange(0, len(vectors) + 1, len(matrix))
                    )
                }
            )

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    flat_vectors = (
        tasks.mapInArrow(solve_intervals, "vector array<double>")
        .toArrow()["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    values, vectors = _rayleigh_ritz(
        matrix, np.linalg.qr(flat_vectors.reshape(-1, len(matrix)).T).Q
    )
    expected_count = inertia.above(np.array([intervals[-1].low]))[0]
    if (values > intervals[-1].low).sum() != expected_count:
        raise ArithmeticError(
            f"the intervals don't add up to the {expected_count} largest eigenvalues"
        )

    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    return trace * values, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


def leading_intervals(inertia: Inertia, wanted: int) -> Iterator[Interval]:
    """Yield intervals, in descending order, that contain the ``wanted`` largest eigenvalues of a unit-trace matrix."""
    pending = [(inertia.gap(EIGENVALUE_TOLERANCE, 2 * EIGENVALUE_TOLERANCE), 1.5)]
    while pending:
        low, high = pending.pop()
        margin = (high - low) / 4
        above_padded_low, above_low, above_high, above_padded_high = inertia.above(
            np.array([low - margin, low, high, high + margin])
        )
        interval = Interval(
            low,
            high,
            int(above_low - above_high),
            int(above_padded_low - above_padded_high),
        )
        if not interval.count or above_high >= wanted:
            continue
        if interval.nearby <= SEARCH_SPACE or high - low < _MIN_INTERVAL_WIDTH:
            yield interval
        else:
            split_point = inertia.gap(low + margin, high - margin)
            pending += [(low, split_point), (split_point, high)]


def contour_projector(matrix: np.ndarray, interval: Interval) -> np.ndarray:
    """Integrate the resolvent around the interval by the trapezoid rule. By symmetry, the upper half circle suffices."""
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    identity = np.eye(len(matrix))
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_POINTS) + 0.5) / _QUADRATURE_POINTS
    )
    return sum(
        (offset * np.linalg.solve((centre + offset) * identity - matrix, identity)).real
        for offset in node_offsets
    ) / len(node_offsets)


def eigenvectors_in_interval(matrix: np.ndarray, interval: Interval) -> np.ndarray:
    """Run subspace iteration from a random basis until ``interval.count`` Ritz pairs converge inside the interval."""
    projector = contour_projector(matrix, interval)
    tolerance = 16 * np.finfo(float).eps * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    basis = np.random.default_rng(0).normal(size=(len(matrix), interval.nearby))
    for _ in range(_MAX_SWEEPS):
        basis, singular_values, _ = np.linalg.svd(
            projector @ basis, full_matrices=False
        )
        # Skip directions that the projector strongly attenuates: they converge slowly and give spurious Ritz values.
        values, vectors = _rayleigh_ritz(matrix, basis[:, singular_values > 0.1])
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        is_converged = (
            (interval.low < values)
            & (values <= interval.high)
            & (residuals <= tolerance)
        )
        if is_converged.sum() == interval.count:
            return vectors[:, is_converged]
    raise ArithmeticError(
        f"only {is_converged.sum()} eigenvalues were found in {interval}"
    )


def _rayleigh_ritz(
    matrix: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ rotation
