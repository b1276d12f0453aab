"""PCA whitening for embeddings: centre, project onto the principal components and scale to unit variance.

Tasks aggregate the mean and then the centred cross products, so only fixed-size sums leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.llm.arrays import to_list_array, counts_to_offsets
from gleanery.llm.feast import leading_eigenpairs
from gleanery.llm.vectors import sum_over_partitions
from gleanery.session import materialize_to_parquet

# Caps the covariance matrix, which is sent to tasks, at 512 MB.
MAX_DIMENSIONS = 8_192
# Larger values could overflow a sum of squares.
_MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the input vectors' ``count`` and ``sums``, with one component per column of ``directions``.

    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of ``vectors``."""
        return (vectors - self.sums / max(self.count, 1)) @ (
            self.directions / np.sqrt(self.variances)
        )

    def whitened(self, vector: Column) -> Column:
        """Apply :meth:`project` to a column, returning null for vectors that fitting would have excluded."""

        @F.arrow_udf("array<double>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            values = self.project(_to_matrix(vectors, len(self.sums)))
            offsets = counts_to_offsets(
                values.shape[1] * vectors.is_valid().to_numpy(zero_copy_only=False)
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.ravel(), mask=vectors.is_null()
            )

        return whiten_vectors(
            F.when(
                _is_valid_vector(vector) & (F.size(vector) == len(self.sums)), vector
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so later vectors can be projected into the same space.

        Each component has a row with its variance and its direction. Row 0 has the total variance and the sums.
        """
        vectors = np.vstack([self.sums, self.directions.T])
        columns = {
            "component": np.arange(len(vectors)),
            "variance": np.append(self.total_variance, self.variances),
            "vector": to_list_array(
                vectors.ravel(), np.arange(len(vectors) + 1) * len(self.sums)
            ),
            "count": np.full(len(vectors), self.count),
            "identity_error": np.full(len(vectors), self.identity_error),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`, bit for bit. Collects at most ``dimensions + 1`` rows."""
        table = spark.read.parquet(path).toArrow().sort_by("component")
        variances = table["variance"].to_numpy()
        vectors = np.stack(table["vector"].to_numpy())
        count, identity_error = (
            table[name][0].as_py() for name in ("count", "identity_error")
        )
        return cls(
            count,
            vectors[0],
            float(variances[0]),
            variances[1:],
            vectors[1:].T,
            identity_error,
        )


def fit_whitening(
    df: DataFrame, column: str = "embedding", *, components: int | None = None
) -> Whitening:
    """Fit a whitening model to a column of numeric arrays, keeping the top ``components`` (all by default).

    Vectors are deduplicated so that repeats cannot bias the fit; each task deduplicates locally before the shuffle.
    Vectors are excluded if they are null or empty, contain a null, a NaN or a magnitude of 1e100 or more, or don't
    have the most common length (ties go to the greater length). Zero-variance directions are dropped, so fewer
    than two distinct vectors yield no components. Uses the population covariance (divided by the vector count).
    """
    if components is not None and components < 1:
        raise JobError("ask for at least one component")
    vectors = materialize_to_parquet(
        df.select(df[column].alias("vector"))
        .filter(_is_valid_vector(F.col("vector")))
        .distinct()
    )
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise JobError(
            f"vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}"
        )
    vectors = vectors.filter(F.size("vector") == dimensions)

    def sum_over_batches(
        batch_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                batch_fn(_to_matrix(batch["vector"], dimensions)) for batch in batches
            )

        return sum_over_partitions(vectors, sum_partition, shape, np.float64)

    def compute_covariance(
        centre_fn: Callable[[np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        moments = (
            sum_over_batches(
                lambda matrix: _products_and_sums(centre_fn(matrix)), width + 1, width
            )
            / count
        )
        # Correct for the residual mean left by floating-point rounding.
        return moments[:-1] - np.outer(moments[-1], moments[-1])

    sums = sum_over_batches(lambda matrix: matrix.sum(axis=0), dimensions)
    covariance = compute_covariance(lambda matrix: matrix - sums / count, dimensions)
    variances, directions = leading_eigenpairs(
        df.sparkSession, covariance, components or dimensions
    )
    model = Whitening(count, sums, float(np.trace(covariance)), variances, directions)
    if not len(variances):
        return model
    errors = compute_covariance(model.project, len(variances)) - np.eye(len(variances))
    return replace(model, identity_error=float(np.abs(errors).max()))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace the ``whitened`` column. Keeps all rows, including duplicates, and does not shuffle."""
    return df.withColumn("whitened", model.whitened(df[column]))


def _is_valid_vector(vector: Column) -> Column:
    """Check that all entries are non-null and in range.

    Spark sorts NaN above all numbers, and ``array_contains`` returns null for an array with a null and no match.
    """
    entries = vector.cast("array<double>")
    is_in_range = (F.array_min(entries) > -_MAX_ABS_VALUE) & (
        F.array_max(entries) < _MAX_ABS_VALUE
    )
    return is_in_range & ~F.array_contains(entries, _MAX_ABS_VALUE)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert to a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )


def _products_and_sums(centred: np.ndarray) -> np.ndarray:
    return np.vstack([centred.T @ centred, centred.sum(axis=0)])
