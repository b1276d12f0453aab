"""Tree aggregation of one fixed-size vector per partition, used for counts and gradients."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.arrays import iter_rows
from gleanery.llm.corpus import shuffle_partitions

_SLICE_BYTES = 1 << 16
_FAN_IN = 512
_SLICE_SCHEMA = "start long, source long, values binary"


def sum_over_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Apply ``partition_fn`` to each non-empty partition and return the sum of the resulting arrays.

    The arrays are split into compressed slices and tree-reduced on the executors, so only the sum is collected.
    The tree depth grows with the session's shuffle partition count, so no task reads more than a few hundred arrays.
    """
    spark = rows.sparkSession
    total = np.zeros(shape, dtype)
    size = total.size
    item_bytes = total.itemsize
    slice_length = _SLICE_BYTES // total.itemsize

    def decompress_slice(start: int, values: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(values, min(slice_length, size - start) * item_bytes, "zstd"),
            dtype,
        )

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            vector = (
                partition_fn(chain([first_batch], batches))
                .astype(dtype, copy=False)
                .ravel()
            )
            source = TaskContext.get().partitionId()
            yield _to_record_batch(
                {
                    (start, source): vector[start : start + slice_length]
                    for start in range(0, size, slice_length)
                }
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for start, source, values in iter_rows(batches):
            sums[start, source] = sums.get((start, source), 0) + decompress_slice(
                start, values
            )
        if sums:
            yield _to_record_batch(sums)

    parallelism = spark.sparkContext.defaultParallelism
    slices = rows.mapInArrow(compute_slices, _SLICE_SCHEMA)
    n_sources = max(shuffle_partitions(spark), parallelism, 2)
    while n_sources > 1:
        n_sources = -(-n_sources // _FAN_IN)
        slices = slices.withColumn("source", F.col("source") % n_sources)
        n_reducers = min(
            max(n_sources, parallelism), n_sources * -(-size // slice_length)
        )
        reducer_id = (F.col("start") / slice_length * n_sources + F.col("source")).cast(
            "int"
        )
        slices = slices.repartitionById(n_reducers, reducer_id).mapInArrow(
            sum_slices, _SLICE_SCHEMA
        )
    for start, _, values in slices.collect():
        total.ravel()[start : start + slice_length] = decompress_slice(start, values)
    return total


def _to_record_batch(slices: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    starts, sources = zip(*slices)
    values = [
        pa.compress(vector.tobytes(), "zstd", asbytes=True)
        for vector in slices.values()
    ]
    return pa.record_batch({"start": starts, "source": sources, "values": values})
