"""NumPy helpers for ragged arrays (lists of lists stored as one flat array)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into consecutive batches whose total size, excluding the last item, is below ``limit``."""
    batch_starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in a sorted array."""
    return np.searchsorted(sorted_array, values, "right") > np.searchsorted(
        sorted_array, values
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
