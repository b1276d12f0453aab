"""A priority queue of integer rows that spills to disk to bound its memory use."""

from __future__ import annotations

import heapq
import itertools
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np

from gleanery.sources.task_files import resolve_path

Priority = tuple[int, int]

# A spilled run is read back in up to this many blocks, with one in memory at a time.
_BLOCKS_PER_RUN = 256


class _SortedRun(NamedTuple):
    """A sorted run of entries: the in-memory ``block`` and, if the run was spilled, its remaining blocks in ``later``."""

    first: Priority
    serial: int
    block: np.ndarray
    later: Iterator[np.ndarray] | None


class SpillingQueue(ExitStack):
    """A min-priority queue of int64 rows, ordered by their first two values.

    Entries are pushed and popped in batches, and stored as a heap of sorted runs. When the in-memory entries exceed
    ``capacity``, they are merged into one run and spilled to a new file in ``folder``. Spill files are deleted
    when the ``with`` block exits.
    """

    def __init__(self, folder: str, capacity: int) -> None:
        super().__init__()
        self._folder, self._capacity = folder, capacity
        self._runs: list[_SortedRun] = []
        self._serials = itertools.count()
        self._unspilled = 0

    def add(self, entries: np.ndarray) -> None:
        """Push a batch of entries, which need not be sorted."""
        self._enter(_sort_by_priority(entries), None)
        self._unspilled += len(entries)
        if self._unspilled > self._capacity:
            self._spill()

    def pop_through(self, priority: Priority) -> Iterator[np.ndarray]:
        """Pop all entries up to and including ``priority``, yielding them in blocks."""
        while self._runs and self._runs[0].first <= priority:
            _, _, block, remaining_blocks = heapq.heappop(self._runs)
            n_popped = bisect_right(block, priority, key=_priority)
            self._unspilled -= 0 if remaining_blocks else n_popped
            self._enter(block[n_popped:], remaining_blocks)
            yield block[:n_popped]

    def _enter(
        self, block: np.ndarray, remaining_blocks: Iterator[np.ndarray] | None
    ) -> None:
        if remaining_blocks and not len(block):
            block = next(remaining_blocks, block)
        if len(block):
            heapq.heappush(
                self._runs,
                _SortedRun(
                    _priority(block[0]), next(self._serials), block, remaining_blocks
                ),
            )

    def _spill(self) -> None:
        entries = _sort_by_priority(
            np.concatenate([run.block for run in self._runs if not run.later])
        )
        self._runs, self._unspilled = sorted(run for run in self._runs if run.later), 0

        file_system, path = resolve_path(f"{self._folder}/queue-run-{uuid.uuid4().hex}")
        with file_system.open_output_stream(path) as sink:
            self.callback(file_system.delete_file, path)
            sink.write(entries)
        source = self.enter_context(file_system.open_input_file(path))
        n_columns = entries.shape[1]
        block_bytes = (len(entries) // _BLOCKS_PER_RUN + 1) * entries[0].nbytes
        raw_blocks = iter(lambda: source.read(block_bytes), b"")
        remaining_blocks = (
            np.frombuffer(data, np.int64).reshape(-1, n_columns) for data in raw_blocks
        )
        self._enter(next(remaining_blocks), remaining_blocks)


def _priority(entry: np.ndarray) -> Priority:
    return int(entry[0]), int(entry[1])


def _sort_by_priority(entries: np.ndarray) -> np.ndarray:
    return entries[np.lexsort((entries[:, 1], entries[:, 0]))]
