"""Compute exact intersection sizes between bundles of similar sets, delta-encoded against reference sets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import isin_sorted, counts_to_offsets

LINK_SCHEMA = "set_id long, peer_id long, partners long"

_COLUMNS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Bundle:
    """A group of shingle sets, delta-encoded against one reference member, the ``leader``.

    The deltas are parallel arrays: ``changes`` (shingle), ``owners`` (member index) and ``signs`` (1 added, -1 removed).
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]) -> Bundle:
        """Build a bundle from sorted sets, choosing the leader that minimizes the total delta size."""
        sizes = np.array([len(shingles) for shingles in sets])
        _, inverse, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        leader = sets[
            np.add.reduceat(
                2 * frequencies[inverse] - len(sets), counts_to_offsets(sizes)[:-1]
            ).argmax()
        ]
        deltas = [
            np.setxor1d(shingles, leader, assume_unique=True) for shingles in sets
        ]
        changes = np.concatenate(deltas)
        member_indices = np.repeat(
            np.arange(len(sets)), [len(delta) for delta in deltas]
        )
        return cls(
            ids,
            copies,
            sizes,
            leader,
            changes,
            member_indices,
            1 - 2 * isin_sorted(changes, leader),
        )

    def to_bytes(self) -> bytes:
        """Serialize the bundle as int64 values: the end offset of each array, followed by the arrays."""
        arrays = list(vars(self).values())
        return np.concatenate(
            [np.cumsum([len(array) for array in arrays]), *arrays], dtype=np.int64
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Bundle:
        """Deserialize a bundle written by :meth:`to_bytes`."""
        end_offsets, values = np.split(
            np.frombuffer(data, np.int64), [len(fields(cls))]
        )
        return cls(*np.split(values, end_offsets[:-1]))

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the leader's overlap."""
        return np.bincount(
            self.owners, self.signs * isin_sorted(self.changes, shingles), len(self.ids)
        ).astype(np.int64)

    def consensus(self) -> np.ndarray:
        """Return the sorted shingles present in a majority of members."""
        shingles, frequencies = np.unique(self.changes, return_counts=True)
        return np.setxor1d(
            self.leader, shingles[2 * frequencies > len(self.ids)], assume_unique=True
        )

    def slack(self, reference: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return each member's slack, its similarity margin relative to a sorted reference set.

        Two sets whose slacks sum to 0 or more are linked: their overlap within the reference alone meets the threshold.
        """
        overlap = isin_sorted(self.leader, reference).sum() + self.gains(reference)
        numerator, denominator = threshold.as_integer_ratio()
        return (numerator + denominator) * (
            2 * overlap - len(reference)
        ) - 2 * numerator * self.sizes

    def differences(self, reference: np.ndarray) -> list[np.ndarray]:
        """Return each member's symmetric difference with a sorted reference set."""
        leader_delta = np.setxor1d(self.leader, reference, assume_unique=True)
        member_deltas = np.split(
            self.changes, np.searchsorted(self.owners, np.arange(1, len(self.ids)))
        )
        return [
            np.setxor1d(delta, leader_delta, assume_unique=True)
            for delta in member_deltas
        ]

    def change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Build a member-by-shingle matrix of change signs for the sorted ``shingles``."""
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        mask = isin_sorted(self.changes, shingles)
        matrix[self.owners[mask], np.searchsorted(shingles, self.changes[mask])] = (
            self.signs[mask]
        )
        return matrix


def intersection_sizes(left: Bundle, right: Bundle) -> np.ndarray:
    """Compute the pairwise intersection sizes between the left and right sets.

    Only the leaders are intersected in full. That overlap is then adjusted for the deltas of each right
    set and each left set.
    """
    leader_overlaps = isin_sorted(left.leader, right.leader).sum() + right.gains(
        left.leader
    )
    overlaps = leader_overlaps + left.gains(right.leader)[:, None]
    if left is right:
        shingles, frequencies = np.unique(left.changes, return_counts=True)
        shared_changes = shingles[frequencies > 1]
    else:
        shared_changes = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(shared_changes), _COLUMNS_PER_BATCH):
        shingles = shared_changes[start : start + _COLUMNS_PER_BATCH]
        overlaps += (
            left.change_matrix(shingles) @ right.change_matrix(shingles).T
        ).astype(np.int64)
    if left is right:
        np.fill_diagonal(overlaps, left.sizes)
    return overlaps


def links(
    left: Bundle, right: Bundle, threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Return :func:`link_rows` for the pairs whose Jaccard similarity meets the threshold."""
    overlaps = intersection_sizes(left, right)
    adjacency = threshold.denominator * overlaps >= threshold.numerator * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    return link_rows(left, right, adjacency)


def link_batches(
    pair_batches: Iterable[pa.RecordBatch], compare: Callable
) -> Iterator[pa.RecordBatch]:
    """Apply ``compare`` to each input pair and yield the resulting rows as ``LINK_SCHEMA`` batches."""
    for batch in pair_batches:
        if rows := [row for pair in zip(*batch.columns) for row in compare(*pair)]:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["set_id", "peer_id", "partners"]
            )


def link_rows(
    left: Bundle, right: Bundle, adjacency: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked set's id, its component representative, and the document count of the sets linked to it.

    The output size is linear in the number of members rather than the number of pairs.
    """
    if np.count_nonzero(adjacency) == (len(left.ids) if left is right else 0):
        return
    left_labels, right_labels = _label_components(adjacency)
    if left is right:
        sides = [(left.ids, left_labels, adjacency @ left.copies - left.copies)]
    else:
        sides = [
            (left.ids, left_labels, adjacency @ right.copies),
            (right.ids, right_labels, left.copies @ adjacency),
        ]
    for ids, labels, link_counts in sides:
        has_links = link_counts > 0
        yield from zip(
            ids[has_links].tolist(),
            left.ids[labels[has_links]].tolist(),
            link_counts[has_links].tolist(),
        )


def _label_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its connected component, or -1 if it has no links."""
    row_labels, column_labels = (np.full(count, -1) for count in adjacency.shape)
    for seed in np.flatnonzero(adjacency.any(axis=1)):
        rows = [seed] if row_labels[seed] < 0 else []
        while len(rows):
            row_labels[rows] = seed
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_labels < 0))
            column_labels[columns] = seed
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_labels < 0))
    return row_labels, column_labels
