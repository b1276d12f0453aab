"""Vectorized tokenization and hashing of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.arrays import batch_slices, explode_indices, counts_to_offsets

# Intermediate arrays use about 20x the memory of their text; at this batch size they mostly fit in the CPU cache.
BATCH_BYTES = 1 << 19
_ROW_BYTES = 16

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``target_bytes`` each."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly the same number of bytes of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of newline-terminated texts, padded with eight trailing spaces, and their offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([*parts, b" " * 8]), counts_to_offsets(
        np.fromiter(map(len, parts), np.int64) + 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. ``data`` is read in 8-byte blocks, so it must be padded."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    parent_indices, block_indices = explode_indices(extra_block_counts)
    spans = long_spans[parent_indices]
    byte_offsets = 8 * block_indices + 8
    blocks = (
        uint64_view[starts[spans] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(blocks) + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
        counts_to_offsets(extra_block_counts)[:-1],
    )
    return mix64(hashes + lengths.view(np.uint64) * HASH_MULTIPLIER)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace. Words are hashed after lowercasing A-Z."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts. A null text has no words."""
        data, offsets = concat_utf8(texts)
        codes = np.frombuffer(data, np.uint8)
        is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(data, starts, ends, hash_spans(data.lower(), starts, ends), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def padded(self, values: np.ndarray, fill_value: int, pad_width: int) -> np.ndarray:
        """Return the per-word ``values`` with ``pad_width`` copies of ``fill_value`` after each text."""
        padded_values = np.full(
            len(values) + pad_width * len(self.counts), fill_value, values.dtype
        )
        padded_values[np.arange(len(values)) + pad_width * self.owners] = values
        return padded_values
