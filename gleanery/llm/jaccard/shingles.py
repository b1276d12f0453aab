"""Convert texts to shingle sets sorted by estimated frequency, rarest first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.llm.arrays import (
    to_list_array,
    explode_indices,
    counts_to_offsets,
    run_start_mask,
)
from gleanery.llm.vectors import sum_over_partitions
from gleanery.llm.words import HASH_MULTIPLIER, Words, rebatch_by_bytes, mix64

BANDS = tuple(f"band_{index}" for index in range(8))
DIGEST = ("digest_a", "digest_b")
SKETCH_SCHEMA = f"size long, {' long, '.join(DIGEST + BANDS)} long, prefix array<long>"

_MINHASHES_PER_BAND = 3
# A shingle is encoded as a positive 64-bit integer: a 6-bit frequency bucket in the high bits, then its hash.
_HASH_BITS = 57
_MAX_FREQUENCY_BUCKET = 63


def shingle_lower_bound(occurrences: int) -> int:
    """Return a lower bound on the encoded value of any shingle that occurs at least ``occurrences`` times in the corpus."""
    return int(_frequency_bucket(np.array(occurrences))) << _HASH_BITS


@dataclass(frozen=True)
class Shingler:
    """Generates shingles ordered by the count of their rarest word, an upper bound on their own frequency.

    Any ordering gives the same links. This one keeps common passages out of the prefix index, and needs only a
    hashed word count table instead of a shuffle of all shingles.
    """

    width: int
    commonness: np.ndarray

    @classmethod
    def of_corpus(cls, texts: DataFrame, width: int, num_buckets: int) -> Shingler:
        """Build a shingler by counting the words of the ``text`` column in ``num_buckets`` hash buckets."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(num_buckets, np.int64)
            for batch in rebatch_by_bytes(batches):
                np.add.at(
                    counts,
                    (Words.of(batch["text"]).hashes % num_buckets).view(np.int64),
                    1,
                )
            return counts

        return cls(
            width,
            _frequency_bucket(
                sum_over_partitions(
                    texts.select("text"), count_words, (num_buckets,), np.float32
                )
            ),
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sorted shingle sets and their sizes.

        A non-blank text with fewer than ``width`` words produces one shingle.
        """
        words, padding = Words.of(texts), self.width - 1
        counts = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
        hashes = words.padded(words.hashes, 0, padding)
        freq_buckets = self.commonness[
            (words.hashes % len(self.commonness)).view(np.int64)
        ]
        freq_buckets = words.padded(freq_buckets, _MAX_FREQUENCY_BUCKET, padding)

        num_windows = len(hashes) - padding
        window_hashes = hashes[:num_windows]
        min_buckets = freq_buckets[:num_windows]
        for offset in range(1, self.width):
            window_hashes = (
                window_hashes * HASH_MULTIPLIER + hashes[offset : num_windows + offset]
            )
            min_buckets = np.minimum(
                min_buckets, freq_buckets[offset : num_windows + offset]
            )
        shingles = min_buckets.astype(np.int64) << _HASH_BITS | (
            mix64(window_hashes) >> 64 - _HASH_BITS
        ).view(np.int64)

        starts = counts_to_offsets(words.counts + padding).tolist()
        sorted_shingles = np.concatenate(
            [
                np.sort(shingles[start : start + count])
                for start, count in zip(starts, counts.tolist())
            ]
        )
        set_indices = np.repeat(np.arange(len(counts)), counts)
        distinct_mask = run_start_mask(set_indices, sorted_shingles)
        return sorted_shingles[distinct_mask], np.bincount(
            set_indices[distinct_mask], minlength=len(counts)
        )

    def sketch(
        self, texts: pa.Array, threshold: Fraction
    ) -> dict[str, pa.Array | np.ndarray]:
        """Compute the ``SKETCH_SCHEMA`` columns: each set's size, 128-bit digest, MinHash bands and prefix.

        Two sets that meet the threshold always share at least one shingle in their prefixes.
        """
        shingles, sizes = self.sets(texts)
        starts = counts_to_offsets(sizes)[:-1]
        shingle_hashes = mix64(shingles.view(np.uint64))

        def reduce_per_set(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            reduced = np.zeros(len(sizes), np.uint64)
            reduced[sizes > 0] = ufunc.reduceat(values, starts[sizes > 0])
            return reduced

        hashes = dict(
            zip(
                DIGEST,
                [
                    reduce_per_set(np.add, shingle_hashes),
                    reduce_per_set(np.add, mix64(shingle_hashes)),
                ],
            )
        )
        minhash_multipliers = (
            mix64(np.arange(1, len(BANDS) * _MINHASHES_PER_BAND + 1, dtype=np.uint64))
            | 1
        )
        for band, multipliers in zip(BANDS, np.split(minhash_multipliers, len(BANDS))):
            hashes[band] = sum(
                mix64(reduce_per_set(np.minimum, shingle_hashes * multiplier))
                for multiplier in multipliers
            )

        prefix_lengths = np.minimum(
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1,
            sizes,
        )
        set_indices, positions = explode_indices(prefix_lengths)
        prefixes = to_list_array(
            shingles[starts[set_indices] + positions], counts_to_offsets(prefix_lengths)
        )
        return {
            "size": sizes,
            **{name: values.view(np.int64) for name, values in hashes.items()},
            "prefix": prefixes,
        }


def _frequency_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.log2(np.maximum(counts, 1)), _MAX_FREQUENCY_BUCKET).astype(
        np.uint8
    )
