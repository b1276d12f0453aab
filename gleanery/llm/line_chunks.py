"""Content-defined chunking of texts at line boundaries.

A *passage* is the shortest span of lines, starting or ending at a given line, that reaches the minimum word count.
A rolling hash is computed over each pair of consecutive non-blank lines. Its two lowest values within a passage mark
the boundaries of a chunk, as in winnowing (Schleimer et al., SIGMOD 2003). Identical passages therefore yield the
same chunk regardless of offset or surrounding lines, and overlapping passages usually share a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns
from gleanery.llm.arrays import (
    to_list_array,
    explode_indices,
    counts_to_offsets,
    run_start_mask,
)
from gleanery.llm.corpus import row_key
from gleanery.llm.words import (
    HASH_MULTIPLIER,
    rebatch_by_bytes,
    concat_utf8,
    mix64,
    hash_spans,
)
from gleanery.session import ensure_parallelism

MIN_WORDS = 50

_RUN_SCHEMA = "start long, length long, line long, n_lines long, hash long"
_ODD_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def line_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``key, start, length, line, n_lines, hash`` for each chunk, plus the ``passages`` that selected it.

    Passages have the same span fields as chunks. Line numbers and UTF-8 byte offsets are zero-based. Every line's
    length includes a trailing newline, even for the last line of a text.
    """
    if min_words < 1:
        raise JobError("a passage needs at least one word")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            lines = _Lines.of(batch["text"])
            passages = lines.passages(min_words)
            first_lines, last_lines = lines.chunks_of(*passages)
            group_starts = np.flatnonzero(run_start_mask(first_lines, last_lines))
            passage_structs = pa.record_batch(
                lines.describe(*passages)
            ).to_struct_array()
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        lines.owners[lines.filled[first_lines[group_starts]]]
                    ),
                    **lines.describe(
                        first_lines[group_starts], last_lines[group_starts]
                    ),
                    "passages": to_list_array(
                        passage_structs, np.append(group_starts, len(passage_structs))
                    ),
                }
            )

    texts = ensure_parallelism(
        docs.select(*alias_columns(key=row_key(docs), text=docs["text"]))
    )
    return texts.mapInArrow(
        chunk_batches,
        f"key struct<doc_id long, text_hash long>, {_RUN_SCHEMA}, passages array<struct<{_RUN_SCHEMA}>>",
    )


@dataclass(frozen=True)
class _Lines:
    """The lines of a batch of texts. A span is given by its first and last index into ``filled``, the non-blank lines."""

    owners: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        data, offsets = concat_utf8(texts)
        codes = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(codes == ord("\n")) + 1
        starts = np.concatenate([[0], ends[:-1]])
        is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
        word_counts = np.add.reduceat(is_whitespace[1:] & ~is_whitespace[:-1], starts)
        doc_indices, line_numbers = explode_indices(
            np.diff(np.searchsorted(starts, offsets))
        )
        doc_starts = offsets[doc_indices]
        hashes = hash_spans(data, starts, ends)
        return cls(
            doc_indices,
            line_numbers,
            starts - doc_starts,
            ends - doc_starts,
            hashes,
            word_counts,
            np.flatnonzero(word_counts),
        )

    def passages(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last indices of the distinct passages, in sorted order."""
        n_lines = len(self.filled)
        word_offsets = counts_to_offsets(self.words[self.filled])
        first_lines = np.concatenate(
            [
                np.arange(n_lines),
                np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right")
                - 1,
            ]
        )
        last_lines = np.concatenate(
            [
                np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1,
                np.arange(n_lines),
            ]
        )
        # The out-of-range indices -1 and n_lines both select the appended sentinel, which matches no document.
        doc_indices = np.append(self.owners[self.filled], -1)
        return np.divmod(
            np.unique(
                (first_lines * (n_lines + 1) + last_lines)[
                    doc_indices[first_lines] == doc_indices[last_lines]
                ]
            ),
            n_lines + 1,
        )

    def chunks_of(
        self, first_lines: np.ndarray, last_lines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's chunk. Ties go to the earlier hash; a passage with at most two hashes is its own chunk."""
        rolling_hashes = mix64(
            self.hashes[self.filled[:-1]] * HASH_MULTIPLIER
            + self.hashes[self.filled[1:]]
        )
        left = first_lines.copy()
        right = np.minimum(first_lines + 1, last_lines - 1)
        active = np.arange(len(first_lines))
        for offset in range(2, (last_lines - first_lines).max(initial=0)):
            active = active[first_lines[active] + offset < last_lines[active]]
            positions = first_lines[active] + offset
            left_hashes = rolling_hashes[left[active]]
            right_hashes = rolling_hashes[right[active]]
            is_lower = rolling_hashes[positions] < np.maximum(left_hashes, right_hashes)
            left[active] = np.where(
                is_lower & (left_hashes > right_hashes), right[active], left[active]
            )
            right[active] = np.where(is_lower, positions, right[active])
        return left, right + 1

    def describe(
        self, first_lines: np.ndarray, last_lines: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each span's byte range, line range, and a polynomial hash of all its lines."""
        first_lines = self.filled[first_lines]
        last_lines = self.filled[last_lines]
        powers, inverse_powers = (
            np.full(len(self.hashes), base).cumprod()
            for base in (HASH_MULTIPLIER, _ODD_INVERSE)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return {
            "start": self.starts[first_lines],
            "length": self.ends[last_lines] - self.starts[first_lines],
            "line": self.numbers[first_lines],
            "n_lines": last_lines - first_lines + 1,
            "hash": mix64(
                (prefix_sums[last_lines + 1] - prefix_sums[first_lines])
                * inverse_powers[first_lines]
            ).view(np.int64),
        }
