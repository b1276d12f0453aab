"""Streaming SHA-256 digests of chunked texts that may be too large for a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.llm.arrays import iter_rows

_KEYS_PER_BATCH = 4_096


def sha256_in_order(
    chunks: DataFrame,
    keys: Sequence[str],
    order: str,
    text_columns: Sequence[str],
    separator: str = "",
) -> DataFrame:
    """Group by the integer ``keys`` and return the hex digest of each text column's chunks, concatenated in order.

    SHA-256 is sequential, so all chunks for a key are streamed through a single task, one at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(iter_rows(batches), lambda row: row[: len(keys)]):
            hashers = [hashlib.sha256() for _ in text_columns]
            for index, row in enumerate(rows):
                for hasher, chunk in zip(hashers, row[len(keys) :]):
                    hasher.update((separator + chunk if index else chunk).encode())
            yield *key, *(hasher.hexdigest() for hasher in hashers)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _KEYS_PER_BATCH):
            yield pa.record_batch(dict(zip([*keys, *text_columns], zip(*rows))))

    schema = ", ".join(
        [
            *(f"{key} long" for key in keys),
            *(f"{column}_sha256 string" for column in text_columns),
        ]
    )
    return (
        chunks.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .select(*keys, *text_columns)
        .mapInArrow(hash_partition, schema)
    )
