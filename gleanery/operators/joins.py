"""Join helpers for potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, fill_null
from gleanery.session import materialize_and_measure

# Maximum row count for broadcasting a narrow DataFrame (keys plus a few numeric columns).
BROADCAST_ROWS = 500_000
# In weighted row counts, this many bytes of text count as one extra row.
_TEXT_BYTES_PER_ROW = 128


def broadcast_if_small(keys: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small, counting it first if ``rows`` is not given.

    Adaptive query execution (AQE) would also choose a broadcast join, but only after shuffling the other side.
    """
    if rows is None:
        keys, rows = materialize_with_weighted_count(keys, keys.columns)
    return F.broadcast(keys) if rows <= BROADCAST_ROWS else keys


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, with a ``lookup`` that has few rows per key.

    AQE broadcasts the lookup if it turns out to be small, and otherwise splits the skewed partitions.
    However, it only splits them if no other operator, such as an adjacent aggregate on the same keys,
    reuses the join's shuffles. Adding the key hash as an extra join key gives the join its own shuffles.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_keys", key_hash)
        .join(lookup.withColumn("_keys", key_hash), ["_keys", *keys], how)
        .drop("_keys")
    )


def flag_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true if ``existing`` has at least one row with the same keys."""
    key_flags = existing.select(*keys).distinct().withColumn(name, F.lit(True))
    return skew_safe_join(rows, key_flags, keys).withColumn(name, is_true(F.col(name)))


class KeyedBatch:
    """A batch of new ``rows``, one per key, to be joined with much larger tables.

    Spark can't broadcast the preserved side of a join, so even a small batch would cause the whole
    table to be shuffled. Pre-filtering the table by the batch's keys reduces the cost to at most a scan.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.rows, weighted_count = materialize_with_weighted_count(rows, [key])
        self.key = key
        self._is_small = weighted_count <= BROADCAST_ROWS

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the batch's keys, or return it unchanged if the batch is too large to broadcast."""
        return (
            table.join(F.broadcast(self.rows.select(self.key)), self.key, "left_semi")
            if self._is_small
            else table
        )


def materialize_with_weighted_count(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return them with a row count in which long strings in ``columns`` count as extra rows."""
    byte_lengths = [
        fill_null(F.octet_length(name), 0)
        for name, dtype in rows.dtypes
        if name in columns and dtype == "string"
    ]
    weight = 1 + F.floor(sum(byte_lengths, F.lit(0)) / _TEXT_BYTES_PER_ROW)
    rows, metrics = materialize_and_measure(rows, weight=fill_null(F.sum(weight), 0))
    return rows, metrics["weight"]
