"""Join a sparse lookup table to wide text rows, shuffling only the rows that may have a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators import joins

_SIEVE_CELLS = 1 << 21
# The Bloom filter's false positive rate is about 1% at ten million keys, and about 50% at this capacity.
BLOOM_FILTER_CAPACITY = 32 * _SIEVE_CELLS


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: int | None = None,
) -> DataFrame:
    """Join like ``joins.skew_safe_join``, for wide rows that are mostly unmatched. ``how`` is inner, left or left_anti.

    A small lookup table is broadcast. For a larger one, up to ``BLOOM_FILTER_CAPACITY``, only the rows that pass
    a Bloom filter of its keys are shuffled, and a left or anti join scans ``rows`` twice. ``weight`` is the lookup
    table's weighted row count, which is computed first if omitted.
    """
    if weight is None:
        lookup, weight = joins.materialize_with_weighted_count(lookup, lookup.columns)
    if weight <= joins.BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if weight > BLOOM_FILTER_CAPACITY:
        return joins.skew_safe_join(rows, lookup, keys, how)
    digest = F.xxhash64(*keys)
    joined = joins.skew_safe_join(
        apply_bloom_filter(rows, lookup, digest), lookup, keys, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        apply_bloom_filter(rows, lookup, digest, "left_anti"), allowMissingColumns=True
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, digest: Column, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose 64-bit ``digest`` may occur in ``lookup``, or with ``left_anti`` the remaining rows.

    The Bloom filter consists of at most ``_SIEVE_CELLS`` integers, and each digest sets three bits in one of them.
    This bounds the broadcast size, and ``rows`` is not shuffled.
    """

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(digest, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    cell = F.pmod(digest, F.lit(_SIEVE_CELLS))
    mask = bit_mask(32).bitwiseOR(bit_mask(40)).bitwiseOR(bit_mask(48))
    bloom_filter = lookup.groupBy(cell.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (cell == F.col("_cell")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )
