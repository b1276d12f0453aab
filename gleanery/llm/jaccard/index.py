"""Find candidate pairs of units using an inverted index with block-level skipping of posting lists.

A unit is a single bundle of sets, or all the bundles of a core or loose family.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.llm.arrays import batch_slices, explode_indices, run_start_mask
from gleanery.llm.jaccard.shingles import shingle_lower_bound
from gleanery.operators.joins import broadcast_if_small

POSTING_LIST_ENTRIES = 1_024
_PAIRS_PER_BATCH = 1 << 20
_LOW_32_MASK = (1 << 32) - 1


def find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct unit pairs ``left < right`` that pass the size and positional filters."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_posting_list(batches):
            yield from _probe_posting_lists(batch, threshold)

    # Shingles that are known to be rare don't need to be counted.
    frequent_postings = _build_postings(
        members.filter(
            F.array_max("prefix") >= shingle_lower_bound(POSTING_LIST_ENTRIES)
        )
    )
    shard_counts = frequent_postings.groupBy("shingle").agg(
        F.ceil(F.count("*") / POSTING_LIST_ENTRIES).alias("parts")
    )
    postings = _build_postings(members).join(
        broadcast_if_small(shard_counts.filter("parts > 1")), "shingle", "left"
    )

    # Shard long posting lists to limit skew, and compare each pair of shards in its own cell.
    num_shards = fill_null("parts", 1)
    other_shard = F.col("other_part")
    shard = F.pmod("unit", num_shards)
    cell = (
        F.least(shard, other_shard) * num_shards + F.greatest(shard, other_shard)
    ).alias("cell")
    replicated = postings.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    cell_postings = replicated.select("shingle", cell, "unit", "least", "most", "rest")
    posting_lists = cell_postings.repartition("shingle", "cell").sortWithinPartitions(
        "shingle", "cell"
    )
    return posting_lists.mapInArrow(probe_partition, "left long, right long").distinct()


def _build_postings(members: DataFrame) -> DataFrame:
    """Build one posting per prefix shingle and unit.

    ``least`` and ``most`` are the minimum and maximum set sizes. ``rest`` is the length of the longest suffix
    starting at the shingle.
    """

    def explode_prefixes(sets: DataFrame) -> DataFrame:
        size = F.col("size").cast("int")
        exploded = sets.select(
            "unit", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        return exploded.select(
            "shingle",
            "unit",
            *alias_columns(least=size, most=size, rest=size - F.col("position")),
        )

    bound_aggs = alias_columns(
        least=F.min("least"), most=F.max("most"), rest=F.max("rest")
    )
    merged = (
        explode_prefixes(members.filter("NOT is_alone"))
        .groupBy("shingle", "unit")
        .agg(*bound_aggs)
    )
    return explode_prefixes(members.filter("is_alone")).unionByName(merged)


def _rebatch_by_posting_list(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted postings so that no posting list spans multiple batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_list_start = np.flatnonzero(
            run_start_mask(batch["shingle"].to_numpy(), batch["cell"].to_numpy())
        )[-1]
        yield batch[:last_list_start]
        remainder = batch[last_list_start:]
    if remainder is not None:
        yield remainder


def _probe_posting_lists(
    postings: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by probing each posting list with each of its entries.

    Lists are sorted into blocks of equal set size, and blocks are sorted by position. A probe scans only blocks
    of compatible size, stopping in each at the first entry whose suffix is too short for the required overlap.
    """
    num = threshold.numerator
    denom = threshold.denominator
    shingle, cell, unit, min_size, max_size, suffix_len = (
        column.to_numpy().astype(np.int64) for column in postings.columns
    )
    list_id = np.cumsum(run_start_mask(shingle, cell))
    list_len = np.bincount(list_id)[list_id]
    shared_indices = np.flatnonzero(list_len > 1)
    order = shared_indices[
        np.lexsort(
            (
                -suffix_len[shared_indices],
                min_size[shared_indices],
                list_id[shared_indices],
            )
        )
    ]
    list_id, list_len, unit, min_size, max_size, suffix_len = (
        column[order]
        for column in (list_id, list_len, unit, min_size, max_size, suffix_len)
    )

    is_block_start = run_start_mask(list_id, min_size)
    block_starts = np.flatnonzero(is_block_start)
    block_id = np.cumsum(is_block_start) - 1
    size_keys = (list_id << 32 | min_size)[block_starts]
    position_keys = block_id << 32 | _LOW_32_MASK - suffix_len
    max_match_size = np.minimum(
        max_size * denom // num, suffix_len * (num + denom) // num - min_size
    ).clip(0, _LOW_32_MASK)
    blocks_to_scan = (
        np.searchsorted(size_keys, list_id << 32 | max_match_size, "right") - block_id
    ).clip(0)

    for batch_slice in batch_slices(list_len, _PAIRS_PER_BATCH):
        probes, offsets = explode_indices(blocks_to_scan[batch_slice])
        probes += batch_slice.start
        blocks = block_id[probes] + offsets
        min_overlap = -(
            -num * (min_size[probes] + min_size[block_starts[blocks]]) // (num + denom)
        )
        starts = np.maximum(block_starts[blocks], probes + 1)
        scan_ids, offsets = explode_indices(
            (
                np.searchsorted(
                    position_keys, blocks << 32 | _LOW_32_MASK - min_overlap, "right"
                )
                - starts
            ).clip(0)
        )
        probe_units = unit[probes[scan_ids]]
        candidate_units = unit[starts[scan_ids] + offsets]
        pairs = pa.table(
            {
                "left": np.minimum(probe_units, candidate_units),
                "right": np.maximum(probe_units, candidate_units),
            }
        )
        yield from pairs.group_by(["left", "right"], use_threads=False).aggregate(
            []
        ).to_batches()
