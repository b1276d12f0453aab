"""Best-fit packing of documents into training sequences, in bulk-synchronous passes.

Every piece longer than half the capacity starts its own sequence. Each pass then

1. allocates empty sequences, using a lower bound on how many the pending pieces need,
2. range-sorts and ranks the pending pieces and the gaps (free space) of all sequences by size,
3. matches pieces to gaps by rank, resolving contention, and distributes the pairs into groups called lanes,
4. packs each lane on an executor using best-fit decreasing: longest piece first, into the smallest gap that fits,
5. writes the remaining gaps and unplaced pieces for the next pass.

Lane size is bounded even when piece lengths are skewed, and only per-size counts are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import is_true, alias_columns, fill_null
from gleanery.llm.arrays import to_list_array, counts_to_offsets
from gleanery.llm.corpus import select_id_and_text, shuffle_partitions
from gleanery.llm.encoders import Encoder, Vocabulary
from gleanery.llm.words import rebatch_by_bytes
from gleanery.operators.ordering import add_global_row_number
from gleanery.session import (
    materialize_and_measure,
    materialize_to_parquet,
    ensure_parallelism,
)

SEQUENCE_TOKENS = 2048

# State row kinds: a pending piece and its length, a sequence and its gap, or a placed piece and the gap it went into.
_WAITING, _GAP, _PLACED = range(3)
_STATE_SCHEMA = "kind long, id long, size long, sequence_id long"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def encode_and_split(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and return its pieces as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` tokens are split; the first piece may be shorter and the rest are
    full. ``ids`` are little-endian unsigned 32-bit integers. Null or empty text produces only the end
    token. Duplicate rows and rows with a null id are encoded like any other.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_bytes(batches):
            encoder = encoder or Encoder(vocabulary)
            pieces = []
            for row_index, token_ids in enumerate(
                encoder.ids(batch["text"].to_pylist())
            ):
                token_ids = np.append(token_ids, end_id).astype("<u4")
                boundaries = [
                    0,
                    *range(
                        len(token_ids) % capacity or capacity,
                        len(token_ids) + 1,
                        capacity,
                    ),
                ]
                for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
            row_indices, piece_indices, *rest = zip(*pieces)
            columns = [
                batch["doc_id"].take(list(row_indices)),
                pa.array(piece_indices, pa.int32()),
                *map(pa.array, rest),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return ensure_parallelism(select_id_and_text(docs_df)).mapInArrow(
        encode_partition, _PIECE_SCHEMA
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    Existing columns with these two names are replaced. Pieces of equal length are placed in input order.
    Rows with a null or non-positive length use no space and get nulls; a length over ``capacity`` raises ``JobError``.
    """
    size = F.col("length").cast("long")
    keyed_df = pieces_df.drop("sequence_id", "offset").select(
        *alias_columns(row=F.struct("*"), size=size, id=F.monotonically_increasing_id())
    )
    rows_df, metrics = materialize_and_measure(
        keyed_df,
        last_id=fill_null(F.max("id"), 0),
        too_long=is_true(F.max("size") > capacity),
    )
    if metrics["too_long"]:
        raise JobError(f"a piece is longer than a sequence of {capacity} tokens")

    state_dfs = [
        materialize_to_parquet(
            _initial_packing_state(rows_df.filter("size > 0"), capacity)
        )
    ]
    next_id = metrics["last_id"] + 1
    while (counts := _count_by_size(state_dfs[-1], capacity))[_WAITING].any():
        num_new_sequences = _min_sequences_needed(
            counts[_WAITING], counts[_GAP], capacity
        )
        new_sequences_df = pieces_df.sparkSession.range(
            next_id, next_id + num_new_sequences
        ).select(
            *alias_columns(
                kind=F.lit(_GAP), id="id", size=F.lit(capacity), sequence_id="id"
            )
        )
        next_id += num_new_sequences
        counts[_GAP, capacity] += num_new_sequences
        pending_df = (
            state_dfs[-1].filter(F.col("kind") != _PLACED).unionByName(new_sequences_df)
        )
        state_dfs.append(
            materialize_to_parquet(_match_pieces_to_gaps(pending_df, counts, capacity))
        )

    placed_df = reduce(DataFrame.unionByName, state_dfs).filter(
        F.col("kind") == _PLACED
    )
    assignments_df = placed_df.select(
        "id", "sequence_id", (capacity - F.col("size")).alias("offset")
    )
    return rows_df.join(assignments_df, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group pieces into training rows: ``sequence_id, input_ids``, plus ``doc_ids, offsets`` for attention masking."""

    @F.arrow_udf("array<int>")
    def concat_token_ids(piece_lists: pa.Array) -> pa.Array:
        sequences = [
            np.frombuffer(b"".join(pieces), "<i4") for pieces in piece_lists.to_pylist()
        ]
        return to_list_array(
            np.concatenate(sequences),
            counts_to_offsets([len(ids) for ids in sequences]),
        )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        *alias_columns(
            input_ids=concat_token_ids("parts.ids"),
            doc_ids="parts.doc_id",
            offsets="parts.offset",
        ),
    )


def _initial_packing_state(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Build the initial packing state. Each sequence takes the id of its first piece."""
    size = F.col("size")
    placed, gap, pending = (
        F.struct(F.lit(kind), "id", value, "id").cast(f"struct<{_STATE_SCHEMA}>")
        for kind, value in [
            (_PLACED, F.lit(capacity)),
            (_GAP, capacity - size),
            (_WAITING, size),
        ]
    )
    state_rows = F.when(2 * size > capacity, F.array(placed, gap)).otherwise(
        F.array(pending)
    )
    return pieces_df.select(F.inline(state_rows)).filter(size > 0)


def _count_by_size(state_df: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in (
        state_df.filter(F.col("kind") != _PLACED)
        .groupBy("kind", "size")
        .count()
        .collect()
    ):
        counts[kind, size] = count
    return counts


def _min_sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on new sequences: pieces of length >= n must fit in gaps >= n, by tokens and by count."""
    sizes = np.arange(capacity + 1)
    cum_pieces, cum_gaps, excess_tokens = (
        values[::-1].cumsum()[::-1]
        for values in (piece_counts, gap_counts, (piece_counts - gap_counts) * sizes)
    )
    count_bounds = (
        -((cum_gaps[length::length].sum() - cum_pieces[length]) // (capacity // length))
        for length in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))


def _match_pieces_to_gaps(
    pending_df: DataFrame, counts: np.ndarray, capacity: int
) -> DataFrame:
    """Run one packing pass. Unmatched gaps pass through unchanged, so a lane never has more gaps than pieces."""
    spark = pending_df.sparkSession
    ranked_df = add_global_row_number(pending_df, ["size", "kind", "id"], "rank")
    # Small enough to broadcast: at most two rows for each size up to the capacity.
    offsets_df = F.broadcast(spark.createDataFrame(_compute_level_offsets(counts)))
    level = F.col("origin") + F.when(F.col("kind") == _GAP, -F.col("rank")).otherwise(
        F.col("rank")
    )
    levels_df = ranked_df.join(offsets_df, ["size", "kind"]).select(
        *pending_df.columns, level.alias("level")
    )

    num_lanes = -(-int(counts[_WAITING].sum()) // (2 * capacity))
    lanes_df = levels_df.filter("level >= 0").withColumn(
        "lane", (F.col("level") % num_lanes).cast("int")
    )
    by_lane = lanes_df.repartitionById(
        min(num_lanes, shuffle_partitions(spark)), "lane"
    ).groupBy("lane")
    return by_lane.applyInArrow(_pack_lane_best_fit, _STATE_SCHEMA).unionByName(
        levels_df.filter("level < 0").drop("level")
    )


def _compute_level_offsets(counts: np.ndarray) -> pa.Table:
    """Compute the offset that converts global ranks to stack levels for each ``(size, kind)`` group.

    In ascending size order, pieces are pushed onto a stack and each gap pops the top one, the longest that fits.
    A piece and its gap thus share a level, and pieces competing for a gap never do. Unmatched gaps get negative levels.
    """
    offsets, rank, stack_depth = [], 1, 0
    for size in np.flatnonzero(counts.any(axis=0)).tolist():
        num_pieces, num_gaps = counts[:, size].tolist()
        offsets.append({"size": size, "kind": _WAITING, "origin": stack_depth - rank})
        rank = rank + num_pieces
        stack_depth = stack_depth + num_pieces
        offsets.append({"size": size, "kind": _GAP, "origin": stack_depth - 1 + rank})
        rank = rank + num_gaps
        stack_depth = max(stack_depth - num_gaps, 0)
    return pa.Table.from_pylist(offsets)


def _pack_lane_best_fit(lane: pa.Table) -> pa.Table:
    """Pack one lane using best-fit decreasing, breaking length ties by piece id."""
    rows = list(zip(*(lane[name].to_pylist() for name in ("kind", "size", "id"))))
    gaps = sorted(
        (size, sequence_id) for kind, size, sequence_id in rows if kind == _GAP
    )
    state_rows = []
    for _, length, piece_id in sorted(
        (row for row in rows if row[0] == _WAITING), key=lambda row: (-row[1], row[2])
    ):
        best_fit_index = bisect_left(gaps, (length,))
        if best_fit_index == len(gaps):
            state_rows.append((_WAITING, piece_id, length, piece_id))
            continue
        gap_size, sequence_id = gaps.pop(best_fit_index)
        state_rows.append((_PLACED, piece_id, gap_size, sequence_id))
        if gap_size > length:
            insort(gaps, (gap_size - length, sequence_id))
    state_rows += [
        (_GAP, sequence_id, gap_size, sequence_id) for gap_size, sequence_id in gaps
    ]
    return pa.table(
        list(map(pa.array, zip(*state_rows))), ["kind", "id", "size", "sequence_id"]
    )
