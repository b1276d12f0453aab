"""Operations on conversations stored as ``conv_id, turn, role, text`` rows, with arbitrary skew on ``conv_id``.

Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as separate
turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.llm.sparse_joins import join_sparse
from gleanery.operators.ordering import (
    RunningAggregate,
    preceding_rows_window,
    total,
    add_running_aggregates,
)
from gleanery.session import materialize_to_parquet_with_count, materialize

TURN_ORDER = ("turn", "role", "text")
# Maximum number of turns per conversation to process in a single window partition.
WINDOW_TURNS = 1 << 12


def normalise_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id, turn, role, text``, dropping null ids and filling nulls so only ``turn`` can be null."""
    columns = alias_columns(
        conv_id=conversations["conv_id"].cast("long"),
        turn=conversations["turn"],
        role=fill_null(conversations["role"], ""),
        text=fill_null(conversations["text"], ""),
    )
    return conversations.select(*columns).filter(F.isnotnull("conv_id"))


def number_turns(conversations: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth`` and ``derived_columns`` computed from its role and text.

    Derived columns are computed at scan time, so text is only shuffled for oversized conversations or those with ties.
    """
    turns = normalise_turns(conversations).withColumn(
        "derived", F.struct(*alias_columns(**derived_columns))
    )
    needs_range_sort = F.count("*") > F.least(
        F.count_distinct("turn"), F.lit(WINDOW_TURNS)
    )
    numbered = with_preceding_turn_aggregates(
        turns, TURN_ORDER, needs_range_sort, before=total(F.lit(1))
    )
    return numbered.select("conv_id", (F.col("before") + 1).alias("depth"), "derived.*")


def with_preceding_turn_aggregates(
    turns: DataFrame,
    order: Sequence[str],
    needs_range_sort: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding turns of each conversation.

    By default this uses a window ordered by the first column of ``order``. Conversations that match the aggregate
    condition ``needs_range_sort`` are instead sorted by all of ``order`` and range-partitioned across tasks.
    """
    window_turns, range_turns = split_conversations(turns, needs_range_sort)
    window = preceding_rows_window(["conv_id"], order[:1])
    aggregated = window_turns.withColumns(
        {
            name: agg.merge(F.lit(None), agg.aggregate(agg.value).over(window))
            for name, agg in aggregates.items()
        }
    )
    return (
        aggregated
        if range_turns is None
        else aggregated.unionByName(
            aggregate_preceding_by_range(range_turns, order, **aggregates)
        )
    )


def split_conversations(
    turns: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns by a per-conversation aggregate ``condition`` into unmatched and matched (None if empty)."""
    flags = turns.groupBy("conv_id").agg(condition.alias("is_apart"))
    matched_ids, count = materialize_to_parquet_with_count(
        flags.filter("is_apart").select("conv_id")
    )
    if not count:
        return turns, None
    unmatched, matched = (
        join_sparse(turns, matched_ids, ["conv_id"], how, count)
        for how in ("left_anti", "inner")
    )
    return unmatched, matched


def aggregate_preceding_by_range(
    turns: DataFrame, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Apply ``add_running_aggregates`` per conversation, with a unique tiebreaker so duplicates can span ranges."""
    with_row_ids = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id())
    )
    return add_running_aggregates(
        with_row_ids, ["conv_id"], [*order, "copy"], **aggregates
    ).drop("copy")
