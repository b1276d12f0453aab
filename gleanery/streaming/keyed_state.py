"""Stateful operators backed by Spark's state store, where a micro-batch accesses only its own keys.

Each operator pre-aggregates before the shuffle, so a hot key contributes only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gleanery.functions.expressions import alias_columns


def deduplicate_stream(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the first batch containing that key. Requires update mode.

    ``current_timestamp`` is the batch timestamp, so a key is new exactly when its first and last timestamps match.
    """
    value_cols = [name for name in df.columns if name not in (key, *order_by)]
    aggregates = alias_columns(
        first=F.min(F.struct("_at", *order_by, *value_cols)), last_at=F.max("_at")
    )
    state_df = df.withColumn("_at", F.current_timestamp()).groupBy(key).agg(*aggregates)
    return (
        state_df.where("first._at = last_at").select(key, "first.*").select(df.columns)
    )


def track_running_maxima(
    df: DataFrame, key: str, maxima: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Emit a row per key in each batch, with its batch ``sums`` and the running ``maxima`` that increased.

    The ``maxima`` columns are strings, with the empty string meaning no value. A maximum that does not exceed
    those of earlier batches is emitted as null. Requires update mode.
    """

    def update_state(
        keys: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_maxima = current_maxima = tuple(state.getOption or [""] * len(maxima))
        totals = [0] * len(sums)
        for pdf in pdfs:
            current_maxima = tuple(
                max(value, *pdf[name]) for value, name in zip(current_maxima, maxima)
            )
            totals = [total + sum(pdf[name]) for total, name in zip(totals, sums)]
        state.update(current_maxima)
        changed_maxima = (
            new if new > old else None
            for new, old in zip(current_maxima, previous_maxima)
        )
        yield pd.DataFrame(
            [(*keys, *changed_maxima, *totals)], columns=[key, *maxima, *sums]
        )

    pre_aggregated_df = pre_aggregate_batches(df, key, maxima, sums)
    state_schema = pre_aggregated_df.select(*maxima).schema
    return pre_aggregated_df.groupBy(key).applyInPandasWithState(
        update_state,
        pre_aggregated_df.schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def pre_aggregate_batches(
    df: DataFrame, key: str, maxima: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each Arrow batch to one row per key. Unlike a streaming aggregation, this is stateless."""
    aggregates = [(name, "max") for name in maxima] + [(name, "sum") for name in sums]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch).group_by(key, use_threads=False).aggregate(aggregates)
            )
            yield from groups.select([key, *map("_".join, aggregates)]).rename_columns(
                batch.column_names
            ).to_batches()

    projected_df = df.select(key, *maxima, *(F.col(name).cast("long") for name in sums))
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())
