"""Skew-safe, order-dependent operators that never send all rows of a key to a single task.

A window partitioned by city or venue would do exactly that, and a single city can account for a third
of a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, alias_columns, fill_null, record
from gleanery.session import materialize, materialize_and_measure


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row per key. Partial aggregation keeps one row per key in each task before the shuffle."""
    return _one_per_key(rows, keys, order, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key."""
    return _one_per_key(rows, keys, order, F.min_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    agg_func: Callable,
) -> DataFrame:
    columns = rows.columns
    non_key_struct = F.struct(*(name for name in columns if name not in keys))
    aggregated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return aggregated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns)
    )


def top(rows: DataFrame, order: Sequence[ColumnLike], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Each task emits at most ``limit`` rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``position``.

    For a constant limit of up to 1000, Spark applies the limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def deduplicate_by_id(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate identical rows by id. For wide rows this is faster than ``dropDuplicates``."""
    return top_n_per_key(rows, id_columns, id_columns, 1).drop("position")


def add_global_row_number(
    rows: DataFrame, order: Sequence[ColumnLike], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based row number over a total ordering of all rows.

    Rows are sorted into range partitions, and each partition's numbering is offset by the row count of
    the preceding partitions. Only one row per partition is collected to the driver.
    """
    partitioned = materialize(
        rows.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    offsets, rows_before = [], 0
    for partition_id, row_count, first_id in sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_slot")).collect()
    ):
        offsets += [rows_before + 1 - first_id] * (partition_id + 1 - len(offsets))
        rows_before += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned.withColumn(output_column, offset + F.col("_slot")).drop(
        "_range", "_slot"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed per partition and then merged."""

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnLike) -> RunningAggregate:
    """Build a running sum over preceding rows, defaulting to 0 when there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: fill_null(left, 0) + fill_null(right, 0)
    )


def least(value: ColumnLike) -> RunningAggregate:
    """Build a running minimum over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: ColumnLike) -> RunningAggregate:
    """Build a running maximum over preceding rows, ignoring nulls.

    For a struct that starts with the order columns, this yields the previous row's struct.
    """
    return RunningAggregate(value, F.max, F.greatest)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over each row's preceding rows, grouped by ``keys`` if any. Key values must be non-null.

    Rows are evenly range-partitioned by key and order, so a hot key spans many partitions. A window
    aggregates each key within a partition, and the result is merged with that key's aggregates from preceding
    partitions. Range partitioning reads the input twice; materialize it first if it is expensive to compute.
    """
    partitioned, metrics = materialize_and_measure(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        ranges=fill_null(F.max("_range"), 0) + 1,
    )
    partition_keys = [*keys, "_range"]
    with_local_aggs = partitioned.repartitionById(
        metrics["ranges"], "_range"
    ).withColumns(
        {
            name: agg.aggregate(agg.value).over(
                preceding_rows_window(partition_keys, order)
            )
            for name, agg in aggregates.items()
        }
    )

    partial_aggs = partitioned.groupBy(*partition_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_partitions = preceding_rows_window(keys, ["_range"])
    prefix_struct = record(
        **{
            name: agg.aggregate(name).over(preceding_partitions)
            for name, agg in aggregates.items()
        }
    )
    prefix_aggs = partial_aggs.select(
        *partition_keys,
        *alias_columns(
            _carry=prefix_struct, _continued=F.count("*").over(preceding_partitions) > 0
        ),
    )

    # Only one key can span each partition boundary, so at most one row per partition is broadcast.
    return (
        with_local_aggs.join(
            F.broadcast(prefix_aggs.filter("_continued")), partition_keys, "left"
        )
        .withColumns(
            {
                name: agg.merge(F.col(f"_carry.{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .select(*rows.columns, *aggregates)
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnLike]
) -> WindowSpec:
    """Return a window over all rows before the current row. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
