"""Write outputs partitioned by city or city run, regardless of partition size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike
from gleanery.operators.ordering import deduplicate_by_id
from gleanery.session import PARTITIONS_SETTING
from gleanery.sources.files import serialize_nested_columns
from gleanery.workspace import Workspace

_MAX_SLUG_LENGTH = 80


def folder_name(value: ColumnLike) -> Column:
    """Build a filesystem-safe name from the end of the slugified value and a hash of the full value."""
    slug = F.right(
        F.regexp_replace(F.lower(value), "[^a-z0-9]+", "_"), F.lit(_MAX_SLUG_LENGTH)
    )
    return F.concat_ws("-", slug, F.left(F.md5(value), F.lit(16)))


def run_folder_name() -> Column:
    """Build a run's directory name from the ``city_path`` and ``run_id`` columns."""
    return F.concat_ws("-", folder_name("city_path"), "run_id")


def range_partition_and_sort(
    rows: DataFrame, *order: ColumnLike, drop_copies: bool = False
) -> DataFrame:
    """Range-partition the rows evenly across write tasks and sort within each partition.

    With a plain sort, adaptive query execution would coalesce partitions by size. For a small city, opening the file
    costs more than writing it, and coalescing would leave one task with hundreds of directories.

    ``drop_copies`` deduplicates on the sort key. Duplicates are in the same partition, so this needs no extra shuffle.
    """
    num_partitions = int(rows.sparkSession.conf.get(PARTITIONS_SETTING))
    partitioned_df = rows.repartitionByRange(num_partitions, *order)
    return (
        deduplicate_by_id(partitioned_df, *order) if drop_copies else partitioned_df
    ).sortWithinPartitions(*order)


def write_partitioned(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    file_format: str,
    order: Sequence[str],
    *,
    drop_copies: bool = False,
    **partition_columns: Column,
) -> None:
    """Write sorted rows partitioned by ``partition_columns``, which maps column names to expressions.

    Rows are range-partitioned evenly, so a large city is written by multiple tasks, with file names that
    preserve the sort order. For CSV, arrays are serialized as JSON. ``drop_copies`` deduplicates on the
    ``order`` columns within each output partition.
    """
    output_df = (
        serialize_nested_columns(rows) if file_format == "csv" else rows
    ).withColumns(partition_columns)
    sorted_df = range_partition_and_sort(
        output_df, *partition_columns, *order, drop_copies=drop_copies
    )
    workspace.dataset(name, file_format).write_folders(
        sorted_df, list(partition_columns)
    )
