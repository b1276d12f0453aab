"""Ad hoc commands for a single city, venue or output, intended for manual rather than scheduled runs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery import recovery
from gleanery.keyed_store import KeyedStore
from gleanery.retention import RETAINED_VERSIONS, SUPERSEDING_OUTPUTS, find_expired
from gleanery.settings import AS_OF
from gleanery.views import sql
from gleanery.workspace import Workspace


def read_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, key: str
) -> DataFrame:
    """Look up a city's queue rows, venues and log rows by URL, path or queue key."""
    return KeyedStore(Workspace(spark, data_dir, out_dir)).city(key)


def read_venue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, venue_id: str
) -> DataFrame:
    """Look up a stored venue by id."""
    return KeyedStore(Workspace(spark, data_dir, out_dir)).venue(venue_id)


def set_queue_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    row_id: str,
    status: str,
    message: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update a queue row's status, with an optional error message."""
    return KeyedStore(Workspace(spark, data_dir, out_dir)).set_status(
        row_id, status, as_of, message
    )


def replace_venue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    record: str,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert a venue from a flat JSON record, provided it satisfies the table's constraints."""
    return KeyedStore(Workspace(spark, data_dir, out_dir)).replace_venue(
        json.loads(record), as_of
    )


def expired_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    outputs: Sequence[str] = SUPERSEDING_OUTPUTS,
    keep: int = RETAINED_VERSIONS,
) -> DataFrame:
    """List directories from earlier runs that no retained version, stream or workflow needs. Nothing is deleted."""
    workspace = Workspace(spark, data_dir, out_dir)
    expired = (
        entry for name in outputs for entry in find_expired(workspace, name, keep)
    )
    rows = [
        (entry.output, entry.version.number, entry.path, entry.size)
        for entry in expired
    ]
    return spark.createDataFrame(
        rows, "output string, version int, path string, bytes bigint"
    )


def read_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    version: int,
) -> DataFrame:
    """Read a table as of the given version. Version 0 is the original input."""
    return recovery.read_version(
        Workspace(spark, data_dir, out_dir), recovery.get_table_by_name(table), version
    )


def restore_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    version: int,
) -> DataFrame:
    """Restore an earlier version of a table as the latest version. Nothing is deleted."""
    return recovery.restore(
        Workspace(spark, data_dir, out_dir), recovery.get_table_by_name(table), version
    )


COMMANDS = (
    sql,
    read_city,
    read_venue,
    set_queue_status,
    replace_venue,
    expired_versions,
    read_version,
    restore_table,
)
