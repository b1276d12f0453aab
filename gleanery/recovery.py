"""Roll a table back to a retained version, for example after a bad load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gleanery.errors import JobError
from gleanery.sources import files
from gleanery.sources.tables import ALL_TABLES, Table
from gleanery.workspace import Workspace


def get_table_by_name(name: str) -> Table:
    """Return the table definition with the given name, or raise ``JobError`` if there is none."""
    tables = {table.name: table for table in ALL_TABLES}
    if name not in tables:
        raise JobError(f"a table is one of {', '.join(tables)}")
    return tables[name]


def read_version(workspace: Workspace, table: Table, version_number: int) -> DataFrame:
    """Read the full table as of the given version. Version 0 is the original input table.

    Raise ``JobError`` if any dependency may have expired: a referenced bucket or a version that an append builds on.
    """
    version_chain = workspace.dataset(table.name).current(version_number)
    base_number = (
        version_chain[0].number
        if version_chain and version_chain[0].kind != "append"
        else 1
    )
    if version_number >= 0 and len(version_chain) == version_number + 1 - base_number:
        buckets, unbucketed_df = workspace.stored(table, up_to=version_number)
        if all(files.find(workspace.spark, folder) for folder in buckets.folders()):
            return (
                buckets.read()
                if unbucketed_df is None
                else buckets.read().unionByName(unbucketed_df)
            )
    raise JobError(
        f"version {version_number} of {table.name} was never finished, or has expired wholly or in part"
    )


def restore(workspace: Workspace, table: Table, version_number: int) -> DataFrame:
    """Rewrite an earlier version as the latest. Intermediate versions are retained so the restore can be undone."""
    return workspace.replace(table, read_version(workspace, table, version_number))
