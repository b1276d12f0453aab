"""Load scraped records into the venue table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.keys import RECORD_ORDER
from gleanery.operators import rules, venue_table
from gleanery.operators.ordering import first_per_key, last_per_key
from gleanery.settings import AS_OF
from gleanery.sources.tables import RESTAURANTS, SCRAPED_VENUES
from gleanery.workspace import Workspace

_OUTPUT_COLUMNS = ("venue_id", *venue_table.VENUE_DATA_COLUMNS)


def upsert_restaurants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert each venue's latest valid scraped record into the venue table and return the table."""
    workspace = Workspace(spark, data_dir, out_dir)
    latest_df = last_per_key(
        _validate_and_quarantine_records(workspace), ["venue_id"], RECORD_ORDER
    )
    merged_df = venue_table.upsert(workspace.read(RESTAURANTS), latest_df, as_of)
    return workspace.replace(
        RESTAURANTS, merged_df, report=venue_table.counts_per_action()
    ).select(*_OUTPUT_COLUMNS, "action")


def insert_new_restaurants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert the earliest valid record for each new venue and return the table. Existing rows are unchanged."""
    workspace = Workspace(spark, data_dir, out_dir)
    stored_df = workspace.read(RESTAURANTS)
    earliest_df = first_per_key(
        _validate_and_quarantine_records(workspace), ["venue_id"], RECORD_ORDER
    )
    inserted_df = workspace.append(
        RESTAURANTS,
        venue_table.build_new_venue_rows(stored_df, earliest_df, as_of),
        report={"inserted": F.count("*")},
    )
    return stored_df.selectExpr(*_OUTPUT_COLUMNS, "'kept' as action").union(
        inserted_df.selectExpr(*_OUTPUT_COLUMNS, "'inserted'")
    )


def _validate_and_quarantine_records(workspace: Workspace) -> DataFrame:
    """Return the records that satisfy the table's constraints and quarantine the rest."""
    checked_df = rules.apply_rules(
        workspace.read(SCRAPED_VENUES), venue_table.constraints()
    )
    workspace.quarantine(
        "venue_records", rules.filter_invalid(checked_df).dropDuplicates(["record_id"])
    )
    return rules.accepted(checked_df)
