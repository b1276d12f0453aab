"""Track changes to each city's venues over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import changes
from gleanery.sources.tables import RESTAURANTS, SCRAPED_VENUES
from gleanery.workspace import Workspace


def venue_snapshot_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each city's latest run with the venue table, and write the added, removed and changed venues."""
    workspace = Workspace(spark, data_dir, out_dir)
    diff_df = changes.diff_snapshots(
        workspace.read(SCRAPED_VENUES), workspace.read(RESTAURANTS)
    )
    return workspace.save("venue_changes", diff_df)


def venue_presence_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect venue additions, closures, reopenings and price changes between consecutive runs of each city."""
    return changes.detect_presence_events(
        Workspace(spark, data_dir, out_dir).read(SCRAPED_VENUES)
    )
