"""Read-only queries on the city tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.tables import CITY_TRACKER
from gleanery.workspace import Workspace


def tracker_status_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, recent: int = 10
) -> DataFrame:
    """Build a four-section report: city counts by status and by priority, recent activity and unresolved errors."""
    cities = Workspace(spark, data_dir, out_dir).read(CITY_TRACKER)
    activity_cols = ("restaurants_found", "last_scraped")
    error_cols = ("last_error", "retry_count")
    counts = (
        cities.selectExpr(
            "stack(2, 'status', trigger_status, 'priority', scrape_priority) as (section, label)"
        )
        .filter("label is not null")
        .groupBy("section", "label")
        .agg(F.count("*").alias("cities"))
    )
    recent_activity = (
        cities.filter("last_scraped is not null")
        .orderBy(F.desc("last_scraped"), "row_no")
        .limit(recent)
        .selectExpr(
            "'recent' as section",
            "trigger_status as label",
            "row_no",
            "city",
            "state",
            *activity_cols,
        )
    )
    errors = cities.filter("last_error is not null").selectExpr(
        "'errors' as section", "row_no", "city", "state", *error_cols
    )
    return (
        counts.unionByName(recent_activity, allowMissingColumns=True)
        .unionByName(errors, allowMissingColumns=True)
        .select(
            "section",
            "label",
            "row_no",
            "cities",
            "city",
            "state",
            *activity_cols,
            *error_cols,
        )
    )


def first_pending_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first pending city in file order as a work item: its row number plus string fields."""
    pending_cities = (
        Workspace(spark, data_dir, out_dir)
        .read(CITY_TRACKER)
        .filter("trigger_status = 'pending'")
    )
    return (
        pending_cities.orderBy("row_no")
        .limit(1)
        .selectExpr(
            "row_no",
            "city",
            "state",
            "full_path",
            "url",
            "string(entries) as entries",
            "scrape_priority",
        )
    )
