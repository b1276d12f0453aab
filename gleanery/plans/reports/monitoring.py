"""Monitoring reports on scraping progress, errors and coverage."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, record
from gleanery.functions.numbers import percent, rounded_percent
from gleanery.functions.paths import city_path
from gleanery.functions.times import day_before, utc_date
from gleanery.functions.venues import has_coordinates
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import add_global_row_number
from gleanery.settings import AS_OF
from gleanery.sources.tables import (
    CITY_QUEUE,
    RESTAURANTS,
    SCRAPED_VENUES,
    SCRAPING_LOGS,
)
from gleanery.workspace import Workspace

DASHBOARD_VIEW = "scraping_dashboard"

# Scorecard targets. Rates are percentages and the duration is in minutes.
GOALS = {
    "completion_rate": "> 95",
    "coordinate_rate": "> 90",
    "error_rate": "< 5",
    "minutes_per_city": "<= 3",
}

# HyperLogLog sketches with 2^14 buckets have a standard error below one percent.
SKETCH_BITS = 14


def scraping_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Give thirteen figures on the queue, the venues and the run log, also as the view ``scraping_dashboard``."""
    workspace = Workspace(spark, data_dir, out_dir)
    statuses = ("pending", "running", "completed", "error")
    types_by_diet = {
        "vegan": ["vegan"],
        "vegetarian": ["vegetarian"],
        "veg_friendly": ["veg-options", "veg-friendly"],
    }
    is_recent = F.col("started_at") > day_before(as_of)
    is_completed = F.col("status") == "completed"
    dashboard = _combine_single_rows(
        workspace.read(CITY_QUEUE).agg(
            *(
                F.count_if(F.col("trigger_status") == status).alias(f"{status}_cities")
                for status in statuses
            )
        ),
        workspace.read(RESTAURANTS).agg(
            F.count("*").alias("total_restaurants"),
            *(
                F.count_if(F.col("type").isin(types)).alias(f"{diet}_restaurants")
                for diet, types in types_by_diet.items()
            ),
        ),
        workspace.read(SCRAPING_LOGS).agg(
            *alias_columns(
                scrapes_last_24h=F.count_if(is_recent),
                errors_last_24h=F.count_if(is_recent & (F.col("status") == "error")),
                avg_duration_seconds_24h=F.avg(
                    F.when(is_recent & is_completed, F.col("duration_seconds"))
                ),
                avg_restaurants_per_city=F.avg(
                    F.when(is_completed, F.col("restaurants_found"))
                ),
                last_scrape_time=F.max("started_at"),
            )
        ),
    )
    dashboard.createOrReplaceTempView(DASHBOARD_VIEW)
    return dashboard


def success_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare completion rate, coordinate coverage, error rate and time per city with their targets."""
    workspace = Workspace(spark, data_dir, out_dir)
    is_completed = F.col("status") == "completed"
    is_failed = F.col("status") == "error"
    metrics = _combine_single_rows(
        workspace.read(CITY_QUEUE).agg(
            percent(
                F.count_if(F.col("trigger_status") == "completed"), F.count("*")
            ).alias("completion_rate")
        ),
        workspace.read(RESTAURANTS).agg(
            percent(F.count_if(has_coordinates()), F.count("*")).alias(
                "coordinate_rate"
            )
        ),
        workspace.read(SCRAPING_LOGS).agg(
            *alias_columns(
                error_rate=percent(
                    F.count_if(is_failed), F.count_if(is_completed | is_failed)
                ),
                minutes_per_city=F.avg(F.when(is_completed, F.col("duration_seconds")))
                / 60,
            )
        ),
    )
    scores = (
        record(
            metric=F.lit(name), value=name, goal_met=F.expr(f"({name} {goal}) is true")
        )
        for name, goal in GOALS.items()
    )
    return metrics.select(F.inline(F.array(*scores)))


def queue_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the city count, total listed venues and percentage of the queue for each status."""
    queue = Workspace(spark, data_dir, out_dir).read(CITY_QUEUE)
    status_counts = queue.groupBy("trigger_status").agg(
        *alias_columns(city_count=F.count("*"), total_entries=F.sum("entries"))
    )
    # The unpartitioned window is safe: there is one row per status, so at most five.
    total_cities = F.sum("city_count").over(Window.partitionBy())
    return status_counts.withColumn(
        "percentage", rounded_percent(F.col("city_count"), total_cities, places=2)
    )


def queue_error_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the error messages of failed cities by frequency. Null messages form their own group."""
    failed_cities = (
        Workspace(spark, data_dir, out_dir)
        .read(CITY_QUEUE)
        .filter("trigger_status = 'error'")
    )
    error_counts = failed_cities.groupBy("error_message").agg(
        F.count("*").alias("error_count")
    )
    ranked = add_global_row_number(
        error_counts, [F.desc("error_count"), F.asc_nulls_last("error_message")]
    )
    return ranked.selectExpr(
        "int(position) as position", "error_message", "error_count"
    )


def city_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    goal_percent: int = 98,
) -> DataFrame:
    """Compare listed and stored venue counts for each queued city, and flag those below the coverage target."""
    workspace = Workspace(spark, data_dir, out_dir)
    venue_counts = (
        workspace.read(RESTAURANTS)
        .groupBy(city_path("city_path").alias("path"))
        .agg(F.count("*").alias("stored"))
    )
    cities = skew_safe_join(
        workspace.read(CITY_QUEUE).withColumn("path", city_path("url")),
        venue_counts,
        ["path"],
    )
    return cities.fillna({"stored": 0}).selectExpr(
        "id",
        "full_path",
        "entries",
        "stored",
        "greatest(entries - stored, 0) as missing",
        "if(entries > 0, stored / entries, null) as coverage",
        f"100 * stored < {goal_percent:d} * bigint(entries) as below_goal",
    )


def approx_daily_venue_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct venue counts from one HyperLogLog sketch per day."""
    records = (
        Workspace(spark, data_dir, out_dir)
        .read(SCRAPED_VENUES)
        .filter("venue_id != ''")
    )
    daily_sketches = records.groupBy(utc_date("scraped_at").alias("scrape_date")).agg(
        F.hll_sketch_agg("venue_id", SKETCH_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("scrape_date"))
    return daily_sketches.select(
        "scrape_date",
        *alias_columns(
            venues_seen=F.hll_sketch_estimate("sketch"),
            venues_so_far=F.hll_sketch_estimate(cumulative_sketch),
        ),
    )


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all their columns, without a cross join."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
