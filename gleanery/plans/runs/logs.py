"""Jobs that load and analyze the JSON Lines run log and the scraping logs table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.functions.numbers import success_rate
from gleanery.functions.policies import classify_error
from gleanery.functions.times import day_before
from gleanery.operators import runs
from gleanery.operators.ordering import add_global_row_number, top
from gleanery.session import ensure_parallelism
from gleanery.settings import AS_OF
from gleanery.sinks.routing import write_routed
from gleanery.sources.run_log import parse_log_lines
from gleanery.sources.tables import RUN_LOG_LINES, SCRAPING_LOGS
from gleanery.workspace import Workspace


def load_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the JSON Lines run log into a typed table and quarantine malformed lines with their raw text."""
    workspace = Workspace(spark, data_dir, out_dir)
    parsed_lines = parse_log_lines(ensure_parallelism(workspace.read(RUN_LOG_LINES)))
    written_lines = write_routed(
        workspace, "run_log", parsed_lines, "sound", ("sound", "quarantined")
    )
    return written_lines.filter("sound").drop("sound", "line_text")


def unfinished_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return runs that started but never ended, flagging whether their city has since been completed."""
    return runs.find_unfinished_runs(
        Workspace(spark, data_dir, out_dir).read(SCRAPING_LOGS)
    )


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    latest: int = 20,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the latest log rows (section 'latest') and all runs that ended in the last 24 hours ('ended_24h')."""
    columns = (
        "id",
        "city_path",
        "status",
        "restaurants_found",
        "duration_seconds",
        "started_at",
        "completed_at",
    )
    logs = Workspace(spark, data_dir, out_dir).read(SCRAPING_LOGS).select(*columns)
    latest_runs = top(logs, [F.desc_nulls_last("started_at"), "id"], latest)
    ended_runs = add_global_row_number(
        logs.filter(F.col("completed_at") > day_before(as_of)),
        [F.desc("completed_at"), "id"],
    )
    return latest_runs.selectExpr(
        "'latest' as section", "bigint(position) as position", *columns
    ).union(ended_runs.selectExpr("'ended_24h'", "position", *columns))


def top_runs_by_found(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Return the top completed runs, ranked by the number of venues found."""
    completed_runs = (
        Workspace(spark, data_dir, out_dir)
        .read(SCRAPING_LOGS)
        .filter("status = 'completed'")
    )
    top_runs = top(
        completed_runs, [F.desc_nulls_last("restaurants_found"), "id"], limit
    )
    return top_runs.select(
        "position",
        "id",
        "city_name",
        "state_name",
        "restaurants_found",
        "duration_seconds",
    )


def run_performance_24h(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the average venue count and duration of completed runs that started in the last 24 hours."""
    logs = Workspace(spark, data_dir, out_dir).read(SCRAPING_LOGS)
    return logs.filter(
        (F.col("status") == "completed") & (F.col("started_at") > day_before(as_of))
    ).agg(
        F.avg("restaurants_found").alias("avg_restaurants"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.count("*").alias("total_scrapes"),
    )


def approx_run_durations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of completed runs per state, with at most 0.1% rank error."""
    logs = Workspace(spark, data_dir, out_dir).read(SCRAPING_LOGS)
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "duration_seconds", [percent / 100 for percent in percentiles], accuracy=1_000
    )
    return (
        logs.filter("status = 'completed' and duration_seconds is not null")
        .groupBy("state_name")
        .agg(
            F.count("*").alias("runs"),
            *(
                F.get(estimates, index).alias(f"p{percent}_seconds")
                for index, percent in enumerate(percentiles)
            ),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )


def error_strategy_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify logged errors and report the handling strategy, counts and last occurrence of each class."""
    errors = (
        Workspace(spark, data_dir, out_dir)
        .read(SCRAPING_LOGS)
        .filter("status = 'error'")
    )
    return (
        errors.groupBy(classify_error("error_message").alias("class"))
        .agg(
            *alias_columns(
                errors=F.count("*"),
                cities=F.count_distinct("city_path"),
                last_seen=F.max("started_at"),
            )
        )
        .select("class.*", "errors", "cities", "last_seen")
    )


def city_error_cap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_errors: int = 10,
) -> DataFrame:
    """Compute the run success rate per city and flag cities that exceed ``max_errors`` and should not be retried."""
    logs = Workspace(spark, data_dir, out_dir).read(SCRAPING_LOGS)
    city_counts = logs.groupBy("city_path").agg(
        F.expr("count_if(status in ('completed', 'error')) as runs"),
        F.expr("count_if(status = 'error') as errors"),
    )
    return city_counts.withColumns(
        {
            "success_rate": success_rate(F.expr("runs - errors"), F.col("runs")),
            "over_cap": F.col("errors") > max_errors,
        }
    )
