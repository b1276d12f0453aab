"""Queue maintenance: manual resets and recovery from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import MissingTableError
from gleanery.operators import queue
from gleanery.operators.edits import update_where
from gleanery.settings import RESET_CITY
from gleanery.sinks.routing import write_routed
from gleanery.sources.tables import CITY_QUEUE, SCRAPING_LOGS
from gleanery.streaming.logs import stream_queue_state
from gleanery.workspace import Workspace


def replay_queue_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring the queue up to date by applying every logged status change in order.

    This runs ``stream_queue_state`` once over the available data and shares its state, so no row is applied twice.
    """
    try:
        return stream_queue_state(spark, data_dir, out_dir)
    except MissingTableError:
        return (
            Workspace(spark, data_dir, out_dir)
            .read(CITY_QUEUE)
            .select(*queue.STATE_COLUMNS)
        )


def reset_queue_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    city: str = RESET_CITY,
) -> DataFrame:
    """Reset every city whose name exactly matches ``city`` to pending, with a retry count of zero."""
    workspace = Workspace(spark, data_dir, out_dir)
    cities = workspace.read(CITY_QUEUE).withColumn("was_reset", F.col("city") == city)
    cities = update_where(
        cities, F.col("was_reset"), trigger_status="pending", retry_count=0
    )
    workspace.upsert(CITY_QUEUE, cities.filter("was_reset"))
    return cities.select(
        "id",
        "state",
        "city",
        "trigger_status",
        "retry_count",
        "error_message",
        "last_scraped",
        "was_reset",
    )


def resume_remaining_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the queued cities to resume after an interruption: those neither skipped nor logged as completed."""
    workspace = Workspace(spark, data_dir, out_dir)
    status_by_metric = {
        "starts": "started",
        "errors": "error",
        "completions": "completed",
    }
    status_counts = (
        workspace.read(SCRAPING_LOGS)
        .groupBy(F.col("city_path").alias("full_path"))
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_metric.items()
            )
        )
    )
    cities = (
        workspace.read(CITY_QUEUE)
        .filter("trigger_status != 'skip'")
        .join(status_counts, "full_path", "left")
        .select("id", "full_path", "url", "trigger_status", *status_by_metric)
        .fillna(0)
    )
    metrics = {
        "done": F.expr("count_if(completions > 0)"),
        "remaining": F.expr("count_if(completions = 0)"),
    }
    written_rows = write_routed(
        workspace,
        "resume_list",
        cities,
        "completions = 0",
        ("remaining", "done"),
        report=metrics,
    )
    return written_rows.filter("completions = 0").drop("completions")
