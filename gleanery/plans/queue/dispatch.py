"""Jobs that schedule queued cities for scraping and retry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true
from gleanery.functions.policies import BASE_DELAY_MS, MAX_ATTEMPTS
from gleanery.operators import batches, queue
from gleanery.operators.ordering import add_global_row_number
from gleanery.settings import AS_OF
from gleanery.sources.tables import CITY_QUEUE
from gleanery.workspace import Workspace


def next_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = 1,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the next ``limit`` due cities, ordered by priority, then size, then time in the queue."""
    due_cities = queue.filter_due_cities(
        Workspace(spark, data_dir, out_dir).read(CITY_QUEUE), as_of
    )
    next_cities = due_cities.orderBy(*queue.dispatch_order()).limit(limit)
    return next_cities.select(
        "id", "state", "city", "entries", "full_path", "url", "scrape_priority"
    )


def queue_dispatch_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 3,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Number all due cities in dispatch order and assign them to batches."""
    due_cities = queue.filter_due_cities(
        Workspace(spark, data_dir, out_dir).read(CITY_QUEUE), as_of
    )
    due_cities = due_cities.select(
        "id", "full_path", "entries", "scrape_priority", "created_at"
    )
    ranked = add_global_row_number(due_cities, queue.dispatch_order()).drop(
        "created_at"
    )
    return ranked.withColumn(
        "batch_no", batches.batch_no(F.col("position"), batch_size)
    )


def retry_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    base_delay_ms: int = BASE_DELAY_MS,
) -> DataFrame:
    """Decide for each failed city whether to retry with exponential backoff or give up."""
    plan = queue.decide_retries(
        Workspace(spark, data_dir, out_dir).read(CITY_QUEUE),
        max_attempts,
        base_delay_ms,
    )
    return plan.select(
        "id",
        "city",
        "state",
        "error_message",
        "retry_count",
        "decision",
        "delay_ms",
        "next_attempt_at",
    )


def requeue_failed_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    base_delay_ms: int = BASE_DELAY_MS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply the retry plan to the queue and return the updated rows.

    Failed cities whose backoff has elapsed are reset to pending, and those with no attempts left are skipped.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    plan = queue.decide_retries(workspace.read(CITY_QUEUE), max_attempts, base_delay_ms)
    updates = plan.filter(
        ~is_true(F.col("next_attempt_at") > F.lit(as_of))
    ).withColumns(
        {
            "trigger_status": F.expr("if(decision = 'retry', 'pending', 'skip')"),
            "updated_at": F.lit(as_of),
        }
    )
    workspace.upsert(CITY_QUEUE, updates)
    return updates.select(*queue.STATE_COLUMNS)
