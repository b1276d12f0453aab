"""Status tracker for the file workflow. Unlike the queue, it resets errors and retry counts on success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, alias_columns, fill_null
from gleanery.keys import LOG_LINE_ORDER
from gleanery.operators.edits import update_where
from gleanery.operators.joins import skew_safe_join


def outcome(
    succeeded: Column,
    scraped_at: Column,
    *,
    found: Column,
    error: Column,
    retries: Column,
) -> dict[str, Column]:
    """Return the tracker column updates for a run. ``retries`` is the retry count to store on failure."""
    return {
        "trigger_status": F.when(succeeded, "completed").otherwise("error"),
        "last_scraped": scraped_at,
        "restaurants_found": fill_null(F.when(succeeded, found), 0),
        "last_error": F.when(~succeeded, error),
        "retry_count": F.when(succeeded, 0).otherwise(retries).cast("int"),
    }


def apply_events(tracker: DataFrame, events: DataFrame) -> DataFrame:
    """Apply run events to the tracker in log order. Events not flagged ``is_new`` have already been applied.

    The result depends only on each city's latest run and its failure count since the last success, so it
    can be computed with aggregations.
    """
    log_position = F.struct(*LOG_LINE_ORDER)
    city_stats = events.groupBy("full_path").agg(
        *alias_columns(
            last=F.max_by(
                F.struct("logged_at", "success", "restaurants_found", "error"),
                log_position,
            ),
            last_success=F.max(F.when(F.col("success"), log_position)),
            has_news=F.bool_or("is_new"),
        )
    )
    failures = events.filter("not success").select(
        "full_path", *LOG_LINE_ORDER, "is_new"
    )
    failure_counts = (
        skew_safe_join(
            failures,
            city_stats.select("full_path", "last_success"),
            ["full_path"],
            "inner",
        )
        .filter(F.coalesce(log_position > F.col("last_success"), "is_new"))
        .groupBy("full_path")
        .agg(F.count("*").alias("failures"))
    )
    previous_retries = fill_null(
        F.when(F.isnull("last_success"), F.col("retry_count")), 0
    )
    updates = outcome(
        F.col("last.success"),
        F.col("last.logged_at"),
        found=F.col("last.restaurants_found"),
        error=F.col("last.error"),
        retries=previous_retries + F.col("failures"),
    )
    joined = skew_safe_join(
        tracker, city_stats.join(failure_counts, "full_path", "left"), ["full_path"]
    )
    return update_where(joined, is_true(F.col("has_news")), **updates).select(
        tracker.columns
    )
