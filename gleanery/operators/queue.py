"""Work queue rows, dispatch order and status transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, is_true, alias_columns, fill_null
from gleanery.functions.paths import queue_key
from gleanery.functions.policies import (
    PRIORITIES,
    backoff_millis,
    priority_by_size,
    priority_rank,
)
from gleanery.functions.text import stable_uuid
from gleanery.functions.times import day_before, plus_millis
from gleanery.operators import rules

STATUSES = ("pending", "running", "completed", "error", "skip")
# Run id prefix of the workflow that drains the queue.
WORKFLOW = "queue_cycle"

STATE_COLUMNS = (
    "id",
    "full_path",
    "trigger_status",
    "error_message",
    "retry_count",
    "last_scraped",
    "updated_at",
)
# Each queue column takes its value from the latest log row that sets the corresponding marker.
MARKER_COLUMNS = ("status_mark", "message_mark", "completion_mark")

# Adding the bias to epoch microseconds makes every timestamp a positive, fixed-width number.
_TIME_BIAS, _TIME_DIGITS = 4 * 10**18, 19


def constraints() -> dict[str, Column]:
    """Return the validation rules a row must pass to be queued, in addition to having a unique ``full_path``."""
    return {
        **rules.not_null_rules("state", "city", "entries", "full_path", "url"),
        "trigger_status": F.col("trigger_status").isin(*STATUSES),
        "scrape_priority": F.col("scrape_priority").isin(*PRIORITIES),
    }


def generate_city_id(full_path: ColumnLike = "full_path") -> Column:
    """Generate a deterministic id for a newly queued city."""
    return stable_uuid("city_queue", full_path)


def keyed(listings: DataFrame) -> DataFrame:
    """Select the listing columns that the queue needs, with the queue key as ``full_path``."""
    return listings.select(
        "line_no",
        "state",
        "city",
        "entries",
        queue_key("city_path", "state").alias("full_path"),
        "url",
    )


def build_pending_rows(keyed_listings: DataFrame, as_of: datetime) -> DataFrame:
    """Build pending queue rows, prioritised by city size."""
    return keyed_listings.select(
        generate_city_id().alias("id"),
        "state",
        "city",
        "entries",
        "full_path",
        "url",
        *alias_columns(
            trigger_status=F.lit("pending"),
            last_scraped=F.lit(None).cast("timestamp"),
            scrape_priority=priority_by_size(F.col("entries")),
            error_message=F.lit(None).cast("string"),
            retry_count=F.lit(0),
            created_at=F.lit(as_of),
            updated_at=F.lit(as_of),
        ),
    )


def counts_per_priority() -> dict[str, Column]:
    """Return aggregate expressions that count cities by priority."""
    return {
        f"{name}_priority": F.count_if(F.col("scrape_priority") == name)
        for name in PRIORITIES
    }


def filter_due_cities(queue: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pending cities that weren't scraped in the last 24 hours."""
    is_due = F.isnull("last_scraped") | (F.col("last_scraped") < day_before(as_of))
    return queue.filter("trigger_status = 'pending'").filter(is_due)


def dispatch_order() -> list[ColumnLike]:
    """Return the dispatch sort order: by priority, then largest city, then earliest queued."""
    return [
        priority_rank(F.col("scrape_priority")),
        F.desc("entries"),
        F.asc_nulls_last("created_at"),
        "id",
    ]


def decide_retries(
    queue: DataFrame, max_attempts: int, base_delay_ms: int
) -> DataFrame:
    """Return failed cities with a ``decision``, plus ``delay_ms`` and ``next_attempt_at`` for those to retry."""
    failures = F.greatest("retry_count", F.lit(1))
    delay = F.when(failures < max_attempts, backoff_millis(failures, base_delay_ms))
    return queue.filter("trigger_status = 'error'").withColumns(
        {
            "decision": F.when(failures < max_attempts, "retry").otherwise("skip"),
            "delay_ms": delay,
            "next_attempt_at": plus_millis("updated_at", delay),
        }
    )


def build_status_update(
    status: Column,
    updated_at: Column,
    *,
    message: Column,
    errors: Column,
    completed_at: Column,
) -> dict[str, Column]:
    """Build the column updates for one or more status changes; a null argument leaves its column unchanged.

    An error message is retained until another replaces it.
    """
    return {
        "trigger_status": F.coalesce(status, "trigger_status"),
        "updated_at": F.coalesce(updated_at, "updated_at"),
        "error_message": F.coalesce(message, "error_message"),
        "retry_count": (fill_null(errors, 0) + F.col("retry_count")).cast("int"),
        "last_scraped": F.coalesce(completed_at, "last_scraped"),
    }


def derive_log_updates(logs: DataFrame) -> DataFrame:
    """Derive a queue update from each log row: the city's ``full_path``, ``MARKER_COLUMNS`` and an ``errors`` count.

    A marker is either empty or a string of the row's timestamp, id and value that sorts in log order. Updates can
    therefore be aggregated in any order with max and sum. The queue workflow has already counted its own errors,
    and only logs a start event together with its end event.
    """
    is_queue_workflow = is_true(F.col("workflow_id").startswith(f"{WORKFLOW}-"))
    status = F.col("status")
    sortable_time = F.lpad(
        (F.unix_micros("started_at") + _TIME_BIAS).cast("string"), _TIME_DIGITS, "0"
    )
    queue_status = F.when(status == "started", "running").otherwise(status)
    values = (queue_status, F.col("error_message"), F.when(status == "completed", ""))
    markers = (
        fill_null(F.concat(sortable_time, F.hex("id"), F.lit(" "), value), "")
        for value in values
    )
    return logs.filter(
        F.isnotnull("started_at") & ~(is_queue_workflow & (status == "started"))
    ).select(
        *alias_columns(full_path="city_path", **dict(zip(MARKER_COLUMNS, markers))),
        is_true((status == "error") & ~is_queue_workflow).cast("long").alias("errors"),
    )


def apply_log_updates(queue: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply :func:`derive_log_updates` output, aggregated to one row per city, and return the matched queue rows.

    A null marker leaves its columns unchanged.
    """

    def parse_timestamp(marker: str) -> Column:
        return F.timestamp_micros(
            F.substring(marker, 1, _TIME_DIGITS).cast("long") - _TIME_BIAS
        )

    def parse_value(marker: str) -> Column:
        return F.substr(marker, F.instr(marker, " ") + 1)

    status, message, completion = MARKER_COLUMNS
    changes = build_status_update(
        parse_value(status),
        parse_timestamp(status),
        message=parse_value(message),
        errors=F.col("errors"),
        completed_at=parse_timestamp(completion),
    )
    return queue.join(updates, "full_path").withColumns(changes).select(queue.columns)
