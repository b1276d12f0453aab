"""Log rows, notifications and failure streak alerts for scraper runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import UNKNOWN
from gleanery.functions.text import stable_uuid
from gleanery.keys import LOG_LINE_ORDER
from gleanery.operators.ordering import (
    least,
    top_n_per_key,
    total,
    add_running_aggregates,
)
from gleanery.operators.rules import not_null_rules
from gleanery.session import materialize

LOG_STATUSES = ("started", "completed", "error")


def log_constraints() -> dict[str, Column]:
    """Return the validation rules for run log rows."""
    return {
        **not_null_rules("city_path", "city_name", "state_name"),
        "status": F.col("status").isin(*LOG_STATUSES),
    }


def build_log_rows(runs: DataFrame) -> DataFrame:
    """Build a 'started' log row for each run, plus a final row if ``finished_at`` is set.

    ``runs`` must have ``workflow_id``, ``full_path``, ``city``, ``state``, ``called_at``, ``finished_at``,
    ``succeeded``, ``restaurants_found``, ``pages_scraped``, ``duration_seconds`` and ``error``.
    """
    status = F.col("status")
    final_status = F.when(
        F.isnotnull("finished_at"),
        F.when(F.col("succeeded"), "completed").otherwise("error"),
    )
    is_completed = status == "completed"
    is_final = status != "started"
    logged_at = F.when(is_final, F.col("finished_at")).otherwise(F.col("called_at"))
    return runs.withColumn(
        "status", F.explode(F.array_compact(F.array(F.lit("started"), final_status)))
    ).select(
        *alias_columns(
            id=stable_uuid("scraping_logs", "workflow_id", "status"),
            city_path="full_path",
            city_name="city",
            state_name="state",
            status=status,
            restaurants_found=F.when(
                is_completed, F.col("restaurants_found")
            ).otherwise(0),
            pages_scraped=F.when(is_completed, F.col("pages_scraped")).otherwise(0),
            error_message=F.when(status == "error", F.col("error")),
            started_at=logged_at,
            completed_at=F.when(is_final, F.col("finished_at")),
            duration_seconds=F.when(is_completed, F.col("duration_seconds")),
            workflow_id="workflow_id",
            created_at=logged_at,
        )
    )


def build_notification() -> dict[str, Column]:
    """Build the ``headline`` and ``message`` columns for a finished run. Also requires a ``url`` column."""
    succeeded = F.col("succeeded")
    status_text = F.when(succeeded, "scraped successfully!").otherwise(
        "scraping failed!"
    )
    headline = F.format_string(
        "%s, %s %s",
        fill_null("city", UNKNOWN),
        fill_null("state", UNKNOWN),
        status_text,
    )

    def format_line(label: str, column: str) -> Column:
        return F.concat(F.lit(f"{label}: "), column)

    metrics = F.concat_ws(
        "\n",
        format_line("Restaurants", "restaurants_found"),
        format_line("Pages", "pages_scraped"),
        format_line("Seconds", "duration_seconds"),
    )
    details = F.when(succeeded, metrics).otherwise(
        fill_null(format_line("Error", "error"), "No error was reported")
    )
    return {
        "headline": headline,
        "message": F.concat_ws("\n", headline, details, format_line("URL", "url")),
    }


def find_unfinished_runs(logs: DataFrame) -> DataFrame:
    """Return runs that started but never finished, each with its city's next completion time."""
    open_runs = (
        logs.filter("workflow_id is not null")
        .groupBy("workflow_id", "city_path")
        .agg(
            F.min("started_at").alias("started_at"),
            F.expr("every(status = 'started') as open"),
        )
        .filter("open")
        .drop("open")
    )
    completions = logs.filter("status = 'completed' and started_at is not null").select(
        "city_path", "started_at"
    )
    is_completion = F.isnull("workflow_id")
    # As-of join, implemented as a running aggregate per city in descending time order. On ties the run
    # sorts first, so it only matches strictly later completions.
    timeline = add_running_aggregates(
        open_runs.unionByName(completions.distinct(), allowMissingColumns=True),
        ["city_path"],
        [F.desc_nulls_first("started_at"), F.asc_nulls_last("workflow_id")],
        recovered_at=least(F.when(is_completion, F.col("started_at"))),
    )
    return timeline.filter(~is_completion).withColumn(
        "needs_restart", F.isnull("recovered_at")
    )


def find_failure_streaks(events: DataFrame, threshold: int) -> DataFrame:
    """Return each city's failure streaks, with their recovery status and first ``threshold`` failures.

    A streak includes the success that ends it and is identified by the number of preceding successes.
    A failure with a ``weight`` counts as that many failures.
    """
    streak_key = ["full_path", "stretch"]
    is_failure = ~F.col("success")
    events = events.select(
        "full_path",
        *LOG_LINE_ORDER,
        "success",
        "error",
        fill_null("weight", 1).alias("weight"),
    )
    events = materialize(
        add_running_aggregates(
            materialize(events),
            ["full_path"],
            LOG_LINE_ORDER,
            stretch=total(F.col("success").cast("int")),
        )
    )
    streak_stats = events.groupBy(*streak_key).agg(
        *alias_columns(
            last_seen=F.max("logged_at"),
            failures=F.sum(F.when(is_failure, F.col("weight"))),
            recovered=F.bool_or("success"),
        )
    )
    sorted_failures = F.sort_array(
        F.collect_list(F.struct(*LOG_LINE_ORDER, "error"))
    ).alias("firsts")
    first_failures = (
        top_n_per_key(events.filter(is_failure), streak_key, LOG_LINE_ORDER, threshold)
        .groupBy(*streak_key)
        .agg(sorted_failures)
    )
    return materialize(streak_stats.join(first_failures, streak_key, "left"))


def find_changed_alerts(
    streaks: DataFrame, threshold: int, alerts_to_recheck: DataFrame | None
) -> DataFrame:
    """Return an alert per streak of at least ``threshold`` failures, triggered by the failure that reaches it.

    Alerts in ``alerts_to_recheck`` are omitted if unchanged, and marked ``withdrawn`` if they no longer apply.
    """
    first_failure = F.get("firsts", 0)
    trigger = F.get("firsts", threshold - 1)
    alerts = streaks.filter(F.col("failures") >= threshold).select(
        *alias_columns(
            line_no=trigger["line_no"],
            full_path="full_path",
            first_failed_at=first_failure["logged_at"],
        ),
        *alias_columns(alerted_at=trigger["logged_at"], error=trigger["error"]),
        *alias_columns(
            failures="failures", recovered="recovered", withdrawn=F.lit(False)
        ),
    )
    if alerts_to_recheck is None:
        return alerts
    withdrawn_alerts = (
        alerts_to_recheck.filter("not withdrawn")
        .join(alerts, "line_no", "left_anti")
        .withColumn("withdrawn", F.lit(True))
    )
    return alerts.subtract(alerts_to_recheck.select(alerts.columns)).unionByName(
        withdrawn_alerts
    )


def open_stretches(streaks: DataFrame) -> DataFrame:
    """Return the ``failures`` of each city's open streak, which later events may extend.

    The first failure's weight includes the failures truncated from the list.
    """
    truncated_count = F.col("failures") - F.size("firsts")
    weighted_failures = F.transform(
        "firsts",
        lambda failure, index: failure.withField(
            "weight", 1 + F.when(index == 0, truncated_count).otherwise(0)
        ),
    )
    open_failures = F.first(
        F.when(~F.col("recovered"), weighted_failures), ignorenulls=True
    )
    return streaks.groupBy("full_path").agg(
        *alias_columns(last_seen=F.max("last_seen"), failures=open_failures)
    )
