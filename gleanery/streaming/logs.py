"""Streaming jobs over the two run logs. Late-arriving rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.functions.times import utc_date
from gleanery.operators import queue, runs
from gleanery.operators.joins import KeyedBatch, skew_safe_join
from gleanery.operators.ordering import first_per_key
from gleanery.session import materialize
from gleanery.sources import run_log
from gleanery.sources.tables import CITY_QUEUE, RUN_LOG_LINES, SCRAPING_LOGS, Table
from gleanery.streaming.keyed_state import track_running_maxima, pre_aggregate_batches
from gleanery.streaming.lateness import ArrivingKeys
from gleanery.streaming.runner import TableStreamSource
from gleanery.workspace import Workspace

WINDOW_SECONDS = 24 * 60 * 60
SLIDE_SECONDS = 10 * 60

# Window state grows by only 144 small rows a day, regardless of log volume.
_WINDOW_STATE_PARTITIONS = 4

RUN_METRICS = Table(
    "run_metrics",
    """window_start timestamp, window_end timestamp, scrapes bigint, runs bigint, errors bigint,
    avg_duration_seconds double, avg_restaurants double""",
    key="window_start",
    neighbourhood=utc_date,
    bucket_rows=WINDOW_SECONDS // SLIDE_SECONDS,
)
RUN_EVENTS = Table(
    "run_events",
    "line_no bigint, digest binary, full_path string, logged_at timestamp, success boolean, error string",
    key="line_no",
    looked_up_by="full_path",
)
FAILURE_ALERTS = Table(
    "failure_alerts",
    """line_no bigint, full_path string, first_failed_at timestamp, alerted_at timestamp, error string,
    failures bigint, recovered boolean, withdrawn boolean""",
    key="line_no",
    looked_up_by="full_path",
)
OPEN_FAILURE_STREAKS = Table(
    "open_stretches",
    """full_path string, last_seen timestamp,
    failures array<struct<logged_at: timestamp, line_no: bigint, error: string, weight: bigint>>""",
    key="full_path",
)


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain run metrics over 24-hour windows that slide every ten minutes.

    Tasks pre-aggregate rows into ten-minute panes to avoid exploding each row into its 144 windows.
    The state store holds each window's sums, and a batch rewrites only the days with updated windows.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    duration = F.expr("if(status = 'completed', duration_seconds, null)")
    restaurants_found = F.expr("if(status = 'completed', restaurants_found, null)")
    measures = {
        "scrapes": F.lit(1),
        "runs": F.expr("if(status in ('completed', 'error'), 1, 0)"),
        "errors": F.expr("if(status = 'error', 1, 0)"),
        "seconds": duration,
        "timed_runs": F.isnotnull(duration),
        "venues": restaurants_found,
        "counted_runs": F.isnotnull(restaurants_found),
    }
    epoch_seconds = F.unix_seconds("started_at")
    pane = F.col("pane")
    start = F.col("start")
    source = TableStreamSource(
        workspace, "run_metrics", SCRAPING_LOGS, poll_minutes, files_per_batch
    )
    df = source.rows().filter("started_at is not null")
    df = df.select(
        *alias_columns(
            pane=epoch_seconds - F.pmod(epoch_seconds, F.lit(SLIDE_SECONDS)), **measures
        )
    )
    windows_df = (
        pre_aggregate_batches(df, "pane", sums=list(measures))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    pane - (WINDOW_SECONDS - SLIDE_SECONDS), pane, F.lit(SLIDE_SECONDS)
                )
            ),
        )
        .groupBy("start")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    metric_cols = {
        "window_start": F.timestamp_seconds(start),
        "window_end": F.timestamp_seconds(start + WINDOW_SECONDS),
        "avg_duration_seconds": F.try_divide("seconds", "timed_runs"),
        "avg_restaurants": F.try_divide("venues", "counted_runs"),
    }

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        # Materialize even if the write is skipped on replay, because a batch must execute to commit its state.
        workspace.upsert(RUN_METRICS, materialize(batch_df), tag=tag)

    source.run(
        windows_df.withColumns(metric_cols),
        upsert_batch,
        [RUN_METRICS],
        state_stores=_WINDOW_STATE_PARTITIONS,
    )
    return workspace.read(RUN_METRICS)


def stream_queue_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the queue's statuses, errors and retry counts from incoming log rows.

    The state store tracks each city's latest status, message and completion, so a late error still counts as a
    retry but never overwrites a newer value. Errors already counted by the workflow are not counted again.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def upsert_batch(updates_df: DataFrame, tag: str) -> None:
        city_updates = KeyedBatch(updates_df, "full_path")
        changed_df = queue.apply_log_updates(
            workspace.read(CITY_QUEUE, for_batch=city_updates), city_updates.rows
        )
        workspace.upsert(CITY_QUEUE, changed_df, tag=tag)

    source = TableStreamSource(
        workspace, "queue_state", SCRAPING_LOGS, poll_minutes, files_per_batch
    )
    source.run(
        track_running_maxima(
            queue.derive_log_updates(source.rows()),
            "full_path",
            queue.MARKER_COLUMNS,
            ["errors"],
        ),
        upsert_batch,
        [CITY_QUEUE],
    )
    return workspace.read(CITY_QUEUE).select(*queue.STATE_COLUMNS)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    failures_in_a_row: int = 3,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of alerts for cities with consecutive failures. No notifications are sent.

    In-order events only continue from their city's open failure streak. A late event can extend or split
    an earlier streak, so a compact event history is stored and read only for cities with late events.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def update_alerts(batch_df: DataFrame, tag: str) -> None:
        incoming_df = workspace.append(
            RUN_EVENTS, run_log.deduplicate_events(workspace, batch_df, tag), tag=tag
        )
        city_keys = ArrivingKeys(
            incoming_df, "logged_at", workspace, OPEN_FAILURE_STREAKS
        )
        open_failures_df = city_keys.in_order.select(
            "full_path", F.inline("failures"), F.lit(False).alias("success")
        )
        events_df = skew_safe_join(
            incoming_df, city_keys.in_order, ["full_path"], "left_semi"
        )
        alerts_to_recheck_df = None
        if city_keys.any_late:
            history_df = first_per_key(
                city_keys.of_late(RUN_EVENTS), ["digest"], ["line_no"]
            )
            events_df = events_df.unionByName(history_df)
            alerts_to_recheck_df = city_keys.of_late(FAILURE_ALERTS)

        streaks_df = runs.find_failure_streaks(
            events_df.unionByName(open_failures_df, allowMissingColumns=True),
            failures_in_a_row,
        )
        # Write alerts first: once the streaks are stored, a replay of this batch would be treated as late.
        workspace.upsert(
            FAILURE_ALERTS,
            runs.find_changed_alerts(
                streaks_df, failures_in_a_row, alerts_to_recheck_df
            ),
            tag=tag,
        )
        workspace.upsert(OPEN_FAILURE_STREAKS, runs.open_stretches(streaks_df), tag=tag)

    source = TableStreamSource(
        workspace, "failure_alerts", RUN_LOG_LINES, poll_minutes, files_per_batch
    )
    source.run(
        source.rows(), update_alerts, [RUN_EVENTS, FAILURE_ALERTS, OPEN_FAILURE_STREAKS]
    )
    return workspace.read(FAILURE_ALERTS).filter("not withdrawn").drop("withdrawn")
