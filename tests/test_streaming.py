"""Tests that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from gleanery.catalog import load_equivalent_sql
from gleanery.errors import JobError, MissingTableError
from gleanery.operators.queue import STATE_COLUMNS
from gleanery.plans.queue.cycle import cloud_queue_cycle
from gleanery.plans.queue.dispatch import requeue_failed_cities
from gleanery.plans.queue.upkeep import replay_queue_transitions
from gleanery.plans.scraping.city_pages import build_venue_profiles
from gleanery.plans.tracker.cycle import tracker_cycle
from gleanery.plans.tracker.edits import apply_run_log_to_tracker
from gleanery.sources import tables
from gleanery.streaming.logs import (
    stream_failure_alerts,
    stream_queue_state,
    stream_run_metrics,
)
from gleanery.streaming.venues import (
    stream_dedup_venues,
    stream_ingest_responses,
    stream_venue_status,
)
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tests.support.frames import column
from tests.support.models import responses
from tests.support.tables import at, append_to_table, load, read_parquet_output

# Each entry is (job, input table, write to interrupt). The interrupted write is the last one in a batch.
STREAMS = [
    (stream_ingest_responses, tables.LISTING_RESPONSES, "ingested_cards"),
    (stream_run_metrics, tables.SCRAPING_LOGS, "run_metrics"),
    (stream_queue_state, tables.SCRAPING_LOGS, "/city_queue/"),
    (stream_venue_status, tables.VENUE_PROFILES, "/venue_status/"),
    (stream_failure_alerts, tables.RUN_LOG_LINES, "/failure_alerts/"),
]


@pytest.mark.parametrize(
    ("job", "table", "time_column"),
    [
        (stream_venue_status, tables.VENUE_PROFILES, "scraped_at"),
        (stream_failure_alerts, tables.RUN_LOG_LINES, "line_text"),
    ],
)
def test_batches_with_overlapping_event_times_merge_into_existing_state(
    spark, odd_dir, tmp_path, job, table, time_column
):
    rng = Random(5)
    # Nearly all log lines start with a timestamp, so sorting by text orders them by event time.
    sorted_rows = sorted(load(odd_dir, table), key=itemgetter(time_column))
    delayed_rows = sorted(
        enumerate(sorted_rows),
        key=lambda indexed_row: indexed_row[0] + rng.randrange(80),
    )
    for batch in batched(delayed_rows, 80):
        append_to_table(tmp_path, table, (row for _, row in batch))
    assert_same_rows(
        job(spark, tmp_path, files_per_batch=1),
        run_sql(load_equivalent_sql(job), odd_dir),
    )


def test_dedup_emits_venue_only_from_its_first_batch(spark, tmp_path, out_dir, stop_at):
    def make_records(*rows):
        return [
            {"record_id": record_id, "venue_id": venue_id, "scraped_at": at(day)}
            for record_id, venue_id, day in rows
        ]

    data_dir = append_to_table(
        tmp_path,
        tables.SCRAPED_VENUES,
        make_records((1, "a", 20), (2, "a", 20), (3, "", 20), (4, None, 20)),
    )
    assert column(stream_dedup_venues(spark, data_dir, out_dir), "record_id") == [1]

    append_to_table(
        data_dir,
        tables.SCRAPED_VENUES,
        make_records((0, "a", 1), (5, "late", -400), (6, "a", 400)),
    )
    stop_at("first_sightings")
    with pytest.raises(StreamingQueryException):
        stream_dedup_venues(spark, data_dir, out_dir)
    assert column(stream_dedup_venues(spark, data_dir, out_dir), "record_id") == [1, 5]


def test_late_arriving_success_retracts_alert(spark, tmp_path, out_dir):
    def make_log_line(line_no, day, success):
        text = f'{{"timestamp": "2025-03-0{day}T00:00:00.000Z", "full_path": "a", "success": {success}}}'
        return {"line_no": line_no, "line_text": text}

    log_lines = [
        make_log_line(1, 1, "false"),
        make_log_line(2, 2, "false"),
        make_log_line(3, 4, "false"),
        {"line_no": 4, "line_text": "restarted"},
    ]
    data_dir = append_to_table(tmp_path, tables.RUN_LOG_LINES, log_lines)
    [alert] = collect_dicts(stream_failure_alerts(spark, data_dir, out_dir))
    assert (alert["line_no"], alert["first_failed_at"], alert["recovered"]) == (
        3,
        at(1),
        False,
    )
    assert column(
        read_parquet_output(out_dir, "quarantine/log_lines"), "line_text"
    ) == ["restarted"]

    append_to_table(data_dir, tables.RUN_LOG_LINES, [make_log_line(5, 3, "true")])
    assert stream_failure_alerts(spark, data_dir, out_dir).isEmpty()


def test_streams_process_workflow_log_rows_exactly_once(spark, sample_dir, out_dir):
    def count_scrapes():
        return (
            sum(column(stream_run_metrics(spark, sample_dir, out_dir), "scrapes"))
            // 144
        )

    initial_count = count_scrapes()
    stream_queue_state(spark, sample_dir, out_dir)
    requeue_failed_cities(spark, sample_dir, out_dir, max_attempts=99, as_of=at(90))
    outcomes = column(
        cloud_queue_cycle(spark, sample_dir, out_dir, as_of=at(90)), "trigger_status"
    )
    assert "error" in outcomes
    assert count_scrapes() == count_scrapes() == initial_count + 2 * len(outcomes)

    state_after_cycle = collect_dicts(
        Workspace(spark, sample_dir, out_dir)
        .read(tables.CITY_QUEUE)
        .select(*STATE_COLUMNS)
    )
    assert_same_rows(stream_queue_state(spark, sample_dir, out_dir), state_after_cycle)
    assert_same_rows(
        replay_queue_transitions(spark, sample_dir, out_dir), state_after_cycle
    )


def failure(day):
    return f'{{"timestamp": "2025-03-0{day}T00:00:00.000Z", "full_path": "a", "success": false}}\n'


def test_alert_combines_failures_from_text_log_and_tracker_cycle(
    spark, tmp_path, out_dir
):
    (tmp_path / "run_log.jsonl").write_text(failure(1) + failure(2))
    assert stream_failure_alerts(spark, tmp_path, out_dir).isEmpty()
    append_to_table(
        tmp_path,
        tables.CITY_TRACKER,
        [{"row_no": 1, "full_path": "a", "url": "/a", "trigger_status": "pending"}],
    )
    append_to_table(
        tmp_path,
        tables.SCRAPE_CALLS,
        [{"call_id": 1, "called_at": at(3), "request_json": '{"url": "/a"}'}],
    )
    tracker_cycle(spark, tmp_path, out_dir)
    assert stream_failure_alerts(spark, tmp_path, out_dir).select(
        "line_no", "failures"
    ).collect() == [(3, 3)]
    assert column(
        apply_run_log_to_tracker(spark, tmp_path, out_dir), "retry_count"
    ) == [3]


def test_polling_stream_tails_text_log(spark, tmp_path, out_dir):
    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list(Path(out_dir).glob("streams/*/commits/[0-9]"))) < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    log_path = tmp_path / "run_log.jsonl"
    log_path.write_text(failure(1) + failure(2) + failure(3))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_failure_alerts, spark, tmp_path, out_dir, poll_minutes=1 / 60
        )
        try:
            wait_for_batches(1)
            with log_path.open("a") as log_file:
                log_file.write(failure(4))
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().select("line_no", "failures").collect() == [(3, 4)]


@pytest.mark.parametrize(
    ("job", "table", "history", "time_column"),
    [
        (
            stream_venue_status,
            tables.VENUE_PROFILES,
            "venue_status_history",
            "scraped_at",
        ),
        (stream_failure_alerts, tables.RUN_LOG_LINES, "run_events", "line_text"),
    ],
)
def test_in_order_batches_do_not_read_history_table(
    spark, sample_dir, tmp_path, monkeypatch, job, table, history, time_column
):
    def get_batch_index(row):
        day = re.search(r"\d{4}-\d\d-\d\d|$", str(row[time_column]))[0]
        return (day > "2025-03-10") + (day > "2025-03-20")

    for batch_index in range(3):
        append_to_table(
            tmp_path,
            table,
            (
                row
                for row in load(sample_dir, table)
                if get_batch_index(row) == batch_index
            ),
        )
    tables_read, original_read = [], Workspace.read
    monkeypatch.setattr(
        Workspace,
        "read",
        lambda workspace, table, **options: tables_read.append(table.name)
        or original_read(workspace, table, **options),
    )
    assert_same_rows(
        job(spark, tmp_path, files_per_batch=1),
        run_sql(load_equivalent_sql(job), sample_dir),
    )
    assert tables_read and history not in tables_read


def test_stream_fails_when_source_table_is_missing_or_replaced(
    spark, odd_dir, tmp_path, out_dir
):
    with pytest.raises(MissingTableError, match="run_log_lines"):
        stream_failure_alerts(spark, tmp_path)
    profiles_df = build_venue_profiles(spark, odd_dir, out_dir).filter(
        "venue_id != '' and metadata.operational_status is not null"
    )
    assert (
        sum(column(stream_venue_status(spark, odd_dir, out_dir), "sightings"))
        == profiles_df.count()
        > 0
    )
    build_venue_profiles(spark, odd_dir, out_dir)
    with pytest.raises(JobError, match="was replaced"):
        stream_venue_status(spark, odd_dir, out_dir)


def test_unusable_responses_are_quarantined(spark, odd_dir, out_dir):
    stream_ingest_responses(spark, odd_dir, out_dir)
    unusable_ids = sorted(
        row["response_id"] for row in responses(odd_dir) if not row["tree"]
    )
    assert (
        unusable_ids
        and column(read_parquet_output(out_dir, "quarantine/responses"), "response_id")
        == unusable_ids
    )
