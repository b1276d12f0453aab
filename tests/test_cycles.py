"""Tests for the outputs of the queue and tracker workflows and their recovery from interruptions."""

import pytest

from gleanery.plans.queue.cycle import cloud_queue_cycle
from gleanery.plans.reports.integrity import audit_stored_tables
from gleanery.plans.runs.logs import load_run_log
from gleanery.plans.tracker.cycle import tracker_cycle
from gleanery.settings import AS_OF
from gleanery.sources.tables import (
    CITY_QUEUE,
    CITY_TRACKER,
    RESTAURANTS,
    RUN_LOG_LINES,
    SCRAPING_LOGS,
)
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import column
from tests.support.tables import (
    load,
    read_csv_output,
    read_json_output,
    read_parquet_output,
)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Map each workflow to its workspace and result rows after an uninterrupted run."""
    workspaces = {
        job: Workspace(spark, odd_dir, tmp_path_factory.mktemp("cycle"))
        for job in (cloud_queue_cycle, tracker_cycle)
    }
    return {
        job: (workspace, collect_dicts(job(spark, odd_dir, workspace.out_dir)))
        for job, workspace in workspaces.items()
    }


def test_queue_cycle_inserts_venues_logs_and_notifies(spark, odd_dir, finished):
    workspace, cities = finished[cloud_queue_cycle]
    venues = collect_dicts(workspace.read(RESTAURANTS))
    initial_venues = load(odd_dir, RESTAURANTS)
    assert len(venues) > len(initial_venues)
    assert_same_rows(
        [row for row in venues if row["id"].startswith("stored")], initial_venues
    )
    assert (
        audit_stored_tables(spark, odd_dir, workspace.out_dir)
        .filter("violations > 0")
        .isEmpty()
    )

    new_logs = (
        workspace.read(SCRAPING_LOGS)
        .filter("id not like 'logged%'")
        .select("city_path", "status")
        .collect()
    )
    expected = [
        (city["full_path"], status)
        for city in cities
        for status in ("started", city["trigger_status"])
    ]
    assert sorted(new_logs) == sorted(expected)
    assert column(read_json_output(workspace.out_dir, "outbox"), "full_path") == column(
        cities, "full_path"
    )
    assert all(
        row["violations"]
        for row in read_parquet_output(workspace.out_dir, "quarantine/cards")
    )
    assert all(
        city["error_message"] for city in cities if city["trigger_status"] == "error"
    )

    processed_by_id = {city["id"]: city for city in cities}
    queue_by_id = {row["id"]: row for row in collect_dicts(workspace.read(CITY_QUEUE))}
    for row in load(odd_dir, CITY_QUEUE):
        updates = (
            processed_by_id[row["id"]] | {"updated_at": AS_OF}
            if row["id"] in processed_by_id
            else {}
        )
        assert queue_by_id[row["id"]] == {
            name: updates.get(name, value) for name, value in row.items()
        }


def test_tracker_cycle_upserts_venues_logs_and_notifies(spark, odd_dir, finished):
    workspace, cities = finished[tracker_cycle]
    upserted_df = workspace.read(RESTAURANTS).filter("updated_at > '2025-03-20'")
    assert {row.id.startswith("stored") for row in upserted_df.collect()} == {
        True,
        False,
    }
    assert (
        audit_stored_tables(spark, odd_dir, workspace.out_dir)
        .filter("violations > 0")
        .isEmpty()
    )

    last_input_line_no = max(column(load(odd_dir, RUN_LOG_LINES), "line_no"))
    new_logs_df = load_run_log(spark, odd_dir, workspace.out_dir).filter(
        f"line_no > {last_input_line_no}"
    )
    expected = [
        (city["full_path"], city["trigger_status"] == "completed")
        for city in cities
        if city["full_path"]
    ]
    assert sorted(new_logs_df.select("full_path", "success").collect()) == sorted(
        expected
    )
    assert len(read_json_output(workspace.out_dir, "outbox")) == len(cities)

    statuses = {
        int(row["row_no"]): row["trigger_status"]
        for row in read_csv_output(workspace.out_dir, CITY_TRACKER.name)
    }
    initial_statuses = {
        row["row_no"]: row["trigger_status"] or ""
        for row in load(odd_dir, CITY_TRACKER)
    }
    assert statuses == initial_statuses | {
        city["row_no"]: city["trigger_status"] for city in cities
    }


@pytest.mark.parametrize(
    ("job", "key"), [(cloud_queue_cycle, "id"), (tracker_cycle, "row_no")]
)
def test_max_cities_defers_remaining_cities_to_next_cycle(
    spark, odd_dir, out_dir, finished, job, key
):
    first_batch_keys = column(job(spark, odd_dir, out_dir, max_cities=1), key)
    assert len(first_batch_keys) == 1
    assert sorted(
        first_batch_keys + column(job(spark, odd_dir, out_dir), key)
    ) == column(finished[job][1], key)


@pytest.mark.parametrize("job", [cloud_queue_cycle, tracker_cycle])
def test_rerun_after_completion_is_noop(spark, odd_dir, finished, job):
    workspace, cities = finished[job]
    rerun_df = job(spark, odd_dir, workspace.out_dir)
    assert rerun_df.isEmpty() and rerun_df.columns == list(cities[0])
    assert (
        len(workspace.versions("outbox"))
        == len(workspace.versions(RESTAURANTS.name))
        == 1
    )


@pytest.mark.parametrize(
    ("job", "cities", "log"),
    [
        (cloud_queue_cycle, CITY_QUEUE, SCRAPING_LOGS),
        (tracker_cycle, CITY_TRACKER, RUN_LOG_LINES),
    ],
)
@pytest.mark.parametrize("venues_are_written", [False, True])
def test_repeatedly_interrupted_cycle_matches_uninterrupted_run(
    spark, odd_dir, out_dir, finished, stop_at, job, cities, log, venues_are_written
):
    baseline_workspace, expected = finished[job]
    workspace = Workspace(spark, odd_dir, out_dir)
    # Venues and logs are written concurrently, so an interruption can leave either committed without the other.
    for write_pattern in (
        "running$",
        log.name if venues_are_written else RESTAURANTS.name,
        rf"{cities.name}/.*\d$",
    ):
        stop_at(write_pattern)
        with pytest.raises(InterruptedError):
            job(spark, odd_dir, out_dir)
    running_keys = column(
        workspace.read(cities).filter("trigger_status = 'running'"), cities.key
    )
    assert set(column(expected, cities.key)) <= set(running_keys)

    assert_same_rows(job(spark, odd_dir, out_dir), expected)
    for table in (cities, RESTAURANTS):
        assert_same_rows(
            workspace.read(table), collect_dicts(baseline_workspace.read(table))
        )
    assert workspace.read(log).count() == baseline_workspace.read(log).count()
    assert len(read_json_output(out_dir, "outbox")) == len(expected)
