"""Tests for the outputs and reports of the listings, city tracker and queue jobs."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gleanery.catalog import load_equivalent_sql
from gleanery.errors import JobError
from gleanery.plans.listings.lookups import find_city_listings
from gleanery.plans.listings.work_list import (
    city_threshold_analysis,
    enhance_city_listings,
)
from gleanery.plans.queue.dispatch import next_city, requeue_failed_cities
from gleanery.plans.queue.loading import (
    migrate_tracker_to_queue,
    populate_city_queue,
    queue_batch_insert,
)
from gleanery.plans.queue.upkeep import (
    replay_queue_transitions,
    reset_queue_city,
    resume_remaining_cities,
)
from gleanery.plans.reports.integrity import audit_stored_tables
from gleanery.plans.runs.sessions import config_scrape_session, load_city_config
from gleanery.plans.tracker.cycle import tracker_cycle
from gleanery.plans.tracker.edits import (
    apply_run_log_to_tracker,
    reset_tracker_status,
    trigger_cities_by_pattern,
    trigger_priority_cities,
)
from gleanery.plans.tracker.status import first_pending_city
from gleanery.sources.tables import (
    CITY_CONFIG,
    CITY_LISTING_LINES,
    CITY_QUEUE,
    CITY_TRACKER,
    LISTING_RESPONSES,
    RUN_LOG_LINES,
    SCRAPING_LOGS,
)
from gleanery.workspace import Workspace
from tests.support import models
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tests.support.frames import column
from tests.support.tables import (
    at,
    append_to_table,
    load,
    read_latest_report,
    read_csv_output,
    read_json_output,
    read_parquet_output,
    read_results_output,
)


def test_tracker_built_from_listings_csv_supports_trigger_and_reset(
    spark, tmp_path, out_dir
):
    lines = [
        "state,state_path,city,city_path,entries,full_path,url",
        "V,v,Elm,elm,7,v/elm,/e",
        'V,v,"São, Up",sao,500,v/sao,/s',
    ]
    (tmp_path / "city_listings.csv").write_text("\n".join(lines), encoding="utf-8")
    enhance_city_listings(spark, tmp_path, out_dir)
    assert read_latest_report(out_dir, "city_tracker") == {
        "rows": 2,
        "high_priority": 1,
        "medium_priority": 0,
        "low_priority": 1,
    }
    assert [
        city["city"] for city in read_latest_report(out_dir, "largest_cities")["cities"]
    ] == ["São, Up", "Elm"]
    assert first_pending_city(spark, tmp_path, out_dir).isEmpty()

    trigger_cities_by_pattern(spark, tmp_path, out_dir, patterns=["SÃO", "up$", "oak"])
    assert read_latest_report(out_dir, "triggered_cities") == {
        "updates": 2,
        "patterns_without_match": ["oak"],
    }
    assert column(first_pending_city(spark, tmp_path, out_dir), "city") == ["São, Up"]
    trigger_priority_cities(spark, tmp_path, out_dir, names=["Elm"], priority="medium")
    assert column(first_pending_city(spark, tmp_path, out_dir), "scrape_priority") == [
        "medium"
    ]

    reset_tracker_status(
        spark, tmp_path, out_dir, from_status="pending", to_status="skip"
    )
    assert read_latest_report(out_dir, "reset_cities") == {"reset": 2}
    assert column(read_csv_output(out_dir, CITY_TRACKER.name), "trigger_status") == [
        "skip",
        "skip",
    ]


def test_every_listing_line_is_kept_or_quarantined(spark, odd_dir, out_dir):
    valid_line_nos = column(enhance_city_listings(spark, odd_dir, out_dir), "line_no")
    quarantined = read_parquet_output(out_dir, "quarantine/listing_lines")
    assert sorted(valid_line_nos + column(quarantined, "line_no")) == column(
        load(odd_dir, CITY_LISTING_LINES), "line_no"
    )
    assert set(column(quarantined, "fault")) == {
        "field_count",
        "empty_field",
        "entries",
    }

    find_city_listings(spark, odd_dir, out_dir)
    overview = read_latest_report(out_dir, "listings_file")
    assert (overview["rows"], column(overview["first_rows"], "line_no")) == (
        len(valid_line_nos),
        valid_line_nos[:5],
    )
    city_threshold_analysis(spark, odd_dir, out_dir)
    assert (
        column(read_json_output(out_dir, "city_analyses"), "line_no") == valid_line_nos
    )


def test_threshold_analysis_partitions_by_arbitrary_state_names(
    spark, tmp_path, out_dir
):
    states = ["S" * 300, "S" * 301, "../a:b*", "Velmora", "VELMORA"]
    lines = [
        {"line_no": n, "line_text": f"{state},s,Elm,elm,7,s/elm,/e"}
        for n, state in enumerate(states)
    ]
    append_to_table(tmp_path, LISTING_RESPONSES, [])
    city_threshold_analysis(
        spark, append_to_table(tmp_path, CITY_LISTING_LINES, lines), out_dir
    )
    assert column(read_json_output(out_dir, "city_analyses"), "state") == sorted(states)
    assert len(list(Path(out_dir).glob("city_analyses/*/state_key=velmora-*"))) == 2


@pytest.mark.usefixtures("many_partitions")
def test_rewritten_tracker_preserves_row_order_and_supports_manual_edits(
    spark, sample_dir, out_dir
):
    completed_row_no = min(
        column(
            tracker_cycle(spark, sample_dir, out_dir).filter(
                "trigger_status = 'completed'"
            ),
            "row_no",
        )
    )
    for part_file in max(Path(out_dir, CITY_TRACKER.name).iterdir()).glob("*.csv"):
        part_file.write_bytes(
            re.sub(
                rb"(?m)^(%d,.*?),completed," % completed_row_no,
                rb"\1,pending,",
                part_file.read_bytes(),
            )
        )
    assert column(tracker_cycle(spark, sample_dir, out_dir), "row_no") == [
        completed_row_no
    ]
    written_row_nos = [
        int(line["row_no"]) for line in read_csv_output(out_dir, CITY_TRACKER.name)
    ]
    assert written_row_nos == column(load(sample_dir, CITY_TRACKER), "row_no")


@pytest.mark.parametrize(
    ("job", "state", "log", "last_write"),
    [
        (replay_queue_transitions, CITY_QUEUE, SCRAPING_LOGS, "/city_queue/"),
        (apply_run_log_to_tracker, CITY_TRACKER, RUN_LOG_LINES, "/replayed_"),
    ],
)
def test_log_rows_are_replayed_exactly_once_across_interruptions_and_reruns(
    spark, odd_dir, tmp_path, out_dir, stop_at, job, state, log, last_write
):
    rows = sorted(load(odd_dir, log), key=lambda row: row[log.key])
    append_to_table(tmp_path, state, load(odd_dir, state))
    stop_at(last_write)
    with pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by the test"
    ):
        job(spark, append_to_table(tmp_path, log, rows[:150]), out_dir)
    append_to_table(tmp_path, log, rows[150:])
    for _ in range(2):
        assert_same_rows(
            job(spark, tmp_path, out_dir), run_sql(load_equivalent_sql(job), odd_dir)
        )


def test_tracker_is_not_rewritten_when_nothing_changes(spark, odd_dir, out_dir):
    with pytest.raises(JobError, match="not a valid regular expression"):
        trigger_cities_by_pattern(
            spark, odd_dir, out_dir, patterns=["moor", "(unclosed"]
        )
    trigger_cities_by_pattern(
        spark, odd_dir, out_dir, patterns=["(unclosed", "Sta.Koro"], literal=True
    )
    reset_tracker_status(spark, odd_dir, out_dir, from_status="ERROR")
    assert not Workspace(spark, odd_dir, out_dir).versions(CITY_TRACKER.name)


def test_populate_city_queue_is_idempotent(spark, odd_dir, out_dir):
    queue = collect_dicts(populate_city_queue(spark, odd_dir, out_dir))
    first_report = read_latest_report(out_dir, CITY_QUEUE.name)
    assert first_report["added"] == sum(row["inserted"] for row in queue) > 0
    assert_same_rows(
        populate_city_queue(spark, odd_dir, out_dir),
        [row | {"inserted": False} for row in queue],
    )
    assert (
        read_latest_report(out_dir, CITY_QUEUE.name)["ignored"]
        == first_report["added"] + first_report["ignored"]
    )
    assert (
        audit_stored_tables(spark, odd_dir, out_dir).filter("violations > 0").isEmpty()
    )


def test_only_accepted_batches_are_inserted_into_queue(spark, odd_dir, out_dir):
    expected = list(models.queue_batch_insert(odd_dir, batch_size=7))
    assert_same_rows(
        queue_batch_insert(spark, odd_dir, out_dir, batch_size=7), expected
    )
    inserted_count = expected[-1]["inserted_so_far"]
    total_count = sum(column(expected, "cities"))
    assert 0 < inserted_count < total_count
    assert read_latest_report(out_dir, CITY_QUEUE.name) == {
        "inserted": inserted_count,
        "failed": total_count - inserted_count,
    }
    assert (
        len(
            set(
                column(Workspace(spark, odd_dir, out_dir).read(CITY_QUEUE), "full_path")
            )
        )
        == inserted_count
    )


def test_migrated_queue_satisfies_all_constraints(spark, odd_dir, out_dir):
    loaded_counts = Counter(
        column(migrate_tracker_to_queue(spark, odd_dir, out_dir), "loaded")
    )
    assert (
        Workspace(spark, odd_dir, out_dir).read(CITY_QUEUE).count()
        == loaded_counts[True]
    )
    assert (
        len(read_parquet_output(out_dir, "quarantine/work_list_rows"))
        == loaded_counts[False]
    )
    assert (
        audit_stored_tables(spark, odd_dir, out_dir).filter("violations > 0").isEmpty()
    )


def test_audit_detects_constraint_violations(spark, tmp_path):
    row = {
        "id": "a",
        "state": "V",
        "city": "E",
        "entries": 1,
        "full_path": "e",
        "url": "/",
        "scrape_priority": "low",
    }
    data_dir = append_to_table(
        tmp_path,
        CITY_QUEUE,
        [
            row | {"trigger_status": "skip"},
            row | {"id": None, "trigger_status": "ready"},
        ],
    )
    violations = audit_stored_tables(spark, data_dir).filter("violations > 0").collect()
    assert sorted(violations) == [
        ("city_queue", rule, 1) for rule in ("id", "trigger_status", "unique_full_path")
    ]


def test_failed_cities_are_requeued_by_retry_or_reset(spark, tmp_path, out_dir):
    failed_row = {
        "trigger_status": "error",
        "scrape_priority": "low",
        "updated_at": at(5),
    }
    cities = [
        failed_row | {"id": name, "city": name, "retry_count": retries}
        for name, retries in (("Elm", 1), ("Oak", 3))
    ]
    data_dir = append_to_table(tmp_path, CITY_QUEUE, cities)
    assert column(
        requeue_failed_cities(spark, data_dir, out_dir, as_of=at(5)), "trigger_status"
    ) == ["skip"]
    assert column(
        requeue_failed_cities(spark, data_dir, out_dir, as_of=at(6)), "trigger_status"
    ) == ["pending"]
    assert column(next_city(spark, data_dir, out_dir, limit=5), "city") == ["Elm"]
    reset_queue_city(spark, data_dir, out_dir, city="Oak")
    assert column(next_city(spark, data_dir, out_dir, limit=5), "city") == [
        "Elm",
        "Oak",
    ]


def test_remaining_cities_are_written_and_counted(spark, odd_dir, out_dir):
    remaining_ids = column(resume_remaining_cities(spark, odd_dir, out_dir), "id")
    assert (
        column(read_parquet_output(out_dir, "resume_list", "remaining"), "id")
        == remaining_ids
    )
    non_skipped_count = sum(
        row["trigger_status"] != "skip" for row in load(odd_dir, CITY_QUEUE)
    )
    assert read_latest_report(out_dir, "resume_list") == {
        "done": non_skipped_count - len(remaining_ids),
        "remaining": len(remaining_ids),
    }


def test_scrape_session_writes_results_document(spark, odd_dir, out_dir):
    options = {
        "modes": ["custom"],
        "cities": "Sta Koro, Nowhere,Dravenmoor",
        "batch_size": 1,
    }
    outcomes = Counter(
        column(config_scrape_session(spark, odd_dir, out_dir, **options), "outcome")
    )
    [document] = read_results_output(out_dir, "sessions")
    batches = [(result["city"], result["batch_no"]) for result in document["records"]]
    assert batches == [("Sta Koro", 1), ("Nowhere", None), ("Dravenmoor", 2)]
    totals = [document[f"{name}_cities"] for name in ("total", "successful", "failed")]
    assert totals == [3, outcomes["succeeded"], outcomes["failed"]]
    with pytest.raises(JobError, match="unknown mode"):
        config_scrape_session(spark, odd_dir, modes=["every"])


def test_configured_cities_without_url_are_reported(spark, tmp_path, out_dir):
    (tmp_path / "cities.json").write_text(
        json.dumps(
            {"cities": {"Elm": "/elm/"}, "test_cities": ["Elm", "Oak"]}, indent=2
        )
    )
    assert load_city_config(spark, tmp_path, out_dir).collect() == [
        ("Elm", "/elm/", [], False, True)
    ]
    assert read_json_output(out_dir, "reports/names_without_url") == [{"city": "Oak"}]


@pytest.mark.parametrize(
    ("file_name", "text", "complaint"),
    [
        ("other.json", "{}", "missing"),
        ("cities.json", '{"cities": {', "not valid JSON"),
        ("cities.json", "[]", "no object"),
    ],
)
def test_invalid_config_raises_descriptive_error(
    spark, tmp_path, file_name, text, complaint
):
    with pytest.raises(JobError, match=complaint):
        load_city_config(
            spark,
            append_to_table(
                tmp_path, CITY_CONFIG, [{"file_name": file_name, "config_json": text}]
            ),
        )
