"""Tests for the outputs and reports of the venue, call and log jobs."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gleanery.operators import joins
from gleanery.plans.reports.integrity import audit_stored_tables
from gleanery.plans.runs.calls import (
    append_scraping_logs,
    load_run_results,
    run_notifications,
)
from gleanery.plans.runs.logs import load_run_log
from gleanery.plans.scraping.listing_pages import paged_scrape_to_restaurants
from gleanery.plans.venues.exports import (
    export_city_json,
    export_venues_csv,
    write_city_run_files,
)
from gleanery.plans.venues.profile_checks import (
    completeness_gate,
    validate_venue_profiles,
)
from gleanery.plans.venues.record_checks import (
    check_restaurant_constraints,
    nest_venue_records,
)
from gleanery.plans.venues.store import insert_new_restaurants, upsert_restaurants
from gleanery.sinks.archive import ARCHIVE, add_to_archive, read_archive
from gleanery.sources.tables import (
    RESTAURANTS,
    RUN_LOG_LINES,
    SCRAPED_VENUES,
    SCRAPING_LOGS,
)
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import column, executed_plans
from tests.support.models import group_rows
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


@pytest.mark.parametrize(
    "job", [upsert_restaurants, insert_new_restaurants, paged_scrape_to_restaurants]
)
def test_venue_load_preserves_ids_and_is_idempotent(
    spark, odd_dir, out_dir, stop_at, job
):
    workspace = Workspace(spark, odd_dir, out_dir)
    existing_rows = load(odd_dir, RESTAURANTS)
    stop_at(f"/{RESTAURANTS.name}/")
    with pytest.raises(InterruptedError):
        job(spark, odd_dir, out_dir)
    assert_same_rows(workspace.read(RESTAURANTS), existing_rows)

    job(spark, odd_dir, out_dir, as_of=at(40))
    merged = {
        row["venue_id"]: row for row in collect_dicts(workspace.read(RESTAURANTS))
    }
    for old in existing_rows:
        new = merged[old["venue_id"]]
        assert (new["id"], new["created_at"]) == (old["id"], old["created_at"])
        assert new == old or new["updated_at"] == at(40)
    assert (
        audit_stored_tables(spark, odd_dir, out_dir).filter("violations > 0").isEmpty()
    )

    job(spark, odd_dir, out_dir, as_of=at(50))
    assert_same_rows(workspace.read(RESTAURANTS), merged.values())


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (check_restaurant_constraints, "checked_records"),
        (validate_venue_profiles, "checked_profiles"),
    ],
)
def test_checks_write_valid_and_quarantined_rows_and_count_violations_per_rule(
    spark, sample_dir, out_dir, job, name
):
    rows = collect_dicts(job(spark, sample_dir, out_dir))
    valid_count = sum(row["valid"] for row in rows)
    assert len(read_parquet_output(out_dir, name, "valid")) == valid_count > 0
    assert (
        len(read_parquet_output(out_dir, name, "quarantined"))
        == len(rows) - valid_count
        > 0
    )
    violation_counts = Counter(rule for row in rows for rule in row["violations"])
    assert Counter(read_latest_report(out_dir, name)) == violation_counts + Counter(
        rows=len(rows), valid_rows=valid_count
    )


@pytest.mark.parametrize(
    ("job", "name", "routes", "condition"),
    [
        (completeness_gate, "gated_profiles", ("passed", "held_back"), "passed"),
        (load_run_results, "run_results", ("venues", "errors"), "kind = 'venue'"),
        (run_notifications, "call_outbox", ("success", "failure"), "succeeded"),
    ],
)
def test_rows_are_routed_by_condition(
    spark, odd_dir, out_dir, job, name, routes, condition
):
    condition_counts = Counter(
        row[0] for row in job(spark, odd_dir, out_dir).selectExpr(condition).collect()
    )
    assert [len(read_parquet_output(out_dir, name, route)) for route in routes] == [
        condition_counts[True],
        condition_counts[False],
    ]


@pytest.mark.parametrize("job", [upsert_restaurants, insert_new_restaurants])
def test_records_with_constraint_violations_are_quarantined(
    spark, odd_dir, out_dir, job
):
    job(spark, odd_dir, out_dir)
    checked_rows = collect_dicts(check_restaurant_constraints(spark, odd_dir))
    invalid_ids = sorted(
        row["record_id"]
        for row in checked_rows
        if set(row["violations"]) - {"duplicate"}
    )
    quarantined = read_parquet_output(out_dir, "quarantine/venue_records")
    assert (
        invalid_ids
        and column(quarantined, "record_id") == invalid_ids
        and all(row["violations"] for row in quarantined)
    )


def test_nesting_report_counts_all_records_per_run(spark, odd_dir, out_dir):
    nested_ids = set(column(nest_venue_records(spark, odd_dir, out_dir), "record_id"))
    expected = []
    for run_id, records in group_rows(load(odd_dir, SCRAPED_VENUES), "run_id").items():
        ids = set(column(records, "record_id"))
        counts = {
            "found": len(ids),
            "successful": len(ids & nested_ids),
            "failed": len(ids - nested_ids),
        }
        expected.append(
            {
                "run_id": run_id,
                **counts,
                "success_rate": 100 * counts["successful"] / len(ids),
            }
        )
    assert_same_rows(
        read_json_output(out_dir, "reports/nested_venues_per_run"), expected
    )
    assert all(
        row["violations"]
        for row in read_parquet_output(out_dir, "nested_venues", "quarantined")
    )


def test_csv_export_is_readable_by_other_tools(spark, odd_dir, out_dir):
    venues = collect_dicts(export_venues_csv(spark, odd_dir, out_dir))
    csv_rows = read_csv_output(out_dir, "venues_csv")
    assert list(csv_rows[0]) == list(venues[0])
    assert column(csv_rows, "description") == sorted(
        venue["description"] or "" for venue in venues
    )


@pytest.fixture
def a_large_and_a_small_city(tmp_path, many_partitions):
    cities = ["a/" + "é" * 300] * 3 + ["a/large"] * 12_000
    records = [
        {"record_id": -n, "run_id": 1, "city_path": city, "scraped_at": at(1)}
        for n, city in enumerate(cities)
    ]
    return append_to_table(tmp_path, SCRAPED_VENUES, records + records[:5])


@pytest.mark.parametrize("harvest", ["odd_dir", "a_large_and_a_small_city"])
def test_every_run_is_exported_as_one_ordered_result(spark, request, harvest, out_dir):
    data_dir = request.getfixturevalue(harvest)
    export_city_json(spark, data_dir, out_dir)
    results = group_rows(
        read_results_output(out_dir, "city_results"), "run_id", "city_path"
    )
    for run_key, records in group_rows(
        load(data_dir, SCRAPED_VENUES), "run_id", "city_path"
    ).items():
        [result] = results[run_key]
        assert [record["record_id"] for record in result["records"]] == sorted(
            set(column(records, "record_id"))
        )
        assert (
            result["count"]
            == result["summary"]["total_restaurants"]
            == len(result["records"])
        )
    assert (
        max(
            len(part.read_bytes().splitlines())
            for part in Path(out_dir).rglob("part-*")
        )
        < 4_000
    )


def test_archive_read_prunes_other_cities_regardless_of_size(
    spark, a_large_and_a_small_city, out_dir
):
    city_counts = (
        write_city_run_files(spark, a_large_and_a_small_city, out_dir)
        .select("city_path", "records")
        .collect()
    )
    assert sorted(record_count for _, record_count in city_counts) == [3, 12_000]
    for city_path, record_count in city_counts:
        city_df = read_archive(
            Workspace(spark, a_large_and_a_small_city, out_dir), city_path, at(1).date()
        )
        assert (
            city_df.count()
            == spark.read.parquet(*city_df.inputFiles()).count()
            == record_count
        )
        assert (len(city_df.inputFiles()) > 1) == (record_count > 3)


def test_rearchiving_overwrites_only_matching_city_and_date_partition(
    spark, tmp_path, out_dir
):
    def write_input(name, *records):
        fields = ("record_id", "run_id", "city_path", "scraped_at")
        return append_to_table(
            tmp_path / name,
            SCRAPED_VENUES,
            [dict(zip(fields, record)) for record in records],
        )

    first_dir = write_input(
        "first",
        (1, 1, "a/b", at(1.9)),
        (2, 1, "a/b", at(2.1)),
        (3, 2, "a/b", at(3)),
        (4, 3, "a/c", at(1)),
    )
    write_city_run_files(spark, first_dir, out_dir)
    summary_df = write_city_run_files(
        spark, write_input("second", (5, 4, "a/b", at(1))), out_dir
    )
    assert sorted(
        (row.city_path, row.run_date.day, row.records) for row in summary_df.collect()
    ) == [
        ("a/b", 1, 1),
        ("a/b", 3, 1),
        ("a/c", 1, 1),
    ]
    workspace = Workspace(spark, first_dir, out_dir)
    assert column(read_archive(workspace, "a/b", at(1).date()), "record_id") == [5]
    assert column(read_archive(workspace, "a/b"), "record_id") == [3, 5]


def get_full_record_shuffles(spark, data_dir, out_dir):
    """Run the archive job and return the partitioning types (hash or range) used to shuffle full records."""
    plans = executed_plans(
        spark, lambda: write_city_run_files(spark, data_dir, out_dir)
    )
    plan_nodes = [
        node for plan in plans for node in plan.split("\n\n") if "address#" in node
    ]
    return {
        partitioning
        for node in plan_nodes
        for partitioning in re.findall(r"Arguments: (hash|range)partitioning", node)
    }


def test_archive_shuffles_records_once_regardless_of_run_count(
    spark, tmp_path, out_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    records = [
        {"record_id": n, "run_id": n // 2, "city_path": "a/b", "scraped_at": at(1)}
        for n in range(4_000)
    ]
    records[1]["scraped_at"] = at(2)
    data_dir = append_to_table(tmp_path, SCRAPED_VENUES, records + records[:5])
    assert get_full_record_shuffles(spark, data_dir, out_dir) == {"range"}
    archived_df = read_archive(Workspace(spark, data_dir, out_dir), "a/b", at(1).date())
    assert column(archived_df, "record_id") == list(range(4_000))


def test_skewed_duplicates_are_removed_before_range_partitioning(
    spark, tmp_path, out_dir, many_partitions
):
    records = [
        {"record_id": n, "run_id": 1, "city_path": "a/b", "scraped_at": at(1)}
        for n in range(4_000)
    ]
    data_dir = append_to_table(tmp_path, SCRAPED_VENUES, records + records[:1] * 1_000)
    assert get_full_record_shuffles(spark, data_dir, out_dir) == {"hash", "range"}
    assert column(
        read_archive(Workspace(spark, data_dir, out_dir)), "record_id"
    ) == list(range(4_000))


def test_records_with_null_keys_or_timestamps_are_archived_in_correct_partitions(
    spark, tmp_path, out_dir
):
    fields = ("record_id", "run_id", "city_path", "scraped_at")
    default_partition = "__HIVE_DEFAULT_PARTITION__"
    run_date_by_row = {
        (1, 1, "a/b", at(1)): at(1).date(),
        (2, 1, "a/b", None): at(1).date(),
        (3, 2, "a/b", None): default_partition,
        (4, None, "a/b", at(1)): default_partition,
        (5, 3, None, at(1)): default_partition,
        (6, 1, "", at(2)): at(2).date(),
        (None, 4, "a/b", at(3)): at(3).date(),
    }
    filler_rows = [(n, 5, "a/c", at(1)) for n in range(100, 1_100)]
    data_dir = append_to_table(
        tmp_path,
        SCRAPED_VENUES,
        [
            dict(zip(fields, row))
            for row in [*run_date_by_row, *filler_rows, *run_date_by_row]
        ],
    )
    workspace = Workspace(spark, data_dir, out_dir)
    add_to_archive(workspace, workspace.read(SCRAPED_VENUES))
    actual = Counter(
        (record_id, file.parts[-3])
        for file in Path(out_dir, ARCHIVE).rglob("part-*")
        for record_id in pq.ParquetFile(file).read()["record_id"].to_pylist()
    )
    expected = run_date_by_row | dict.fromkeys(filler_rows, at(1).date())
    assert actual == Counter(
        (row[0], f"run_date={run_date}") for row, run_date in expected.items()
    )


def test_calls_are_logged_once(spark, odd_dir, out_dir):
    appended_count = append_scraping_logs(spark, odd_dir, out_dir).count()
    assert all(
        not call["full_path"]
        for call in read_parquet_output(out_dir, "quarantine/calls")
    )
    assert append_scraping_logs(spark, odd_dir, out_dir).isEmpty()
    ids = column(Workspace(spark, odd_dir, out_dir).read(SCRAPING_LOGS), "id")
    assert (
        len(ids) == len(set(ids)) == len(load(odd_dir, SCRAPING_LOGS)) + appended_count
    )


def test_malformed_log_lines_are_quarantined_with_original_text(
    spark, odd_dir, out_dir
):
    valid_line_numbers = set(column(load_run_log(spark, odd_dir, out_dir), "line_no"))
    quarantined = {
        row["line_no"]: row["line_text"]
        for row in read_parquet_output(out_dir, "run_log", "quarantined")
    }
    lines = {row["line_no"]: row["line_text"] for row in load(odd_dir, RUN_LOG_LINES)}
    assert quarantined == {
        line_no: text
        for line_no, text in lines.items()
        if line_no not in valid_line_numbers
    }
