"""Tests for keyed lookups and updates: results, bucket pruning and consistency with the source tables."""

import json
from pathlib import Path

import pytest

from gleanery import commands
from gleanery.catalog import load_equivalent_sql
from gleanery.errors import JobError
from gleanery.keyed_store import KeyedStore
from gleanery.ownership import Run
from gleanery.plans.queue.lookups import keyed_city_access
from gleanery.retention import clean_up
from gleanery.settings import AS_OF
from gleanery.sources import files
from gleanery.sources.tables import CITY_QUEUE, RESTAURANTS, SCRAPING_LOGS
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tests.support.frames import column, executed_plans
from tests.support.tables import load, read_latest_report, read_parquet_output


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    workspace = Workspace(spark, sample_dir, tmp_path_factory.mktemp("keyed"))
    keyed_city_access(spark, sample_dir, workspace.out_dir)
    return KeyedStore(workspace)


@pytest.fixture(scope="module")
def expected(sample_dir):
    return run_sql(load_equivalent_sql(keyed_city_access), sample_dir)


@pytest.fixture
def opened(monkeypatch):
    """Record the (output, bucket) pairs read during the test, ignoring versions."""
    buckets_read, read_trees = set(), files.read_trees

    def spy(spark, folders, schema):
        buckets_read.update(
            (Path(folder).parts[-3], Path(folder).name) for folder in folders
        )
        return read_trees(spark, folders, schema)

    monkeypatch.setattr(files, "read_trees", spy)
    return buckets_read


def test_key_lookup_reads_one_bucket_per_output(
    spark, sample_dir, store, expected, opened
):
    key = min(row["lookup_key"] for row in expected if row["source"] == "restaurants")
    expected_rows = [row for row in expected if row["lookup_key"] == key]
    plans = executed_plans(
        spark, lambda: assert_same_rows(store.city(key), expected_rows)
    )
    assert (
        len(opened) == len(dict(opened)) == 4
        and plans
        and not any(sample_dir in plan for plan in plans)
    )


def test_unmatched_keys_are_reported(store, expected):
    unknown_keys = column(
        read_parquet_output(store.workspace.out_dir, "unknown_city_keys"), "lookup_key"
    )
    assert read_latest_report(store.workspace.out_dir, "unknown_city_keys") == {
        "keys": len(unknown_keys)
    }
    assert (
        not set(unknown_keys) & set(column(expected, "lookup_key"))
        and store.city(unknown_keys[0]).isEmpty()
    )


def test_status_update_is_visible_by_every_key_after_interruption(
    spark, store, sample_dir, stop_at, opened
):
    city = next(
        row
        for row in reversed(load(sample_dir, CITY_QUEUE))
        if row["retry_count"] is not None
    )
    [updated] = collect_dicts(
        store.set_status(city["id"], "error", AS_OF, "made-up failure")
    )
    changes = {
        "trigger_status": "error",
        "error_message": "made-up failure",
        "updated_at": AS_OF,
    }
    assert (
        updated == city | changes | {"retry_count": city["retry_count"] + 1}
        and len(opened) == 2
    )

    stop_at("city_queue_by_path")
    with pytest.raises(InterruptedError):
        store.city(city["url"])
    for key in (city["url"], city["full_path"]):
        assert column(store.city(key).filter(f"row_id = '{city['id']}'"), "label") == [
            "error"
        ]
    with pytest.raises(JobError, match="no row"):
        store.set_status("unknown", "skip", AS_OF)


def test_replaced_venue_is_reindexed_under_new_city(spark, store, sample_dir, opened):
    stored_venues = load(sample_dir, RESTAURANTS)
    urls = {row["url"] for row in load(sample_dir, CITY_QUEUE)}
    venue, *_, other_venue = (
        row
        for row in stored_venues
        if f"https://directory.example/{row['city_path']}/" in urls
    )
    record = {
        name: venue[name] for name in ("venue_id", "type", "city_name", "state_name")
    }
    record |= {"name": "Made-up Kitchen", "city_path": other_venue["city_path"]}
    commands.replace_venue(
        spark, sample_dir, store.workspace.out_dir, record=json.dumps(record)
    )
    assert store.venue(venue["venue_id"]).select("id", "name").collect() == [
        (venue["id"], "Made-up Kitchen")
    ]
    assert len(opened) == 1

    for path, names in (
        (venue["city_path"], []),
        (other_venue["city_path"], ["Made-up Kitchen"]),
    ):
        assert (
            column(store.city(path).filter(f"row_id = '{venue['id']}'"), "name")
            == names
        )
    assert sum(output.startswith("restaurants") for output, _ in opened) <= 3
    with pytest.raises(JobError, match="type"):
        store.replace_venue(record | {"type": "steakhouse"}, AS_OF)
    assert store.workspace.read(RESTAURANTS).count() == len(stored_venues)


def test_index_includes_rows_appended_by_other_jobs(spark, store, sample_dir):
    key = load(sample_dir, CITY_QUEUE)[5]["full_path"]
    logs_df = store.workspace.read(SCRAPING_LOGS).limit(1).drop("id", "city_path")
    store.workspace.append(
        SCRAPING_LOGS,
        logs_df.selectExpr("*", "'appended' as id", f"'{key}' as city_path"),
    )
    assert "appended" in column(store.city(key), "row_id")


def test_cleanup_bounds_index_size_without_forcing_rebuild(
    spark, sample_dir, out_dir, opened
):
    store = KeyedStore(Workspace(spark, sample_dir, out_dir))
    city = load(sample_dir, CITY_QUEUE)[0]
    buckets_opened, buckets_on_disk = [], []
    with Run(spark) as run:
        for status in ("running", "error", "pending", "completed"):
            opened.clear()
            assert column(
                store.set_status(city["id"], status, AS_OF), "trigger_status"
            ) == [status]
            clean_up(store.workspace, run, keep=1)
            buckets_opened.append(len(opened))
            buckets_on_disk.append(len(list(Path(out_dir).rglob("bucket=*"))))
    assert buckets_opened[2:] == [2, 2] and buckets_on_disk[1:] == [33] * 3
