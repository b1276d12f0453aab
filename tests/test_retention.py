"""Test that cleanup bounds disk usage without deleting data that is still needed or not owned by the run."""

import re
from pathlib import Path

import pytest

from gleanery import commands
from gleanery.ownership import Run
from gleanery.plans.venues.backfill import expire_table_versions
from gleanery.retention import clean_up, find_expired
from gleanery.session import (
    CHECKPOINT_SETTING,
    PARTITIONS_SETTING,
    changed_settings,
    materialize,
    materialize_to_parquet,
    run_concurrently,
)
from gleanery.sources.tables import RESTAURANTS, SCRAPED_VENUES, Table
from gleanery.streaming.starts import validate_start_version
from gleanery.workspace import Workspace
from tests.support.frames import column, executed_plans
from tests.support.tables import at, append_to_table, read_latest_report

NOTES = Table("notes", "id bigint, note string", key="id")


@pytest.fixture
def workspace(spark, tmp_path, out_dir):
    return Workspace(spark, tmp_path, out_dir)


def notes(spark, note, *bounds):
    return spark.range(*bounds, numPartitions=1).selectExpr("id", f"'{note}' as note")


def numbers(workspace):
    return [version.number for version in workspace.dataset(NOTES.name).begun()]


def list_scratch_folders(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    return {*checkpoint_dir.glob("scratch-*"), *checkpoint_dir.glob("*/rdd-*")}


def test_run_deletes_only_its_own_unreferenced_scratch_data(spark):
    external_df = materialize_to_parquet(spark.range(3))
    initial_folders = list_scratch_folders(spark)
    with Run(spark):
        with Run(spark) as inner_run:
            run_concurrently(spark, lambda: materialize_to_parquet(external_df))
            intermediate_df = materialize(external_df)
            result_df = inner_run.keep(
                materialize(intermediate_df).union(
                    materialize_to_parquet(intermediate_df)
                )
            )
        assert (
            len(list_scratch_folders(spark) - initial_folders) == 2
            and result_df.count() == 6
        )
    assert (
        not list_scratch_folders(spark) - initial_folders and external_df.count() == 3
    )


def test_repeated_upserts_use_bounded_disk_and_retain_live_buckets(spark, workspace):
    def count_buckets_on_disk():
        return len(list(Path(workspace.dataset(NOTES.name).path).glob("*/bucket=*")))

    with Run(spark) as run:
        workspace.upsert(NOTES, notes(spark, "first", 200))
        for i in range(5):
            workspace.upsert(NOTES, notes(spark, i, i % 2, i % 2 + 1))
            clean_up(workspace, run, [NOTES.name])
            assert count_buckets_on_disk() == 17
        assert clean_up(workspace, run, [NOTES.name]) == []
    assert numbers(workspace) == [1, 4, 5, 6]
    assert sorted(workspace.read(NOTES).collect()) == [
        (0, "4"),
        (1, "3"),
        *((key, "first") for key in range(2, 200)),
    ]


def test_expired_versions_from_previous_runs_are_reported_not_deleted(spark, workspace):
    workspace.replace(NOTES, notes(spark, "earlier", 1))
    with Run(spark) as run:
        for note in "abc":
            workspace.replace(NOTES, notes(spark, note, 1))
        expired = clean_up(workspace, run, [NOTES.name])
    assert [(entry.version.number, entry.deleted) for entry in expired] == [
        (1, False),
        (2, True),
    ]
    expired_df = commands.expired_versions(
        spark, workspace.data_dir, workspace.out_dir, outputs=[NOTES.name], keep=1
    )
    assert column(expired_df, "version") == [1, 3] and numbers(workspace) == [1, 3, 4]


def test_cleanup_retains_versions_needed_by_results_restarts_and_streams(
    spark, workspace
):
    with Run(spark) as run:
        result_df = run.keep(workspace.replace(NOTES, notes(spark, "returned", 1)))
        workspace.replace(NOTES, notes(spark, "a step", 1), tag="cycle-1")
        workspace.replace(NOTES, notes(spark, "its last step", 1), tag="cycle-2")
        workspace.replace(NOTES, notes(spark, "where a stream began", 1))
        validate_start_version(workspace, NOTES.name, "follower", 4)
        workspace.append(NOTES, notes(spark, "unread", 1, 2))
        workspace.replace(NOTES, notes(spark, "superseded", 1))
        workspace.replace(NOTES, notes(spark, "built on", 1))
        workspace.append(NOTES, notes(spark, "newest", 1, 2))
        clean_up(workspace, run, [NOTES.name], keep=1)
    assert numbers(workspace) == [1, 3, 4, 5, 7, 8] and column(result_df, "note") == [
        "returned"
    ]


def test_interrupted_cleanup_does_not_expose_partial_versions(
    spark, workspace, monkeypatch
):
    def delete_only_markers(run, location):
        if not location.endswith("_SUCCESS"):
            raise InterruptedError
        original_delete(run, location)

    original_delete = Run._delete
    with Run(spark) as run:
        for note in "abc":
            workspace.replace(NOTES, notes(spark, note, 1))
        with monkeypatch.context() as patches, pytest.raises(InterruptedError):
            patches.setattr(Run, "_delete", delete_only_markers)
            clean_up(workspace, run, [NOTES.name])
        assert [version.number for version in workspace.versions(NOTES.name)] == [2, 3]
        assert [entry.deleted for entry in clean_up(workspace, run, [NOTES.name])] == [
            True
        ]
    assert numbers(workspace) == [2, 3] and column(workspace.read(NOTES), "note") == [
        "c"
    ]


def test_backfill_retains_backup_and_latest_versions(spark, odd_dir, out_dir):
    initial_folders = list_scratch_folders(spark)
    workspace = Workspace(spark, odd_dir, out_dir)
    retained_df = expire_table_versions(spark, odd_dir, out_dir, loads=3, keep=1)
    assert (
        set(column(retained_df, "version")) == {0, 3}
        and not list_scratch_folders(spark) - initial_folders
    )
    folders = sorted(Path(out_dir, RESTAURANTS.name).iterdir())
    assert [spark.read.parquet(str(folder)).columns for folder in folders] == [
        RESTAURANTS.columns
    ] * 2
    report = read_latest_report(out_dir, "expired_versions")
    assert report["deleted_versions"] == [
        "restaurants/000002.full",
        "restaurants/000003.full",
    ]
    assert report["bytes_freed"] and not list(
        find_expired(workspace, RESTAURANTS.name, keep=1, backups=[1])
    )


def test_backfill_reads_each_load_once_and_shuffles_backup_once(
    spark, tmp_path, out_dir
):
    defaults = {
        "type": "vegan",
        "city_path": "a/b",
        "city_name": "B",
        "state_name": "A",
    }
    existing = [
        ("1", "x", "first"),
        ("2", "x", "second"),
        ("2", "x", "second"),
        ("3", None, "no id"),
        ("4", "", "empty"),
    ]
    append_to_table(
        tmp_path,
        RESTAURANTS,
        [defaults | dict(zip(("id", "venue_id", "name"), row)) for row in existing],
    )
    scraped = [
        (1, "y", "new", at(1)),
        (1, "y", "new", at(1)),
        (2, "x", None, at(1)),
        (3, None, "lost", at(1)),
    ]
    fields = ("record_id", "venue_id", "name", "scraped_at")
    records = [
        defaults | dict(zip(fields, row))
        for row in [*scraped, (4, "z", "undated", None)]
    ]
    data_dir = append_to_table(tmp_path, SCRAPED_VENUES, records)
    results = []

    num_partitions = str(spark.sparkContext.defaultParallelism + 1)
    with changed_settings(spark, {PARTITIONS_SETTING: num_partitions}):
        plans = executed_plans(
            spark,
            lambda: results.append(
                expire_table_versions(spark, data_dir, out_dir, loads=1)
            ),
        )
        assert spark.conf.get(PARTITIONS_SETTING) == num_partitions

    assert column(results[0].filter("version = 0"), "name") == [
        "empty",
        "no id",
        "second",
    ]
    assert column(results[0].filter("version = 1"), "name") == [
        "empty",
        "new",
        "no id",
        "second",
        "undated",
    ]
    [backup_plan] = [
        plan
        for plan in plans
        if all(part in plan for part in ("WriteFiles", "max_by", "created_at"))
    ]
    scratch_reads = sum(
        bool(re.search("Location: .*/scratch-", plan)) for plan in plans
    )
    assert (
        scratch_reads,
        backup_plan.split("== Initial Plan ==")[0].count("Exchange"),
    ) == (1, 1)


def test_backfill_loads_do_not_shuffle_target_table(
    spark, odd_dir, tmp_path, many_partitions
):
    out_dir = str(tmp_path / "out put")
    initial_tables = spark.catalog.listTables()
    plans = executed_plans(
        spark, lambda: expire_table_versions(spark, odd_dir, out_dir, loads=2)
    )
    load_plans = [plan for plan in plans if "SortMergeJoin FullOuter" in plan]
    shuffles = [
        operator
        for plan in load_plans
        for operator in plan.split("\n\n")
        if "Arguments: hashpartitioning" in operator
    ]
    assert (
        len(load_plans) == 2
        and shuffles
        and not any("created_at" in operator for operator in shuffles)
    )
    assert len(Workspace(spark, odd_dir, out_dir).versions(RESTAURANTS.name)) == 3
    assert spark.catalog.listTables() == initial_tables
