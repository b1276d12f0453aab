"""Tests for versioned tables, raw input files and the shared directory."""

from hashlib import md5
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from gleanery import workspace as workspace_module
from gleanery.errors import JobError, MissingTableError
from gleanery.operators.joins import KeyedBatch
from gleanery.session import (
    CHECKPOINT_SETTING,
    PARTITIONS_SETTING,
    changed_settings,
    get_shared_dir,
    size_shuffles,
)
from gleanery.settings import SITE_URL
from gleanery.sources import buckets, tables
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import final_plan, frame
from tests.support.tables import append_to_table, load

NOTES = tables.Table("notes", "id bigint, note string", key="id")


@pytest.fixture
def workspace(spark, tmp_path, out_dir):
    return Workspace(
        spark,
        append_to_table(
            tmp_path, NOTES, [{"id": 1, "note": "given"}, {"id": 2, "note": "given"}]
        ),
        out_dir,
    )


def notes(spark, note, *ids):
    return frame(spark, [{"id": row_id, "note": note} for row_id in ids])


def current(workspace):
    return sorted(map(tuple, workspace.read(NOTES).collect()))


def test_writes_overlay_input_table_without_modifying_it(spark, workspace):
    workspace.append(NOTES, notes(spark, "appended", 3, 4))
    workspace.upsert(NOTES, notes(spark, "first", 2, 3))
    workspace.upsert(NOTES, notes(spark, "second", 3, 5))
    assert current(workspace) == [
        (1, "given"),
        (2, "first"),
        (3, "second"),
        (4, "appended"),
        (5, "second"),
    ]
    workspace.replace(NOTES, notes(spark, "replaced", 9))
    assert current(workspace) == [(9, "replaced")]
    assert len(load(workspace.data_dir, NOTES)) == 2


def total_file_size(paths):
    return sum(Path(urlsplit(path).path).stat().st_size for path in paths)


def test_upsert_rewrites_only_affected_buckets(spark, workspace):
    expected = dict(
        workspace.replace(
            NOTES, spark.range(5_000).selectExpr("id", "md5(string(id)) as note")
        ).collect()
    )
    for step in (0, 1, 2, 2):
        updates_df = notes(spark, str(step), 2, 9_000 + step)
        workspace.upsert(NOTES, updates_df, tag=f"step-{step}")
        expected |= dict(updates_df.collect())
    bucket_counts = [
        len(list(Path(version.path).glob("bucket=*")))
        for version in workspace.versions(NOTES.name)
    ]
    assert bucket_counts == [0, buckets.FEWEST_BUCKETS, 2, 2]
    assert current(workspace) == sorted(expected.items())


def test_key_lookup_scan_size_is_independent_of_table_size(
    spark, workspace, monkeypatch, many_partitions
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 400)
    batch = KeyedBatch(notes(spark, "batch", 1, 2), "id")
    scanned_bytes = []
    for size in (5_000, 50_000):
        workspace.upsert(
            NOTES, spark.range(2, size).selectExpr("id", "md5(string(id)) as note")
        )
        pruned_df = workspace.read(NOTES, for_batch=batch)
        assert sorted(pruned_df.collect()) == [(1, "given"), (2, md5(b"2").hexdigest())]
        assert "Exchange hashpartitioning" not in final_plan(pruned_df)
        scanned_bytes.append(total_file_size(pruned_df.inputFiles()))
    assert (
        scanned_bytes[1]
        < 1.5 * scanned_bytes[0]
        < total_file_size(workspace.read(NOTES).inputFiles()) / 30
    )


def test_interrupted_upsert_leaves_buckets_unchanged(spark, workspace, stop_at):
    workspace.upsert(NOTES, notes(spark, "first", 2))
    stop_at("notes")
    with pytest.raises(InterruptedError):
        workspace.upsert(NOTES, notes(spark, "lost", 1, 2, 3))
    assert current(workspace) == [(1, "given"), (2, "first")]


def test_unknown_version_kind_is_rejected(workspace):
    Path(workspace.dataset(NOTES.name).path, "000001.upsert").mkdir(parents=True)
    with pytest.raises(JobError, match="no version that this release can read"):
        workspace.read(NOTES)


def test_appends_over_limit_are_compacted_into_buckets(spark, workspace, monkeypatch):
    monkeypatch.setattr(workspace_module, "MAX_PENDING_APPENDS", 2)
    for step in (3, 4, 4, 5, 6):
        workspace.append(NOTES, notes(spark, "new", step), tag=f"step-{step}")
    assert [version.kind for version in workspace.versions(NOTES.name)] == [
        *["append"] * 3,
        "buckets",
        "append",
    ]
    assert [row_id for row_id, _ in current(workspace)] == [1, 2, 3, 4, 5, 6]


def test_interrupted_replace_leaves_table_unchanged(spark, workspace, stop_at):
    stop_at("notes")
    with pytest.raises(InterruptedError):
        workspace.replace(NOTES, notes(spark, "lost", 7))
    assert current(workspace) == [(1, "given"), (2, "given")]
    workspace.replace(NOTES, notes(spark, "again", 7))
    assert current(workspace) == [(7, "again")]


def test_tagged_write_is_idempotent(spark, workspace):
    workspace.append(NOTES, notes(spark, "first try", 3), tag="step-1")
    retry_df = workspace.append(NOTES, notes(spark, "second try", 3), tag="step-1")
    assert collect_dicts(retry_df) == [{"id": 3, "note": "first try"}]
    assert len(current(workspace)) == 3


def test_state_tables_start_empty_but_landing_tables_must_exist(workspace):
    assert workspace.read(tables.RESTAURANTS).columns == tables.RESTAURANTS.columns
    assert workspace.read(tables.RESTAURANTS).isEmpty()
    with pytest.raises(MissingTableError, match="scrape_calls"):
        workspace.read(tables.SCRAPE_CALLS)


def test_tracker_csv_round_trip_is_lossless(spark, odd_dir, out_dir):
    workspace = Workspace(spark, odd_dir, out_dir)
    workspace.replace(tables.CITY_TRACKER, workspace.read(tables.CITY_TRACKER))
    assert_same_rows(
        workspace.read(tables.CITY_TRACKER), load(odd_dir, tables.CITY_TRACKER)
    )


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 2001)]
    (tmp_path / "run_log.jsonl").write_text("\n".join(lines) + "\n")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_500}):
        numbered_lines = sorted(
            Workspace(spark, tmp_path).read(tables.RUN_LOG_LINES).collect()
        )
    assert numbered_lines == list(enumerate(lines, 1))


def test_manually_edited_tracker_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "city_tracker.csv").write_bytes(
        b'entries,city,note\r\n12,"Elm, ""Upper""",x\r\nmany,Oak,y\r\n'
    )
    tracker_df = Workspace(spark, tmp_path).read(tables.CITY_TRACKER)
    assert tracker_df.columns == tables.CITY_TRACKER.columns
    assert tracker_df.select("row_no", "city", "entries").collect() == [
        (1, 'Elm, "Upper"', 12),
        (2, "Oak", None),
    ]


def test_site_mirror_is_read_as_site_pages_table(spark, tmp_path):
    page_kinds = {
        "north_america/usa/": "country",
        "north_america/usa/a/": "state",
        "north_america/usa/a/b/": "city",
    }
    mirror_files = {
        f"{path}index.html": (path, kind) for path, kind in page_kinds.items()
    } | {"reviews/c-1.html": ("reviews/c-1", "venue")}
    for file_name in mirror_files:
        page_file = tmp_path / "site_pages" / file_name
        page_file.parent.mkdir(parents=True, exist_ok=True)
        page_file.write_text("<p>é</p>", encoding="utf-8")
    pages_df = (
        Workspace(spark, tmp_path)
        .read(tables.SITE_PAGES)
        .select("url", "page_kind", "html")
    )
    assert set(pages_df.collect()) == {
        (f"{SITE_URL}/{path}", kind, "<p>é</p>") for path, kind in mirror_files.values()
    }


def test_outputs_default_to_shared_dir(spark, tmp_path):
    assert Path(Workspace(spark, tmp_path).out_dir).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    with changed_settings(spark, {PARTITIONS_SETTING: 3}):
        size_shuffles(spark, 2**40)
        assert spark.conf.get(PARTITIONS_SETTING) == "3"
        spark.conf.unset(PARTITIONS_SETTING)
        size_shuffles(spark, 2**40)
        assert spark.conf.get(PARTITIONS_SETTING) == "32768"


def make_unconfigured_session(master, warehouse):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("yarn", "hdfs://store/warehouse"), ("local[2]", "file:/warehouse")],
)
def test_shared_dir_defaults_to_warehouse_without_checkpoint_setting(master, warehouse):
    assert (
        get_shared_dir(make_unconfigured_session(master, warehouse))
        == f"{warehouse}/gleanery-scratch"
    )


def test_shared_dir_rejects_local_warehouse_on_cluster():
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_unconfigured_session("yarn", "file:/warehouse"))
