"""Tests that small partition directories written directly by tasks match the output of Spark's writer."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.plans.scraping.listing_pages import paged_city_scrape
from gleanery.plans.venues.exports import export_city_json, write_city_run_files
from gleanery.session import changed_settings
from gleanery.sinks.archive import add_to_archive, read_archive
from gleanery.sinks.city_folders import range_partition_and_sort
from gleanery.sources import files, small_files
from gleanery.sources.datasets import Dataset
from gleanery.sources.tables import SCRAPED_VENUES
from gleanery.workspace import Workspace
from tests.support.compare import assert_same_rows
from tests.support.frames import executed_plans, frame
from tests.support.tables import at, load

# Synthetic values that cover quoting, escaping and encoding edge cases.
TEXTS = [
    "plain",
    "",
    None,
    " padded ",
    'a "quote", a comma',
    "two\nlines\r",
    "back\\slash",
    "#first",
    "é🌱",
]
PARTITION_COLUMNS = ["state", "city"]


@pytest.fixture
def rows(spark):
    """Yield a DataFrame with one large city spanning several tasks and batches, plus a few small cities."""
    cities = ["large"] * 60 + ["a/b", "small", "small", None]
    records = [
        {
            "text": TEXTS[n % len(TEXTS)],
            "n": n,
            "rating": n / 7,
            "seen": at(1 + n / 9),
            "state": n % 2,
            "city": city,
        }
        for n, city in enumerate(cities)
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield range_partition_and_sort(
            frame(spark, records).withColumn("last", F.col("text")),
            *PARTITION_COLUMNS,
            "n",
        )


def read_folder_contents(root):
    folders = {part.parent for part in root.rglob("*part-*")}
    return {
        folder.relative_to(root): [
            part.read_bytes() for part in sorted(folder.iterdir())
        ]
        for folder in folders
    }


@pytest.mark.parametrize("file_format", ["text", "csv", "json"])
def test_output_matches_spark_writer(rows, tmp_path, file_format):
    rows = rows.select(*PARTITION_COLUMNS, "text") if file_format == "text" else rows
    files.write(rows, str(tmp_path / "by spark"), file_format, PARTITION_COLUMNS)
    small_files.write(
        rows, f"file://{tmp_path}/by tasks", file_format, PARTITION_COLUMNS
    )
    assert read_folder_contents(tmp_path / "by tasks") == read_folder_contents(
        tmp_path / "by spark"
    )
    assert (
        len(read_folder_contents(tmp_path / "by tasks")) == 6
        and (tmp_path / "by tasks" / files.SUCCESS_MARKER).exists()
    )


@pytest.mark.parametrize(
    "job", [export_city_json, write_city_run_files, paged_city_scrape]
)
def test_run_output_is_not_committed_by_driver(spark, odd_dir, out_dir, job):
    plans = executed_plans(spark, lambda: job(spark, odd_dir, out_dir))
    assert not any("WriteFiles" in plan and out_dir in plan for plan in plans)
    assert list(Path(out_dir).rglob("part-*")) and not list(Path(out_dir).rglob(".*"))


def test_only_committed_task_attempt_is_visible(tmp_path, monkeypatch):
    def run_attempt(attempt_id, *lines):
        task_context = SimpleNamespace(
            partitionId=lambda: 0, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(small_files.TaskContext, "get", lambda: task_context)
        batch = pa.record_batch({"folder": ["city=a"] * len(lines), "line": lines})
        return list(small_files._write_hidden_files(str(tmp_path), "text", [batch]))

    staged_files = run_attempt(1, b"first\n", b"second\n")
    assert not list(tmp_path.rglob("part-*"))
    small_files._commit_files(staged_files)
    run_attempt(2, b"first\n")
    small_files._commit_files(staged_files)
    assert [part.read_text() for part in tmp_path.rglob("part-*")] == [
        "first\nsecond\n"
    ]


def test_failed_write_does_not_create_version(spark, rows, out_dir):
    dataset = Dataset(spark, out_dir, "text")
    failing_col = F.when(
        F.col("city") == "small", F.raise_error("stopped by the test")
    ).otherwise(F.col("text"))
    with pytest.raises(PySparkException, match="stopped by the test"):
        dataset.write_folders(
            rows.select(*PARTITION_COLUMNS, failing_col.alias("text")),
            PARTITION_COLUMNS,
        )
    assert dataset.versions() == []
    assert [
        dataset.write_folders(
            rows.select(*PARTITION_COLUMNS, "text"), PARTITION_COLUMNS
        )
    ] == dataset.versions()


@pytest.mark.parametrize(
    ("written_mounted", "read_mounted"), [(True, True), (True, False), (False, True)]
)
def test_archive_preserves_all_columns_and_lists_files_in_tasks(
    spark, odd_dir, out_dir, monkeypatch, written_mounted, read_mounted
):
    def set_mounted(is_mounted):
        monkeypatch.setattr(
            files,
            "mounted_path",
            original_mounted_path if is_mounted else lambda *_: None,
        )

    workspace = Workspace(spark, odd_dir, out_dir)
    original_mounted_path = files.mounted_path
    set_mounted(written_mounted)
    add_to_archive(workspace, workspace.read(SCRAPED_VENUES))
    part = next(Path(out_dir).rglob("part-*"))
    part.with_name(f".{part.name}.7").write_bytes(
        b"made up for the test: left by a failed attempt"
    )
    set_mounted(read_mounted)
    archived_df = read_archive(workspace)
    records_by_id = {
        record["record_id"]: record for record in load(odd_dir, SCRAPED_VENUES)
    }
    assert_same_rows(archived_df.drop("run_date"), records_by_id.values())
    assert bool(archived_df.inputFiles()) != read_mounted
