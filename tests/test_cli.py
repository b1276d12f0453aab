"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from gleanery.cli import main
from gleanery.session import CHECKPOINT_SETTING, changed_settings
from gleanery.sources.buckets import FEWEST_BUCKETS
from gleanery.sources.tables import CITY_QUEUE
from tests.support.tables import (
    load,
    read_latest_report,
    read_csv_output,
    read_json_output,
)


@pytest.fixture
def run(spark, odd_dir, out_dir, capsys):
    """Provide a CLI runner that uses the edge-case dataset and returns the exit code and final JSON summary."""

    def run_command(job, *options):
        timezone_key = "spark.sql.session.timeZone"
        with changed_settings(spark, {timezone_key: spark.conf.get(timezone_key)}):
            exit_code = main([job, "--data", odd_dir, "--out", out_dir, *options])
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_passes_options_to_job_and_saves_result(run, odd_dir, out_dir):
    exit_code, summary = run(
        "next_city", "--limit", "1000", "--as-of", "2030-01-01", "--save", "csv"
    )
    assert (exit_code, summary) == (
        0,
        {"success": True, "job": "next_city", "out_dir": out_dir},
    )
    pending_count = sum(
        row["trigger_status"] == "pending" for row in load(odd_dir, CITY_QUEUE)
    )
    assert len(read_csv_output(out_dir, "results/next_city")) == pending_count


def test_failure_reports_json_error_and_nonzero_exit_code(run):
    exit_code, summary = run("paged_city_scrape", "--city-paths", "atlantis", "lemuria")
    assert (exit_code, summary["success"]) == (1, False)
    assert "atlantis, lemuria" in summary["error"]


def test_sql_can_query_tables_and_dashboard_view(run, odd_dir, out_dir):
    statement = "SELECT error_cities, (SELECT count(*) FROM city_queue) AS queued FROM scraping_dashboard"
    assert run("sql", "--statement", statement, "--save", "json")[0] == 0
    statuses = [row["trigger_status"] for row in load(odd_dir, CITY_QUEUE)]
    assert read_json_output(out_dir, "results/sql") == [
        {"error_cities": statuses.count("error"), "queued": len(statuses)}
    ]


def test_repeated_workflow_keeps_disk_usage_bounded(spark, run, out_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    prior_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert (
        run(
            "cloud_queue_cycle",
            "--max-cities",
            "1",
            "--repeat",
            "2",
            "--keep-versions",
            "1",
        )[0]
        == 0
    )
    assert (
        len(read_json_output(out_dir, "outbox")) == 2
        and read_latest_report(out_dir, "expired_versions")["bytes_freed"]
    )
    assert (
        len(list(Path(out_dir, CITY_QUEUE.name).glob("*/bucket=*")))
        <= FEWEST_BUCKETS + 1
    )
    assert (
        len(list(Path(out_dir).glob("queue_cycle/*/*"))) == 2
        and set(checkpoint_dir.glob("*/rdd-*")) <= prior_checkpoints
    )
