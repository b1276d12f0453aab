"""Accuracy tests for jobs that compute approximate aggregates."""

import json
import math
import re

import pytest
from gleanery.plans.reports.monitoring import approx_daily_venue_reach
from gleanery.plans.runs.logs import approx_run_durations
from gleanery.sources.tables import (
    RESTAURANTS,
    SCRAPED_VENUES,
    SCRAPING_LOGS,
    SITE_PAGES,
)
from tests.support import models
from tests.support.compare import collect_dicts
from tests.support.dom import parse
from tests.support.tables import at, load


def make_city_pages(*html_pages):
    return [
        {
            "page_id": -index,
            "page_kind": "city",
            "url": "/",
            "fetched_at": at(1),
            "html": html,
        }
        for index, html in enumerate(html_pages, 1)
    ]


def test_venue_reach_is_within_five_percent(spark, data_dir):
    daily_venues = {
        (row["scraped_at"].date(), row["venue_id"])
        for row in load(data_dir, SCRAPED_VENUES)
        if row["venue_id"]
    }
    estimates = approx_daily_venue_reach(spark, data_dir).collect()
    assert sorted(row.scrape_date for row in estimates) == sorted(
        {day for day, _ in daily_venues}
    )
    for scrape_date, daily_count, cumulative_count in estimates:
        assert daily_count == pytest.approx(
            sum(day == scrape_date for day, _ in daily_venues), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len({venue for day, venue in daily_venues if day <= scrape_date}),
            rel=0.05,
            abs=2,
        )


def test_duration_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    timed_runs = [
        row
        for row in load(data_dir, SCRAPING_LOGS)
        if row["duration_seconds"] is not None
    ]
    runs_by_state = models.group_rows(
        (row for row in timed_runs if row["status"] == "completed"), "state_name"
    )
    estimates = collect_dicts(approx_run_durations(spark, data_dir))
    assert len(estimates) == len(runs_by_state)
    for row in estimates:
        durations = sorted(
            run["duration_seconds"] for run in runs_by_state[row["state_name"]]
        )
        num_runs = len(durations)
        assert (row["runs"], row["max_seconds"]) == (num_runs, durations[-1])
        for percentile in (50, 90, 99):
            min_rank = max(1, (percentile - 1) * num_runs // 100)
            max_rank = math.ceil((percentile + 1) * num_runs / 100)
            assert row[f"p{percentile}_seconds"] in durations[min_rank - 1 : max_rank]


@pytest.mark.parametrize("job", [approx_daily_venue_reach, approx_run_durations])
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
