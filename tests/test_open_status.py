"""Test venue open status on synthetic opening hours against a minute-by-minute reference model."""

from random import Random

import pytest

from gleanery.errors import JobError
from gleanery.functions.opening_hours import WEEKDAYS
from gleanery.plans.scraping.venue_pages import venue_open_status
from gleanery.sources.tables import SITE_PAGES
from tests.support import models
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import at, append_to_table


def test_periods_merge_across_day_and_week_boundaries(spark, tmp_path):
    rng = Random(6)
    times = ["0:00", "00:30", "9:00", "23:00", "23:30", "23:59", "24:00", "noon"]
    schedules = {
        "always": [(day, "0:00-0:00") for day in WEEKDAYS],
        "into monday": [("SUNDAY", "20:00–00:00"), ("Monday", "0:00-1:00")],
        "just shut": [("Sunday", "9:00-23:30")],
        "unreadable": [("Sunday", "9:00 - 23:45"), ("Holidays", "9:00-23:45")],
    }
    for index in range(200):
        days = rng.choices([*WEEKDAYS, "sunday", "monday"], k=rng.randrange(9))
        schedules[str(index)] = [
            (day, "-".join(rng.choices(times, k=2))) for day in days
        ]

    def make_page(url, rows):
        table = "".join(f"<tr><th>{day}<td>{hours}" for day, hours in rows)
        return {
            "page_kind": "venue",
            "url": url,
            "html": f"<h1>Hut</h1><table class=hours-table>{table}",
        }

    pages = [
        make_page(*item) | {"page_id": index, "fetched_at": at(1)}
        for index, item in enumerate(schedules.items())
    ]
    append_to_table(tmp_path, SITE_PAGES, pages)
    actual = collect_dicts(
        venue_open_status(
            spark, tmp_path, weekday="Sunday", time="23:30", closing_soon_minutes=90
        )
    )
    assert_same_rows(
        actual, models.venue_open_status(str(tmp_path), now=10_050, margin=90)
    )
    assert sorted(
        tuple(row.values()) for row in actual if not row["url"].isdigit()
    ) == [
        ("always", "open_now", None, 10_080),
        ("into monday", "closing_soon", 90, 300),
        ("just shut", "closed", 9_210, 870),
    ]


@pytest.mark.parametrize("options", [{"weekday": "Freitag"}, {"time": "24:00"}])
def test_rejects_invalid_weekday_or_time(spark, tmp_path, options):
    with pytest.raises(JobError, match="weekday and a time"):
        venue_open_status(spark, tmp_path, **options)
