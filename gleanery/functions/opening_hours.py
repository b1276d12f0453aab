"""Parse weekly opening hours into minute-based periods and compute the opening status at a given time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, let, record
from gleanery.functions.text import extract, is_full_match

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
DAY_MINUTES = 24 * 60
WEEK_MINUTES = len(WEEKDAYS) * DAY_MINUTES

CLOCK_TIME = r"([01]?[0-9]|2[0-3]):([0-5][0-9])"
_PERIOD = rf"\A{CLOCK_TIME}[–-]{CLOCK_TIME}\z"


def parse_opening_periods(rows: ColumnLike) -> Column:
    """Parse ``label``/``value`` rows such as ``Monday 9:00-17:30`` into periods with a ``start`` and ``length``.

    ``start`` is in minutes since Monday 0:00. A closing time at or before the opening time falls on the next day.
    Rows in any other format are dropped.
    """

    def parse_period(row: Column) -> Column:
        day_indices = (
            F.when(is_full_match(row["label"], f"(?i){name}"), index)
            for index, name in enumerate(WEEKDAYS)
        )
        parts = [
            extract(row["value"], _PERIOD, group).cast("int") for group in (1, 2, 3, 4)
        ]
        open_minute = 60 * parts[0] + parts[1]
        close_minute = 60 * parts[2] + parts[3]
        length = F.pmod(close_minute - open_minute - 1, F.lit(DAY_MINUTES)) + 1
        return record(
            start=F.coalesce(*day_indices) * DAY_MINUTES + open_minute, length=length
        )

    return F.filter(
        F.transform(rows, parse_period), lambda period: F.isnotnull(period["start"])
    )


def status_at(
    periods: ColumnLike, minute_of_week: int, closing_soon_minutes: int
) -> Column:
    """Return a struct of ``current_status``, ``minutes_to_change`` (null if always open) and ``weekly_minutes``."""

    def build_status(intervals: Column) -> Column:
        start = intervals[0]["start"]
        end = intervals[0]["end"]
        closes_in = F.when(end < WEEK_MINUTES, end)
        status = F.when(start > 0, "closed").when(
            closes_in <= closing_soon_minutes, "closing_soon"
        )
        return record(
            current_status=status.otherwise("open_now"),
            minutes_to_change=F.when(start > 0, start).otherwise(closes_in),
            weekly_minutes=F.aggregate(
                intervals, F.lit(0), lambda acc, x: acc + x["end"] - x["start"]
            ),
        )

    return let(
        _merge_intervals(_next_week_intervals(periods, minute_of_week)), build_status
    )


def _next_week_intervals(periods: ColumnLike, minute_of_week: int) -> Column:
    """Convert periods to sorted intervals relative to ``minute_of_week``, splitting any period in progress in two."""

    def to_intervals(period: Column) -> Column:
        start = F.pmod(period["start"] - minute_of_week, F.lit(WEEK_MINUTES))
        end = start + period["length"]
        upcoming = record(start=start, end=F.least(end, F.lit(WEEK_MINUTES)))
        return F.array(upcoming, record(start=F.lit(0), end=end - WEEK_MINUTES))

    return F.sort_array(
        F.filter(
            F.flatten(F.transform(periods, to_intervals)),
            lambda interval: interval["end"] > 0,
        )
    )


def _merge_intervals(intervals: Column) -> Column:
    def merge_next(merged: Column, interval: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_last = last.withField("end", F.greatest(last["end"], interval["end"]))
        updated = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended_last)
        return F.when(interval["start"] <= last["end"], updated).otherwise(
            F.array_append(merged, interval)
        )

    return F.aggregate(
        intervals, F.array().cast("array<struct<start: int, end: int>>"), merge_next
    )
