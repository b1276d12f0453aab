"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike
from gleanery.functions.text import is_full_match

_ISO_UTC = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|\+00:00)"


def day_before(as_of: datetime) -> Column:
    """Return the timestamp 24 hours before ``as_of``."""
    return F.lit(as_of.astimezone(timezone.utc) - timedelta(hours=24))


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).try_cast("int")


def plus_millis(instant: ColumnLike, millis: Column) -> Column:
    """Add milliseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + millis.cast("bigint") * 1_000)


def parse_iso_utc(text: Column) -> Column:
    """The instant of text like ``2025-03-01T09:11:41.136Z``, null for anything else."""
    return F.when(is_full_match(text, _ISO_UTC), text.try_cast("timestamp"))
