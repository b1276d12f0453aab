"""Jobs that update the city tracker. Each returns the tracker after the update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import is_true
from gleanery.operators import tracker
from gleanery.operators.edits import update_where
from gleanery.operators.joins import skew_safe_join, flag_existing_keys
from gleanery.operators.patterns import matches, build_pattern_table
from gleanery.plans.replays import REPLAYED_LOG_LINES, apply_once
from gleanery.session import materialize
from gleanery.settings import TRIGGER_PATTERNS
from gleanery.sources import files, run_log
from gleanery.sources.config import read_config
from gleanery.sources.tables import CITY_TRACKER, RUN_LOG_LINES
from gleanery.workspace import Workspace


def trigger_cities_by_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patterns: Sequence[str] = TRIGGER_PATTERNS,
    pattern_file: str | None = None,
    status: str = "pending",
    literal: bool = False,
) -> DataFrame:
    """Set the status and reset the retry count of cities whose name contains any pattern (case-insensitive).

    The lines of ``pattern_file``, if given, replace ``patterns``. Patterns are regexes unless ``literal`` is set.
    The report lists unmatched patterns and counts a city once per matching pattern.
    """
    if pattern_file:
        patterns = list(filter(None, files.read_text(spark, pattern_file).splitlines()))
    if not patterns:
        raise JobError("name at least one pattern")
    pattern_table = build_pattern_table(spark, patterns, literal=literal)
    workspace = Workspace(spark, data_dir, out_dir)
    tracker_cities = workspace.read(CITY_TRACKER)
    pattern_matches = materialize(
        matches(tracker_cities.selectExpr("city as name"), pattern_table)
    )
    match_counts = pattern_matches.groupBy(F.col("name").alias("city")).agg(
        F.count("*").cast("int").alias("matches")
    )
    cities = skew_safe_join(tracker_cities, match_counts, ["city"]).fillna(
        {"matches": 0}
    )
    cities = update_where(
        cities, F.col("matches") > 0, trigger_status=status, retry_count=0
    )

    update_count = cities.agg(F.sum("matches")).first()[0] or 0
    if update_count:
        workspace.replace(CITY_TRACKER, cities.select(CITY_TRACKER.columns))
    unmatched = [
        row.pattern
        for row in sorted(
            pattern_table.join(pattern_matches, "pattern_no", "left_anti").collect()
        )
    ]
    workspace.report(
        "triggered_cities",
        {"updates": update_count, "patterns_without_match": unmatched},
    )
    return cities.select("row_no", "city", "trigger_status", "retry_count", "matches")


def trigger_priority_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    names: Sequence[str] = (),
    priority: str = "high",
) -> DataFrame:
    """Mark cities as pending with ``priority``, by exact match on ``names`` (default: configured priority cities)."""
    workspace = Workspace(spark, data_dir, out_dir)
    cities = workspace.read(CITY_TRACKER)
    if names:
        cities = cities.withColumn("triggered", is_true(F.col("city").isin(*names)))
    else:
        cities = flag_existing_keys(
            cities,
            read_config(workspace).listed().filter("mode = 'priority'"),
            ["city"],
            "triggered",
        )
    cities = update_where(
        cities, F.col("triggered"), trigger_status="pending", scrape_priority=priority
    )
    workspace.replace(CITY_TRACKER, cities.select(CITY_TRACKER.columns))
    return cities.select(
        "row_no",
        "city",
        "trigger_status",
        "scrape_priority",
        "retry_count",
        "triggered",
    )


def reset_tracker_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_status: str = "error",
    to_status: str = "ready",
) -> DataFrame:
    """Move cities in ``from_status`` to ``to_status`` and clear their errors, e.g. after a failed or aborted run."""
    workspace = Workspace(spark, data_dir, out_dir)
    cities = workspace.read(CITY_TRACKER).withColumn(
        "was_reset", is_true(F.col("trigger_status") == from_status)
    )
    cities = update_where(
        cities, F.col("was_reset"), trigger_status=to_status, last_error=None
    )

    reset_count = cities.filter("was_reset").count()
    if reset_count:
        workspace.replace(CITY_TRACKER, cities.drop("was_reset"))
    workspace.report("reset_cities", {"reset": reset_count})
    return cities.select(
        "row_no",
        "full_path",
        "trigger_status",
        "last_error",
        "retry_count",
        "was_reset",
    )


def apply_run_log_to_tracker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the tracker from the JSON Lines run log. A successful run clears the city's error and retry count.

    Idempotent: only cities with a log line not yet applied by a replay or cycle are updated.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    events = materialize(
        run_log.deduplicate_events(workspace, workspace.read(RUN_LOG_LINES))
    )

    def apply_new_events(new_events: DataFrame, tag: str) -> None:
        flagged_events = flag_existing_keys(events, new_events, ["digest"], "is_new")
        workspace.replace(
            CITY_TRACKER,
            tracker.apply_events(workspace.read(CITY_TRACKER), flagged_events),
            tag=tag,
        )

    apply_once(workspace, REPLAYED_LOG_LINES, events.select("digest"), apply_new_events)
    return workspace.read(CITY_TRACKER).select(
        "row_no",
        "full_path",
        "trigger_status",
        "last_scraped",
        "restaurants_found",
        "last_error",
        "retry_count",
    )
