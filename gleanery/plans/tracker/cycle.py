"""Resumable workflow that processes the tracker's pending cities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import fill_null, record
from gleanery.functions.text import null_if_empty
from gleanery.keys import CALL_ORDER
from gleanery.operators import rules, tracker, venue_table
from gleanery.operators.joins import KeyedBatch, skew_safe_join
from gleanery.operators.ordering import (
    first_per_key,
    last_per_key,
    add_global_row_number,
)
from gleanery.plans.cycles import Cycle, begin_cycle, end_cycle
from gleanery.plans.replays import REPLAYED_LOG_LINES
from gleanery.session import materialize, create_empty_df, ensure_parallelism
from gleanery.settings import AS_OF
from gleanery.sources.calls import ENTRY_FIELDS, parse_requests, parse_results
from gleanery.sources.run_log import with_digest
from gleanery.sources.tables import (
    CITY_TRACKER,
    RESTAURANTS,
    RUN_LOG_LINES,
    SCRAPE_CALLS,
)
from gleanery.workspace import Workspace

_CYCLE_NAME = "tracker_cycle"
_RESULT_SCHEMA = """row_no bigint, full_path string, call_id bigint, trigger_status string, last_scraped timestamp,
    restaurants_found int, pages_scraped int, known_venues int, last_error string, retry_count int"""
_LOG_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSX",
}


def tracker_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_cities: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process all pending tracker cities that have a scrape result, and return their updated state.

    Upserts the venues and writes a log line, a notification and a new status for each city. An
    interrupted cycle is resumed by the next run with the same ``out_dir``, and writes are idempotent.
    ``max_cities`` limits the cycle to the first N cities in file order; the rest stay pending.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    empty_result = create_empty_df(spark, _RESULT_SCHEMA)
    candidates = _get_pending_cities_with_call(workspace)
    if max_cities is not None:
        candidates = candidates.orderBy("row_no").limit(max_cities)
    cycle = begin_cycle(workspace, _CYCLE_NAME, CITY_TRACKER, candidates)
    if cycle is None:
        return empty_result

    results = materialize(_read_call_results(workspace, cycle))
    entries = results.select(
        *CALL_ORDER, "listed", F.posexplode("entries").alias("entry_no", "entry")
    )
    entries = entries.select(*CALL_ORDER, "listed", "entry_no", "entry.*")
    existing_venues = workspace.read(
        RESTAURANTS,
        for_batch=KeyedBatch(entries.select("venue_id").distinct(), "venue_id"),
    )
    # Save the outcomes before the upsert, because they count the venues that already existed.
    outcomes = workspace.save(
        f"{_CYCLE_NAME}/outcomes",
        _build_outcomes(cycle, results, entries, existing_venues, as_of),
        tag=cycle.tag,
    )

    validated_venues = materialize(_validate_venues(entries, as_of))
    latest_venues = last_per_key(
        rules.accepted(validated_venues), ["venue_id"], [*CALL_ORDER, "entry_no"]
    )
    changed_venues = venue_table.upsert(
        existing_venues, latest_venues, as_of, changes_only=True
    )
    writes = (
        lambda: workspace.quarantine(
            "result_entries", rules.filter_invalid(validated_venues), tag=cycle.tag
        ),
        lambda: workspace.upsert(RESTAURANTS, changed_venues, tag=cycle.tag),
        lambda: _log(workspace, outcomes, cycle.tag),
    )
    end_cycle(workspace, cycle, CITY_TRACKER, outcomes, writes)
    return outcomes.select(empty_result.columns)


def _get_pending_cities_with_call(workspace: Workspace) -> DataFrame:
    latest_calls = (
        parse_requests(workspace.read(SCRAPE_CALLS))
        .groupBy("url")
        .agg(F.max_by("call_id", F.struct(*CALL_ORDER)).alias("call_id"))
    )
    pending_cities = workspace.read(CITY_TRACKER).filter(
        "trigger_status = 'pending' and url != ''"
    )
    return skew_safe_join(pending_cities, latest_calls, ["url"], "inner")


def _read_call_results(workspace: Workspace, cycle: Cycle) -> DataFrame:
    """Read the cycle's call results, with the city fields from each call's first tracker row in ``listed``."""
    city_struct = record(
        city_path="full_path", city_name="city", state_name="state"
    ).alias("listed")
    first_rows = first_per_key(
        cycle.cities.select("call_id", "row_no", city_struct), ["call_id"], ["row_no"]
    )
    call_batch = KeyedBatch(first_rows.drop("row_no"), "call_id")
    calls = call_batch.narrow(
        ensure_parallelism(workspace.read(SCRAPE_CALLS).drop("request_json"))
    )
    return (
        parse_results(calls, list(ENTRY_FIELDS))
        .dropDuplicates(["call_id"])
        .join(call_batch.rows, "call_id")
    )


def _build_outcomes(
    cycle: Cycle,
    results: DataFrame,
    entries: DataFrame,
    existing_venues: DataFrame,
    as_of: datetime,
) -> DataFrame:
    known_counts = (
        skew_safe_join(
            entries.select("call_id", "venue_id"),
            existing_venues.select("venue_id"),
            ["venue_id"],
            "left_semi",
        )
        .groupBy("call_id")
        .agg(F.count_distinct("venue_id").cast("int").alias("known_venues"))
    )
    call_metrics = results.drop("entries", "listed").withColumnRenamed(
        "restaurants_found", "found"
    )
    tracker_updates = tracker.outcome(
        F.col("succeeded"),
        F.lit(as_of),
        found=F.col("found"),
        error=F.col("error"),
        retries=fill_null("retry_count", 0) + 1,
    )
    return skew_safe_join(
        cycle.cities, call_metrics.join(known_counts, "call_id", "left"), ["call_id"]
    ).withColumns({**tracker_updates, "known_venues": fill_null("known_venues", 0)})


def _validate_venues(entries: DataFrame, as_of: datetime) -> DataFrame:
    location_cols = {
        name: F.coalesce(null_if_empty(name), f"listed.{name}")
        for name in ("city_path", "city_name", "state_name")
    }
    records = entries.withColumns(
        {**location_cols, "scraped_at": fill_null("scraped_at", as_of)}
    ).drop("listed")
    constraints = {
        **venue_table.constraints(),
        **rules.not_null_rules("city_path"),
        "error": F.isnull("error"),
    }
    return rules.apply_rules(records, constraints)


def _log(workspace: Workspace, outcomes: DataFrame, tag: str) -> None:
    """Append one run log line per city and mark it as applied to the tracker, so replays do not count it again."""
    log_record = record(
        timestamp="last_scraped",
        city="city",
        state="state",
        full_path="full_path",
        success="succeeded",
        restaurants_found="restaurants_found",
        pages_scraped="pages_scraped",
        error="error",
    )
    lines = add_global_row_number(
        outcomes.select(
            "row_no", F.to_json(log_record, _LOG_JSON_OPTIONS).alias("line_text")
        ),
        ["row_no"],
    )
    last_line_no = workspace.read(RUN_LOG_LINES).agg(F.max("line_no")).first()[0] or 0
    appended_lines = workspace.append(
        RUN_LOG_LINES,
        lines.withColumn("line_no", F.col("position") + last_line_no),
        tag=tag,
    )
    workspace.append(REPLAYED_LOG_LINES, with_digest(appended_lines), tag=tag)
