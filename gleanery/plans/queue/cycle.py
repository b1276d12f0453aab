"""Workflow that processes the due cities in the queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import city_path
from gleanery.keys import CARD_ORDER, RESPONSE_ORDER
from gleanery.operators import cards, queue, rules, runs, venue_table
from gleanery.operators.joins import KeyedBatch, skew_safe_join
from gleanery.operators.ordering import first_per_key
from gleanery.plans.cycles import Cycle, begin_cycle, end_cycle
from gleanery.session import materialize, create_empty_df, ensure_parallelism
from gleanery.settings import AS_OF
from gleanery.sources.responses import failure_reason, unwrap_responses
from gleanery.sources.tables import (
    CITY_QUEUE,
    LISTING_RESPONSES,
    RESTAURANTS,
    SCRAPING_LOGS,
)
from gleanery.workspace import Workspace

_RESULT_SCHEMA = """id string, full_path string, response_id bigint, trigger_status string, last_scraped timestamp,
    retry_count int, error_message string, restaurants_found int, unseen_venues int"""


def cloud_queue_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_cities: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process all due cities whose first listing page has landed, and return their new state.

    New venues are inserted, and each city gets two log rows, a notification and a status update. The
    next run with the same ``out_dir`` resumes an interrupted cycle idempotently.
    ``max_cities`` limits the cycle to the first N cities in dispatch order; the rest stay queued.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    empty_result = create_empty_df(spark, _RESULT_SCHEMA)
    candidates = _get_due_cities_with_response(workspace, as_of)
    if max_cities is not None:
        candidates = candidates.orderBy(*queue.dispatch_order()).limit(max_cities)
    cycle = begin_cycle(workspace, queue.WORKFLOW, CITY_QUEUE, candidates)
    if cycle is None:
        return empty_result

    pages = materialize(_parse_listing_pages(workspace, cycle))
    parsed_cards = cards.explode_cards(
        pages, ["response_id", "city_path", "page_number", "scraped_at"]
    )
    existing_venues = workspace.read(
        RESTAURANTS,
        for_batch=KeyedBatch(parsed_cards.select("venue_id").distinct(), "venue_id"),
    )
    # Save the outcomes before inserting venues, since they count the venues that are not yet in the table.
    outcomes = workspace.save(
        f"{queue.WORKFLOW}/outcomes",
        _build_outcomes(cycle, pages, parsed_cards, existing_venues, as_of),
        tag=cycle.tag,
    )

    validated_cards = materialize(venue_table.validate_cards(parsed_cards))
    deduped_cards = first_per_key(
        rules.accepted(validated_cards), ["venue_id"], CARD_ORDER
    )
    writes = (
        lambda: workspace.quarantine(
            "cards", rules.filter_invalid(validated_cards), tag=cycle.tag
        ),
        lambda: workspace.append(
            RESTAURANTS,
            venue_table.build_new_venue_rows(existing_venues, deduped_cards, as_of),
            tag=cycle.tag,
        ),
        lambda: workspace.append(
            SCRAPING_LOGS, runs.build_log_rows(outcomes), tag=cycle.tag
        ),
    )
    end_cycle(workspace, cycle, CITY_QUEUE, outcomes, writes)
    return outcomes.select(empty_result.columns)


def _get_due_cities_with_response(workspace: Workspace, as_of: datetime) -> DataFrame:
    latest_responses = (
        workspace.read(LISTING_RESPONSES)
        .filter("page_number = 1")
        .groupBy("city_path")
        .agg(F.max_by("response_id", F.struct(*RESPONSE_ORDER)).alias("response_id"))
    )
    due_cities = queue.filter_due_cities(workspace.read(CITY_QUEUE), as_of).withColumn(
        "city_path", city_path("url")
    )
    return skew_safe_join(due_cities, latest_responses, ["city_path"], "inner").drop(
        "city_path"
    )


def _parse_listing_pages(workspace: Workspace, cycle: Cycle) -> DataFrame:
    """Parse cards from the cycle's responses. Bodies are filtered by broadcast or parsed first to avoid shuffling them."""
    response_ids = KeyedBatch(
        cycle.cities.select("response_id").distinct(), "response_id"
    )
    responses = unwrap_responses(
        response_ids.narrow(
            ensure_parallelism(
                workspace.read(LISTING_RESPONSES).filter("page_number = 1")
            )
        )
    )
    pages = responses.select(
        "response_id",
        "city_path",
        "page_number",
        *alias_columns(
            scraped_at="fetched_at",
            succeeded="usable",
            error=failure_reason(),
            cards=cards.extract_flat_cards(
                "markup", cards.LONG_CLASS_LAYOUT, need_id=False
            ),
        ),
    )
    return pages.dropDuplicates(["response_id"]).join(
        response_ids.rows, "response_id", "left_semi"
    )


def _build_outcomes(
    cycle: Cycle,
    pages: DataFrame,
    parsed_cards: DataFrame,
    existing_venues: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the cycle's queue rows with their updated status and the fields needed for logs and notifications."""
    venues = parsed_cards.filter("venue_id != ''").select("response_id", "venue_id")
    new_venue_counts = (
        skew_safe_join(
            venues, existing_venues.select("venue_id"), ["venue_id"], "left_anti"
        )
        .groupBy("response_id")
        .agg(F.count_distinct("venue_id").cast("int").alias("unseen_venues"))
    )
    results = pages.select(
        "response_id",
        "succeeded",
        "error",
        F.array_size("cards").alias("restaurants_found"),
    )
    succeeded, now = F.col("succeeded"), F.lit(as_of)
    return skew_safe_join(
        cycle.cities,
        results.join(new_venue_counts, "response_id", "left"),
        ["response_id"],
    ).withColumns(
        {
            **queue.build_status_update(
                F.when(succeeded, "completed").otherwise("error"),
                now,
                message=F.col("error"),
                errors=F.when(~succeeded, 1),
                completed_at=F.when(succeeded, now),
            ),
            "restaurants_found": fill_null("restaurants_found", 0),
            "unseen_venues": fill_null("unseen_venues", 0),
            "pages_scraped": succeeded.cast("int"),
            "workflow_id": F.concat_ws("-", F.lit(cycle.tag), "id"),
            "called_at": now,
            "finished_at": now,
            "duration_seconds": F.lit(None).cast("int"),
        }
    )
