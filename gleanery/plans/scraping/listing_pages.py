"""Jobs that extract venues from responses of the paginated listing endpoint."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import place_names
from gleanery.functions.venues import has_coordinates
from gleanery.keys import CARD_ORDER, RESPONSE_ORDER, RUN
from gleanery.operators import cards, pagination, rules, venue_table
from gleanery.operators.ordering import last_per_key
from gleanery.operators.pagination import MAX_PAGES
from gleanery.operators.summaries import summarise_records
from gleanery.session import (
    materialize,
    materialize_and_measure,
    materialize_to_parquet,
    run_concurrently,
)
from gleanery.settings import AS_OF
from gleanery.sinks.city_folders import folder_name, run_folder_name, write_partitioned
from gleanery.sinks.documents import save_results, build_summary_documents
from gleanery.sources.responses import failure_reason, read_responses
from gleanery.sources.tables import RESTAURANTS
from gleanery.workspace import Workspace

_RUN_ORDER_COLUMNS = ("page_number", "card_no")


def service_city_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every first-page listing response into flat venue records, using defaults for missing fields.

    Writes one JSON result per response, containing either its records or the failure reason.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    results = read_responses(workspace, "page_number = 1").select(
        "response_id",
        "city_path",
        *alias_columns(
            **place_names("city_path"),
            scraped_at="fetched_at",
            success="usable",
            error=failure_reason(),
            cards=cards.extract_flat_cards(
                "markup", cards.LONG_CLASS_LAYOUT, need_id=False
            ),
        ),
    )
    results = materialize(results.dropDuplicates(["response_id"]))
    documents = results.withColumn(
        "total_restaurants", fill_null(F.array_size("cards"), 0)
    )
    workspace.save(
        "service_results", documents.withColumnRenamed("cards", "restaurants"), "json"
    )
    return cards.explode_cards(
        results, ["response_id"], ["city_path", "city_name", "state_name", "scraped_at"]
    )


def paged_city_scrape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    city_paths: Sequence[str] = (),
    max_pages: int = MAX_PAGES,
    csv_dir: str | None = None,
    json_dir: str | None = None,
    thousands: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Paginate each run up to its first partial page, and write the flat venue records as CSV and JSON.

    Processes all cities if ``city_paths`` is empty, and raises ``JobError`` if a requested city has no pages.
    Runs with no records get an error document. With ``thousands``, a review count of '1,450' parses as 1450, not 1.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pages = materialize_to_parquet(
        read_flat_pages(workspace, max_pages, city_paths, thousands)
    )
    if city_paths:
        available_paths = {
            row.city_path for row in pages.select("city_path").distinct().collect()
        }
        if missing_paths := sorted(set(city_paths) - available_paths):
            raise JobError(
                f"no listing pages have landed for {', '.join(missing_paths)}"
            )

    records = cards.explode_cards(
        pages.filter("reached"),
        [*RUN, "page_number"],
        alias_columns(scraped_at="fetched_at"),
    )
    csv_workspace, json_workspace = (
        Workspace(spark, data_dir, folder or workspace.out_dir)
        for folder in (csv_dir, json_dir)
    )
    documents = materialize(_build_run_documents(pages, records))
    folder = run_folder_name()
    run_concurrently(
        spark,
        lambda: write_partitioned(
            csv_workspace,
            "paged_records",
            records,
            "csv",
            _RUN_ORDER_COLUMNS,
            run=folder,
        ),
        lambda: save_results(
            json_workspace,
            "paged_results",
            documents,
            records,
            folder=folder,
            order=_RUN_ORDER_COLUMNS,
            as_of=as_of,
        ),
    )
    return records


def linked_city_scrape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int = 10,
) -> DataFrame:
    """Follow each run's next-page markers, and write venues that have an ID and a name as CSV partitioned by city."""
    workspace = Workspace(spark, data_dir, out_dir)
    responses = read_responses(workspace, pagination.is_within_page_limit(max_pages))
    pages = _parse_latest_pages(responses, cards.extract_badged_cards("markup"))
    pages = pagination.mark_reached(
        pages, F.expr("size(cards) > 0 and next_page is not null")
    )
    venues, metrics = materialize_and_measure(
        cards.explode_cards(pages.filter("reached"), [*RUN, "page_number"]),
        venues=F.count("*"),
        with_coordinates=F.count_if(has_coordinates()),
        vegan=F.count_if(F.col("type") == "vegan"),
        top_rated=F.count_if("is_top"),
        partners=F.count_if("is_partner"),
    )
    sort_cols = ["run_id", *_RUN_ORDER_COLUMNS]
    write_partitioned(
        workspace,
        "linked_records",
        venues,
        "csv",
        sort_cols,
        city=folder_name("city_path"),
    )
    workspace.report("linked_records", metrics)
    return venues


def lenient_listing_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract venues from every usable response, using fallback selectors to tolerate layout drift."""
    responses = read_responses(Workspace(spark, data_dir, out_dir)).filter("usable")
    context_cols = ["response_id", "city_path", "page_number"]
    pages = responses.select(
        *context_cols, cards.extract_lenient_cards("markup").alias("cards")
    )
    return cards.explode_cards(pages.dropDuplicates(["response_id"]), context_cols)


def paged_scrape_to_restaurants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int = MAX_PAGES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load raw listing pages into the venue table: paginate, extract, validate and upsert.

    Cards that violate the table's constraints are quarantined, and the latest valid card per venue is upserted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pages = read_flat_pages(workspace, max_pages).filter("reached")
    context_cols = [
        "response_id",
        "city_path",
        "page_number",
        *alias_columns(scraped_at="fetched_at"),
    ]
    validated_cards = materialize(
        venue_table.validate_cards(cards.explode_cards(pages, context_cols))
    )
    workspace.quarantine("cards", rules.filter_invalid(validated_cards))

    latest_cards = last_per_key(
        rules.accepted(validated_cards), ["venue_id"], CARD_ORDER
    )
    merged_venues = venue_table.upsert(workspace.read(RESTAURANTS), latest_cards, as_of)
    saved_venues = workspace.replace(
        RESTAURANTS, merged_venues, report=venue_table.counts_per_action()
    )
    return saved_venues.select(
        "venue_id",
        "name",
        "type",
        "rating",
        "price_range",
        "city_path",
        "scraped_at",
        "action",
    )


def _build_run_documents(pages: DataFrame, records: DataFrame) -> DataFrame:
    summaries = build_summary_documents(summarise_records(records, RUN), RUN)
    failures = (
        pages.groupBy(*RUN)
        .agg(F.expr("count_if(reached and size(cards) > 0) > 0 as success"))
        .filter("not success")
        .withColumns(
            {
                "error": F.lit("the first page is missing, unusable or empty"),
                "count": F.lit(0),
            }
        )
    )
    return summaries.unionByName(failures, allowMissingColumns=True)


def read_flat_pages(
    workspace: Workspace,
    max_pages: int,
    city_paths: Sequence[str] = (),
    thousands: bool = False,
) -> DataFrame:
    """Read the latest pages for the given cities (default: all) with flat ``cards`` and a pagination ``reached`` flag."""
    city_filter = F.col("city_path").isin(*city_paths) if city_paths else F.lit(True)
    responses = read_responses(
        workspace, pagination.is_within_page_limit(max_pages) & city_filter
    )
    cards_col = cards.extract_flat_cards(
        "markup", cards.SHORT_CLASS_LAYOUT, need_id=True, thousands=thousands
    )
    pages = _parse_latest_pages(responses, cards_col)
    return pagination.mark_reached(
        pages, pagination.is_full_page(F.array_size("cards"))
    )


def _parse_latest_pages(responses: DataFrame, cards_col: Column) -> DataFrame:
    parsed_pages = responses.select(
        *RUN, "page_number", *RESPONSE_ORDER, "next_page", cards_col.alias("cards")
    )
    return pagination.get_latest_pages(parsed_pages)
