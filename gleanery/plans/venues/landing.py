"""Ingest landed listing pages into the scraped venue history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import place_names
from gleanery.keys import RUN
from gleanery.operators import cards, changes
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import total, add_running_aggregates
from gleanery.operators.pagination import MAX_PAGES
from gleanery.plans.replays import apply_once
from gleanery.plans.scraping.listing_pages import read_flat_pages
from gleanery.session import materialize
from gleanery.sources.tables import SCRAPED_VENUES, Table
from gleanery.workspace import Workspace

LANDED_PAGES = Table(
    "landed_pages",
    "page struct<run_id: bigint, city_path: string, page_number: int>",
    key="page",
)
LANDED_RUNS = Table(
    "landed_runs", "run_id bigint, city_path string, source_run_id bigint", key="run_id"
)

_SOURCE_RUN_KEY = ["source_run_id", "city_path"]


def land_scraped_venues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Append the cards from each run's pages to ``scraped_venues`` and return venue churn per run.

    Each page is ingested exactly once, even across restarts, and late-arriving pages are added to their existing run.
    New run and record IDs continue from the table's maximum IDs, in page and card order. Records are not validated.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    reached_df = read_flat_pages(workspace, max_pages).filter(
        "reached and size(cards) > 0"
    )
    pages_df = reached_df.select(
        F.struct(*RUN, "page_number").alias("page"), "fetched_at", "cards"
    )
    apply_once(
        workspace,
        LANDED_PAGES,
        pages_df,
        lambda claimed_df, tag: _append_scraped_venues(workspace, claimed_df, tag),
    )

    records_df = workspace.read(SCRAPED_VENUES)
    runs_df = records_df.groupBy(*RUN).agg(
        *alias_columns(
            started_at=F.min("scraped_at"), records=F.count_distinct("record_id")
        )
    )
    is_landed = F.isnotnull("source_run_id")
    runs_df = runs_df.join(workspace.read(LANDED_RUNS), list(RUN), "left").withColumns(
        {"is_landed": is_landed, "source_run_id": F.coalesce("source_run_id", "run_id")}
    )
    return changes.add_venue_churn(
        records_df, runs_df, ["started_at", "is_landed", "source_run_id"]
    ).select(
        F.when(F.col("is_landed"), "landed").otherwise("stored").alias("origin"),
        *(
            *_SOURCE_RUN_KEY,
            "run_id",
            "started_at",
            "records",
            "venues",
            "appeared",
            "vanished",
        ),
    )


def _append_scraped_venues(
    workspace: Workspace, claimed_df: DataFrame, tag: str
) -> None:
    max_ids = (fill_null(F.max(name), 0) for name in ("run_id", "record_id"))
    last_run_id, last_record_id = (
        workspace.read(SCRAPED_VENUES, missing_ok=True).agg(*max_ids).first()
    )
    pages_df = add_running_aggregates(
        claimed_df.select("page.*", "fetched_at", "cards").withColumnRenamed(
            "run_id", "source_run_id"
        ),
        [],
        [*_SOURCE_RUN_KEY, "page_number"],
        runs_before=total((F.col("page_number") == 1).cast("int")),
        cards_before=total(F.size("cards")),
    )
    pages_df = materialize(pages_df)
    new_runs_df = pages_df.filter("page_number = 1").withColumn(
        "run_id", F.col("runs_before") + (last_run_id + 1)
    )
    workspace.append(LANDED_RUNS, new_runs_df, tag=tag)

    page_columns = [
        *RUN,
        "page_number",
        "cards_before",
        *alias_columns(scraped_at="fetched_at", country_code=F.lit("US")),
    ]
    run_pages_df = skew_safe_join(
        pages_df, workspace.read(LANDED_RUNS), _SOURCE_RUN_KEY, "inner"
    ).withColumns(place_names("city_path"))
    records_df = cards.explode_cards(
        run_pages_df, [*page_columns, "city_name", "state_name"]
    )
    record_id = F.col("cards_before") + F.col("card_no") + last_record_id
    workspace.append(
        SCRAPED_VENUES, records_df.withColumn("record_id", record_id), tag=tag
    )
