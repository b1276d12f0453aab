"""Jobs that extract data from full city pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import json_values, markup
from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import site_path, strip_query_string
from gleanery.functions.venues import price_text
from gleanery.operators import cards, profiles
from gleanery.operators.ordering import add_global_row_number
from gleanery.session import materialize
from gleanery.settings import AS_OF
from gleanery.sinks.city_folders import folder_name
from gleanery.sinks.documents import (
    save_results,
    build_metadata_columns,
    build_summary_documents,
)
from gleanery.sources.pages import read_pages, read_raw_pages
from gleanery.sources.tables import VENUE_PROFILES
from gleanery.workspace import Workspace


def rendered_page_scrape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    card_selectors: Sequence[str] = cards.RENDERED_SELECTORS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Extract venues from rendered city pages, trying fallback selectors in order to handle layout changes.

    Writes one JSON document per page, which records an error if no selector matches a card.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    cards_col = cards.extract_rendered_cards("html", card_selectors).alias("cards")
    pages = materialize(
        read_raw_pages(workspace, "city").select(
            "page_id", "url", "fetched_at", cards_col
        )
    )
    documents = pages.withColumns(
        {
            **build_metadata_columns(as_of),
            "success": F.isnotnull("cards"),
            "error": F.when(F.isnull("cards"), "no selector finds a venue card"),
            "count": fill_null(F.array_size("cards"), 0),
        }
    )
    workspace.save(
        "rendered_results", documents.withColumnRenamed("cards", "restaurants"), "json"
    )
    return cards.explode_cards(pages, ["page_id"])


def rich_listing_scrape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Extract label, description, image, tags, opening status, price and notes, and write them per city."""
    workspace = Workspace(spark, data_dir, out_dir)
    pages = read_raw_pages(workspace, "city").withColumn(
        "cards", cards.extract_rich_cards("html")
    )
    venues = cards.explode_cards(
        pages,
        ["page_id"],
        alias_columns(city_path=site_path(strip_query_string("url"))),
    )
    price = price_text(F.col("price_level")).alias("price_text")
    venues = materialize(
        venues.select(
            F.expr("* except (phone, city_path)"), price, "phone", "city_path"
        )
    )
    documents = build_summary_documents(
        venues.groupBy("city_path").agg(F.count("*").alias("total_restaurants")),
        ["city_path"],
    )
    write_options = {
        "folder": folder_name("city_path"),
        "order": ["page_id", "card_no"],
    }
    save_results(
        workspace, "rich_listings", documents, venues, **write_options, as_of=as_of
    )
    return venues.drop("city_path")


def build_venue_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the nested venue profiles table from the cards on all city pages, assigning IDs in fetch order.

    Downstream jobs with the same ``out_dir`` validate, score, summarise and export these instead of the input profiles.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pages = read_raw_pages(workspace, "city").withColumn(
        "cards", cards.extract_profile_cards("html")
    )
    context_cols = alias_columns(
        city_path=site_path(strip_query_string("url")), scraped_at="fetched_at"
    )
    profile_cards = materialize(cards.explode_cards(pages, ["page_id"], context_cols))
    numbered_cards = add_global_row_number(
        profile_cards, ["scraped_at", "page_id", "card_no"], "profile_id"
    )
    return workspace.replace(VENUE_PROFILES, profiles.from_cards(numbered_cards))


def json_ld_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract type, position and URL from the JSON-LD on all pages. Malformed blocks are skipped individually.

    An item list produces one row per item; any other object produces a single row.
    """
    json_ld = F.filter(
        markup.extract_scripts("page"),
        lambda script: script["type"] == "application/ld+json",
    )
    blocks = read_pages(Workspace(spark, data_dir, out_dir)).select(
        "page_id", F.posexplode(json_ld["content"]).alias("block", "text")
    )
    parsed_blocks = json_values.with_parsed_json(
        blocks.filter(json_values.is_json_object("text")), "text", "object"
    )
    entries = F.coalesce(
        json_values.elements("object", "$.itemListElement"), F.array("object")
    )
    return (
        parsed_blocks.filter("object is not null")
        .select("page_id", "block", F.posexplode(entries).alias("index", "entry"))
        .select(
            "page_id",
            *alias_columns(
                block_no=F.expr("block + 1"),
                entry_no=F.expr("index + 1"),
                schema_type=json_values.string("entry", "$['@type']"),
                position=json_values.integer("entry", "$.position"),
                url=json_values.string("entry", "$.url"),
            ),
        )
    )
