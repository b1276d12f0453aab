"""Data quality audits for raw listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.excerpts import CardSelectors
from gleanery.functions.expressions import alias_columns, record
from gleanery.functions.numbers import rounded_percent, success_rate
from gleanery.keys import RESPONSE_ORDER, RUN
from gleanery.operators import cards, pagination
from gleanery.sinks.routing import write_routed
from gleanery.sources.responses import SAMPLE_LENGTH, failure_sample, read_responses
from gleanery.workspace import Workspace


def classify_listing_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each listing response as usable or by its failure type.

    Writes the markup of usable responses and quarantines the rest with a prefix of the response body.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    responses = read_responses(workspace).withColumns(
        {"markup_length": F.length("markup"), "body_start": failure_sample()}
    )
    deduplicated = responses.drop("body").dropDuplicates(["response_id"])
    written_responses = write_routed(
        workspace, "listing_markup", deduplicated, "usable", ("usable", "quarantined")
    )
    return written_responses.select(
        "response_id", "outcome", "shape", "markup_length", "next_page"
    )


def card_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine listing cards that are missing an ID or a name, with a sample of their markup."""
    workspace = Workspace(spark, data_dir, out_dir)
    card_checks = F.transform(
        markup.cards_with_html_prefix(
            "markup",
            CardSelectors([cards.LISTING_CARD], [cards.CARD_TITLE]),
            SAMPLE_LENGTH,
        ),
        lambda excerpt, index: record(
            card_no=index + 1,
            faults=cards.find_missing_card_fields(excerpt["card"]),
            html_sample=excerpt["opening"],
        ),
    )
    invalid_cards = (
        read_responses(workspace)
        .select("response_id", "city_path", F.inline(card_checks))
        .filter("size(faults) > 0")
    )
    rejects = invalid_cards.select(
        "response_id", "card_no", "city_path", "faults", "html_sample"
    ).distinct()
    return workspace.quarantine("faulty_cards", rejects)


def pagination_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int = pagination.MAX_PAGES,
) -> DataFrame:
    """Report where and why pagination stopped in each run, to identify cities with truncated results."""
    card_count = F.array_size(cards.select_card_elements("markup", need_id=True))
    responses = read_responses(Workspace(spark, data_dir, out_dir)).select(
        *RUN,
        "page_number",
        *RESPONSE_ORDER,
        "usable",
        F.when(pagination.is_within_page_limit(max_pages), card_count).alias("cards"),
    )
    return pagination.audit_pagination(
        pagination.get_latest_pages(responses), max_pages
    )


def extraction_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the card extraction rate, coordinate coverage, and venue type and badge counts per city."""
    predicates = {
        "with_coordinates": lambda card: card["latitude"] != 0,
        "vegan": lambda card: card["type"] == "vegan",
        "vegetarian": lambda card: card["type"] == "vegetarian",
        "veg_options": lambda card: card["type"] == "veg-options",
        "top_rated": lambda card: card["is_top"],
        "partners": lambda card: card["is_partner"],
    }
    count_cols = {
        "cards": F.size("outlines"),
        "extracted": F.size("venues"),
        **{
            name: F.size(F.filter("venues", predicate))
            for name, predicate in predicates.items()
        },
    }
    counts_per_response = (
        read_responses(Workspace(spark, data_dir, out_dir))
        .filter("usable")
        .withColumn("outlines", cards.extract_card_summaries("markup"))
        .withColumn("venues", F.filter("outlines", cards.has_essentials))
        .select("response_id", "city_path", *alias_columns(**count_cols))
        .distinct()
    )
    extracted_count = F.col("extracted")
    return (
        counts_per_response.groupBy("city_path")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "city_path",
            "cards",
            "extracted",
            success_rate(extracted_count, F.col("cards")).alias("success_rate"),
            "with_coordinates",
            rounded_percent(F.col("with_coordinates"), extracted_count, places=1).alias(
                "coordinate_pct"
            ),
            "vegan",
            "vegetarian",
            "veg_options",
            "top_rated",
            "partners",
        )
    )
