"""Card selector diagnostics for city pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.expressions import is_true, alias_columns, fill_null
from gleanery.functions.text import preview
from gleanery.functions.times import utc_date
from gleanery.operators.cards import KNOWN_SELECTORS, find_matching_selector
from gleanery.sources.pages import read_pages
from gleanery.workspace import Workspace

SAMPLE_LENGTH = 500


def selector_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count city pages and cards by fetch date and matching fallback selector to detect layout drift."""
    pages = read_pages(Workspace(spark, data_dir, out_dir), "city").withColumn(
        "match", find_matching_selector("page")
    )
    return pages.groupBy(
        *alias_columns(
            fetch_date=utc_date("fetched_at"),
            selector=fill_null("match.selector", "none"),
        )
    ).agg(*alias_columns(pages=F.count("*"), cards=F.sum(fill_null("match.cards", 0))))


def empty_page_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return diagnostics for city pages that match no card selector, and report the selectors tried."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.report("empty_pages", {"selectors_tried": KNOWN_SELECTORS})
    empty_pages = read_pages(workspace, "city").filter(
        ~is_true(markup.has("page", ", ".join(KNOWN_SELECTORS)))
    )
    return empty_pages.select(
        "page_id",
        "url",
        *alias_columns(
            page_title=markup.text_content(markup.first("page", "title")),
            body_classes=markup.get_attribute(markup.first("page", "body"), "class"),
            sample_html=preview(
                markup.extract_raw_content("html", "body"), SAMPLE_LENGTH
            ),
        ),
    )
