"""Pattern searches over the raw markup of all pages, including comments and scripts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, record
from gleanery.functions.text import mentions, preview
from gleanery.settings import MAPS_LINK
from gleanery.sources.pages import read_raw_pages
from gleanery.workspace import Workspace

_MAP_URL_PATTERN = re.escape(f"https://{MAPS_LINK}")

# Named regex patterns that indicate a venue listing.
LISTING_MARKER_PATTERNS = {
    "venue_list_item": "venue-list-item",
    "card_listing": "card-listing",
    "data_id": 'data-id="[^"]*"',
    "headings": "<h[1-6][^>]*>.*?</h[1-6]>",
    "map_links": f'{_MAP_URL_PATTERN}[^"]*',
    "ratings": "rating[^>]*>",
    "addresses": "address[^>]*>",
}
# Keywords in tags and class attributes that suggest venue content.
TAG_KEYWORDS = ("venue", "listing", "card", "item")
CLASS_KEYWORDS = ("venue", "restaurant", "listing", "card", "item")
RARE_MATCH_THRESHOLD = 5
MAX_SAMPLES = 3
SAMPLE_LENGTH = 100


def page_pattern_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count listing markers and tags containing venue keywords on each page.

    Samples are included for markers that are rare on a page, since they may be left over from an old layout.
    """
    patterns = {
        **LISTING_MARKER_PATTERNS,
        **{f"{keyword}_tags": f"<[^>]*{keyword}[^>]*>" for keyword in TAG_KEYWORDS},
    }
    pattern_matches = (
        record(
            pattern=F.lit(name),
            found=F.regexp_extract_all("html", F.lit(f"(?id){pattern}"), 0),
        )
        for name, pattern in patterns.items()
    )
    is_rare_marker = F.col("pattern").isin(*LISTING_MARKER_PATTERNS) & (
        F.size("found") <= RARE_MATCH_THRESHOLD
    )
    samples = F.slice("found", 1, F.when(is_rare_marker, MAX_SAMPLES).otherwise(0))
    return (
        _read_all_pages(spark, data_dir, out_dir)
        .select("page_id", F.inline(F.array(*pattern_matches)))
        .select(
            "page_id",
            "pattern",
            *alias_columns(
                matches=F.size("found"),
                samples=F.transform(
                    samples, lambda match: preview(match, SAMPLE_LENGTH)
                ),
            ),
        )
    )


def div_class_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count venue-related ``div`` class attributes to help find the selector for a new layout."""
    class_values = F.regexp_extract_all("html", F.lit('<div[^>]*class="([^"]*)"'))
    # Count within each page first to avoid shuffling page IDs.
    page_classes = (
        _read_all_pages(spark, data_dir, out_dir)
        .withColumn("classes", class_values)
        .withColumn("class_value", F.explode(F.array_distinct("classes")))
        .filter(mentions("class_value", "|".join(CLASS_KEYWORDS)))
    )
    return page_classes.groupBy("class_value").agg(
        F.expr(
            "sum(size(classes) - size(array_remove(classes, class_value))) as occurrences"
        ),
        F.count("*").alias("pages"),
    )


def page_marker_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every page: length, listing markers, tag counts, links with coordinates, and sample names."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("html", F.lit(pattern))

    map_queries = F.regexp_extract_all("html", F.lit(rf'{_MAP_URL_PATTERN}\?q=([^"]+)'))
    names = F.regexp_extract_all(
        "html", F.lit("(?s)<h4[^>]*venue-list-item-name[^>]*>.*?<a[^>]*>([^<]+)</a>")
    )
    return _read_all_pages(spark, data_dir, out_dir).select(
        "page_id",
        *alias_columns(
            html_length=F.length("html"),
            has_venue_marker=F.contains("html", F.lit("venue-list-item")),
            has_card_marker=F.contains("html", F.lit("card-listing")),
            div_count=count_matches("<div"),
            link_count=count_matches("<a"),
            heading_count=count_matches("<h[1-6]"),
            coordinate_links=F.size(
                F.filter(map_queries, lambda query: query.contains(","))
            ),
            sample_names=F.slice(names, 1, MAX_SAMPLES),
        ),
    )


def venue_context_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: int = 200,
    after: int = 500,
) -> DataFrame:
    """Extract the markup around the first occurrence of 'venue' on each page to help fix selectors."""
    first_match = F.regexp_extract_all("html", F.lit(r"(?id)\A(?s:.*?)(venue.*?>)"))
    # instr counts code points, whereas regexp_instr counts UTF-16 units.
    pages = (
        _read_all_pages(spark, data_dir, out_dir)
        .withColumn("matched", F.explode(first_match))
        .withColumn("match_start", F.instr("html", F.col("matched")))
    )
    start = F.greatest(F.col("match_start") - before, F.lit(1))
    end = F.col("match_start") + F.length("matched") + after
    return pages.select(
        "page_id",
        "match_start",
        "matched",
        F.substring("html", start, end - start).alias("context"),
    )


def _read_all_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return read_raw_pages(Workspace(spark, data_dir, out_dir)).fillna({"html": ""})
