"""Replay crawler pagination over landed pages.

A crawler reads pages in sequence until it hits a stop condition. Here all pages have already landed, so
the pages it would read are derived per run, from at most ``max_pages`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns, record
from gleanery.keys import RESPONSE_ORDER, RUN
from gleanery.operators.ordering import preceding_rows_window, last_per_key

FULL_PAGE_CARDS = 10
MAX_PAGES = 20


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest response for each page of each run. This also removes duplicates."""
    return last_per_key(responses, [*RUN, "page_number"], RESPONSE_ORDER)


def is_full_page(card_count: Column) -> Column:
    """Check whether a page has enough cards that another page may follow."""
    return card_count >= FULL_PAGE_CARDS


def mark_reached(pages: DataFrame, has_next_page: Column) -> DataFrame:
    """Add ``reached``, which is true if all preceding pages exist and satisfy ``has_next_page``.

    Expects only the latest response per page, within the page limit, which bounds the window size.
    """
    continuation_count = F.count_if(has_next_page).over(
        preceding_rows_window(RUN, ["page_number"])
    )
    return pages.withColumn("reached", continuation_count == F.col("page_number") - 1)


def is_within_page_limit(max_pages: int) -> Column:
    """Check whether the page number is between 1 and ``max_pages``, inclusive."""
    if max_pages < 1:
        raise JobError("the page limit must be at least 1")
    return F.col("page_number").between(1, max_pages)


def audit_pagination(pages: DataFrame, max_pages: int) -> DataFrame:
    """Report each run's progress and stop reason, given its latest pages with ``usable`` and a ``cards`` count."""
    runs = pages.groupBy(*RUN).agg(
        F.count("*").cast("int").alias("pages_landed"),
        F.map_from_entries(
            F.collect_list(
                F.when(
                    is_within_page_limit(max_pages),
                    F.struct("page_number", F.struct("usable", "cards")),
                )
            )
        ).alias("pages"),
    )

    def check_stop_condition(page_number: Column) -> Column:
        page = F.try_element_at("pages", page_number)
        reason = (
            F.when(page_number > max_pages, "page_limit")
            .when(F.isnull(page), "missing_page")
            .when(~page["usable"], "bad_response")
            .when(page["cards"] == 0, "no_cards")
            .when(~is_full_page(page["cards"]), "short_page")
        )
        return F.when(F.isnotnull(reason), record(page=page_number, reason=reason))

    first_stop = F.get(
        F.array_compact(
            F.transform(
                F.sequence(F.lit(1), F.lit(max_pages + 1)), check_stop_condition
            )
        ),
        0,
    )
    pages_read = F.col("stop.page") - F.when(
        F.col("stop.reason") == "short_page", 0
    ).otherwise(1)
    visited_pages = F.map_values(
        F.map_filter("pages", lambda page_number, _: page_number <= pages_read)
    )
    return runs.withColumn("stop", first_stop).select(
        *RUN,
        "pages_landed",
        *alias_columns(
            pages_read=pages_read,
            cards_read=F.aggregate(
                visited_pages, F.lit(0), lambda acc, page: acc + page["cards"]
            ),
            stop_reason="stop.reason",
        ),
    )
