"""Extract states and cities from links like ``Name (42)`` on the directory's index pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.expressions import alias_columns, once
from gleanery.functions.paths import site_path, strip_query_string
from gleanery.functions.text import SPACE, strip
from gleanery.keys import PAGE_ORDER
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import last_per_key
from gleanery.settings import COUNTRY_ROOT, SITE_URL

_NAME_AND_COUNT_PATTERN = rf"(?d)\A(.+?){SPACE}*\((\d{{1,9}})\)"


def extract_states(country_pages: DataFrame) -> DataFrame:
    """Return the ``state_path``, ``state``, ``total_entries`` and ``url`` of each linked state."""
    links = _get_latest_links(_extract_links_with_counts(country_pages, depth=1))
    return links.select(
        "state_path", *alias_columns(state="name", total_entries="entries"), "url"
    )


def cities(state_pages: DataFrame, known_states: DataFrame) -> DataFrame:
    """Return one listing per city linked from its own state's pages, for known states only."""
    is_same_state = F.endswith(
        strip_query_string("page_url"), F.concat(F.lit("/"), "state_path", F.lit("/"))
    )
    links = _get_latest_links(
        _extract_links_with_counts(state_pages, depth=2).filter(is_same_state)
    )
    return skew_safe_join(
        links, known_states.select("state_path", "state"), ["state_path"], "inner"
    ).select(
        "state",
        "state_path",
        *alias_columns(
            city="name", city_path=F.substring_index(site_path("href"), "/", -1)
        ),
        "entries",
        site_path("href").alias("full_path"),
        "url",
    )


def _extract_links_with_counts(pages: DataFrame, depth: int) -> DataFrame:
    """Extract links that have a count in their text and point ``depth`` path segments below the country root."""
    href_pattern = (
        rf"\A{re.escape(COUNTRY_ROOT)}([^/]+)/" + "[^/]+/" * (depth - 1) + r"\z"
    )
    links = pages.select(
        *PAGE_ORDER,
        F.col("url").alias("page_url"),
        F.posexplode(markup.select("page", "a[href]")).alias("link_no", "link"),
    ).withColumn("href", once(markup.get_attribute("link", "href")))
    links_at_depth = links.filter(F.rlike("href", F.lit(href_pattern))).withColumn(
        "text", once(markup.text("link"))
    )
    return links_at_depth.filter(
        F.rlike("text", F.lit(_NAME_AND_COUNT_PATTERN))
    ).withColumns(
        {
            "state_path": F.regexp_extract("href", href_pattern, 1),
            "name": strip(F.regexp_extract("text", _NAME_AND_COUNT_PATTERN, 1)),
            "entries": F.regexp_extract("text", _NAME_AND_COUNT_PATTERN, 2).try_cast(
                "int"
            ),
        }
    )


def _get_latest_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by ``href``, keeping the first occurrence on the latest page."""
    projected = links.select(
        "href", "state_path", "name", "entries", *PAGE_ORDER, "link_no"
    )
    latest_links = last_per_key(
        projected, ["href"], [*PAGE_ORDER, F.negative("link_no")]
    )
    return latest_links.withColumn("url", F.concat(F.lit(SITE_URL), "href"))
