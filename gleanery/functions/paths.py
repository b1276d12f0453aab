"""Build and convert the three identifiers of a city: URL, path and queue key."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import quote, urlencode

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, fill_null
from gleanery.functions.text import (
    null_if_empty,
    percent_encode,
    replace_literal,
    title_case,
)
from gleanery.settings import LISTING_ENDPOINT, SITE_URL

UNKNOWN = "Unknown"


def site_path(url: ColumnLike) -> Column:
    """Strip the site prefix and any leading or trailing slashes from a URL."""
    return F.btrim(F.regexp_replace(url, rf"\A{re.escape(SITE_URL)}", ""), F.lit("/"))


def strip_query_string(url: ColumnLike) -> Column:
    """Return the part of the URL before the first ``?``."""
    return F.substring_index(url, "?", 1)


def city_path(url: ColumnLike) -> Column:
    """Normalise a city's URL, path or pipe-delimited path to its canonical path."""
    return site_path(replace_literal(url, "|", "/"))


def to_pipe_delimited_path(path: ColumnLike) -> Column:
    """Convert a path to the pipe-delimited format that the listing endpoint expects."""
    return replace_literal(path, "/", "|")


def segments(url: ColumnLike) -> Column:
    """Split a city's URL or path into its non-empty path segments."""
    return F.array_remove(F.split(site_path(url), "[/|]"), "")


def place_names(url: ColumnLike) -> dict[str, Column]:
    """Derive a readable ``city_name`` and ``state_name``. Path depth varies, so segments are indexed from the end."""
    parts = segments(url)
    return {
        name: fill_null(
            title_case(
                replace_literal(F.try_element_at(parts, F.lit(index)), "_", " ")
            ),
            UNKNOWN,
        )
        for name, index in (("city_name", -1), ("state_name", -2))
    }


def queue_key(city_segment: ColumnLike, state: ColumnLike) -> Column:
    """Build a city's queue key, including the state to distinguish cities with the same name."""
    return F.concat(city_segment, F.lit("_"), replace_literal(F.lower(state), " ", "_"))


def listing_request_url(
    path: ColumnLike, page: Column, filters: Mapping[str, str] | None = None
) -> Column:
    """Build the request URL for one page of a city's listing."""
    query_params = [F.when(page > 1, F.concat(F.lit("page="), page))]
    if filters:
        query_params.append(F.lit(urlencode(filters, quote_via=quote)))
    base_url = F.concat(
        F.lit(LISTING_ENDPOINT), percent_encode(to_pipe_delimited_path(path))
    )
    return F.concat_ws("?", base_url, null_if_empty(F.concat_ws("&", *query_params)))
