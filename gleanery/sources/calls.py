"""Parsers for scraper requests and their result documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import json_values
from gleanery.functions.expressions import is_true, fill_null, record
from gleanery.functions.paths import UNKNOWN
from gleanery.functions.times import seconds_between


def _parse_timestamp(entry: Column, path: str) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no time zone."""
    timestamp_with_zone = F.regexp_replace(
        json_values.string(entry, path), r"(:\d\d:\d\d(?:\.\d+)?)\z", "$1Z"
    )
    return timestamp_with_zone.try_cast("timestamp")


# Maps each field of an entry in a result's ``restaurants`` array to its parser.
ENTRY_FIELDS = {
    "venue_id": json_values.string,
    "name": json_values.string,
    "type": json_values.string,
    "rating": json_values.number,
    "review_count": json_values.integer,
    "address": json_values.string,
    "latitude": json_values.number,
    "longitude": json_values.number,
    "phone": json_values.string,
    "website": json_values.string,
    "cuisine_tags": json_values.strings,
    "price_range": json_values.string,
    "features": json_values.strings,
    "city_path": json_values.string,
    "city_name": json_values.string,
    "state_name": json_values.string,
    "country_code": json_values.string,
    "scraped_at": _parse_timestamp,
    "page_number": json_values.integer,
    "error": json_values.string,
}


def parse_requests(calls: DataFrame) -> DataFrame:
    """Replace ``request_json`` with ``url``, ``full_path``, ``city``, ``state`` and ``has_request``."""
    fields = {
        "has_request": is_true(F.size(json_values.members("_request")) > 0),
        "url": json_values.string("_request", "$.url"),
        "full_path": json_values.string("_request", "$.full_path"),
        "city": fill_null(json_values.string("_request", "$.city"), UNKNOWN),
        "state": fill_null(json_values.string("_request", "$.state"), UNKNOWN),
    }
    parsed_df = json_values.with_parsed_json(calls, "request_json", "_request")
    return parsed_df.withColumns(fields).drop("request_json", "_request")


def parse_results(calls: DataFrame, entry_fields: Sequence[str] = ()) -> DataFrame:
    """Replace ``result_json`` with the call's outcome columns.

    Adds ``succeeded``, ``restaurants_found`` and ``pages_scraped`` (0 on failure), ``error`` (null
    on success) and ``duration_seconds``. If ``entry_fields`` is given, also adds ``entries``, which holds
    those fields for each element of a successful call's ``restaurants`` array.
    """
    succeeded = F.col("succeeded")

    def extract_count(name: str) -> Column:
        candidates = (
            json_values.integer("_result", f"{parent}.{name}")
            for parent in ("$.summary", "$")
        )
        return fill_null(F.when(succeeded, F.coalesce(*candidates)), 0)

    outcome_columns = {
        "restaurants_found": extract_count("total_restaurants"),
        "pages_scraped": extract_count("pages_scraped"),
        "error": F.when(~succeeded, json_values.string("_result", "$.error")),
        "duration_seconds": seconds_between("called_at", "finished_at"),
    }
    if entry_fields:
        outcome_columns["entries"] = F.transform(
            F.when(succeeded, json_values.elements("_result", "$.restaurants")),
            lambda entry: record(
                **{
                    name: ENTRY_FIELDS[name](entry, f"$.{name}")
                    for name in entry_fields
                }
            ),
        )
    return (
        json_values.with_parsed_json(calls, "result_json", "_result")
        .withColumn("succeeded", is_true(json_values.boolean("_result", "$.success")))
        .withColumns(outcome_columns)
        .drop("result_json", "_result")
    )
