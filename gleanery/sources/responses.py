"""Read and parse responses from the paginated listing endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import json_values
from gleanery.functions.expressions import is_true, once
from gleanery.functions.text import preview
from gleanery.session import ensure_parallelism
from gleanery.sources.tables import LISTING_RESPONSES
from gleanery.workspace import Workspace

USABLE = "usable"
SAMPLE_LENGTH = 200


def read_responses(workspace: Workspace, condition: Column | str = "true") -> DataFrame:
    """Read and unwrap the raw responses that match ``condition``, without deduplicating them.

    Callers deduplicate after extracting the fields they need from the markup, so that the markup
    itself isn't shuffled.
    """
    return unwrap_responses(
        ensure_parallelism(workspace.read(LISTING_RESPONSES).filter(condition))
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Parse the JSON envelope, which holds the markup in either ``data.data`` or ``data``.

    Adds ``outcome`` and ``usable``, plus ``shape``, ``markup`` and ``next_page`` for usable responses.
    """
    nested = json_values.string("_body", "$.data.data")
    flat = json_values.string("_body", "$.data")
    parsed_df = json_values.with_parsed_json(responses, "body", "_body").withColumn(
        "_markup", once(F.coalesce(nested, flat))
    )
    outcome = (
        F.when(~is_true(F.col("http_status") == 200), "http_error")
        .when(F.isnull("_body") | ~json_values.is_json_object("body"), "bad_json")
        .when(~json_values.boolean("_body", "$.success"), "not_success")
        .when(F.col("_markup") != "", USABLE)
        .otherwise("no_markup")
    )
    is_usable = F.col("outcome") == USABLE
    return (
        parsed_df.withColumn("outcome", outcome)
        .withColumns(
            {
                "usable": is_usable,
                "shape": F.when(
                    is_usable, F.when(F.isnull(flat), "nested").otherwise("flat")
                ),
                "markup": F.when(is_usable, F.col("_markup")),
                "next_page": F.when(
                    is_usable, json_values.integer("_body", "$.data.paginated.next")
                ),
            }
        )
        .drop("_body", "_markup")
    )


def failure_reason() -> Column:
    """Return an unwrapped response's error message, worded to identify its error class, or null if it is usable."""
    outcome = F.col("outcome")
    status = F.col("http_status")
    return (
        F.when(status == 429, "RateLimitError: HTTP status 429")
        .when(
            outcome == "http_error",
            F.format_string("NetworkError: HTTP status %s", status),
        )
        .when(outcome == "bad_json", "ParseError: the response is not a JSON object")
        .when(outcome == "not_success", "The listing endpoint reported a failure")
        .when(outcome == "no_markup", "ParseError: the response holds no markup")
    )


def failure_sample() -> Column:
    """Return the truncated response body for the quarantine record, or null if the response is usable."""
    return F.when(~F.col("usable"), preview("body", SAMPLE_LENGTH))
