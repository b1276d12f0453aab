"""Parse and deduplicate the JSON Lines run log of the file-based workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import json_values
from gleanery.functions.expressions import is_true, once
from gleanery.functions.times import parse_iso_utc
from gleanery.session import materialize, ensure_parallelism
from gleanery.workspace import Workspace


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and the validity flag ``sound``, true for JSON lines with a timestamp and a city path.

    A value of the wrong type becomes null without invalidating the line. Only invalid lines keep ``line_text``.
    """
    fields = {
        "logged_at": parse_iso_utc(F.col("_time")),
        "city": json_values.string("_line", "$.city"),
        "state": json_values.string("_line", "$.state"),
        "full_path": json_values.string("_line", "$.full_path"),
        "success": is_true(json_values.boolean("_line", "$.success")),
        "restaurants_found": json_values.integer("_line", "$.restaurants_found"),
        "pages_scraped": json_values.integer("_line", "$.pages_scraped"),
        "error": json_values.string("_line", "$.error"),
    }
    return (
        json_values.with_parsed_json(lines, "line_text", "_line")
        .withColumn("_time", once(json_values.string("_line", "$.timestamp")))
        .withColumns(fields)
        .withColumn("sound", F.isnotnull("logged_at") & F.isnotnull("full_path"))
        .withColumn("line_text", F.expr("if(sound, null, line_text)"))
        .drop("_line", "_time")
    )


def with_digest(lines: DataFrame) -> DataFrame:
    """Add ``digest``, a SHA-256 content hash that identifies a line regardless of its position."""
    return lines.withColumn("digest", F.unhex(F.sha2("line_text", 256)))


def deduplicate_events(
    workspace: Workspace, lines: DataFrame, tag: str = ""
) -> DataFrame:
    """Return the outcomes from valid log lines and quarantine the invalid lines.

    Identical lines are deduplicated by ``digest``, keeping the lowest ``line_no``.
    """
    outcome_columns = (
        "full_path",
        "logged_at",
        "success",
        "restaurants_found",
        "error",
    )
    parsed_df = materialize(
        parse_log_lines(with_digest(ensure_parallelism(lines))).drop(
            "city", "state", "pages_scraped"
        )
    )
    workspace.quarantine(
        "log_lines",
        parsed_df.filter("not sound").select("line_no", "line_text"),
        tag=tag,
    )
    return (
        parsed_df.filter("sound")
        .groupBy("digest", *outcome_columns)
        .agg(F.min("line_no").alias("line_no"))
    )
