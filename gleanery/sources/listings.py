"""Reader for the city listings file, which lists every city in the site's directory with its venue count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import fill_null
from gleanery.functions.text import is_full_match
from gleanery.sources.files import CSV_DIALECT
from gleanery.sources.plain_files import read_lines
from gleanery.sources.tables import CITY_LISTING_LINES
from gleanery.workspace import Workspace

LISTINGS_OUTPUT = "city_listings"
LISTING_FIELDS = (
    "state",
    "state_path",
    "city",
    "city_path",
    "entries",
    "full_path",
    "url",
)

_CSV_FIELD_PATTERN = '(?>"(?:[^"]+|"")*+"[^,]*|[^,]*)'


def read_listings(workspace: Workspace, *, quarantine: bool = False) -> DataFrame:
    """Read the valid rows of the workspace's latest listings output, falling back to the input listings file."""
    versions = workspace.versions(LISTINGS_OUTPUT)
    lines = (
        read_lines(workspace.spark, versions[-1].path)
        if versions
        else workspace.read(CITY_LISTING_LINES)
    )
    parsed_df = parse_listing_lines(lines)
    if quarantine:
        workspace.quarantine(
            "listing_lines",
            parsed_df.filter("fault is not null").select(
                "line_no", "line_text", "fault"
            ),
        )
    return parsed_df.filter("fault is null").select("line_no", *LISTING_FIELDS)


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Add the untrimmed CSV fields and ``fault``, the validation error (null for a valid line).

    A valid line has exactly seven non-empty fields, with one to nine digits in ``entries``.
    """
    # Check the field count first, because a line with thousands of fields would crash the CSV parser.
    has_all_fields = is_full_match(
        "line_text", ",".join([_CSV_FIELD_PATTERN] * len(LISTING_FIELDS))
    )
    schema = ", ".join(f"{name} string" for name in LISTING_FIELDS)
    parsed_struct = F.when(
        has_all_fields,
        F.from_csv("line_text", schema, {**CSV_DIALECT, "header": "false"}),
    )
    # A generator runs the parser once per line, whereas a projection would be inlined into each filter.
    parsed_df = lines.select("*", F.inline(F.array(parsed_struct)))
    validation_error = (
        F.when(~has_all_fields, "field_count")
        .when(
            F.array_contains(
                F.array(*(fill_null(name, "") for name in LISTING_FIELDS)), ""
            ),
            "empty_field",
        )
        .when(~is_full_match("entries", r"\d{1,9}"), "entries")
    )
    return parsed_df.withColumns(
        {"fault": validation_error, "entries": F.col("entries").try_cast("int")}
    )
