"""Write JSON Lines results, with one directory per city or run holding a header document followed by its records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.sinks.city_folders import range_partition_and_sort
from gleanery.sources.files import JSON_OPTIONS
from gleanery.workspace import Workspace

FORMAT_VERSION = "2.0.0"


def build_metadata_columns(as_of: datetime) -> dict[str, Column]:
    """Return a document's generation timestamp and format version columns."""
    return {"generated_at": F.lit(as_of), "version": F.lit(FORMAT_VERSION)}


def build_summary_documents(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a summary document for each non-empty group from its metrics, which must include ``total_restaurants``."""
    summary = F.struct(*(name for name in summaries_df.columns if name not in keys))
    return summaries_df.select(
        *keys,
        *alias_columns(success=F.lit(True), count="total_restaurants", summary=summary),
    )


def save_results(
    workspace: Workspace,
    name: str,
    documents: DataFrame,
    records: DataFrame,
    *,
    folder: Column,
    order: Sequence[str],
    as_of: datetime,
) -> None:
    """Write one result per ``folder``: its document with metadata on the first line, followed by its sorted records.

    The layout is the same at any size. No row or task has to hold an entire result; large results span
    multiple files, which should be read in file name order.
    """
    headers_df = documents.withColumns(build_metadata_columns(as_of)).select(
        *alias_columns(result=folder, document=F.struct("*"))
    )
    bodies_df = records.select(*alias_columns(result=folder, record=F.struct("*")))
    combined_df = headers_df.unionByName(bodies_df, allowMissingColumns=True)
    sorted_df = range_partition_and_sort(
        combined_df,
        "result",
        *(F.asc_nulls_first(f"record.{column}") for column in order),
    )
    json_line = F.coalesce(
        F.to_json("document", JSON_OPTIONS), F.to_json("record", JSON_OPTIONS)
    )
    workspace.dataset(name, "text").write_folders(
        sorted_df.select("result", json_line.alias("line")), ["result"]
    )
