"""Layout-independent extraction of HTML lists and tables from all raw pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.page_items import items_and_cells
from gleanery.sources.pages import read_all_pages
from gleanery.workspace import Workspace


def list_items_and_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every list item and table cell from the original and redesigned pages, as a browser would parse them."""
    return items_and_cells(
        read_all_pages(Workspace(spark, data_dir, out_dir)), ["source", "page_id"]
    )
