"""Jobs that extract the site's state and city hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import hierarchy
from gleanery.operators.ordering import add_global_row_number
from gleanery.sources.listings import LISTINGS_OUTPUT
from gleanery.sources.pages import read_pages
from gleanery.workspace import Workspace


def harvest_city_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the city listings CSV from landed country and state pages, sorted by descending entry count.

    States and cities are deduplicated by keeping the link from the latest page. Later jobs with the same
    ``out_dir`` read this file instead of the input listings file.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    listings = hierarchy.cities(
        read_pages(workspace, "state"),
        hierarchy.extract_states(read_pages(workspace, "country")),
    )
    totals = {"cities": F.count("*"), "entries": F.sum("entries")}
    return workspace.save(
        LISTINGS_OUTPUT,
        listings.orderBy(F.desc("entries"), "full_path"),
        "csv",
        report=totals,
    )


def state_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the states linked from the country page by venue count."""
    states = hierarchy.extract_states(
        read_pages(Workspace(spark, data_dir, out_dir), "country")
    )
    return add_global_row_number(
        states, [F.desc("total_entries"), "state_path"]
    ).withColumn("position", F.expr("int(position)"))
