"""Jobs that rank and search the city listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.text import mentions
from gleanery.operators.ordering import first_per_key, top
from gleanery.operators.patterns import validate_patterns
from gleanery.settings import SEARCH_TERM
from gleanery.sources.listings import LISTING_FIELDS, read_listings
from gleanery.workspace import Workspace


def top_states_by_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Return the top states by venue count, with the file's grand totals on each row."""
    state_rollup = (
        read_listings(Workspace(spark, data_dir, out_dir))
        .rollup("state")
        .agg(F.count("*").alias("cities"), F.sum("entries").alias("entries"))
    )
    # The grand total row has a null state and always sorts first.
    ranked = top(
        state_rollup, [F.desc("entries"), F.asc_nulls_first("state")], limit + 1
    )
    rank_window = Window.orderBy("position")
    return (
        ranked.withColumns(
            {
                f"all_{name}": F.first(name).over(rank_window)
                for name in ("cities", "entries")
            }
        )
        .filter("state is not null")
        .selectExpr(
            "position - 1 as position",
            "state",
            "cities",
            "entries",
            "all_cities",
            "all_entries",
        )
    )


def city_priority_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, limit: int = 20
) -> DataFrame:
    """Rank the top cities for scraping by entry count. Duplicate cities keep only their first line."""
    columns = ("city", "state", "full_path", "entries")
    listings = read_listings(Workspace(spark, data_dir, out_dir)).select(
        "line_no", *columns
    )
    top_cities = top(
        first_per_key(listings, ["full_path"], ["line_no"]),
        [F.desc("entries"), "line_no"],
        limit,
    )
    return top_cities.select("position", *columns)


def find_city_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: str = SEARCH_TERM,
) -> DataFrame:
    """Search city names with a case-insensitive regex, and flag rows where the term also matches literally.

    Also reports the file's columns, first rows and row count, to help verify that the right file was read.
    """
    validate_patterns(spark, [term])
    workspace = Workspace(spark, data_dir, out_dir)
    listings = read_listings(workspace)
    first_rows = [row.asDict() for row in listings.orderBy("line_no").take(5)]
    workspace.report(
        "listings_file",
        {"columns": LISTING_FIELDS, "first_rows": first_rows, "rows": listings.count()},
    )
    matches = listings.filter(mentions("city", term)).withColumn(
        "literal_match", mentions("city", term, literal=True)
    )
    return matches.select(
        "line_no", "city", "state", "entries", "city_path", "url", "literal_match"
    )
