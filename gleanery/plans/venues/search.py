"""Proximity search over stored venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, record
from gleanery.functions.venues import are_valid_coordinates
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.nearby import COORDINATE_COLUMNS, find_nearest_sites
from gleanery.operators.ordering import last_per_key
from gleanery.session import materialize
from gleanery.sources.tables import RESTAURANTS
from gleanery.workspace import Workspace


def nearest_vegan_venues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 5,
    within_m: int = 10_000,
) -> DataFrame:
    """Find each venue's nearest fully vegan venues within a great-circle distance, excluding the venue itself.

    Ties are broken by the smaller ID. Venues whose coordinates are missing, out of bounds or (0, 0) are excluded.
    """
    stored_df = (
        Workspace(spark, data_dir, out_dir)
        .read(RESTAURANTS)
        .select("venue_id", "id", "name", "type", *COORDINATE_COLUMNS)
    )
    has_valid_location = are_valid_coordinates(
        *map(F.col, COORDINATE_COLUMNS)
    ) & F.expr("latitude != 0 or longitude != 0")
    venues_df = materialize(
        last_per_key(stored_df, ["venue_id"], ["id"]).filter(has_valid_location)
    )
    vegan_df = venues_df.filter("type = 'vegan'").select(
        *COORDINATE_COLUMNS,
        record(near_venue_id="venue_id", near_name="name").alias("site"),
    )

    # Fetch one extra candidate because a venue may match itself.
    ranked_sites = F.sort_array(
        F.collect_list(F.struct("position", "site", "distance_m"))
    ).alias("nearest")
    candidates_df = (
        find_nearest_sites(venues_df, vegan_df, count + 1, within_m)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(ranked_sites)
    )
    neighbours = F.slice(
        F.filter(
            "nearest",
            lambda candidate: candidate.site.near_venue_id != F.col("venue_id"),
        ),
        1,
        count,
    )
    neighbours_df = skew_safe_join(
        venues_df, candidates_df, COORDINATE_COLUMNS, "inner"
    ).select("venue_id", F.posexplode(neighbours).alias("index", "near"))
    return neighbours_df.select(
        "venue_id",
        *alias_columns(position=F.col("index") + 1),
        "near.site.*",
        "near.distance_m",
    )
