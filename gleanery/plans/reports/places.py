"""Venue statistics and rankings by city and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.numbers import decimal_mean
from gleanery.functions.paths import city_path
from gleanery.functions.policies import SIZE_TIERS, size_thresholds
from gleanery.functions.venues import has_coordinates
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import first_per_key, top, top_n_per_key
from gleanery.operators.summaries import summarise_profiles
from gleanery.sources.config import read_config
from gleanery.sources.tables import CITY_QUEUE, RESTAURANTS, VENUE_PROFILES
from gleanery.workspace import Workspace


def top_cities_by_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, limit: int = 20
) -> DataFrame:
    """Return the top cities by stored venue count, grouping by ``city_path`` without normalising it."""
    venues = Workspace(spark, data_dir, out_dir).read(RESTAURANTS)
    venue_counts = venues.groupBy("city_path").agg(
        F.count("*").alias("restaurant_count")
    )
    return top(venue_counts, [F.desc("restaurant_count"), "city_path"], limit).select(
        "position", *venue_counts.columns
    )


def city_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_venues: int = 10,
) -> DataFrame:
    """Summarise diets, ratings, reviews, contact coverage and top cuisine for cities with at least ``min_venues`` venues.

    Unrated venues are stored with a rating of 0, so the mean is computed both with and without them.
    """
    venues = Workspace(spark, data_dir, out_dir).read(RESTAURANTS)
    city_keys = ["state_name", "city_name"]
    city_stats = venues.groupBy(*city_keys).agg(
        *alias_columns(
            venues=F.count("*"),
            vegan_share=F.expr("count_if(type = 'vegan') / count(*)"),
            avg_rating_all=decimal_mean(F.col("rating")),
            avg_rating_rated=decimal_mean(F.nullifzero("rating")),
            reviews=fill_null(F.sum("review_count"), 0),
            with_coordinates=F.count_if(has_coordinates()),
            with_phone=F.expr("count_if(phone != '')"),
        )
    )
    tags = venues.select(
        *city_keys, F.explode(F.array_distinct("cuisine_tags")).alias("top_cuisine")
    )
    tag_counts = (
        tags.filter("top_cuisine != ''").groupBy(*city_keys, "top_cuisine").count()
    )
    top_cuisines = first_per_key(
        tag_counts, city_keys, [F.negative("count"), "top_cuisine"]
    ).drop("count")
    return city_stats.filter(F.col("venues") >= min_venues).join(
        top_cuisines, city_keys, "left"
    )


def region_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate stored venues by configured region. Unmatched venues are grouped under a null region."""
    workspace = Workspace(spark, data_dir, out_dir)
    config = read_config(workspace)
    region_lookup = (
        config.regions()
        .join(config.cities(), "city", "left")
        .select("region", city_path("url").alias("path"))
    )
    nonzero_rating = F.nullifzero("rating")
    agg_exprs = alias_columns(
        venues=F.count("*"),
        vegan=F.expr("count_if(type = 'vegan')"),
        points=F.sum(nonzero_rating),
        rated=F.count(nonzero_rating),
    )
    city_stats = (
        workspace.read(RESTAURANTS)
        .groupBy(city_path("city_path").alias("path"))
        .agg(*agg_exprs)
    )
    return (
        city_stats.join(region_lookup.distinct(), "path", "full")
        .groupBy("region")
        .agg(
            *alias_columns(
                cities_with_venues=F.count("venues"),
                venues=fill_null(F.sum("venues"), 0),
                vegan_venues=fill_null(F.sum("vegan"), 0),
                avg_rating=F.try_divide(F.sum("points").cast("double"), F.sum("rated")),
            )
        )
    )


def select_city_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each queued city's top-rated venues, using the review threshold and venue limit of its size tier.

    Venues are ranked once per size tier before the join with the queue, so only each city's top N
    rows are shuffled, regardless of its size.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    thresholds, limits = zip(*SIZE_TIERS)
    candidates = (
        workspace.read(RESTAURANTS)
        .select(
            city_path("city_path").alias("path"),
            "venue_id",
            "name",
            "rating",
            "review_count",
        )
        .withColumn("min_review_threshold", F.explode(F.lit(list(thresholds))))
        .filter("review_count >= min_review_threshold")
    )
    join_keys = ["path", "min_review_threshold"]
    top_venues = top_n_per_key(
        candidates,
        join_keys,
        [F.desc_nulls_last("rating"), F.desc("review_count"), "venue_id"],
        max(limits),
    )
    queue_columns = alias_columns(
        queue_id="id", path=city_path("url"), **size_thresholds(F.col("entries"))
    )
    return (
        skew_safe_join(
            workspace.read(CITY_QUEUE).select(*queue_columns),
            top_venues,
            join_keys,
            "inner",
        )
        .filter("position <= max_restaurants")
        .select("queue_id", "position", "venue_id", "name", "rating", "review_count")
    )


def venue_profile_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each city's venues from their latest profiles: types, prices, rating, badges and coverage."""
    return summarise_profiles(Workspace(spark, data_dir, out_dir).read(VENUE_PROFILES))
