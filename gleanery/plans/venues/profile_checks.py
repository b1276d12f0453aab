"""Data quality checks and derived fields for nested venue profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import venues
from gleanery.functions.expressions import matching_labels, alias_columns
from gleanery.operators import profiles, rules
from gleanery.sinks.routing import write_routed
from gleanery.sources.tables import VENUE_PROFILES
from gleanery.workspace import Workspace


def validate_venue_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each profile's violations, write valid and quarantined profiles separately, and report counts per rule."""
    workspace = Workspace(spark, data_dir, out_dir)
    profile_rules = profiles.rules()
    checked_df = rules.apply_rules(workspace.read(VENUE_PROFILES), profile_rules)
    written_df = write_routed(
        workspace,
        "checked_profiles",
        checked_df,
        report=rules.counts_per_rule(profile_rules),
    )
    return written_df.select("profile_id", "violations", "valid")


def completeness_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_percent: int = 60,
) -> DataFrame:
    """Score each profile's completeness, and write publishable and withheld profiles separately."""
    workspace = Workspace(spark, data_dir, out_dir)
    scored_df = profiles.with_completeness(workspace.read(VENUE_PROFILES), min_percent)
    written_df = write_routed(
        workspace, "gated_profiles", scored_df, "passed", ("passed", "held_back")
    )
    return written_df.select("profile_id", *profiles.TIERS, "completeness", "passed")


def detail_page_targets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_score: float = 4.0,
) -> DataFrame:
    """Select incomplete venues for detail page scraping if they lack essential fields or are highly rated."""
    missing_fields = matching_labels(
        {name: ~is_present for name, is_present in profiles.present_fields().items()}
    )
    latest_df = profiles.newest(
        Workspace(spark, data_dir, out_dir).read(VENUE_PROFILES),
        "url",
        *alias_columns(score="rating.score", missing=missing_fields),
    )
    _, essential_fields = profiles.TIERS["essential"]
    reason = F.when(
        F.arrays_overlap("missing", F.lit(list(essential_fields))), "missing_essential"
    ).when((F.size("missing") > 0) & (F.col("score") >= min_score), "high_rating")
    return latest_df.select(
        "venue_id", "url", "score", reason.alias("reason"), "missing"
    ).filter("reason is not null")


def normalize_profile_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each profile's slug, cleaned phone, resized image URLs and price text; validate its URL and coordinates."""
    image_urls = {
        f"{size}_url": venues.resized_image("media.primary_image.url", size)
        for size in venues.IMAGE_WIDTHS
    }
    derived_columns = alias_columns(
        slug=venues.slug("name", "venue_id"),
        phone=venues.clean_phone("contact.phone"),
        **image_urls,
        price_text=venues.price_text(F.col("pricing.price_range")),
        is_venue_url=venues.is_venue_url("url"),
        coordinates_ok=profiles.located(),
    )
    return (
        Workspace(spark, data_dir, out_dir)
        .read(VENUE_PROFILES)
        .select("profile_id", *derived_columns)
    )


def classify_vegan_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each profile's diet category and vegan flags from its free-text label."""
    profiles_df = Workspace(spark, data_dir, out_dir).read(VENUE_PROFILES)
    return profiles_df.withColumn(
        "vegan_category", venues.vegan_category("category.label")
    ).selectExpr(
        "profile_id",
        "vegan_category",
        "vegan_category is not null as has_vegan_options",
        "vegan_category <=> 'vegan' as is_fully_vegan",
    )
