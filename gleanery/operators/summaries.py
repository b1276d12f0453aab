"""Aggregate summaries of venue records, including counts per label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null, record
from gleanery.functions.venues import has_coordinates, price_text
from gleanery.operators import profiles
from gleanery.operators.venue_table import PRICE_RANGES


def summarise_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute record, page, type and coordinate counts per key, plus the mean rating including zeros."""
    by_type = records.groupBy(*keys, "type").agg(
        *alias_columns(
            venues=F.count("*"),
            last_page=F.max("page_number"),
            rating_sum=F.sum("rating"),
            ratings=F.count("rating"),
            located=F.count_if(has_coordinates()),
        )
    )
    return by_type.groupBy(*keys).agg(
        *alias_columns(
            total_restaurants=F.sum("venues"),
            pages_scraped=F.max("last_page"),
            types=_collect_label_counts("type"),
            avg_rating=F.try_divide(F.sum("rating_sum"), F.sum("ratings")),
            restaurants_with_coordinates=F.sum("located"),
        )
    )


def summarise_profiles(all_profiles: DataFrame) -> DataFrame:
    """Aggregate each venue's latest profile by city. The mean rating excludes unrated venues."""
    flags = {
        "top_rated": F.col("metadata.is_top_rated"),
        "with_coordinates": F.isnotnull("location.coordinates"),
        "with_phone": F.expr("contact.phone != ''"),
        "open_now": F.expr("hours.current_status = 'open_now'"),
    }
    price_labels = (*PRICE_RANGES, "Unknown")
    venues = profiles.newest(
        all_profiles,
        *alias_columns(
            state="location.state",
            city="location.city",
            label=fill_null("category.kind", "unknown"),
            price=price_text(F.col("pricing.price_range"), otherwise="Unknown"),
            score=F.nullifzero("rating.score"),
            **flags,
        ),
    )
    by_type = venues.groupBy("state", "city", "label").agg(
        *alias_columns(
            venues=F.count("*"),
            score_sum=F.sum("score"),
            scores=F.count("score"),
            **{name: F.count_if(name) for name in flags},
            **{label: F.count_if(F.col("price") == label) for label in price_labels},
        )
    )
    by_price = F.array(
        *(record(label=F.lit(label), venues=F.sum(label)) for label in price_labels)
    )
    return by_type.groupBy("state", "city").agg(
        *alias_columns(
            total_venues=F.sum("venues"),
            by_type=_collect_label_counts("label"),
            by_price=F.filter(by_price, lambda entry: entry["venues"] > 0),
            avg_rating=F.try_divide(F.sum("score_sum"), F.sum("scores")),
            **{name: F.sum(name) for name in flags},
        )
    )


def _collect_label_counts(label_column: str) -> Column:
    """Collect pre-aggregated counts into a sorted array with one entry per non-null label."""
    return F.sort_array(
        F.collect_list(
            F.when(F.isnotnull(label_column), F.struct(label_column, "venues"))
        )
    )
