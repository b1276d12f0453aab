"""Constraints and upsert logic for the venue table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import place_names
from gleanery.functions.text import null_if_empty, stable_uuid
from gleanery.operators import rules

# Allowed values for type and price_range.
VENUE_TYPES = ("vegan", "vegetarian", "veg-options", "veg-friendly")
PRICE_RANGES = ("$", "$$", "$$$", "$$$$")
# Precision and scale of the decimal columns.
DECIMALS = {"rating": (2, 1), "latitude": (10, 8), "longitude": (11, 8)}
# Default values that replace nulls on write.
DEFAULTS = {"review_count": 0, "country_code": "US", "page_number": 1}

# Scraped venue attributes: all stored columns except the keys and audit timestamps.
VENUE_DATA_COLUMNS = (
    "name",
    "type",
    "rating",
    "review_count",
    "address",
    "latitude",
    "longitude",
    "phone",
    "website",
    "cuisine_tags",
    "price_range",
    "features",
    "city_path",
    "city_name",
    "state_name",
    "country_code",
    "scraped_at",
    "page_number",
)


def constraints() -> dict[str, Column]:
    """Return the validation rules a flat record must pass to be stored."""
    decimal_rules = {
        name: rules.allow_null(F.col(name), _fits_decimal(name)) for name in DECIMALS
    }
    return {
        "venue_id": F.col("venue_id") != "",
        **rules.not_null_rules("name"),
        "type": F.col("type").isin(*VENUE_TYPES),
        **decimal_rules,
        "price_range": fill_null("price_range", "").isin("", *PRICE_RANGES),
        **rules.not_null_rules("city_name", "state_name"),
    }


def validate_cards(cards: DataFrame) -> DataFrame:
    """Convert extracted cards to flat records and validate them.

    A coordinate that would overflow its decimal type is set to null rather than failing validation.
    """
    coordinates = {
        name: F.when(_fits_decimal(name), F.col(name))
        for name in ("latitude", "longitude")
    }
    records = cards.withColumns(
        {
            **coordinates,
            **place_names("city_path"),
            "country_code": F.lit(DEFAULTS["country_code"]),
        }
    )
    return rules.apply_rules(records, constraints())


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    as_of: datetime,
    *,
    changes_only: bool = False,
) -> DataFrame:
    """Upsert valid records, one per venue, into the existing rows and return the merged table.

    ``action`` is 'inserted', 'updated' or 'kept'. Existing venues retain ``id`` and ``created_at``, and
    ``updated_at`` changes only if a value differs. ``changes_only`` excludes the 'kept' rows.
    """
    target = existing.select(
        "venue_id",
        "id",
        "created_at",
        "updated_at",
        F.struct(*VENUE_DATA_COLUMNS).alias("old"),
    )
    source = _to_storage_schema(incoming).select(
        "venue_id", F.struct(*VENUE_DATA_COLUMNS).alias("new")
    )
    data = F.coalesce("new", "old")
    is_new = F.isnull("old")
    now = F.lit(as_of)
    merged = target.join(
        source, "venue_id", "right" if changes_only else "full"
    ).withColumns(
        {
            "id": F.coalesce("id", _generate_row_id()),
            "data": data,
            "created_at": F.when(is_new, now).otherwise(F.col("created_at")),
            "updated_at": F.when(
                F.equal_null(data, "old"), F.col("updated_at")
            ).otherwise(now),
            "action": F.when(is_new, "inserted")
            .when(F.isnull("new"), "kept")
            .otherwise("updated"),
        }
    )
    return merged.select(
        "id", "venue_id", "data.*", "created_at", "updated_at", "action"
    )


def build_new_venue_rows(
    existing: DataFrame, incoming: DataFrame, as_of: datetime
) -> DataFrame:
    """Build rows for venues not yet in the table. Expects valid records, one per venue."""
    new_venues = _to_storage_schema(
        incoming.join(existing.select("venue_id"), "venue_id", "left_anti")
    )
    return new_venues.select(
        _generate_row_id().alias("id"),
        "venue_id",
        *VENUE_DATA_COLUMNS,
        *alias_columns(created_at=F.lit(as_of), updated_at=F.lit(as_of)),
    )


def counts_per_action() -> dict[str, Column]:
    """Return aggregate expressions that count rows per upsert action."""
    return {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated", "kept")
    }


def _to_storage_schema(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            **{
                name: F.col(name).cast(DecimalType(*precision_scale))
                for name, precision_scale in DECIMALS.items()
            },
            **{name: fill_null(name, default) for name, default in DEFAULTS.items()},
            "price_range": null_if_empty("price_range"),
        }
    )


def _fits_decimal(name: str) -> Column:
    """Check whether a double, rounded half up, fits its decimal column. Much cheaper than attempting the cast."""
    precision, scale = DECIMALS[name]
    return F.abs(name) < (10 ** (precision + 1) - 5) / 10 ** (scale + 1)


def _generate_row_id() -> Column:
    return stable_uuid("restaurants", "venue_id")
