"""Column expressions for cleaning and deriving venue fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, is_true
from gleanery.functions.text import NUMBER, SPACE, extract, mentions, strip
from gleanery.settings import SITE_HOST, VENUE_ROOT

# Image widths served by the site, in pixels.
IMAGE_WIDTHS = {"thumbnail": 150, "medium": 500, "large": 1024}
MAX_PRICE_LEVEL = 4


def first_link_containing(links: Column, *substrings: str) -> Column:
    """Return the first link that contains any of the substrings."""
    return F.get(F.filter(links, lambda link: contains_any(link, substrings)), 0)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive)."""
    return F.rlike(
        text, F.lit("|".join(rf"\Q{substring}\E" for substring in substrings))
    )


def extract_phone_number(links: Column) -> Column:
    """Extract the phone number from the first ``tel:`` link."""
    return F.substr(
        F.get(F.filter(links, lambda link: F.startswith(link, F.lit("tel:"))), 0),
        F.lit(5),
    )


def map_coordinates(
    url: Column, after: Sequence[str] = ("q=",), signs: str = "-"
) -> dict[str, Column]:
    """Extract ``latitude`` and ``longitude`` from a map link, or nulls if there is no match.

    ``after`` lists regex patterns for the prefix of the coordinate pair, in order of preference.
    """
    prefix_pattern = "|".join(f".*?{prefix}" for prefix in after)
    pattern = rf"(?s)\A(?:{prefix_pattern})([{signs}]?{NUMBER}),([{signs}]?{NUMBER})"
    return {
        "latitude": extract(url, pattern, 1).try_cast("double"),
        "longitude": extract(url, pattern, 2).try_cast("double"),
    }


def are_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and within bounds."""
    return is_true(latitude.between(-90, 90) & longitude.between(-180, 180))


def has_coordinates() -> Column:
    """Check whether the ``latitude`` and ``longitude`` columns are both non-null. Zero counts as present."""
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def price_text(level: Column, otherwise: str = "$") -> Column:
    """Format a price level from 1 to 4 as dollar signs."""
    return F.when(
        level.between(1, MAX_PRICE_LEVEL), F.repeat(F.lit("$"), level)
    ).otherwise(otherwise)


def split_tags(text: ColumnLike) -> Column:
    """Split comma-separated text into an array of trimmed, non-empty tags. The result is never null."""
    return F.array_remove(
        F.transform(F.split(F.coalesce(text, F.lit("")), ","), strip), ""
    )


def slug(name: ColumnLike, venue_id: ColumnLike) -> Column:
    """Build a URL-safe slug from the name, appending the venue id for uniqueness."""
    clean_name = F.regexp_replace(F.lower(name), rf"[^a-z0-9{SPACE}-]", "")
    return F.concat(
        F.regexp_replace(clean_name, rf"[{SPACE}-]+", "-"), F.lit("-"), venue_id
    )


def clean_phone(phone: ColumnLike) -> Column:
    """Remove everything except digits, whitespace and ``+-()`` from a phone number, then trim it."""
    return strip(F.regexp_replace(phone, rf"[^\d{SPACE}+()-]", ""))


def resized_image(url: ColumnLike, size: str) -> Column:
    """Rewrite an image URL for the given size. The first numeric directory in the path is the width."""
    return F.regexp_replace(url, r"(?s)\A(.*?)/\d+/", f"$1/{IMAGE_WIDTHS[size]}/")


def is_venue_url(url: ColumnLike) -> Column:
    """Check whether the URL looks like a venue page URL."""
    return is_true(
        F.contains(url, F.lit(SITE_HOST + VENUE_ROOT)) & (F.length(url) > 30)
    )


def vegan_category(label: ColumnLike) -> Column:
    """Map a free-text label to a diet category, or null if none matches."""
    return (
        F.when(mentions(label, "vegan") & ~mentions(label, "friendly"), "vegan")
        .when(mentions(label, "vegetarian"), "vegetarian")
        .when(mentions(label, "veg-friendly|vegan-friendly"), "veg-friendly")
    )
