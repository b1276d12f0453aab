"""Jobs that extract data from venue detail pages. A venue's current page is its latest successfully loaded one."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions import markup, opening_hours
from gleanery.functions.expressions import alias_columns, once
from gleanery.operators import changes, venue_details
from gleanery.sources.pages import read_pages
from gleanery.workspace import Workspace


def venue_detail_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each venue's website, social, ordering and booking links, amenities, accessibility and parking."""
    workspace = Workspace(spark, data_dir, out_dir)
    venues = venue_details.read_newest(
        read_pages(workspace, "venue"),
        name=markup.first_text("page", "h1"),
        **venue_details.contact_and_access("page"),
    )
    venue_id = venue_details.venue_id("url").alias("venue_id")
    return workspace.save(
        "venue_details",
        venues.select(
            "url", venue_id, "name", "links.*", "amenities", "accessibility", "parking"
        ),
    )


def menu_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each venue's current menu items and prices, numbered in menu order."""
    pages = read_pages(Workspace(spark, data_dir, out_dir), "venue")
    items = venue_details.read_newest(pages, menu=venue_details.menu("page")).select(
        "url", F.posexplode("menu").alias("index", "item")
    )
    price = venue_details.menu_price("item.price_text").alias("price")
    return items.select("url", F.expr("index + 1 as item_no"), "item.*", price)


def weekly_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each venue's opening hours per weekday as raw text; other rows in the hours table become notes."""
    pages = read_pages(Workspace(spark, data_dir, out_dir), "venue")
    venue_hours = venue_details.read_newest(
        pages, hours=venue_details.hours_rows("page")
    ).filter("hours is not null")
    return venue_hours.select(
        "url", *alias_columns(**venue_details.hours_by_day("hours"))
    )


def venue_open_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weekday: str = "Friday",
    time: str = "18:00",
    closing_soon_minutes: int = 60,
) -> DataFrame:
    """Return each venue's status (open, closing soon or closed) at a local weekday and time, and when it next changes.

    Overlapping or adjacent periods are merged, including across midnight and the week boundary. Only hours given
    as a start and end time are used, and venues without any are excluded.
    """
    time_match = re.fullmatch(opening_hours.CLOCK_TIME, time)
    if weekday.lower() not in opening_hours.WEEKDAYS or not time_match:
        raise JobError("name an English weekday and a time like 18:00")
    day_index = opening_hours.WEEKDAYS.index(weekday.lower())
    minute_of_week = (
        day_index * opening_hours.DAY_MINUTES
        + 60 * int(time_match[1])
        + int(time_match[2])
    )

    pages = read_pages(Workspace(spark, data_dir, out_dir), "venue")
    venues = venue_details.read_newest(
        pages,
        weekly=opening_hours.parse_opening_periods(venue_details.hours_rows("page")),
    )
    status = once(
        opening_hours.status_at("weekly", minute_of_week, closing_soon_minutes)
    )
    return (
        venues.filter("size(weekly) > 0")
        .withColumn("status", status)
        .select("url", "status.*")
    )


def menu_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect menu items that were added, removed or repriced between consecutive fetches of a venue's page."""
    pages = read_pages(Workspace(spark, data_dir, out_dir), "venue")
    return changes.detect_menu_events(
        venue_details.read_loaded(pages, menu=venue_details.menu("page"))
    )


def venue_page_extras(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract optional venue page content: holiday hours, owner notes, reviews and photos."""

    def extract_image_urls(selector: str) -> Column:
        urls = F.transform(
            markup.select("page", f"{selector} img"),
            lambda image: markup.get_attribute(image, "src"),
        )
        return F.array_compact(urls)

    venues = venue_details.read_newest(
        read_pages(Workspace(spark, data_dir, out_dir), "venue"),
        holiday_hours=markup.first_text("page", ".holiday-hours, .special-hours"),
        owner_info=markup.first_text("page", ".owner-info, .business-info"),
        owner_responses=markup.texts("page", ".owner-response"),
        reviews=markup.texts("page", ".review, .user-review"),
        gallery_images=extract_image_urls(".venue-images, .photo-gallery"),
        menu_images=extract_image_urls(".menu-images, .menu-photos"),
        user_photos=extract_image_urls(".user-photos"),
    )
    return venues.drop("page_id", "fetched_at")
