"""Table definitions and schemas for the scraping pipeline."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a ``key`` are maintained by jobs and start empty; the rest are raw inputs.

    Rows are bucketed by ``key`` or, if set, by ``looked_up_by``, whose value must never change for a given key.
    Values with the same ``neighbourhood`` result share a bucket, and ``bucket_rows`` overrides the default bucket size.
    """

    name: str
    schema: str
    key: str | None = None
    file_format: str = "parquet"
    looked_up_by: str | None = None
    neighbourhood: Callable[[Column], Column] | None = None
    bucket_rows: int | None = None

    @property
    def lookup(self) -> str:
        """The name of the bucketing column."""
        return self.looked_up_by or self.key or self.columns[0]

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


LISTING_RESPONSES = Table(
    "listing_responses",
    """response_id bigint, run_id bigint, city_path string, page_number int, fetched_at timestamp,
    http_status int, body string""",
)

SITE_PAGES = Table(
    "site_pages",
    "page_id bigint, page_kind string, url string, fetched_at timestamp, html string",
)

REDESIGNED_PAGES = Table(
    "redesigned_pages", "page_id bigint, url string, fetched_at timestamp, html string"
)

SCRAPED_VENUES = Table(
    "scraped_venues",
    """record_id bigint, run_id bigint, venue_id string, name string, type string, rating double,
    review_count int, address string, latitude double, longitude double, phone string, website string,
    cuisine_tags array<string>, price_range string, features array<string>, city_path string,
    city_name string, state_name string, country_code string, scraped_at timestamp, page_number int""",
)

SCRAPE_CALLS = Table(
    "scrape_calls",
    "call_id bigint, called_at timestamp, finished_at timestamp, request_json string, result_json string",
)

_IMAGE_TYPE = "struct<url: string, alt_text: string>"

VENUE_PROFILES = Table(
    "venue_profiles",
    f"""profile_id bigint, venue_id string, name string, url string, description string,
    category struct<kind: string, label: string>,
    location struct<street_address: string, city: string, state: string, zip_code: string,
        coordinates: struct<lat: double, lng: double>>,
    rating struct<score: double, review_count: int>,
    cuisine struct<tags: array<string>, features: array<string>>,
    hours struct<current_status: string, status_text: string>,
    pricing struct<price_range: int>,
    contact struct<phone: string, website: string, email: string>,
    media struct<primary_image: {_IMAGE_TYPE}, additional_images: array<{_IMAGE_TYPE}>>,
    metadata struct<is_top_rated: boolean, is_new: boolean, is_partner: boolean, operational_status: string>,
    scraped_at timestamp""",
)

CITY_LISTING_LINES = Table("city_listing_lines", "line_no bigint, line_text string")

CITY_CONFIG = Table("city_config", "file_name string, config_json string")

RESTAURANTS = Table(
    "restaurants",
    """id string, venue_id string, name string, type string, rating decimal(2,1), review_count int,
    address string, latitude decimal(10,8), longitude decimal(11,8), phone string, website string,
    cuisine_tags array<string>, price_range string, features array<string>, city_path string,
    city_name string, state_name string, country_code string, scraped_at timestamp, page_number int,
    created_at timestamp, updated_at timestamp""",
    key="venue_id",
)

CITY_QUEUE = Table(
    "city_queue",
    """id string, state string, city string, entries int, full_path string, url string,
    trigger_status string, last_scraped timestamp, scrape_priority string, error_message string,
    retry_count int, created_at timestamp, updated_at timestamp""",
    key="id",
    looked_up_by="full_path",
)

CITY_TRACKER = Table(
    "city_tracker",
    """row_no bigint, state string, state_path string, city string, city_path string, entries int,
    full_path string, url string, trigger_status string, last_scraped timestamp, scrape_priority string,
    restaurants_found int, last_error string, retry_count int, created_at timestamp""",
    key="row_no",
    file_format="csv",
)

SCRAPING_LOGS = Table(
    "scraping_logs",
    """id string, city_path string, city_name string, state_name string, status string,
    restaurants_found int, pages_scraped int, error_message string, started_at timestamp,
    completed_at timestamp, duration_seconds int, workflow_id string, created_at timestamp""",
    key="id",
)

RUN_LOG_LINES = Table(
    "run_log_lines", "line_no bigint, line_text string", key="line_no"
)

ALL_TABLES = (
    LISTING_RESPONSES,
    SITE_PAGES,
    SCRAPED_VENUES,
    SCRAPE_CALLS,
    VENUE_PROFILES,
    CITY_LISTING_LINES,
    CITY_CONFIG,
    RESTAURANTS,
    CITY_QUEUE,
    CITY_TRACKER,
    SCRAPING_LOGS,
    RUN_LOG_LINES,
)
