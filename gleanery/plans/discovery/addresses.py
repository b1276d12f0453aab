"""Jobs that derive city paths, names and request URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import markup, paths
from gleanery.functions.expressions import let, alias_columns, fill_null
from gleanery.functions.text import mentions, null_if_empty
from gleanery.operators.joins import flag_existing_keys
from gleanery.operators.pagination import FULL_PAGE_CARDS, MAX_PAGES
from gleanery.settings import CONTINENT
from gleanery.sources.pages import read_pages
from gleanery.sources.tables import CITY_QUEUE, LISTING_RESPONSES
from gleanery.workspace import Workspace

_QUOTED_PATH_PATTERN = rf"""["']([^"']*{CONTINENT}[^"']*)["']"""


def resolve_city_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each city page's listing path from its breadcrumb and scripts, falling back to its URL.

    The city path used by the listing endpoint can differ from the one in the page URL.
    """

    def get_breadcrumb_path(breadcrumb: Column) -> Column:
        return F.when(
            F.isnotnull(breadcrumb),
            F.coalesce(
                null_if_empty(markup.get_attribute(breadcrumb, "data-path")), "url_path"
            ),
        )

    pages = read_pages(Workspace(spark, data_dir, out_dir), "city").withColumn(
        "url_path", paths.site_path("url")
    )
    breadcrumb_path = let(
        F.try_element_at(markup.select("page", ".breadcrumb li"), F.lit(-1)),
        get_breadcrumb_path,
    )
    candidate_paths = F.transform(
        markup.extract_scripts("page")["content"],
        lambda script: F.when(
            mentions(script, "path"), F.regexp_extract(script, _QUOTED_PATH_PATTERN, 1)
        ),
    )
    script_path = F.coalesce(
        F.get(F.filter(candidate_paths, lambda path: path.contains("/")), 0), "url_path"
    )
    return pages.select(
        "page_id",
        "url_path",
        *alias_columns(
            breadcrumb_path=breadcrumb_path,
            script_path=paths.to_pipe_delimited_path(script_path),
        ),
    )


def city_names_from_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each queued city's canonical path and display names from its URL, regardless of path depth."""
    queue = (
        Workspace(spark, data_dir, out_dir)
        .read(CITY_QUEUE)
        .withColumn("segments", paths.segments("url"))
    )
    return queue.select(
        "id",
        *alias_columns(
            path=F.array_join("segments", "/"),
            pipe_path=F.array_join("segments", "|"),
            top_region=fill_null(F.get("segments", 0), "unknown"),
            **paths.place_names("url"),
        ),
    )


def listing_request_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    filters: Mapping[str, str] | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Build the request URL for every expected page of each queued city, and flag those that have landed.

    ``filters`` are added as extra query parameters.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    expected_pages = F.greatest(
        F.lit(1), F.least(F.ceil(F.col("entries") / FULL_PAGE_CARDS), F.lit(max_pages))
    ).cast("int")
    requests = (
        workspace.read(CITY_QUEUE)
        .select(
            "id",
            *alias_columns(
                page_number=F.explode(F.sequence(F.lit(1), expected_pages)),
                path=paths.city_path("url"),
            ),
        )
        .withColumn(
            "request_url",
            paths.listing_request_url("path", F.col("page_number"), filters),
        )
    )
    responses = workspace.read(LISTING_RESPONSES).withColumnRenamed("city_path", "path")
    return flag_existing_keys(
        requests, responses, ["path", "page_number"], "landed"
    ).select(*requests.columns, "landed")
