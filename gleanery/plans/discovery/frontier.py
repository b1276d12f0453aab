"""Crawl frontier discovery from the links in landed pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.operators.joins import flag_existing_keys
from gleanery.operators.reachability import compute_link_depths
from gleanery.session import materialize
from gleanery.settings import COUNTRY_ROOT, SITE_URL, VENUE_ROOT
from gleanery.sources.pages import read_pages
from gleanery.workspace import Workspace

_DIRECTORY_LINK_PATTERN = (
    rf"\A(?:{re.escape(SITE_URL)})?((?:{COUNTRY_ROOT}|{VENUE_ROOT})[^#]*)"
)


def discover_crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_url: str = SITE_URL + COUNTRY_ROOT,
) -> DataFrame:
    """Find all URLs reachable from the country page, and write those not yet landed to a fetch list.

    ``depth`` is the minimum number of links from ``start_url``. Links from all landed copies of a URL are combined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    hrefs = F.transform(
        markup.hrefs("page"),
        lambda href: F.regexp_extract(href, _DIRECTORY_LINK_PATTERN, 1),
    )
    landed_pages = materialize(
        read_pages(workspace)
        .filter("html != ''")
        .select("url", F.array_remove(hrefs, "").alias("hrefs"))
    )
    links = landed_pages.select("url", F.explode("hrefs").alias("href"))
    depths = compute_link_depths(
        links.select(
            "url", F.concat(F.lit(SITE_URL), "href").alias("target")
        ).distinct(),
        start_url,
    )
    frontier = materialize(flag_existing_keys(depths, landed_pages, ["url"], "landed"))
    workspace.save(
        "fetch_list",
        frontier.filter("not landed").drop("landed"),
        report={"urls": F.count("*")},
    )
    return frontier
