"""Readers for the site's raw HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.expressions import once
from gleanery.session import ensure_parallelism
from gleanery.sources.tables import REDESIGNED_PAGES, SITE_PAGES
from gleanery.workspace import Workspace


def read_raw_pages(workspace: Workspace, *kinds: str) -> DataFrame:
    """Read raw pages of the given kinds (country, state, city, venue), or all pages by default."""
    pages = workspace.read(SITE_PAGES)
    return ensure_parallelism(
        pages.filter(F.col("page_kind").isin(*kinds)) if kinds else pages
    )


def read_pages(workspace: Workspace, *kinds: str) -> DataFrame:
    """Like :func:`read_raw_pages`, but add a ``page`` column with the markup preprocessed for searching."""
    return read_raw_pages(workspace, *kinds).withColumn(
        "page", once(markup.document("html"))
    )


def read_all_pages(workspace: Workspace) -> DataFrame:
    """Read ``page_id`` and ``html`` for site pages and any redesigned pages, with the table name as ``source``."""
    site_df, redesigned_df = (
        workspace.read(table, missing_ok=is_optional).select(
            F.lit(table.name).alias("source"), "page_id", "html"
        )
        for table, is_optional in ((SITE_PAGES, False), (REDESIGNED_PAGES, True))
    )
    return site_df.union(redesigned_df)
