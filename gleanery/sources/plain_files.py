"""Readers for crawled or hand-edited input files: text, CSV, JSON and saved HTML pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.expressions import alias_columns
from gleanery.operators.ordering import add_global_row_number
from gleanery.settings import COUNTRY_ROOT, SITE_URL, VENUE_ROOT
from gleanery.sources import files, tables


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no`` and ``line_text``, numbering lines across all files in path order."""
    lines = spark.read.text(path).select(
        *alias_columns(
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            place=F.monotonically_increasing_id(),
            line_text="value",
        )
    )
    return add_global_row_number(lines, ["file", "split", "place"], "line_no").select(
        "line_no", "line_text"
    )


def read_work_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-edited work list CSV.

    Columns are matched by name, missing columns and unparseable values become null, and rows are numbered
    in file order unless the file has a ``row_no`` column.
    """
    raw_df = spark.read.options(**files.CSV_READ_OPTIONS).csv(path)
    if "row_no" not in raw_df.columns:
        raw_df = raw_df.withColumn("row_no", F.monotonically_increasing_id() + 1)
    columns = [
        (F.col(field.name) if field.name in raw_df.columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(tables.CITY_TRACKER.schema)
    ]
    return raw_df.select(columns)


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read configuration files, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        *alias_columns(file_name="_metadata.file_name", config_json="value")
    )


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a site mirror as raw pages, mapping ``a/b/index.html`` to ``/a/b/`` and ``a/b.html`` to ``/a/b``."""
    root = re.escape(files.find(spark, folder)[0])
    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    href = F.regexp_replace("path", rf"\A{root}|(?:(?<=/)index)?\.html\z", "")
    kind = (
        F.when(href == COUNTRY_ROOT, "country")
        .when(href.rlike(rf"\A{COUNTRY_ROOT}[^/]+/(?:\?|\z)"), "state")
        .when(href.startswith(VENUE_ROOT), "venue")
        .otherwise("city")
    )
    return files_df.select(
        *alias_columns(
            page_id=F.xxhash64("path", "modificationTime"),
            page_kind=kind,
            url=F.concat(F.lit(SITE_URL), href),
            fetched_at="modificationTime",
            html=F.make_valid_utf8(F.col("content").cast("string")),
        )
    )


# Fallback file name and reader for each table, used when the data directory has no Parquet copy of it.
PLAIN_FILE_SOURCES = {
    tables.CITY_LISTING_LINES: ("city_listings.csv", read_lines),
    tables.RUN_LOG_LINES: ("run_log.jsonl", read_lines),
    tables.CITY_TRACKER: ("city_tracker.csv", read_work_list),
    tables.CITY_CONFIG: ("cities.json", read_config_files),
    tables.SITE_PAGES: ("site_pages", read_saved_pages),
}
