"""Jobs that build the work list and per-city scrape thresholds from the city listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.policies import priority_by_size, size_thresholds
from gleanery.functions.text import preview
from gleanery.keys import RESPONSE_ORDER
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.queue import counts_per_priority
from gleanery.session import materialize
from gleanery.settings import AS_OF
from gleanery.sinks.city_folders import folder_name, write_partitioned
from gleanery.sources.listings import read_listings
from gleanery.sources.responses import read_responses
from gleanery.sources.tables import CITY_TRACKER
from gleanery.workspace import Workspace

SAMPLE_LENGTH = 500
# Format arguments: city, listed venue count, review threshold and venue limit.
REASONING_TEMPLATE = (
    "For %s with %d listings, using threshold of %d reviews and max %d restaurants"
)


def enhance_city_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create a new work list CSV from the city listings, adding status columns and a size-based priority."""
    workspace = Workspace(spark, data_dir, out_dir)
    cities = read_listings(workspace, quarantine=True).withColumns(
        {
            "trigger_status": F.lit("ready"),
            "last_scraped": F.lit(None).cast("timestamp"),
            "scrape_priority": priority_by_size(F.col("entries")),
            "restaurants_found": F.lit(None).cast("int"),
            "last_error": F.lit(None).cast("string"),
            "retry_count": F.lit(0),
            "created_at": F.lit(as_of),
        }
    )
    metrics = {"rows": F.count("*"), **counts_per_priority()}
    work_list = workspace.replace(
        CITY_TRACKER, cities.withColumnRenamed("line_no", "row_no"), report=metrics
    )
    largest_cities = (
        work_list.orderBy(F.desc("entries"), "row_no")
        .select("city", "state", "entries")
        .take(10)
    )
    workspace.report(
        "largest_cities",
        {
            "columns": work_list.columns,
            "cities": [row.asDict() for row in largest_cities],
        },
    )
    return work_list.withColumnRenamed("row_no", "line_no")


def city_threshold_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each listed city's size-based review threshold and venue limit, and attach a listing page sample.

    The output is written as JSON, partitioned by state and sorted by city.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    samples = (
        read_responses(workspace, "page_number = 1")
        .filter("usable")
        .select(
            *RESPONSE_ORDER,
            *alias_columns(
                full_path="city_path", sample=preview("markup", SAMPLE_LENGTH)
            ),
        )
        .groupBy("full_path")
        .agg(F.max_by("sample", F.struct(*RESPONSE_ORDER)).alias("sample"))
    )
    cities = read_listings(workspace).withColumns(size_thresholds(F.col("entries")))
    analyses = materialize(
        skew_safe_join(cities, samples, ["full_path"]).select(
            "line_no",
            "city",
            "state",
            "full_path",
            F.col("entries").alias("total_available"),
            "min_review_threshold",
            "max_restaurants",
            *alias_columns(
                sample_data=fill_null("sample", "No data"),
                reasoning=F.format_string(
                    REASONING_TEMPLATE,
                    "city",
                    "entries",
                    "min_review_threshold",
                    "max_restaurants",
                ),
            ),
        )
    )
    write_partitioned(
        workspace,
        "city_analyses",
        analyses,
        "json",
        ["city", "line_no"],
        state_key=folder_name("state"),
    )
    return analyses
