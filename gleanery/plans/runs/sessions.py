"""Jobs that load the city configuration and build scrape sessions from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns
from gleanery.functions.venues import split_tags
from gleanery.keys import CALL_ORDER
from gleanery.operators.batches import batch_no
from gleanery.session import materialize
from gleanery.settings import AS_OF, CUSTOM_CITIES
from gleanery.sinks.documents import save_results
from gleanery.sources.calls import parse_requests, parse_results
from gleanery.sources.config import read_config
from gleanery.sources.tables import SCRAPE_CALLS
from gleanery.workspace import Workspace

MODES = ("test", "priority", "all", "custom")


def load_city_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the city configuration as a table with regions and mode flags, and report cities without a URL."""
    workspace = Workspace(spark, data_dir, out_dir)
    config = read_config(workspace)
    cities = materialize(
        config.cities()
        .unionByName(config.regions(), allowMissingColumns=True)
        .unionByName(config.listed(), allowMissingColumns=True)
        .filter("city is not null")
        .groupBy("city")
        .agg(
            F.max("url").alias("url"),
            F.sort_array(F.collect_set("region")).alias("regions"),
            *(
                F.expr(f"count_if(mode = '{mode}') > 0 as is_{mode}")
                for mode in ("priority", "test", "all")
            ),
        )
    )
    workspace.save(
        "reports/names_without_url", cities.filter("url is null").select("city"), "json"
    )
    return cities.filter("is_all").drop("is_all")


def config_scrape_session(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modes: Sequence[str] = MODES,
    cities: str = CUSTOM_CITIES,
    batch_size: int = 3,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Assign each mode's cities to batches and join each city to the outcome of its latest scrape call.

    The modes are the configured test and priority lists, all configured cities, and the custom,
    comma-separated ``cities``. Writes one session document per mode with its totals and results.
    """
    if unknown_modes := set(modes) - set(MODES):
        raise JobError(
            f"unknown mode {', '.join(sorted(unknown_modes))}; choose from {', '.join(MODES)}"
        )
    workspace = Workspace(spark, data_dir, out_dir)
    config = read_config(workspace)
    # Window partitions stay small: they only hold the city names from one configuration file.
    running_url_count = F.count("url").over(Window.partitionBy("mode").orderBy("place"))
    selected_cities = (
        config.listed(custom=split_tags(F.lit(cities)))
        .filter(F.col("mode").isin(*modes))
        .join(config.cities(), "city", "left")
        .withColumn(
            "batch_no",
            F.when(
                F.isnotnull("url"), batch_no(running_url_count, batch_size).cast("int")
            ),
        )
    )

    calls = parse_requests(workspace.read(SCRAPE_CALLS)).join(
        config.cities(), "url", "left_semi"
    )
    latest_result = F.max_by(
        F.struct("succeeded", "restaurants_found", "error"), F.struct(*CALL_ORDER)
    )
    latest_calls = (
        parse_results(calls).groupBy("url").agg(latest_result.alias("result"))
    )
    outcome = (
        F.when(F.isnull("url"), "unknown")
        .when(F.isnull("result"), "not_run")
        .when(F.col("result.succeeded"), "succeeded")
        .otherwise("failed")
    )
    city_results = materialize(
        selected_cities.join(latest_calls, "url", "left").withColumn("outcome", outcome)
    )

    documents = city_results.groupBy("mode").agg(
        *alias_columns(
            batch_size=F.lit(batch_size),
            total_cities=F.count("*"),
            successful_cities=F.expr("count_if(outcome = 'succeeded')"),
            failed_cities=F.expr("count_if(outcome = 'failed')"),
        )
    )
    save_results(
        workspace,
        "sessions",
        documents,
        city_results,
        folder=F.col("mode"),
        order=["place"],
        as_of=as_of,
    )
    return city_results.select("mode", "city", "url", "batch_no", "outcome")
