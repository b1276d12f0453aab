"""Export venue records to files for downstream consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.functions.text import null_if_empty
from gleanery.keys import RUN
from gleanery.operators.ordering import deduplicate_by_id
from gleanery.operators.summaries import summarise_records
from gleanery.session import materialize, materialize_to_parquet
from gleanery.settings import AS_OF
from gleanery.sinks.archive import add_to_archive, read_archive
from gleanery.sinks.city_folders import run_folder_name
from gleanery.sinks.documents import save_results, build_summary_documents
from gleanery.sources.tables import SCRAPED_VENUES, VENUE_PROFILES
from gleanery.workspace import Workspace


def export_venues_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all profiles into a 15-column CSV and return the rows read back from it.

    Empty strings and zeros are written as nulls. Values are not validated or trimmed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    columns = alias_columns(
        id=null_if_empty("venue_id"),
        name=null_if_empty("name"),
        type=null_if_empty("category.kind"),
        rating=F.nullifzero("rating.score"),
        review_count=F.nullifzero("rating.review_count"),
        price_range=F.nullifzero("pricing.price_range"),
        lat=F.nullifzero("location.coordinates.lat"),
        lng=F.nullifzero("location.coordinates.lng"),
        address=null_if_empty("location.street_address"),
        phone=null_if_empty("contact.phone"),
        description=null_if_empty("description"),
        features=null_if_empty(F.array_join("cuisine.features", ", ")),
        is_open=F.expr("hours.current_status <=> 'open_now'"),
        is_top_rated=F.expr("metadata.is_top_rated <=> true"),
        url=null_if_empty("url"),
    )
    return workspace.save(
        "venues_csv", workspace.read(VENUE_PROFILES).select(*columns), "csv"
    )


def export_city_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export each city run as a JSON summary followed by its records, and return the summaries."""
    workspace = Workspace(spark, data_dir, out_dir)
    records_df = materialize_to_parquet(
        deduplicate_by_id(workspace.read(SCRAPED_VENUES), "record_id")
    )
    summaries_df = materialize(summarise_records(records_df, RUN))
    documents_df = build_summary_documents(summaries_df, RUN)
    save_results(
        workspace,
        "city_results",
        documents_df,
        records_df,
        folder=run_folder_name(),
        order=["record_id"],
        as_of=as_of,
    )
    return summaries_df


def write_city_run_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive scraped records by run date and city, and return run, record and venue counts per partition.

    Re-archiving a city and date replaces only that partition. Use ``read_archive`` to read a single partition.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    add_to_archive(workspace, workspace.read(SCRAPED_VENUES))
    aggregates = alias_columns(
        runs=F.count_distinct("run_id"),
        records=F.count("*"),
        venues=F.count_distinct(null_if_empty("venue_id")),
    )
    archived_df = read_archive(workspace, columns=[*RUN, "venue_id"])
    return archived_df.groupBy("city_path", "run_date").agg(*aggregates)
