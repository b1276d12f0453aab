"""Read and write the archive of scraped records, partitioned by run date and city."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.times import utc_date
from gleanery.keys import RUN
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import deduplicate_by_id
from gleanery.session import (
    PARTITIONS_SETTING,
    materialize_and_measure,
    create_empty_df,
)
from gleanery.sinks.city_folders import folder_name, write_partitioned
from gleanery.sources import files, small_files
from gleanery.sources.tables import SCRAPED_VENUES
from gleanery.workspace import Workspace

ARCHIVE = "venue_archive"

_VERSION_AND_DATE_PATTERN = r"/(\d+)\.full/run_date=([^/]+)/city=[^/]+/[^/]+\z"
# The maximum fraction of a task's rows that may be duplicates of a single record.
_MAX_DUPLICATE_RATIO = 0.25


def add_to_archive(workspace: Workspace, records_df: DataFrame) -> None:
    """Deduplicate and archive records, superseding the city and date partitions present in the input.

    The run date comes from the run's earliest record, so a run that crosses midnight stays in one partition.
    A single shuffle both partitions and deduplicates the records. They are deduplicated beforehand only if
    duplicates of one record would cause enough skew to overload a task.
    """
    runs_df, duplicate_ratio = _get_run_dates_and_duplicate_ratio(records_df)
    if (
        duplicate_ratio * int(workspace.spark.conf.get(PARTITIONS_SETTING))
        > _MAX_DUPLICATE_RATIO
    ):
        records_df = deduplicate_by_id(records_df, "record_id")

    # Only runs that cross midnight or have null timestamps need a lookup; otherwise the record date is the run date.
    run_dates_df = broadcast_if_small(
        runs_df.filter("last_date > run_date or has_undated").select(*RUN, "run_date")
    )
    record_date = F.when(
        F.isnotnull("run_id") & F.isnotnull("city_path"), utc_date("scraped_at")
    )
    dated_df = skew_safe_join(records_df, run_dates_df, RUN).select(
        *records_df.columns,
        *alias_columns(run_date=F.coalesce("run_date", record_date)),
    )
    partition_columns = {
        "run_date": F.col("run_date"),
        "city": folder_name("city_path"),
    }
    write_partitioned(
        workspace,
        ARCHIVE,
        dated_df,
        "parquet",
        ["record_id"],
        drop_copies=True,
        **partition_columns,
    )


def read_archive(
    workspace: Workspace,
    city_path: str | None = None,
    run_date: date | None = None,
    *,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the archive's current records with their ``run_date``, pruning partitions by city or date if given.

    Reads across cities are dominated by opening small files, and benefit from selecting only the required ``columns``.
    """
    spark, versions, columns = (
        workspace.spark,
        workspace.versions(ARCHIVE),
        columns or SCRAPED_VENUES.columns,
    )
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCRAPED_VENUES.schema)
            if field.name in {*columns, *RUN}
        ]
    )
    partition_glob = f"run_date={run_date or '*'}"
    if city_path is not None:
        partition_glob += (
            f"/city={spark.range(1).select(folder_name(F.lit(city_path))).first()[0]}"
        )
    partition_paths = [
        path
        for version in versions
        for path in files.find(spark, f"{version.path}/{partition_glob}")
    ]
    if not partition_paths:
        return create_empty_df(spark, f"{SCRAPED_VENUES.schema}, run_date date").select(
            *columns, "run_date"
        )

    if city_path is None:
        records_df = small_files.read(spark, partition_paths, schema)
    else:
        records_df = files.read_trees(spark, partition_paths, schema.toDDL()).select(
            "*", "_metadata.file_path"
        )
    version, partition_date = (
        F.regexp_extract("file_path", _VERSION_AND_DATE_PATTERN, group)
        for group in (1, 2)
    )
    records_df = records_df.withColumns(
        {"run_date": partition_date.cast("date"), "version": version.cast("long")}
    )
    if len(versions) > 1:
        latest_versions_df = records_df.groupBy("city_path", "run_date").agg(
            F.max("version").alias("version")
        )
        records_df = skew_safe_join(
            records_df, latest_versions_df, latest_versions_df.columns, "left_semi"
        )
    return records_df.select(*columns, "run_date")


def _get_run_dates_and_duplicate_ratio(
    records_df: DataFrame,
) -> tuple[DataFrame, float]:
    """Return each run's dates and the estimated fraction of rows with the most frequent record ID, in one scan."""
    observation = Observation()
    top_count = F.expr("get(approx_top_k(record_id, 1), 0).count")
    date_aggregates = alias_columns(
        run_date=utc_date(F.min("scraped_at")),
        last_date=utc_date(F.max("scraped_at")),
        has_undated=F.bool_or(F.isnull("scraped_at")),
    )
    observed_df = records_df.observe(
        observation, *alias_columns(copies=fill_null(top_count, 0), rows=F.count("*"))
    )
    runs_df, metrics = materialize_and_measure(
        observed_df.groupBy(*RUN).agg(*date_aggregates), runs=F.count("*")
    )
    # Adaptive query execution eliminates an empty shuffle, along with any metrics observed upstream of it.
    return runs_df, (
        observation.get["copies"] / observation.get["rows"] if metrics["runs"] else 0.0
    )
