"""Backfill the venue table in date-based batches with bounded disk usage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery import retention
from gleanery.errors import JobError
from gleanery.functions.times import utc_date
from gleanery.keys import RECORD_ORDER
from gleanery.operators import rules, venue_table
from gleanery.operators.ordering import last_per_key
from gleanery.ownership import Run
from gleanery.session import (
    PARTITIONS_SETTING,
    changed_settings,
    create_empty_df,
    materialize_to_parquet,
)
from gleanery.settings import AS_OF, SCRAPE_START_DATE
from gleanery.sources.buckets import BUCKET_ROWS, MOST_BUCKETS
from gleanery.sources.tables import RESTAURANTS, SCRAPED_VENUES
from gleanery.workspace import Workspace

_OUTPUT_COLUMNS = (
    "version",
    "venue_id",
    "name",
    "type",
    "rating",
    "price_range",
    "city_path",
    "scraped_at",
)


def expire_table_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = SCRAPE_START_DATE,
    days_per_load: int = 3,
    loads: int = 10,
    keep: int = retention.RETAINED_VERSIONS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Back up the venue table, upsert scraped records in date-based batches, and expire old versions after each load.

    Records before the date range go into the first load, and records after it into the last. The backup (version 0)
    and the latest ``keep`` versions are retained, read back and returned. Deleted versions are listed in a report.
    Each version's files are clustered by venue, so a load shuffles only its own records and not the table.
    """
    if min(days_per_load, loads, keep) < 1:
        raise JobError("days per load, loads and kept versions must be at least 1")
    workspace = Workspace(spark, data_dir, out_dir)
    expired = []
    dataset = workspace.dataset(RESTAURANTS.name)
    period = F.floor(
        F.date_diff(utc_date("scraped_at"), F.lit(first_day)) / days_per_load
    )
    valid_df = rules.accepted(
        rules.apply_rules(workspace.read(SCRAPED_VENUES), venue_table.constraints())
    )
    batched_df = valid_df.withColumn(
        "load", F.greatest(F.lit(0), F.least(period, F.lit(loads - 1)))
    )

    with Run(spark) as run:
        latest_df = last_per_key(batched_df, ["load", "venue_id"], RECORD_ORDER)
        observation = Observation()
        observed_df = latest_df.observe(
            observation, F.approx_count_distinct("venue_id").alias("venues")
        )
        updates_df = materialize_to_parquet(observed_df, partition_by=["load"])
        initial_df = workspace.read(RESTAURANTS)
        num_shards = _choose_shard_count(
            spark, initial_df.count() + observation.get["venues"]
        )
        venues_df = last_per_key(initial_df, ["venue_id"], ["id"]).repartition(
            num_shards, "venue_id"
        )
        # Match the partition count to the shard count so the deduplication shuffle also clusters the rows.
        with changed_settings(spark, {PARTITIONS_SETTING: num_shards}):
            backup, stored_df = dataset.write_clustered(
                venues_df, "venue_id", num_shards
            )
        for load in range(loads):
            merged_df = venue_table.upsert(
                stored_df, updates_df.filter(F.col("load") == load), as_of
            )
            _, stored_df = dataset.write_clustered(
                merged_df.select(RESTAURANTS.columns), "venue_id", num_shards
            )
            expired += retention.clean_up(
                workspace, run, [RESTAURANTS.name], keep=keep, backups=[backup.number]
            )
    workspace.report("expired_versions", retention.summarise_expired(expired))

    retained_df = create_empty_df(spark, f"{RESTAURANTS.schema}, version int")
    for version in (version for version in dataset.versions() if version >= backup):
        version_df = dataset.load([version], RESTAURANTS.schema)
        retained_df = retained_df.union(
            version_df.withColumn("version", F.lit(version.number - backup.number))
        )
    return retained_df.select(*_OUTPUT_COLUMNS)


def _choose_shard_count(spark: SparkSession, venue_count: int) -> int:
    """Return a shard count high enough to use all cores and merge each shard in memory, up to ``MOST_BUCKETS``."""
    return min(
        max(-(-venue_count // BUCKET_ROWS), spark.sparkContext.defaultParallelism),
        MOST_BUCKETS,
    )
