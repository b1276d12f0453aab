"""Jobs that load cities into the work queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.operators import batches, queue, rules
from gleanery.operators.joins import flag_existing_keys
from gleanery.operators.ordering import (
    first_per_key,
    add_global_row_number,
    total,
    add_running_aggregates,
)
from gleanery.session import materialize, materialize_and_measure
from gleanery.settings import AS_OF
from gleanery.sources.listings import read_listings
from gleanery.sources.tables import CITY_QUEUE, CITY_TRACKER
from gleanery.workspace import Workspace

_OUTPUT_COLUMNS = (
    "full_path",
    "state",
    "city",
    "entries",
    "url",
    "trigger_status",
    "scrape_priority",
    "retry_count",
)


def populate_city_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert listed cities that are not yet queued and return the full queue. Existing rows are unchanged."""
    workspace = Workspace(spark, data_dir, out_dir)
    existing_rows = workspace.read(CITY_QUEUE)
    listed_cities, metrics = materialize_and_measure(
        _build_listed_city_rows(workspace, as_of),
        added=F.count_if(~F.col("was_queued")),
        ignored=F.count_if("was_queued"),
        **queue.counts_per_priority(),
    )
    inserted_rows = workspace.append(CITY_QUEUE, listed_cities.filter("not was_queued"))
    workspace.report(CITY_QUEUE.name, metrics)
    return existing_rows.selectExpr(*_OUTPUT_COLUMNS, "false as inserted").union(
        inserted_rows.selectExpr(*_OUTPUT_COLUMNS, "true")
    )


def repopulate_city_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the queue from the city listings, discarding all existing rows and statuses."""
    workspace = Workspace(spark, data_dir, out_dir)
    new_queue = workspace.replace(
        CITY_QUEUE,
        _build_listed_city_rows(workspace, as_of),
        report=queue.counts_per_priority(),
    )
    return new_queue.select(
        *_OUTPUT_COLUMNS, "last_scraped", "error_message", "was_queued"
    )


def queue_batch_insert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 100,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the listings into an empty queue in atomic batches and return a summary of each batch.

    A single duplicate key fails its whole batch, as it would in a database. This shows which rows a bulk
    load of the file drops, compared with :func:`repopulate_city_queue`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    cities = add_global_row_number(queue.keyed(read_listings(workspace)), ["line_no"])
    cities = cities.withColumn(
        "batch_no", batches.batch_no(F.col("position"), batch_size)
    )
    failed_batches = materialize(
        batches.find_failed_batches(
            cities.selectExpr("batch_no", "full_path as key"), batch_size
        )
    )
    workspace.replace(
        CITY_QUEUE,
        queue.build_pending_rows(
            cities.join(failed_batches, "batch_no", "left_anti"), as_of
        ),
    )

    batch_stats = cities.groupBy("batch_no").agg(
        *alias_columns(
            first_line_no=F.min("line_no"),
            last_line_no=F.max("line_no"),
            cities=F.count("*").cast("int"),
        )
    )
    inserted_count = F.expr("if(failed, 0, cities)")
    batch_summary = add_running_aggregates(
        flag_existing_keys(batch_stats, failed_batches, ["batch_no"], "failed"),
        [],
        ["batch_no"],
        before=total(inserted_count),
    )

    metrics = alias_columns(
        inserted=F.sum(inserted_count), failed=F.sum(F.col("cities") - inserted_count)
    )
    workspace.report(CITY_QUEUE.name, batch_summary.agg(*metrics).first().asDict())
    result_columns = alias_columns(
        accepted=~F.col("failed"), inserted_so_far=F.col("before") + inserted_count
    )
    return batch_summary.select(*batch_stats.columns, *result_columns)


def migrate_tracker_to_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the queue from the manually edited work list, quarantining rows that violate queue constraints."""
    workspace = Workspace(spark, data_dir, out_dir)
    defaults = {
        "trigger_status": fill_null(
            F.nullif("trigger_status", F.lit("ready")), "pending"
        ),
        "scrape_priority": fill_null("scrape_priority", "medium"),
        "retry_count": fill_null("retry_count", 0),
        "created_at": fill_null("created_at", as_of),
    }
    validated = rules.apply_rules(
        workspace.read(CITY_TRACKER).withColumns(defaults), queue.constraints()
    )
    validated = materialize(
        rules.check_unique(validated, ["full_path"], "row_no", among=F.col("valid"))
    )

    queue_rows = rules.accepted(validated).withColumns(
        {
            "id": queue.generate_city_id(),
            "error_message": F.col("last_error"),
            "updated_at": F.lit(as_of),
        }
    )
    workspace.quarantine("work_list_rows", rules.filter_invalid(validated))
    workspace.replace(CITY_QUEUE, queue_rows.select(CITY_QUEUE.columns))
    return validated.selectExpr(
        "row_no",
        "full_path",
        "trigger_status",
        "scrape_priority",
        "retry_count",
        "violations",
        "valid as loaded",
    )


def _build_listed_city_rows(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Build a pending queue row from the first listing per key, flagging existing keys in ``was_queued``."""
    deduped_listings = first_per_key(
        queue.keyed(read_listings(workspace, quarantine=True)),
        ["full_path"],
        ["line_no"],
    )
    return flag_existing_keys(
        queue.build_pending_rows(deduped_listings, as_of),
        workspace.read(CITY_QUEUE),
        ["full_path"],
        "was_queued",
    )
