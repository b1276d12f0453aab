"""Jobs that process scraper calls. Calls delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.functions.paths import to_pipe_delimited_path, site_path
from gleanery.functions.text import null_if_empty
from gleanery.operators import runs
from gleanery.session import materialize, ensure_parallelism
from gleanery.sinks.routing import write_routed
from gleanery.sources.calls import parse_requests, parse_results
from gleanery.sources.tables import SCRAPE_CALLS, SCRAPING_LOGS
from gleanery.workspace import Workspace

_VENUE_FIELDS = ("venue_id", "name", "type", "rating", "review_count", "cuisine_tags")


def validate_scrape_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each scrape request, filling in default names and deriving a missing path from the URL."""
    requests = parse_requests(Workspace(spark, data_dir, out_dir).read(SCRAPE_CALLS))
    path = F.coalesce(
        null_if_empty("full_path"), to_pipe_delimited_path(site_path("url"))
    )
    error = (
        F.when(~F.col("has_request"), "No JSON data provided")
        .when(fill_null("url", "") == "", "Missing required parameter: url")
        .when(path == "", "Could not extract city path from URL")
    )
    is_valid = F.isnull("error")
    fields = {
        "url": F.col("url"),
        "city_path": path,
        "city_name": F.col("city"),
        "state_name": F.col("state"),
    }
    return (
        requests.select("call_id", "has_request", "url", "full_path", "city", "state")
        .distinct()
        .withColumn("error", error)
        .select(
            "call_id",
            is_valid.alias("accepted"),
            "error",
            *(F.when(is_valid, value).alias(name) for name, value in fields.items()),
        )
    )


def load_run_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten result documents into venue rows with their city, and route failures to a separate error output.

    ``kind`` is 'venue', 'bad_entry' for an entry that reports an error, or 'failed_call'.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calls = _parse_calls(workspace.read(SCRAPE_CALLS), *_VENUE_FIELDS, "error")
    entries = calls.select("*", F.posexplode_outer("entries").alias("index", "entry"))
    is_valid = F.isnull("entry.error")
    rows = entries.filter("not succeeded or index is not null").select(
        "call_id",
        *alias_columns(
            entry_no=F.expr("coalesce(index + 1, 0)"),
            kind=F.when(~F.col("succeeded"), "failed_call")
            .when(is_valid, "venue")
            .otherwise("bad_entry"),
            city="city",
            state="state",
            **{
                name: F.when(is_valid, F.col(f"entry.{name}")) for name in _VENUE_FIELDS
            },
            error=F.coalesce("entry.error", "error"),
        ),
    )
    return write_routed(
        workspace, "run_results", rows, "kind = 'venue'", ("venues", "errors")
    )


def append_scraping_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each call's start and end rows to the run log if not already present, and return the new rows.

    Row IDs are derived deterministically from the call, so reruns are idempotent. Calls without a city key are
    quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calls = materialize(_parse_calls(workspace.read(SCRAPE_CALLS)))
    workspace.quarantine("calls", calls.filter("full_path is null or full_path = ''"))
    log_rows = runs.build_log_rows(
        calls.filter("full_path != ''").withColumn(
            "workflow_id", F.expr("string(call_id)")
        )
    )
    inserted_rows = workspace.append(
        SCRAPING_LOGS, log_rows.join(workspace.read(SCRAPING_LOGS), "id", "left_anti")
    )
    return inserted_rows.selectExpr(
        "bigint(workflow_id) as call_id",
        "status",
        "city_path",
        "city_name",
        "state_name",
        "restaurants_found",
        "pages_scraped",
        "error_message",
        "started_at",
        "completed_at",
        "duration_seconds",
    )


def run_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a success or failure message for each finished call and write it to an outbox. Nothing is sent."""
    workspace = Workspace(spark, data_dir, out_dir)
    finished_calls = _parse_calls(
        workspace.read(SCRAPE_CALLS).filter("finished_at is not null")
    )
    messages = finished_calls.withColumns(runs.build_notification()).select(
        "call_id",
        "succeeded",
        "headline",
        "restaurants_found",
        "pages_scraped",
        "duration_seconds",
        "error",
        "message",
    )
    return write_routed(
        workspace, "call_outbox", messages, "succeeded", ("success", "failure")
    )


def _parse_calls(calls: DataFrame, *entry_fields: str) -> DataFrame:
    return parse_results(
        parse_requests(ensure_parallelism(calls)), entry_fields
    ).dropDuplicates(["call_id"])
