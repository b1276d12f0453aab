"""Post-write data quality checks for stored tables, since file storage enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true
from gleanery.operators import queue, rules, runs, venue_table
from gleanery.sources.tables import CITY_QUEUE, RESTAURANTS, SCRAPING_LOGS, Table
from gleanery.workspace import Workspace


def audit_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the violations of each constraint in the venue table, the queue and the run log."""
    workspace = Workspace(spark, data_dir, out_dir)
    venue_rules = {
        **venue_table.constraints(),
        **rules.not_null_rules("city_path", "country_code"),
    }
    audits = (
        _audit_table(workspace, RESTAURANTS, venue_rules, unique=["id", "venue_id"]),
        _audit_table(
            workspace, CITY_QUEUE, queue.constraints(), unique=["id", "full_path"]
        ),
        _audit_table(workspace, SCRAPING_LOGS, runs.log_constraints(), unique=["id"]),
    )
    return reduce(DataFrame.union, audits)


def _audit_table(
    workspace: Workspace,
    table: Table,
    constraints: Mapping[str, Column],
    unique: Sequence[str],
) -> DataFrame:
    violation_counts = (
        F.count_if(~is_true(rule)).alias(name)
        for name, rule in {**rules.not_null_rules("id"), **constraints}.items()
    )
    duplicate_counts = (
        (F.count(name) - F.count_distinct(name)).alias(f"unique_{name}")
        for name in unique
    )
    counts = workspace.read(table).agg(
        F.lit(table.name).alias("table_name"), *violation_counts, *duplicate_counts
    )
    return counts.unpivot("table_name", None, "rule", "violations")
