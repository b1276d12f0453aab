"""Register tables as temporary views for ad hoc SQL."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery.errors import MissingTableError
from gleanery.plans.reports.monitoring import scraping_dashboard
from gleanery.settings import AS_OF
from gleanery.sources.tables import ALL_TABLES
from gleanery.workspace import Workspace


def sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statement: str,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run a Spark SQL query over the current tables and the view ``scraping_dashboard``."""
    workspace = Workspace(spark, data_dir, out_dir)
    for table in ALL_TABLES:
        with suppress(MissingTableError):
            workspace.read(table).createOrReplaceTempView(table.name)
    scraping_dashboard(spark, data_dir, out_dir, as_of=as_of)
    return spark.sql(statement)
