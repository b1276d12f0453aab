"""Route rows to one of two output partitions in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.workspace import Metrics, Workspace


def write_routed(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    condition: str = "valid",
    routes: tuple[str, str] = ("valid", "quarantined"),
    report: Metrics | None = None,
) -> DataFrame:
    """Write rows that match ``condition`` to the first ``route=`` partition and all other rows to the second."""
    routed_df = df.withColumn(
        "route", F.when(F.expr(condition), routes[0]).otherwise(routes[1])
    )
    return workspace.save(name, routed_df, partition_by=["route"], report=report).drop(
        "route"
    )
