"""DataFrame helpers and Spark session settings for tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_dicts

# Disable shuffle partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def frame(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from a sequence of dictionaries."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], values: Sequence[object]
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = frame(spark, [{"value": value} for value in values])
    return [
        row["result"]
        for row in collect_dicts(
            input_df.select(column_fn(F.col("value")).alias("result"))
        )
    ]


def column(rows: DataFrame | Sequence[dict], name: str) -> list:
    """Return the sorted values of a column."""
    return sorted(
        row[name]
        for row in (collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
    )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plans of its queries, including writes and checkpoints."""

    def get_recent_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(80)
        )
        return {
            query.executionId(): query
            for query in map(executions.apply, range(executions.size()))
        }

    previous_max_id = max(get_recent_executions(), default=-1)
    action()
    return [
        query.physicalPlanDescription()
        for execution_id, query in get_recent_executions().items()
        if execution_id > previous_max_id
    ]
