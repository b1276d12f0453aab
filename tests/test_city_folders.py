"""Tests for how per-city output rows are partitioned across write tasks."""

from collections import Counter

from pyspark.sql import functions as F

from gleanery.session import PARTITIONS_SETTING, changed_settings
from gleanery.sinks.city_folders import range_partition_and_sort

ROWS, TASKS = 800, 8


def test_skewed_cities_produce_balanced_sorted_partitions(spark):
    skewed_df = spark.range(ROWS).withColumn(
        "city", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    with changed_settings(spark, {PARTITIONS_SETTING: TASKS}):
        rows = (
            range_partition_and_sort(skewed_df, "city", "id")
            .select("city", "id", F.spark_partition_id())
            .collect()
        )
    rows_per_partition = Counter(partition_id for *_, partition_id in rows)
    assert len(rows) == ROWS and rows == sorted(rows)
    assert (
        len(rows_per_partition) == TASKS
        and max(rows_per_partition.values()) <= 2 * ROWS / TASKS
    )
