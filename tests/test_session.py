"""Tests for the size of the Arrow batches sent to Python workers."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.session import ARROW_BATCH_SETTING, changed_settings, ensure_parallelism

ROWS, ROW_BYTES = 200, 100_000


@pytest.mark.parametrize(
    ("chosen", "limit"), [(False, 2 << 20), (True, 1 << 20)], ids=["default", "chosen"]
)
def test_arrow_batches_of_long_strings_follow_default_or_configured_byte_limit(
    spark, chosen, limit
):
    def count_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    text_df = spark.range(ROWS).select(
        F.lpad(F.col("id").cast("string"), ROW_BYTES, "x").alias("text")
    )
    with changed_settings(spark, {ARROW_BATCH_SETTING: limit}):
        if not chosen:
            spark.conf.unset(ARROW_BATCH_SETTING)
        row_counts = [
            row.rows
            for row in ensure_parallelism(text_df)
            .coalesce(1)
            .mapInArrow(count_batch_rows, "rows long")
            .collect()
        ]
    assert sum(row_counts) == ROWS
    assert abs(max(row_counts) * ROW_BYTES - limit) <= ROW_BYTES
