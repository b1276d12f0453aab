"""SQL's ``UPDATE ... SET ... WHERE`` for DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(rows: DataFrame, condition: Column, **values: object) -> DataFrame:
    """Set columns to constants or expressions where ``condition`` is true. Expressions use the pre-update values."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
