"""Percentages, rates and means that avoid division-by-zero errors on empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import fill_null


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return F.try_divide(numerator * 100, denominator)


def rounded_percent(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the percentage rounded half up using decimal arithmetic, or null if the denominator is zero."""
    return F.try_divide((numerator * 100).cast("decimal(20,0)"), denominator).cast(
        f"decimal({places + 3},{places})"
    )


def success_rate(successes: Column, attempts: Column) -> Column:
    """Return the percentage of attempts that succeeded, or 0 if there were no attempts."""
    return fill_null(percent(successes, attempts), 0.0)


def decimal_mean(column: Column) -> Column:
    """Return the mean of a decimal column as a double. The built-in ``avg`` would round it to a few decimal places."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))
