"""Priority, sampling and retry policies for scraping cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike

PRIORITIES = ("high", "medium", "low")
MAX_ATTEMPTS = 3
BASE_DELAY_MS = 1000

# Each entry is (message pattern, error code, retryable, handling strategy).
ERROR_CLASSES = (
    (r"\ANetworkError", "NETWORK_ERROR", True, "retry_with_backoff"),
    (r"\ARateLimitError", "RATE_LIMIT_ERROR", True, "exponential_backoff"),
    (r"\AParseError", "PARSE_ERROR", False, "log_and_continue"),
    (r"\AValidationError", "VALIDATION_ERROR", False, "fix_and_retry"),
    (r"(?i)captcha", "CAPTCHA", False, "manual_intervention"),
)

# Each tier is (minimum reviews per venue, maximum venues per city).
SMALL_CITY, MEDIUM_CITY, LARGE_CITY = SIZE_TIERS = (2, 20), (5, 50), (8, 100)


def priority_by_size(entries: Column) -> Column:
    """Assign a priority by entry count so that larger cities are scraped first."""
    return (
        F.when(entries >= 500, "high").when(entries >= 100, "medium").otherwise("low")
    )


def priority_rank(priority: Column) -> Column:
    """Return the sort key for a priority. Unknown priorities sort last."""
    return F.coalesce(
        *(F.when(priority == name, rank) for rank, name in enumerate(PRIORITIES)),
        F.lit(len(PRIORITIES)),
    )


def size_thresholds(entries: Column) -> dict[str, Column]:
    """Return ``min_review_threshold`` and ``max_restaurants``. Larger cities allow a stricter review threshold."""
    is_small, is_large = entries < 30, entries > 200
    return {
        "min_review_threshold": F.when(is_small, SMALL_CITY[0])
        .when(is_large, LARGE_CITY[0])
        .otherwise(MEDIUM_CITY[0]),
        "max_restaurants": F.when(is_small, F.least(entries, F.lit(SMALL_CITY[1])))
        .when(is_large, LARGE_CITY[1])
        .otherwise(MEDIUM_CITY[1]),
    }


def backoff_millis(failures: Column, base_millis: int = BASE_DELAY_MS) -> Column:
    """Return the exponential backoff delay in milliseconds, doubling with each failure."""
    return (F.pow(F.lit(2), failures - 1) * base_millis).try_cast("int")


def classify_error(message: ColumnLike) -> Column:
    """Classify an error message, returning ``struct<code, retryable, strategy>``."""

    def to_struct(code: str, retryable: bool, strategy: str | None) -> Column:
        return F.struct(
            F.lit(code).alias("code"),
            F.lit(retryable).alias("retryable"),
            F.lit(strategy).cast("string").alias("strategy"),
        )

    cases = [
        F.when(F.rlike(message, F.lit(pattern)), to_struct(*fields))
        for pattern, *fields in ERROR_CLASSES
    ]
    return F.coalesce(*cases, to_struct("UNKNOWN", False, None))
