"""Row-level validation that reports every rule a row violates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, matching_labels

DUPLICATE = "duplicate"


def apply_rules(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``violations``, the names of the rules that evaluate to false or null, and a ``valid`` flag."""
    violation_conditions = {name: ~is_true(rule) for name, rule in rules.items()}
    return _add_valid_flag(
        rows.withColumn("violations", matching_labels(violation_conditions))
    )


def allow_null(value: Column, rule: Column) -> Column:
    """Wrap a rule so that null values pass."""
    return F.isnull(value) | rule


def not_null_rules(*columns: str) -> dict[str, Column]:
    """Return a not-null rule for each column, keyed by column name."""
    return {name: F.isnotnull(name) for name in columns}


def check_unique(
    validated: DataFrame, keys: Sequence[str], id_column: str, among: Column
) -> DataFrame:
    """Add a 'duplicate' violation to every row except the one with the lowest ``id_column`` value per key.

    Only rows where ``among`` is true are checked. The first rows are joined back on their unique id,
    so hot keys don't cause skew.
    """
    first_ids = (
        validated.filter(among).groupBy(*keys).agg(F.min(id_column).alias(id_column))
    )
    flagged = validated.join(
        first_ids.select(id_column, F.lit(True).alias("_first")), id_column, "left"
    )
    duplicate_violation = matching_labels({DUPLICATE: among & F.isnull("_first")})
    return _add_valid_flag(
        flagged.withColumn(
            "violations", F.concat("violations", duplicate_violation)
        ).drop("_first")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows without the validation columns."""
    return validated.filter("valid").drop("violations", "valid")


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with their violations."""
    return validated.filter("not valid").drop("valid")


def counts_per_rule(rule_names: Iterable[str]) -> dict[str, Column]:
    """Return aggregate expressions that count total rows, valid rows and violations per rule."""
    violation_counts = {
        name: F.count_if(F.array_contains("violations", name)) for name in rule_names
    }
    return {"rows": F.count("*"), "valid_rows": F.count_if("valid"), **violation_counts}


def _add_valid_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("valid", F.size("violations") == 0)
