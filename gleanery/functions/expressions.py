"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def record(**fields: ColumnLike) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*alias_columns(**fields))


def fill_null(column: ColumnLike, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(column, F.lit(default))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return fill_null(condition, False)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in mapping order."""
    # Avoid array_compact, which would exclude the conditions from codegen.
    labels = (
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    )
    return F.array_remove(F.array(*labels), "")


def let(expr: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once and pass the result to ``body``, which can reference it repeatedly."""
    return F.get(F.transform(F.array(expr), lambda value: body(value)), 0)


def once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated once per row, however often it is referenced.

    The optimizer inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return F.explode(F.array(expr))
