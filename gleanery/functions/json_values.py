"""Strict JSON parsing and typed accessors.

``from_json`` and ``get_json_object`` accept trailing garbage and coerce numbers to strings. These helpers
require the entire input to be valid JSON and return null for values of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, let, once

_END_SENTINEL = "end of the document"


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON value.

    As a side effect, this configures the session to accept duplicate object keys, which JSON allows.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), input_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    parsed = let(
        wrapped,
        lambda pair: F.when(string(pair, "$[1]") == _END_SENTINEL, value(pair, "$[0]")),
    )
    return df.withColumn(output_col, once(parsed))


def is_json_object(text: ColumnLike) -> Column:
    """Check whether the text is a JSON object, assuming it is valid JSON."""
    return F.rlike(text, F.lit(r"\A\s*\{"))


def value(document: ColumnLike, path: str) -> Column:
    """Return the variant at ``path``."""
    return F.try_variant_get(document, path, "variant")


def string(document: ColumnLike, path: str = "$") -> Column:
    """Return the string at ``path``."""
    # Any variant can be cast to string, but only string variants can be cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def integer(document: ColumnLike, path: str = "$") -> Column:
    """Return the integer at ``path``, or null if it doesn't fit in 32 bits."""
    return _get_typed_value(document, path, "BIGINT", "int")


def number(document: ColumnLike, path: str = "$") -> Column:
    """Return the integer or fractional number at ``path`` as a double."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def boolean(document: ColumnLike, path: str = "$") -> Column:
    """Return the boolean at ``path``."""
    return _get_typed_value(document, path, "BOOLEAN", "boolean")


def elements(document: ColumnLike, path: str = "$") -> Column:
    """Return the array at ``path`` as ``array<variant>``."""
    return F.try_variant_get(document, path, "array<variant>")


def members(document: ColumnLike, path: str = "$") -> Column:
    """Return the object at ``path`` as ``map<string, variant>``."""
    return F.try_variant_get(document, path, "map<string,variant>")


def strings(document: ColumnLike, path: str = "$") -> Column:
    """Return the array at ``path`` as ``array<string>``, with null for non-string elements."""
    return F.transform(elements(document, path), lambda element: string(element))


def _get_typed_value(
    document: ColumnLike, path: str, variant_types: str, target_type: str
) -> Column:
    schema = F.schema_of_variant(document if path == "$" else value(document, path))
    return F.when(
        F.rlike(schema, F.lit(f"^(?:{variant_types})")),
        F.try_variant_get(document, path, target_type),
    )
