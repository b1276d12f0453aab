"""Order-independent comparison of job output with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Record = Mapping[str, object]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: Iterable[Record]
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance because summation order varies."""
    actual = sorted(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows, got\n{actual_row}\ninstead of\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows instead of {len(expected)}"


def _sort_key(value: object) -> str:
    if isinstance(value, Mapping):
        floats_last = sorted(
            value.items(), key=lambda item: (isinstance(item[1], float), item[0])
        )
        return str([_sort_key(field) for _, field in floats_last])
    if isinstance(value, list):
        return str([_sort_key(element) for element in value])
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, float | Decimal):
        return f"{float(value) + 0.0:.9g}"
    return repr(value)


def _close(left: object, right: object) -> bool:
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return left.keys() == right.keys() and all(
            _close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
