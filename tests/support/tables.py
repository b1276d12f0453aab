"""Helpers for creating small Parquet test tables and reading job outputs."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.sources.tables import Table


def at(day: float) -> datetime:
    """Return the UTC timestamp for a (possibly fractional) day of March 2025."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(days=day - 1)


def append_to_table(
    folder: Path | str, table: Table, rows: Iterable[Mapping[str, object]]
) -> str:
    """Append rows to the table in ``folder`` as a new Parquet part file. Missing columns default to null."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(table)), table_dir / file_name
    )
    return str(folder)


def load(folder: Path | str, table: Table) -> list[dict]:
    """Read all rows of the table in ``folder``."""
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def read_json_output(out_dir: str, output_name: str) -> list[dict]:
    """Read the JSON Lines records from all versions of an output."""
    part_files = sorted(Path(out_dir, output_name).rglob("part-*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_results_output(out_dir: str, output_name: str) -> list[dict]:
    """Read each result of an output as its header document, with the remaining lines under ``records``."""
    results = []
    for result_dir in Path(out_dir, output_name).glob("*/result=*"):
        lines = [
            line
            for part_file in sorted(result_dir.glob("part-*"))
            for line in part_file.read_bytes().splitlines()
        ]
        header, *records = map(json.loads, lines)
        results.append(header | {"records": records})
    return results


def read_csv_output(out_dir: str, output_name: str, folder: str = "") -> list[dict]:
    """Read CSV records from an output's latest version, or one of its subdirectories, without Spark."""
    records = []
    for part_file in sorted(
        (max(Path(out_dir, output_name).iterdir()) / folder).rglob("part-*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_parquet_output(
    out_dir: str, output_name: str, route: str | None = None
) -> list[dict]:
    """Read Parquet rows from all versions of an output, optionally from a single ``route`` partition."""
    part_files = Path(out_dir, output_name).glob(
        f"*/route={route}/*.parquet" if route else "*/*.parquet"
    )
    return [
        row
        for part_file in sorted(part_files)
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]


def read_latest_report(out_dir: str, report_name: str) -> dict:
    """Read the latest JSON report with the given name."""
    return json.loads(
        max(Path(out_dir, "reports", report_name).glob("*.json")).read_bytes()
    )


@cache
def _arrow_schema(table: Table) -> pa.Schema:
    """Convert the table's Spark DDL schema to an Arrow schema via DuckDB's type syntax."""
    columns_ddl = re.sub(r"(\w+):", r'"\1"', table.schema).replace(
        "timestamp", "timestamptz"
    )
    while "<" in columns_ddl:
        columns_ddl = re.sub(
            r"struct<([^<>]*)>",
            r"struct(\1)",
            re.sub(r"array<([^<>]*)>", r"\1[]", columns_ddl),
        )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({columns_ddl})")
        return connection.sql("FROM shape").to_arrow_table().schema
