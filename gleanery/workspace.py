"""Table reads and writes for a job's input and output directories."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gleanery.errors import MissingTableError
from gleanery.functions.expressions import alias_columns
from gleanery.operators.joins import KeyedBatch
from gleanery.session import create_empty_df, get_shared_dir
from gleanery.sources import files
from gleanery.sources.buckets import Buckets
from gleanery.sources.datasets import Dataset, Version
from gleanery.sources.plain_files import PLAIN_FILE_SOURCES
from gleanery.sources.tables import Table

log = logging.getLogger("gleanery")

# After this many appends, compact the accumulated small files into buckets.
MAX_PENDING_APPENDS = 1_000

Metrics = Mapping[str, Column]


class Workspace:
    """The input tables in ``data_dir``, overlaid with job output in ``out_dir``.

    ``data_dir`` is read-only. Jobs that share an ``out_dir`` see each other's changes; if it is
    omitted, the job gets a new directory under ``spark.checkpoint.dir``.

    Writes other than ``upsert`` return a DataFrame read back from the written files. A write with a ``tag``
    is idempotent: a restarted job gets the rows committed by the previous attempt. ``report`` maps metric
    names to aggregates that are observed during the write and then reported.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._out_dir = out_dir and str(out_dir).rstrip("/")

    @property
    def out_dir(self) -> str:
        """The root directory for all writes."""
        if self._out_dir is None:
            self._out_dir = f"{get_shared_dir(self.spark)}/output-{uuid.uuid4().hex}"
            log.info("writing to %s", self._out_dir)
        return self._out_dir

    def dataset(self, name: str, file_format: str = "parquet") -> Dataset:
        """Return the output dataset with the given name."""
        return Dataset(self.spark, f"{self.out_dir}/{name}", file_format)

    def versions(self, name: str) -> list[Version]:
        """Return the committed versions of an output dataset, oldest first."""
        return self.dataset(name).versions() if self._out_dir else []

    def read(
        self,
        table: Table,
        *,
        missing_ok: bool = False,
        for_batch: KeyedBatch | None = None,
    ) -> DataFrame:
        """Read the table's current rows. A landing table must exist unless ``missing_ok`` is set.

        With ``for_batch``, rows that match none of its keys may be filtered out, and buckets without a match are pruned.
        """
        if not self._out_dir:
            df = self._read_given(table, missing_ok)
        else:
            buckets, unbucketed_df = self.stored(table, missing_ok)
            df = buckets.read(
                for_batch.rows if for_batch and for_batch.key == table.lookup else None
            )
            if unbucketed_df is not None:
                df = df.unionByName(unbucketed_df) if buckets.homes else unbucketed_df
        return for_batch.narrow(df) if for_batch else df

    def stored(
        self, table: Table, missing_ok: bool = True, *, up_to: int | None = None
    ) -> tuple[Buckets, DataFrame | None]:
        """Return the table's buckets and its unbucketed rows (from input, overwrites or appends), if any.

        With ``up_to``, return them as of that version number.
        """
        dataset = self.dataset(table.name, table.file_format)
        active_versions = dataset.current(up_to)
        base_version = (
            active_versions[0]
            if active_versions and active_versions[0].kind != "append"
            else None
        )
        dfs = (
            []
            if base_version
            else [self._read_given(table, missing_ok or bool(active_versions))]
        )
        if unbucketed_versions := [
            version for version in active_versions if version.kind != "buckets"
        ]:
            is_csv = table.file_format == "csv"
            dfs.append(
                PLAIN_FILE_SOURCES[table][1](self.spark, base_version.path)
                if is_csv
                else dataset.load(unbucketed_versions, table.schema)
            )
        return Buckets.at(base_version, dataset, table), (
            reduce(DataFrame.unionByName, dfs) if dfs else None
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        tag: str = "",
        report: Metrics | None = None,
    ) -> DataFrame:
        """Overwrite the table, sorting by key if it is CSV. Extra columns are stored in this version only."""
        rows = rows.orderBy(table.key) if table.file_format == "csv" else rows
        return self._write(table.name, table.file_format, rows, "full", tag, report)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        tag: str = "",
        report: Metrics | None = None,
    ) -> DataFrame:
        """Append rows with new keys. Existing rows are rewritten only when compaction is due."""
        if len(self.dataset(table.name).current()) > MAX_PENDING_APPENDS:
            self.arrange(table)
        return self._write(
            table.name,
            table.file_format,
            rows.select(table.columns),
            "append",
            tag,
            report,
        )

    def upsert(self, table: Table, rows: DataFrame, *, tag: str = "") -> None:
        """Upsert rows by the table's key. Once the table is bucketed, only the affected buckets are rewritten.

        A CSV table is always rewritten in full because users open it directly.
        """
        rows = rows.select(table.columns)
        if table.file_format == "csv":
            unchanged_df = self.read(table).join(
                rows.select(table.key), table.key, "left_anti"
            )
            self.replace(table, rows.unionByName(unchanged_df), tag=tag)
        elif not self.dataset(table.name).tagged(tag):
            buckets, unbucketed_df = self.stored(table)
            buckets.write(rows, unbucketed_df, tag)

    def arrange(self, table: Table) -> None:
        """Compact the table's unbucketed rows into buckets so that key lookups no longer scan them."""
        buckets, unbucketed_df = self.stored(table)
        if unbucketed_df is not None:
            buckets.write(None, unbucketed_df)

    def save(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        *,
        partition_by: Sequence[str] = (),
        tag: str = "",
        report: Metrics | None = None,
    ) -> DataFrame:
        """Write a new version of an output dataset that isn't one of the maintained tables."""
        return self._write(name, file_format, rows, "full", tag, report, partition_by)

    def quarantine(self, name: str, rows: DataFrame, *, tag: str = "") -> DataFrame:
        """Write rejected rows to a quarantine dataset for inspection."""
        return self.save(f"quarantine/{name}", rows, tag=tag)

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log metrics and save them as JSON under ``reports``."""
        metrics_json = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark,
            f"{self.out_dir}/reports/{name}/{time.time_ns()}.json",
            metrics_json,
        )

    def _read_given(self, table: Table, missing_ok: bool) -> DataFrame:
        path = f"{self.data_dir}/{table.name}.parquet"
        if files.find(self.spark, path):
            return files.read(self.spark, [path], "parquet", table.schema)
        if table in PLAIN_FILE_SOURCES:
            file_name, reader = PLAIN_FILE_SOURCES[table]
            if files.find(self.spark, f"{self.data_dir}/{file_name}"):
                return reader(self.spark, f"{self.data_dir}/{file_name}")
        if table.key is None and not missing_ok:
            raise MissingTableError(f"{self.data_dir} has no table {table.name}")
        return create_empty_df(self.spark, table.schema)

    def _write(
        self,
        name: str,
        file_format: str,
        rows: DataFrame,
        kind: str,
        tag: str,
        report: Metrics | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        dataset = self.dataset(name, file_format)
        version = dataset.tagged(tag)
        if version is None and report:
            observation = Observation()
            version = dataset.write(
                rows.observe(observation, *alias_columns(**report)),
                kind,
                tag,
                partition_by,
            )
            self.report(name, observation.get)
        elif version is None:
            version = dataset.write(rows, kind, tag, partition_by)
        return dataset.load([version], rows.schema)
