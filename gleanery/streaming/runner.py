"""Read a table as a stream and run a streaming query over it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.errors import MissingTableError
from gleanery.operators.ordering import add_global_row_number
from gleanery.ownership import Run
from gleanery.retention import clean_up
from gleanery.session import (
    PARTITIONS_SETTING,
    changed_settings,
    materialize_and_measure,
)
from gleanery.sources import files
from gleanery.sources.plain_files import PLAIN_FILE_SOURCES, read_lines
from gleanery.sources.tables import Table
from gleanery.streaming.growing_text import read_log_stream
from gleanery.streaming.starts import validate_start_version
from gleanery.workspace import Workspace

# Superseded table versions are expired at this batch interval, and when the stream ends.
BATCHES_PER_CLEAN_UP = 4

# Keep state on executor disks with bounded memory usage, and checkpoint only each batch's changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}
# Start queries one at a time, because each copies the session config at startup.
_START_LOCK = Lock()


@dataclass(frozen=True)
class TableStreamSource:
    """A streaming source over all rows of a table, for the stream identified by ``name``.

    Reads the files in the data directory, or the latest full overwrite by a job, plus all subsequent appends.
    The stream stops once it has caught up, unless ``poll_minutes`` sets a polling interval.
    """

    workspace: Workspace
    name: str
    table: Table
    poll_minutes: float | None = None
    files_per_batch: int | None = None

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame. Text log lines are not assigned a ``line_no`` until :meth:`run`."""
        workspace = self.workspace
        table = self.table
        spark = self.workspace.spark
        versions = workspace.versions(table.name)
        input_pattern = (
            f"{self._text_log}*"
            if self._text_log
            else f"{workspace.data_dir}/{table.name}.parquet"
        )
        if not (versions or files.find(spark, input_pattern)):
            raise MissingTableError(
                f"{workspace.data_dir} has no table {table.name} to stream"
            )
        snapshots = [version for version in versions if version.kind == "full"]
        start_version = snapshots[-1].number if snapshots else 0
        validate_start_version(workspace, table.name, self.name, start_version)

        # Using a glob lets the input path be a directory or a single file, or not exist yet.
        base_df = self._files(
            snapshots[-1].path
            if start_version
            else f"{workspace.data_dir}/{{{table.name}.parquet}}"
        )
        file_version = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)\.append[^/]*/[^/]+\z", 1
        ).cast("long")
        df = base_df.unionByName(
            self._files(f"{workspace.dataset(table.name).path}/*.append*").filter(
                file_version > start_version
            )
        )
        if self._text_log:
            lines_df = read_log_stream(
                spark, self._text_log, once=not self.poll_minutes
            )
            df = df.unionByName(lines_df, allowMissingColumns=True)
        return df

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        changes: Sequence[Table],
        *,
        state_stores: int | None = None,
    ) -> None:
        """Call ``handler`` with each batch's new or updated rows and a tag for its writes to the ``changes`` tables.

        Spark replays an interrupted batch, which gets the same tag, so writes are idempotent. ``handler`` must
        evaluate a stateful batch exactly once. Its temporary tables are dropped when it returns, and the versions it
        supersedes expire soon after. ``state_stores`` is the number of state partitions and is fixed on the first run.
        It defaults to the session's shuffle partitions if set, and otherwise to its default parallelism.
        """
        workspace = self.workspace
        spark = self.workspace.spark
        stream_run = Run(spark)
        output_tables = [table.name for table in changes]

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with Run(spark, within=stream_run):
                handler(
                    self._with_line_numbers(df, batch_id) if self._text_log else df,
                    f"{self.name}-{batch_id}",
                )
            if (batch_id + 1) % BATCHES_PER_CLEAN_UP == 0:
                clean_up(workspace, stream_run, output_tables)

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self._folder
        )
        if self.poll_minutes:
            writer = writer.trigger(
                processingTime=f"{max(round(self.poll_minutes * 60), 1)} seconds"
            )
        elif not self._text_log:
            writer = writer.trigger(availableNow=True)
        defaults = _STATE_DEFAULTS | {
            PARTITIONS_SETTING: spark.sparkContext.defaultParallelism
        }
        with _START_LOCK:
            missing_conf = {
                name: value
                for name, value in defaults.items()
                if spark.conf.get(name, None) is None
            }
            with changed_settings(
                spark,
                missing_conf
                | ({PARTITIONS_SETTING: state_stores} if state_stores else {}),
            ):
                query = writer.foreachBatch(process_batch).start()
        with stream_run:
            try:
                # Python sources don't support the availableNow trigger, so the source caps its own end offset.
                if self._text_log and not self.poll_minutes:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
            finally:
                query.stop()
            clean_up(workspace, stream_run, output_tables)

    @property
    def _folder(self) -> str:
        return f"{self.workspace.out_dir}/streams/{self.name}"

    @cached_property
    def _text_log(self) -> str | None:
        """The text log's path, which may not exist yet, or None if the table is not a log or is provided as Parquet."""
        spark = self.workspace.spark
        data_dir = self.workspace.data_dir
        file_name, reader = PLAIN_FILE_SOURCES.get(self.table, ("", None))
        if reader is read_lines and not files.find(
            spark, f"{data_dir}/{self.table.name}.parquet"
        ):
            return files.qualify_path(spark, f"{data_dir}/{file_name}")
        return None

    def _files(self, pattern: str) -> DataFrame:
        reader = self.workspace.spark.readStream.schema(self.table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file.
        return reader.option("maxFileAge", "36500d").parquet(pattern)

    def _with_line_numbers(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Number new log lines, continuing from the previous batch. Marker file names store the running line count."""
        spark = self.workspace.spark
        marker_dir = f"{self._folder}-lines"
        batch_df, counts = materialize_and_measure(
            batch_df, lines=F.count("byte_offset")
        )
        line_offset = sum(
            int(basename(marker))
            for marker in files.find(spark, f"{marker_dir}/{batch_id - 1}/*")
        )
        if not files.find(spark, f"{marker_dir}/{batch_id}/*"):
            files.write_text(
                spark, f"{marker_dir}/{batch_id}/{line_offset + counts['lines']}", ""
            )
        lines_df = add_global_row_number(
            batch_df.filter("byte_offset is not null"), ["file_no", "byte_offset"]
        )
        lines_df = lines_df.withColumn(
            "line_no", F.col("position") + line_offset
        ).select(self.table.columns)
        return lines_df.unionByName(
            batch_df.filter("byte_offset is null").select(self.table.columns)
        )
