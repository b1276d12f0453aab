"""A streaming source that tails an append-only text file, which Spark's file source would read only once.

Offsets point just past a line feed, so only complete lines are read, each exactly once.
A poll scans only newly appended bytes, and each task reads its own byte range.

After a rotation, the rest of the old file is read before the new one. The old file is considered complete, even if it
ends in a partial line, once a newer file has a complete line. A new stream starts from the oldest rotated file.
"""

from __future__ import annotations

import io
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from gleanery.streaming.rotated_log import (
    START_POSITION,
    Position,
    RotatedLog,
    contains_position,
    get_position,
)

SPLIT_BYTES = 64 << 20

_TAIL_BYTES = 1 << 12
_BATCH_BYTES = 1 << 20


def read_log_stream(spark: SparkSession, path: str, *, once: bool = False) -> DataFrame:
    """Stream complete log lines as ``line_text``; ``file_no`` and ``byte_offset`` give their order within a batch.

    The log need not exist yet. With ``once``, only the lines available at the first poll are read.
    """
    spark.dataSource.register(LogTailDataSource)
    lines_df = (
        spark.readStream.format(LogTailDataSource.name())
        .options(split_bytes=SPLIT_BYTES, once=once)
        .load(path)
    )
    return lines_df.select(
        "file_no", "byte_offset", F.col("line").cast("string").alias("line_text")
    )


class LogTailDataSource(DataSource):
    """Python data source for tailing a text log."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return "file_no bigint, byte_offset bigint, line binary"

    def streamReader(self, schema: StructType) -> LogTailStreamReader:
        return LogTailStreamReader(self.options)


class LogTailStreamReader(DataSourceStreamReader):
    """Stream reader for a text log. Spark checkpoints each batch's offsets, so a replay reads the same lines."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._log = RotatedLog(options["path"])
        self._split_bytes = int(options["split_bytes"])
        self._looks_once = options.get("once") == "true"
        self._is_done = False
        self._latest, self._looked_at = START_POSITION, 0

    def initialOffset(self) -> Position:
        return START_POSITION

    def latestOffset(self) -> Position:
        """Return the end of the last complete line, scanning backwards through the bytes added since the last poll."""
        for file in () if self._is_done else self._log.files():
            is_current_file = contains_position(file, self._latest)
            size = file.size()
            if end := _find_last_line_end(
                file, self._looked_at if is_current_file else 0, size
            ):
                self._latest = get_position(file, end)
            if end or is_current_file:
                self._looked_at = size
                break
        self._is_done = self._looks_once
        return self._latest

    def partitions(self, start: Position, end: Position) -> list[InputPartition]:
        splits = [
            (
                file_no,
                end_position,
                split_start,
                min(split_start + self._split_bytes, end_position["bytes"]),
            )
            for file_no, (start_byte, end_position) in enumerate(
                self._log.stretches(start, end)
            )
            for split_start in range(
                start_byte, end_position["bytes"], self._split_bytes
            )
        ]
        return [InputPartition(split) for split in splits or [None]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read the lines that start in this split. The file is located again, as it may have rotated since planning."""
        if partition.value is None:
            return
        file_no, end_position, start, stop = partition.value
        for file in self._log.files():
            if contains_position(file, end_position):
                for offsets, lines in self._lines(io.BufferedReader(file), start, stop):
                    yield pa.record_batch(
                        {
                            "file_no": [file_no] * len(lines),
                            "byte_offset": offsets,
                            "line": lines,
                        }
                    )
                return
        raise self._log.lost()

    def _lines(
        self, file: io.BufferedReader, position: int, stop: int
    ) -> Iterator[tuple[list[int], list[bytes]]]:
        """Yield ``(offsets, lines)`` batches. As in Spark's text reader, a carriage return also ends a line."""
        file.seek(max(position - 1, 0))
        if position:
            position += len(file.readline()) - 1
        while position < stop:
            if not (
                data := file.read(min(stop - position, _BATCH_BYTES) - 1)
                + file.readline()
            ):
                raise self._log.lost()
            lines = data.splitlines(keepends=True)
            *offsets, position = accumulate(map(len, lines), initial=position)
            lines[0] = lines[0] if offsets[0] else lines[0].removeprefix(BOM_UTF8)
            yield offsets, [line.rstrip(b"\r\n") for line in lines]


def _find_last_line_end(file: pa.NativeFile, first: int, end: int) -> int:
    """Return the offset just past the last line feed in ``[first, end)``, or 0 if there is none."""
    while end > first:
        start = max(end - _TAIL_BYTES, first)
        if length := file.read_at(end - start, start).rfind(b"\n") + 1:
            return start + length
        end = start
    return 0
