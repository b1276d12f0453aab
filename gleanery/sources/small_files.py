"""Read and write datasets with very many partition directories of a few rows each.

On a mounted file system, per-directory overhead dominates Spark's write time: Hadoop spawns a ``chmod`` process for
every file and directory, and the driver then moves the directories into place one by one. To avoid this, tasks
write the files directly. Other file systems fall back to Spark's writer, which produces the same directory layout.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.expressions import fill_null
from gleanery.functions.text import null_if_empty, replace_literal
from gleanery.session import PARTITIONS_SETTING, limit_python_batches
from gleanery.sources import files

Batches = Iterator[pa.RecordBatch]

_EXTENSIONS = {"text": "txt", "csv": "csv", "json": "json", "parquet": "snappy.parquet"}
# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ROWS, _BUFFER_BYTES = 4096, 1 << 16
# Below this many rows per file, Parquet dictionary encoding and statistics cost more than they save.
_SMALL_ROW_COUNT = 100


def write(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Write partitioned output like :func:`files.write`. Each task's rows must be sorted by ``partition_by``.

    Files are staged under hidden names. Spark passes on the paths from only one successful attempt per task, and a
    second stage commits those by renaming them, so readers never see output from failed or redundant speculative attempts.
    """
    spark = df.sparkSession
    root = files.mounted_path(spark, path)
    if root is None:
        files.write(df, path, file_format, partition_by)
        return

    os.makedirs(root)
    limit_python_batches(spark)
    columns = [name for name in df.columns if name not in partition_by]
    output_df = df.select(
        F.concat_ws("/", *map(_folder, partition_by)).alias("_folder"),
        *_build_content_columns(columns, file_format),
    )
    header = _csv_header(spark, columns) if file_format == "csv" else b""
    staged_df = output_df.mapInArrow(
        partial(_write_hidden_files, root, file_format, header=header),
        "hidden string, file string",
    )
    staged_df.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(
        _commit_files, "file string"
    ).collect()
    Path(root, files.SUCCESS_MARKER).touch()


def read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """Recursively read the Parquet files in ``folders``, adding each row's ``file_path``.

    On a mounted file system, tasks list and redistribute the files, so the driver never holds the file list.
    """
    roots = [files.mounted_path(spark, folder) for folder in folders]
    if None in roots:
        return files.read_trees(spark, folders, schema.toDDL()).select(
            "*", "_metadata.file_path"
        )
    paths_df = spark.createDataFrame(
        [(root,) for root in roots], "folder string"
    ).mapInArrow(_list_files, "file string")
    repartitioned_df = paths_df.repartition(
        int(spark.conf.get(PARTITIONS_SETTING)), "file"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_parquet, to_arrow_schema(schema)),
        f"{schema.toDDL()}, file_path string",
    )


def _folder(label: str) -> Column:
    escaped = replace_literal(F.url_encode(F.col(label).cast("string")), "+", "%20")
    return F.concat(
        F.lit(f"{label}="), fill_null(null_if_empty(escaped), _HIVE_DEFAULT_PARTITION)
    )


def _build_content_columns(columns: Sequence[str], file_format: str) -> list[Column]:
    if file_format == "parquet":
        return list(map(F.col, columns))
    [line] = (
        columns
        if file_format == "text"
        else [files.serialize_row(F.struct(*columns), file_format)]
    )
    return [F.concat_ws("", line, F.lit("\n")).cast("binary").alias("line")]


def _csv_header(spark: SparkSession, columns: Sequence[str]) -> bytes:
    line = (
        spark.range(1)
        .select(files.serialize_row(F.struct(*map(F.lit, columns)), "csv"))
        .first()[0]
    )
    return f"{line}\n".encode()


def _split_by_folder(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch wherever its first column, the partition directory, changes."""
    for batch in batches:
        folders = pc.run_end_encode(batch.column(0))
        contents = batch.remove_column(0)
        for folder, (start, end) in zip(
            folders.values.to_pylist(), pairwise([0, *folders.run_ends.to_pylist()])
        ):
            yield folder, contents.slice(start, end - start)


def _write_hidden_files(
    root: str, file_format: str, batches: Batches, *, header: bytes = b""
) -> Batches:
    def stage_files() -> Iterator[dict[str, str]]:
        task = TaskContext.get()
        for file_index, (folder, group) in enumerate(
            groupby(_split_by_folder(batches), itemgetter(0))
        ):
            os.makedirs(partition_dir := f"{root}/{folder}", exist_ok=True)
            file_name = f"part-{task.partitionId():08d}-{file_index:06d}.{_EXTENSIONS[file_format]}"
            staging_path = f"{partition_dir}/.{file_name}.{task.taskAttemptId()}"
            file_batches = map(itemgetter(1), group)
            if file_format == "parquet":
                _write_parquet(staging_path, file_batches)
            else:
                _write_lines(staging_path, header, file_batches)
            yield {"hidden": staging_path, "file": f"{partition_dir}/{file_name}"}

    return _to_record_batches(stage_files())


def _write_lines(path: str, header: bytes, batches: Batches) -> None:
    with open(path, "wb") as file:
        file.write(header)
        for batch in batches:
            file.writelines(batch.column(0).to_pylist())


def _write_parquet(path: str, batches: Batches) -> None:
    head = list(islice(batches, 2))
    is_large = sum(map(len, head)) >= _SMALL_ROW_COUNT
    options = {
        "use_dictionary": is_large,
        "write_statistics": is_large,
        "store_schema": False,
    }
    with pa.output_stream(path, None, _BUFFER_BYTES) as file, pq.ParquetWriter(
        file, head[0].schema, **options
    ) as writer:
        for batch in chain(head, batches):
            writer.write_batch(batch)


def _commit_files(batches: Batches) -> Batches:
    for batch in batches:
        for staging_path, final_path in zip(*batch.to_pydict().values()):
            try:
                os.replace(staging_path, final_path)
            except FileNotFoundError:
                # An earlier attempt of this task may have already renamed the file.
                if not os.path.exists(final_path):
                    raise
    return iter(())


def _list_files(batches: Batches) -> Batches:
    def walk_files(folder: str) -> Iterator[dict[str, str]]:
        with os.scandir(folder) as entries:
            for entry in entries:
                if not entry.name.startswith((".", "_")):
                    yield from (
                        walk_files(entry.path)
                        if entry.is_dir()
                        else [{"file": entry.path}]
                    )

    return _to_record_batches(
        file
        for batch in batches
        for root in batch.column(0).to_pylist()
        for file in walk_files(root)
    )


def _read_parquet(schema: pa.Schema, batches: Batches) -> Batches:
    """Read the listed Parquet files, combining small batches until they reach ``_BATCH_ROWS`` rows."""
    buffer, row_count = [], 0
    for path in (path for batch in batches for path in batch.column(0)):
        with pq.ParquetFile(path.as_py(), coerce_int96_timestamp_unit="us") as file:
            for file_batch in file.iter_batches(
                _BATCH_ROWS, columns=schema.names, use_threads=False
            ):
                buffer.append(
                    _conform_to_schema(file_batch, schema).append_column(
                        "file_path", pa.repeat(path, len(file_batch))
                    )
                )
                if (row_count := row_count + len(file_batch)) >= _BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Cast a batch to ``schema`` as Spark would: missing columns are null, and timestamps are UTC however stored."""
    if batch.schema.equals(schema):
        return batch
    columns = {
        name: batch[name] if name in batch.column_names else pa.nulls(len(batch))
        for name in schema.names
    }
    return pa.record_batch(columns).cast(schema)


def _to_record_batches(rows: Iterator[dict[str, str]]) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, _BATCH_ROWS)
    )
