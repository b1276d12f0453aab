"""Read and write Parquet, CSV and JSON on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.session import changed_settings, create_empty_df
from gleanery.sources.hadoop import resolve_path

SUCCESS_MARKER = "_SUCCESS"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A Unicode noncharacter, for options that need a value that never occurs in the data.
_SENTINEL_CHAR = "\uffff"

# RFC 4180 with a header. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

# Null is written as an empty field and an empty string as "". The reader can only distinguish them if its
# nullValue isn't the empty string.
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "nullValue": _SENTINEL_CHAR}

# On a local disk, Hadoop writes a checksum next to each file and then fails to read the file if it has been edited.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": JSON_OPTIONS,
    "text": {},
}

_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_WRITE_OPTIONS["csv"], **CSV_READ_OPTIONS, "mode": "FAILFAST"},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}


def write(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write the rows and a success marker to a directory, which must not exist unless ``mode`` is append."""
    options = {
        **_WRITE_OPTIONS[file_format],
        **_NO_CHECKSUM_OPTIONS,
        **_SUCCESS_MARKER_OPTIONS,
    }
    rows.write.format(file_format).options(**options).save(
        path, mode=mode, partitionBy=list(partition_by) or None
    )


def write_clustered(
    rows: DataFrame, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Write Parquet files bucketed by ``key`` and return a DataFrame that joins on it without a shuffle.

    Each task writes one file per bucket it has rows for. Spark only tracks bucketing in its catalog, so the
    directory is temporarily registered as an external table. Dropping the table keeps the files.
    """
    spark = rows.sparkSession
    table_name = f"gleanery_{uuid.uuid4().hex}"
    writer = rows.write.options(
        **_NO_CHECKSUM_OPTIONS, **_SUCCESS_MARKER_OPTIONS
    ).bucketBy(num_buckets, key)
    try:
        writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def serialize_row(row: Column, file_format: str) -> Column:
    """Serialize a struct to CSV or JSON as :func:`write` would, without the line terminator."""
    return {"csv": F.to_csv, "json": F.to_json}[file_format](
        row, _WRITE_OPTIONS[file_format]
    )


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Convert nested columns to JSON strings, since CSV does not support complex types."""
    return rows.withColumns(
        {name: F.to_json(name) for name, dtype in rows.dtypes if dtype.endswith(">")}
    )


def read(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read files written by :func:`write`."""
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
        .load(list(paths))
    )


def read_trees(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Recursively read the Parquet files in ``folders``. Each listing task handles many subdirectories instead of one."""
    if not folders:
        return create_empty_df(spark, schema)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with changed_settings(spark, listing_conf):
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def rename(spark: SparkSession, folder: str, new_name: str) -> None:
    """Rename a directory. The destination path must not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.rename(path, resolve_path(spark, new_name)[1]):
        raise OSError(f"could not rename {folder} to {new_name}")


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path of a location, or None if it is only accessible through Hadoop."""
    file_system, path = resolve_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a directory, or 0 if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    file_system, target = resolve_path(spark, path)
    stream = file_system.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, source = resolve_path(spark, path)
    stream = file_system.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
