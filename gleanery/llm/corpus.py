"""Helpers for reading corpus tables, building document row keys and filtering by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null, record
from gleanery.llm.sparse_joins import join_sparse
from gleanery.session import PARTITIONS_SETTING


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *alias_columns(
            doc_id=docs["doc_id"].cast("long"), text=fill_null(docs["text"], "")
        )
    )


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id or a null id."""
    return record(
        doc_id=docs["doc_id"].cast("long"),
        text_hash=F.xxhash64(fill_null(docs["text"], "")),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*alias_columns(key=row_key(docs), row=F.struct("*")))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` is in the ``key`` column of ``keys``, usually without shuffling ``docs``."""
    return join_sparse(
        to_keyed_rows(docs), keys.select("key"), ["key"], "left_anti"
    ).select("row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))
