"""Assign rows to consecutive batches and find the batches that would violate a unique constraint."""

from __future__ import annotations

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import add_global_row_number
from gleanery.session import materialize_to_parquet

BLOCK_KEYS = 200_000


def batch_no(position: Column, size: int) -> Column:
    """Return the 1-based batch number for a 1-based row position."""
    if size < 1:
        raise JobError("the batch size must be at least 1")
    return F.call_function("div", position + (size - 1), F.lit(size))


def find_failed_batches(
    batch_keys: DataFrame, batch_size: int, max_block_keys: int = BLOCK_KEYS
) -> DataFrame:
    """Return the batches that fail when ``batch_keys`` (``batch_no``, ``key``) are inserted batch by batch.

    A batch fails if it contains a duplicate key or a key from an earlier *accepted* batch, so outcomes
    depend on each other. Only batches with key conflicts need resolving. Each iteration splits these, in order,
    into blocks of at most ``max_block_keys`` keys. Within each block, the executors accept the batches that
    succeed regardless of earlier blocks, and any batch that conflicts with an accepted one fails.
    Even a long chain of conflicts therefore takes only one iteration per block.
    """
    key_counts = materialize_to_parquet(batch_keys.groupBy("batch_no", "key").count())
    failed = key_counts.filter("count > 1").select("batch_no").distinct()
    unresolved = materialize_to_parquet(
        _find_conflicting_claims(
            key_counts.drop("count").join(failed, "batch_no", "left_anti")
        )
    )

    while not unresolved.isEmpty():
        candidates = unresolved.groupBy("batch_no").agg(
            F.collect_list(F.struct("key", "first_batch_no")).alias("claims")
        )
        block = batch_no(F.col("position"), max(1, max_block_keys // batch_size))
        accepted = materialize_to_parquet(
            add_global_row_number(candidates, ["batch_no"])
            .groupBy(block)
            .applyInArrow(_find_accepted_batches, "batch_no long")
        )
        accepted_keys = unresolved.join(accepted, "batch_no", "left_semi").select("key")
        remaining = unresolved.select("batch_no", "key").join(
            accepted, "batch_no", "left_anti"
        )
        rejected = materialize_to_parquet(
            skew_safe_join(remaining, accepted_keys, ["key"], "left_semi")
            .select("batch_no")
            .distinct()
        )
        failed = failed.union(rejected)
        unresolved = materialize_to_parquet(
            _find_conflicting_claims(remaining.join(rejected, "batch_no", "left_anti"))
        )
    return failed


def _find_conflicting_claims(batch_keys: DataFrame) -> DataFrame:
    key_stats = batch_keys.groupBy("key").agg(
        F.min("batch_no").alias("first_batch_no"), F.count("*").alias("rivals")
    )
    return skew_safe_join(
        batch_keys, key_stats.filter("rivals > 1").drop("rivals"), ["key"], "inner"
    )


def _find_accepted_batches(block: pa.Table) -> pa.Table:
    """Return the batches in a block that are accepted regardless of the outcome of earlier blocks."""
    batches = sorted(block.to_pylist(), key=itemgetter("batch_no"))
    accepted = []
    accepted_keys = set()
    unresolved_keys = set()
    for batch in batches:
        keys = {claim["key"] for claim in batch["claims"]}
        if keys & accepted_keys:
            continue
        if keys & unresolved_keys or any(
            claim["first_batch_no"] < batches[0]["batch_no"]
            for claim in batch["claims"]
        ):
            unresolved_keys |= keys
        else:
            accepted_keys |= keys
            accepted.append(batch["batch_no"])
    return pa.table({"batch_no": pa.array(accepted, pa.int64())})
