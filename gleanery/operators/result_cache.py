"""Replay calls against a TTL cache, tolerating arbitrary key skew.

Whether a call caches its result depends on which earlier calls did, so each path's calls must be resolved in order.
Only cacheable calls are processed this way, in blocks of bounded size, and a block that falls entirely within the
TTL of cached results is never read. Everything else is an as-of join over evenly sized range partitions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, alias_columns, record
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import running_max, total, add_running_aggregates
from gleanery.session import (
    materialize,
    materialize_and_measure,
    create_empty_df,
    materialize_to_parquet,
)

BLOCK_CALLS = 1 << 20

# A cached call and its result's validity interval in epoch microseconds. A null call_id denotes merged intervals.
_SPAN_SCHEMA = (
    "path string, block bigint, call_id bigint, fresh_from bigint, fresh_until bigint"
)
_SPAN_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        *(
            (name, pa.int64())
            for name in ("block", "call_id", "fresh_from", "fresh_until")
        ),
    ]
)


def replay_calls(calls: DataFrame, ttl: timedelta) -> DataFrame:
    """Add ``outcome, served_by, expires_at`` to distinct calls: ``call_id, path, called_at, finished_at, succeeded``.

    A call is a 'hit' if an earlier call with the same path cached a result that finished within the preceding ``ttl``
    (bounds inclusive); the most recently finished result serves it. Otherwise it is 'stored' if it succeeded and
    finished, or 'failed' if not. Hits don't refresh the TTL. Calls with a null path are 'invalid'. The input is read
    several times.
    """
    ttl_micros = ttl // timedelta(microseconds=1)
    valid = calls.filter("path is not null")
    cached_calls = _find_cached_calls(
        valid.filter("succeeded and finished_at is not null"), ttl_micros
    )
    flagged_calls = materialize(
        valid.join(
            cached_calls.select("call_id", F.lit(True).alias("is_stored")),
            "call_id",
            "left",
        )
    )

    # A cache entry sorts before calls made at its finish time, but after the call that produced it.
    cache_entries = flagged_calls.filter("is_stored").select(
        "path",
        *alias_columns(
            called_at=F.greatest("called_at", "finished_at"),
            entry=record(at="finished_at", call_id="call_id"),
        ),
        F.when(F.col("finished_at") <= F.col("called_at"), F.col("call_id")).alias(
            "call_id"
        ),
    )
    timeline = flagged_calls.unionByName(cache_entries, allowMissingColumns=True)
    with_latest_entry = add_running_aggregates(
        timeline,
        ["path"],
        ["called_at", "call_id", "entry"],
        newest=running_max("entry"),
    )

    is_hit = is_true(
        F.unix_micros("called_at") <= F.unix_micros("newest.at") + ttl_micros
    )
    fresh_from = F.when(is_hit, F.col("newest.at")).when(
        F.col("is_stored"), F.col("finished_at")
    )
    outcome_columns = alias_columns(
        outcome=F.when(is_hit, "hit")
        .when(F.col("is_stored"), "stored")
        .otherwise("failed"),
        served_by=F.when(is_hit, F.col("newest.call_id")),
        expires_at=F.timestamp_micros(F.unix_micros(fresh_from) + ttl_micros),
    )
    invalid = calls.filter("path is null").withColumn("outcome", F.lit("invalid"))
    return (
        with_latest_entry.filter("entry is null")
        .select(*calls.columns, *outcome_columns)
        .unionByName(invalid, allowMissingColumns=True)
    )


def _find_cached_calls(candidates: DataFrame, ttl_micros: int) -> DataFrame:
    """Find the calls that cache a result. Each iteration resolves every path's next block that may contain a miss."""
    finished_micros = F.unix_micros("finished_at")
    time_columns = alias_columns(
        called=F.unix_micros("called_at"),
        fresh_from=finished_micros,
        fresh_until=finished_micros + ttl_micros,
    )
    call_times = candidates.select("path", "call_id", *time_columns)
    numbered = add_running_aggregates(
        call_times, ["path"], ["called", "call_id"], block=total(F.lit(1))
    )
    numbered = materialize_to_parquet(
        numbered.withColumn("block", F.expr(f"block div {BLOCK_CALLS}")),
        partition_by=["block"],
    )
    pending_blocks = numbered.groupBy("path", "block").agg(
        *alias_columns(first=F.min("called"), last=F.max("called"))
    )

    results = [merged_spans := create_empty_df(candidates.sparkSession, _SPAN_SCHEMA)]
    while True:
        pending_blocks = materialize_to_parquet(pending_blocks)
        next_blocks = pending_blocks.groupBy("path").agg(F.min("block").alias("block"))
        next_blocks, metrics = materialize_and_measure(
            next_blocks, paths=F.count("*"), blocks=F.collect_set("block")
        )
        if not metrics["paths"]:
            return reduce(DataFrame.union, results).filter("call_id is not null")
        block_calls = numbered.filter(F.col("block").isin(metrics["blocks"]))
        block_calls = skew_safe_join(
            block_calls,
            broadcast_if_small(next_blocks, metrics["paths"]),
            next_blocks.columns,
            "left_semi",
        )
        previous_spans = merged_spans.drop("block").join(next_blocks, "path")
        sorted_rows = block_calls.unionByName(
            previous_spans, allowMissingColumns=True
        ).repartition("path")
        sorted_rows = sorted_rows.sortWithinPartitions(
            "path", "called", "call_id"
        ).select("called", *_SPAN_ARROW_SCHEMA.names)
        results.append(
            materialize_to_parquet(
                sorted_rows.mapInArrow(_resolve_blocks, _SPAN_SCHEMA)
            )
        )

        merged_spans = results[-1].filter("call_id is null")
        spans = merged_spans.selectExpr(
            "path as fresh_path", "fresh_from", "fresh_until"
        )
        is_covered = F.expr(
            "path = fresh_path and fresh_from <= first and last <= fresh_until"
        )
        pending_blocks = pending_blocks.join(
            next_blocks, next_blocks.columns, "left_anti"
        ).join(spans, is_covered, "left_anti")


def _resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    spans = (
        (*block_key, *span)
        for block_key, block in groupby(rows, itemgetter(1, 2))
        for span in _compute_block_spans(block)
    )
    for chunk in batched(spans, 10_000):
        yield pa.record_batch(list(zip(*chunk)), schema=_SPAN_ARROW_SCHEMA)


def _compute_block_spans(
    block: Iterable[tuple],
) -> Iterator[tuple[int | None, int, int]]:
    """Yield a block's cached calls, then the merged spans to carry forward. Expects carried-over spans before calls."""
    unexpired: list[tuple[int, int]] = []
    for called_at, _, _, call_id, start, end in block:
        if call_id is not None:
            while unexpired and unexpired[0][1] < called_at:
                heapq.heappop(unexpired)
            if unexpired and unexpired[0][0] <= called_at:
                continue
            yield call_id, start, end
        heapq.heappush(unexpired, (start, end))

    while unexpired:
        start, end = heapq.heappop(unexpired)
        while unexpired and unexpired[0][0] <= end:
            end = max(end, heapq.heappop(unexpired)[1])
        yield None, start, end
