"""Subtree totals by time-forward processing; see Chiang et al., "External-Memory Graph Algorithms", SODA 1995.

Each partition holds connected subtrees of the trie. Spark sorts it by descending depth, spilling if needed, and a
single pass forwards each node's totals through a priority queue, to be popped when its parent is read. Subtree
roots send their totals through a shuffle instead, to the partitions of a later stage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.llm.arrays import run_start_mask
from gleanery.llm.trie.spilling_queue import SpillingQueue
from gleanery.session import create_empty_df, materialize_to_parquet, get_shared_dir

TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

_NODE_KEY = ["depth", "conv_id"]


def with_subtree_totals(
    nodes: DataFrame, stages: Sequence[int], queue_entries: int
) -> DataFrame:
    """Add ``n_children``, ``n_leaves`` and ``saved_tokens`` (the sum of ``saved`` over the subtree) to each node.

    A node is keyed by ``depth`` and ``conv_id``, and references its parent by ``parent_conv_id``. If ``is_piece_root``
    is true, the parent's stage comes later in ``stages``; otherwise the parent has the same ``piece`` and ``stage``.
    """
    spark, stage_results = nodes.sparkSession, []
    aggregate_partition = partial(
        _aggregate_subtrees, folder=get_shared_dir(spark), queue_entries=queue_entries
    )
    messages = create_empty_df(
        spark, ", ".join(f"{name}: long" for name in [*_NODE_KEY, *TOTAL_COLUMNS])
    )
    for stage in stages:
        if stage_results:
            messages = _add_root_messages(messages, stage_results[-1])
        initial_totals = {name: fill_null(name, 0) for name in TOTAL_COLUMNS}
        initial_totals["saved_tokens"] += F.col("saved")
        stage_nodes = (
            nodes.filter(F.col("stage") == stage)
            .join(messages, _NODE_KEY, "left")
            .withColumns(initial_totals)
        )
        sorted_nodes = stage_nodes.repartition("piece").sortWithinPartitions(
            F.desc("depth"), "conv_id"
        )
        sorted_nodes = sorted_nodes.drop("piece", "stage", "saved")
        stage_results.append(
            materialize_to_parquet(
                sorted_nodes.mapInArrow(
                    aggregate_partition, sorted_nodes.schema.toNullable()
                )
            )
        )
    return reduce(DataFrame.unionByName, stage_results).drop("is_piece_root")


def _add_root_messages(messages: DataFrame, stage_result: DataFrame) -> DataFrame:
    """Merge the subtree roots' totals into ``messages``, one row per parent. Map-side aggregation handles any fan-out."""
    parent_key = alias_columns(depth=F.col("depth") - 1, conv_id="parent_conv_id")
    root_messages = stage_result.filter("is_piece_root").select(
        *parent_key, F.lit(1).alias("n_children"), *TOTAL_COLUMNS[1:]
    )
    return materialize_to_parquet(
        messages.unionByName(root_messages)
        .groupBy(_NODE_KEY)
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )


def _aggregate_subtrees(
    batches: Iterator[pa.RecordBatch], folder: str, queue_entries: int
) -> Iterator[pa.RecordBatch]:
    with SpillingQueue(folder, queue_entries) as queue:
        for batch in batches:
            time_steps, conv_ids = (
                -batch["depth"].to_numpy(),
                batch["conv_id"].to_numpy(),
            )
            parent_ids = batch["parent_conv_id"].fill_null(0).to_numpy()
            has_local_parent = ~batch["is_piece_root"].to_numpy(zero_copy_only=False)
            totals = np.column_stack([batch[name].to_numpy() for name in TOTAL_COLUMNS])

            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(time_steps)).tolist(), len(batch)]
            ):
                for messages in queue.pop_through(
                    (time_steps[start], conv_ids[stop - 1])
                ):
                    np.add.at(
                        totals,
                        start + np.searchsorted(conv_ids[start:stop], messages[:, 1]),
                        messages[:, 2:],
                    )
                n_children, n_leaves, _ = totals[start:stop].T
                n_leaves += n_children == 0
                child_indices = start + np.flatnonzero(has_local_parent[start:stop])
                child_counts = np.ones_like(child_indices)
                queue.add(
                    np.column_stack(
                        [
                            time_steps[child_indices] + 1,
                            parent_ids[child_indices],
                            child_counts,
                            totals[child_indices, 1:],
                        ]
                    )
                )
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns))
                | dict(zip(TOTAL_COLUMNS, totals.T))
            )
