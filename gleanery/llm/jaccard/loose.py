"""Find links in large families whose sets are too far from the consensus for it alone to prove they are linked.

Templated pages are a typical example. Each set is represented by its ``changes`` against the consensus and its
``slack`` (see :meth:`Bundle.slack`). Every change that two sets share adds a fixed increment to the slack of both,
and they are linked if and only if their adjusted slacks sum to 0 or more.

Each family starts as one candidate list. Sets that already have enough slack are linked to the list's hub, the set
with the highest slack. Any other linked pair is found in the sublist of sets containing the pair's rarest shared
change. Lists are recursively partitioned this way until they are short, and only then compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.llm.jaccard import families
from gleanery.llm.jaccard.bundles import (
    LINK_SCHEMA,
    Bundle,
    link_batches,
    link_rows,
    intersection_sizes,
)
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize, materialize_to_parquet

# Lists up to this size are compared directly. Moving a set to a sublist costs about this many comparisons.
SHORT_LIST_SIZE = 32

_LIST_KEYS = ["depth", "list"]


def find_loose_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id, peer_id`` edges that connect each group, given rows of ``family, set_id, slack, changes``.

    Links aren't counted, so ``partners`` is always 1. If splitting a list would save little work, it is
    compared block by block regardless of its length, so no link is missed.
    """
    slack_increment = sum(threshold.as_integer_ratio())
    # A set's label is the id of a set known to be in the same connected component.
    entries = materialize_to_parquet(
        sets.withColumnRenamed("family", "list").withColumn("label", F.col("set_id"))
    )
    edge_dfs, leaf_dfs = [], []
    for depth in count():
        list_sizes = (
            entries.groupBy("list").agg(F.count("*").alias("sets")).filter("sets > 1")
        )
        entries = materialize_to_parquet(
            skew_safe_join(entries, list_sizes, ["list"], "inner").withColumn(
                "depth", F.lit(depth)
            )
        )
        leaf_dfs.append(
            entries.filter(F.col("sets") <= SHORT_LIST_SIZE).withColumn(
                "is_settled", F.lit(False)
            )
        )
        long_lists = entries.filter(F.col("sets") > SHORT_LIST_SIZE)
        if long_lists.isEmpty():
            break
        long_lists = _propagate_hub_labels(
            _order_changes_by_frequency(long_lists, slack_increment)
        )
        edge_dfs.append(
            long_lists.selectExpr("set_id", "label AS peer_id").filter(
                "set_id != peer_id"
            )
        )
        entries, unsplit_entries = _split_lists(long_lists, slack_increment)
        leaf_dfs.append(unsplit_entries)

    columns = [*_LIST_KEYS, "is_settled", "set_id", "slack", "changes"]
    edge_dfs.append(
        _compare_within_lists(
            reduce(DataFrame.union, [df.select(*columns) for df in leaf_dfs]),
            slack_increment,
        )
    )
    endpoints = F.explode(F.array("set_id", "peer_id")).alias("set_id")
    edges = (
        reduce(DataFrame.unionByName, edge_dfs).select(endpoints, "peer_id").distinct()
    )
    return edges.withColumn("partners", F.lit(1).cast("long"))


def _order_changes_by_frequency(entries: DataFrame, slack_increment: int) -> DataFrame:
    """Sort each set's changes by ascending frequency within its list.

    Changes unique to one set are dropped. Changes shared by all sets are dropped and counted in the slack instead.
    """
    entry_cols = [*_LIST_KEYS, "sets", "set_id", "label", "slack"]
    exploded = entries.select(*entry_cols, F.explode_outer("changes").alias("change"))
    frequencies = (
        exploded.groupBy("list", "change")
        .agg(F.count("change").alias("holders"))
        .filter("holders > 1")
    )
    partially_shared = F.when(
        F.col("holders") < F.col("sets"), F.struct("holders", "change")
    )
    change_aggs = alias_columns(
        changes=F.sort_array(F.collect_list(partially_shared))["change"],
        of_all=F.count_if(F.col("holders") == F.col("sets")),
    )
    ordered = (
        skew_safe_join(exploded, frequencies, ["list", "change"])
        .groupBy(*entry_cols)
        .agg(*change_aggs)
    )
    return materialize_to_parquet(
        ordered.withColumn(
            "slack", F.col("slack") + slack_increment * F.col("of_all")
        ).drop("of_all")
    )


def _propagate_hub_labels(entries: DataFrame) -> DataFrame:
    """Add each list's ``hub`` and propagate its label to the sets that already have enough slack to link to it."""
    hubs = entries.groupBy("list").agg(F.max(F.struct("slack", "label")).alias("hub"))
    label = F.when(
        F.col("slack") + F.col("hub.slack") >= 0, F.col("hub.label")
    ).otherwise(F.col("label"))
    label_cols = {"label": label, "is_settled": label == F.col("hub.label")}
    return materialize_to_parquet(
        skew_safe_join(entries, hubs, ["list"], "inner").withColumns(label_cols)
    )


def _split_lists(
    entries: DataFrame, slack_increment: int
) -> tuple[DataFrame, DataFrame]:
    """Split lists by shared change where that at least halves their cost, returning the sublist and unsplit entries.

    In a sublist, a set keeps only the changes after the one it was split on. Its ``reach`` is its best-case slack
    if a candidate shared them all, including the candidate's increments. It is added to a sublist only if its
    reach is enough to link to some member, and some member's reach is enough to link to it.
    """
    exploded_changes = F.posexplode("changes").alias("position", "change")
    with_counts = entries.withColumn("held", F.size("changes"))
    candidates = with_counts.select(
        "list", "set_id", "label", "slack", "hub", "held", exploded_changes
    )
    candidates = candidates.withColumns(
        {
            "slack": F.col("slack") + slack_increment,
            "rest": F.col("held") - F.col("position") - 1,
        }
    )
    candidates = candidates.withColumn(
        "reach", F.col("slack") + 2 * slack_increment * F.col("rest").cast("long")
    )
    candidates = candidates.filter(
        F.col("reach") + F.col("hub.slack") + slack_increment >= 0
    )

    sublist_aggs = alias_columns(
        cost=_estimate_cost(F.col("rest")),
        most_slack=F.max("slack"),
        most_reach=F.max("reach"),
        is_open=F.min("label") != F.max("label"),
    )
    sublists = (
        candidates.groupBy("list", "change")
        .agg(*sublist_aggs)
        .filter("is_open AND most_slack + most_reach >= 0")
    )
    sublists = materialize_to_parquet(
        sublists.withColumn("part", F.monotonically_increasing_id())
    )
    cost_before = entries.groupBy("list").agg(
        _estimate_cost(F.size("changes")).alias("before")
    )
    cost_after = sublists.groupBy("list").agg(F.sum("cost").alias("after"))
    unsplit_lists = materialize_to_parquet(
        cost_before.join(cost_after, "list")
        .filter("2 * after > before")
        .select("list", "before")
    )

    sublists = (
        skew_safe_join(sublists, unsplit_lists, ["list"])
        .filter("before IS NULL")
        .drop("before", "cost", "is_open")
    )
    may_link = "reach + most_slack >= 0 AND slack + most_reach >= 0"
    assignments = skew_safe_join(
        candidates, sublists, ["list", "change"], "inner"
    ).filter(may_link)
    with_changes = assignments.join(
        entries.select("list", "set_id", "changes"), ["list", "set_id"]
    )
    remaining_changes = F.slice("changes", F.col("position") + 2, F.col("rest"))
    next_entries = with_changes.select(
        "set_id",
        "label",
        "slack",
        *alias_columns(list=F.col("part"), changes=remaining_changes),
    )
    return next_entries, skew_safe_join(entries, unsplit_lists, ["list"], "inner")


def _estimate_cost(num_changes: Column) -> Column:
    return (F.count("*") + SHORT_LIST_SIZE) * F.sum(num_changes + 1.0)


def _compare_within_lists(entries: DataFrame, slack_increment: int) -> DataFrame:
    """Compare the sets of each list pairwise, in blocks of bounded size.

    Settled sets are already connected to the hub, so they are never compared with each other.
    """

    def compare_blocks(
        left_block: pa.ListScalar, right_block: pa.ListScalar
    ) -> Iterator[tuple[int, int, int]]:
        left, left_slack = _as_bundle(left_block)
        right, right_slack = (
            _as_bundle(right_block) if right_block.is_valid else (left, left_slack)
        )
        adjacency = (
            left_slack[:, None]
            + right_slack
            + 2 * slack_increment * intersection_sizes(left, right)
            >= 0
        )
        if left is right:
            np.fill_diagonal(adjacency, True)
        return link_rows(left, right, adjacency)

    is_settled = F.col("is_settled")
    set_hash = F.xxhash64("set_id")
    weight = F.greatest(
        F.size("changes") / families.BUNDLE_SHINGLES, F.lit(1 / families.BUNDLE_SETS)
    )
    block_counts = alias_columns(
        open_blocks=F.ceil(F.sum(F.when(~is_settled, weight))),
        settled_blocks=F.ceil(F.sum(F.when(is_settled, weight).otherwise(0))),
    )
    lists = entries.groupBy(*_LIST_KEYS).agg(*block_counts).filter("open_blocks > 0")
    # Settled blocks get negative ids, so each open block only needs to be compared with lower-numbered blocks.
    block_id = F.when(is_settled, -1 - F.pmod(set_hash, "settled_blocks")).otherwise(
        F.pmod(set_hash, "open_blocks")
    )
    partitioned = (
        skew_safe_join(entries, lists, _LIST_KEYS, "inner")
        .withColumn("block", block_id)
        .repartition(*_LIST_KEYS, "block")
    )
    block_members = F.collect_list(F.struct("set_id", "slack", "changes")).alias("one")
    blocks = materialize(
        partitioned.groupBy(*_LIST_KEYS, "block", "settled_blocks").agg(block_members)
    )

    lower_block_ids = F.explode(
        F.sequence(-F.col("settled_blocks"), F.col("block") - 1)
    ).alias("block")
    probes = blocks.filter("block >= 0 AND block > -settled_blocks").select(
        *_LIST_KEYS, lower_block_ids, "one"
    )
    cross_pairs = probes.join(
        blocks.select(*_LIST_KEYS, "block", F.col("one").alias("other")),
        [*_LIST_KEYS, "block"],
    )
    block_pairs = cross_pairs.unionByName(
        blocks.filter("block >= 0"), allowMissingColumns=True
    ).select("one", "other")
    return block_pairs.mapInArrow(
        lambda batches: link_batches(batches, compare_blocks), LINK_SCHEMA
    ).drop("partners")


def _as_bundle(block: pa.ListScalar) -> tuple[Bundle, np.ndarray]:
    """Return a block's change sets as a bundle with an empty leader, along with each set's slack."""
    ids, slack, changes = block.values.flatten()
    sizes = changes.value_lengths().to_numpy()
    flat_changes = changes.flatten().to_numpy()
    member_indices = np.repeat(np.arange(len(sizes)), sizes)
    bundle = Bundle(
        ids.to_numpy(),
        np.ones_like(sizes),
        sizes,
        flat_changes[:0],
        flat_changes,
        member_indices,
        np.ones_like(flat_changes),
    )
    return bundle, slack.to_numpy()
