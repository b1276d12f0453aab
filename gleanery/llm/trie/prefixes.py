"""Build the trie's nodes and partition them into subtrees of bounded size.

A node is a distinct prefix of turns, compared by a 128-bit hash of their roles and texts. Its members
are the conversations that start with that prefix, and it is keyed by its depth and its smallest member id.

A stage groups the nodes in one depth band whose member counts fall within the same power of 32. A connected subtree
of a stage (a ``piece``) has fewer than 32 nodes per level, however many conversations share a prefix or are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, alias_columns, fill_null
from gleanery.llm import conversations
from gleanery.llm.digests import sha256_in_order
from gleanery.llm.trie.sweep import TOTAL_COLUMNS, with_subtree_totals
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import RunningAggregate
from gleanery.session import materialize_to_parquet

BAND_LEVELS = 1 << 16
MAX_QUEUE_ENTRIES = 1 << 20

_TIER_BITS = 5
_IDS_PER_CHUNK_BITS = 8
_HASH_COLUMNS = ["high", "low"]
_PARENT_HASH_COLUMNS = ["parent_high", "parent_low"]
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *TOTAL_COLUMNS)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two tables: the nodes with their hashes, and the hash of every prefix of each conversation."""

    hashed_nodes: DataFrame
    prefixes: DataFrame

    def nodes(self) -> DataFrame:
        """Return each node's ``conv_id, depth, parent_conv_id, n_convs, n_children`` and two subtree totals.

        These are ``n_leaves`` and ``saved_tokens``, the saving from processing each turn once instead of once per member.
        """
        return self.hashed_nodes.select(*_COLUMNS)

    def endings(self) -> DataFrame:
        """Return each conversation id as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        return skew_safe_join(self._ends(), self.hashed_nodes, _HASH_COLUMNS).select(
            "member", "conv_id", "depth"
        )

    def nodes_with_end_digests(self) -> DataFrame:
        """Return :meth:`nodes` with ``ends_sha256``, the hash of the ascending, comma-separated ids that end at each node."""
        ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        chunk = F.shiftright("member", _IDS_PER_CHUNK_BITS).alias("chunk")
        chunks = self._ends().groupBy(*_HASH_COLUMNS, chunk).agg(ids.alias("ends"))
        nodes = self.hashed_nodes.join(
            sha256_in_order(chunks, _HASH_COLUMNS, "chunk", ["ends"], ","),
            _HASH_COLUMNS,
            "left",
        )
        return nodes.select(
            *_COLUMNS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )

    def nodes_with_turns(self, rows: DataFrame) -> DataFrame:
        """Return :meth:`nodes` with their ``role`` and ``text``: the conversations with shared turns deduplicated."""
        turns = conversations.number_turns(rows, role=F.col("role"), text=F.col("text"))
        return self.nodes().join(turns, ["conv_id", "depth"], "left")

    def _ends(self) -> DataFrame:
        terminal_hash_cols = (
            F.max_by(hash_col, "depth").alias(hash_col) for hash_col in _HASH_COLUMNS
        )
        return self.prefixes.groupBy(F.col("conv_id").alias("member")).agg(
            *terminal_hash_cols
        )


def build_prefix_trie(
    rows: DataFrame,
    tokens: Callable[[Column], Column] = F.length,
    *,
    queue_entries: int = MAX_QUEUE_ENTRIES,
) -> PrefixTrie:
    """Build the trie of the conversations in ``rows``. ``tokens`` measures text length, by default in code points.

    Nulls, ties and duplicate rows are handled as described in :mod:`gleanery.llm.conversations`. Texts may be empty
    or of any length, and other columns are ignored. Empty input produces no nodes, not even a root.
    """
    return build_trie_from_fingerprints(
        fingerprint_turns(rows, tokens), queue_entries=queue_entries
    )


def fingerprint_turns(
    rows: DataFrame, tokens: Callable[[Column], Column] = F.length
) -> DataFrame:
    """Return each turn's ``conv_id, depth, tokens``, and its hash split into ``high`` and ``low``."""
    hashes = {
        hash_col: F.xxhash64(F.lit(hash_col), "role", "text")
        for hash_col in _HASH_COLUMNS
    }
    return conversations.number_turns(
        rows, tokens=tokens(F.col("text")).cast("long"), **hashes
    )


def build_trie_from_fingerprints(
    turns: DataFrame,
    members: DataFrame | None = None,
    *,
    queue_entries: int = MAX_QUEUE_ENTRIES,
) -> PrefixTrie:
    """Build the trie from the output of :func:`fingerprint_turns`.

    If some conversations have no turns, pass ``members`` with one row per ``conv_id``.
    Each task's priority queue keeps ``queue_entries`` in memory and spills the rest to the shared directory.
    """
    prefixes = _build_prefixes(turns, members)
    aggregates = alias_columns(conv_id=F.min("conv_id"), n_convs=F.count("*"))
    nodes = prefixes.groupBy(
        *_HASH_COLUMNS, *_PARENT_HASH_COLUMNS, "depth", "tokens"
    ).agg(*aggregates)
    nodes = materialize_to_parquet(nodes.withColumn("stage", _stage("n_convs")))
    stages = sorted(row.stage for row in nodes.select("stage").distinct().collect())
    return PrefixTrie(
        with_subtree_totals(
            _partition_into_subtrees(nodes, prefixes), stages or [0], queue_entries
        ),
        prefixes,
    )


def _build_prefixes(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return every prefix of each conversation. A prefix hash is the XOR of its turn hashes, each salted with its depth."""

    def null_safe_xor(left: Column, right: Column) -> Column:
        return fill_null(left, 0).cast("long").bitwiseXOR(fill_null(right, 0))

    salted_turns = turns.withColumns(
        {hash_col: F.xxhash64("depth", hash_col) for hash_col in _HASH_COLUMNS}
    )
    running_xors = {
        parent_col: RunningAggregate(hash_col, F.bit_xor, null_safe_xor)
        for hash_col, parent_col in zip(_HASH_COLUMNS, _PARENT_HASH_COLUMNS)
    }
    with_parent_hashes = conversations.with_preceding_turn_aggregates(
        salted_turns,
        ["depth"],
        F.count("*") > conversations.WINDOW_TURNS,
        **running_xors,
    )
    prefix_hashes = {
        hash_col: F.col(hash_col).bitwiseXOR(F.col(parent_col))
        for hash_col, parent_col in zip(_HASH_COLUMNS, _PARENT_HASH_COLUMNS)
    }
    prefixes = materialize_to_parquet(with_parent_hashes.withColumns(prefix_hashes))

    members = prefixes.filter("depth = 1") if members is None else members
    empty_prefixes = members.select(
        "conv_id",
        *(
            F.lit(0).cast("long").alias(name)
            for name in ["depth", "tokens", *_HASH_COLUMNS]
        ),
    )
    return prefixes.unionByName(empty_prefixes, allowMissingColumns=True)


def _stage(n_convs: ColumnLike) -> Column:
    """Return the stage number, which is non-decreasing along the path from a node to the root."""
    tier = F.floor((F.length(F.bin(n_convs)) - 1) / _TIER_BITS)
    return tier - 64 * F.floor(F.col("depth") / BAND_LEVELS)


def _partition_into_subtrees(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Link each node to its parent, and set its ``piece`` to the hash of its highest ancestor in the same stage.

    Only shared nodes need a lookup: any other node has one member, so it has the same ``conv_id`` as its child.
    """
    shared_nodes = nodes.filter("n_convs > 1")
    prefixes_with_counts = skew_safe_join(
        prefixes, shared_nodes.select(*_HASH_COLUMNS, "n_convs"), _HASH_COLUMNS
    )
    subtrees = prefixes_with_counts.groupBy(
        "conv_id", _stage(fill_null("n_convs", 1)).alias("stage")
    ).agg(*alias_columns(piece=F.min_by("high", "depth"), piece_depth=F.min("depth")))
    parents = shared_nodes.select(*_HASH_COLUMNS, "conv_id").toDF(
        *_PARENT_HASH_COLUMNS, "shared_parent"
    )
    derived_cols = alias_columns(
        parent_conv_id=F.when(
            F.col("depth") > 0, F.coalesce("shared_parent", "conv_id")
        ),
        is_piece_root=F.col("depth") == F.col("piece_depth"),
        saved=(F.col("n_convs") - 1) * F.col("tokens"),
    )
    joined = skew_safe_join(
        skew_safe_join(nodes, parents, _PARENT_HASH_COLUMNS),
        subtrees,
        ["conv_id", "stage"],
        "inner",
    )
    return materialize_to_parquet(
        joined.select(
            *_HASH_COLUMNS,
            "depth",
            "conv_id",
            "n_convs",
            "stage",
            "piece",
            *derived_cols,
        )
    )
