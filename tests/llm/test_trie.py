"""Tests for the prefix trie against a brute-force reference built from tuples. All chat turns are synthetic."""

import hashlib
import heapq
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import conversations, queries
from gleanery.llm.trie import prefixes
from gleanery.llm.trie.prefixes import (
    fingerprint_turns,
    build_prefix_trie,
    build_trie_from_fingerprints,
)
from gleanery.llm.trie.spilling_queue import SpillingQueue
from tests.llm.support import (
    make_chat_df,
    in_order,
    make_edge_case_turns,
    collect_sorted_tuples,
    turns_by_conversation,
)


def brute_force_trie(turns_by_conv):
    members = defaultdict(list)
    leaf_counts = Counter()
    savings = Counter()
    for conv_id, turns in sorted(turns_by_conv.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(path[:-1] for path in members if path)
    for path, conv_ids in members.items():
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not child_counts[path]
            savings[path[:depth]] += (
                (len(conv_ids) - 1) * len(path[-1][1]) if path else 0
            )

    def build_node_row(path, conv_ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(turns_by_conv[conv_id]) == len(path)
        )
        parent_id = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        return (
            conv_ids[0],
            len(path),
            parent_id,
            len(conv_ids),
            child_counts[path],
            leaf_counts[path],
            savings[path],
            digest,
        )

    return in_order(
        build_node_row(path, conv_ids) for path, conv_ids in members.items()
    )


def make_branching_rows():
    """Generate many short conversations from a few distinct messages. About a third are identical conversations."""
    rng, rows = Random(1), []
    for conv_id in rng.sample(range(-3_000, 3_000), 1_500):
        messages = rng.choices(["hi", "hi", "é🌱", "yes please"], k=rng.randint(1, 9))
        for turn, text in enumerate(
            messages if conv_id % 3 else ["hi", "same", "again"]
        ):
            rows.append((conv_id, 10 * turn, ("user", "assistant")[turn % 2], text))
    return rows


def test_trie_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/conversations.parquet"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert collect_sorted_tuples(
        queries.conversation_trie(spark, sample_dir)
    ) == brute_force_trie(turns_by_conversation(rows))


def test_subtree_totals_propagate_across_stages_bands_and_spilled_queues(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(prefixes, "BAND_LEVELS", 6)
    monkeypatch.setattr(conversations, "WINDOW_TURNS", 7)
    captured_dfs = []
    original_fn = prefixes.with_subtree_totals
    monkeypatch.setattr(
        prefixes,
        "with_subtree_totals",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    rows = make_branching_rows()
    trie = build_prefix_trie(make_chat_df(spark, rows), queue_entries=3)
    assert collect_sorted_tuples(trie.nodes_with_end_digests()) == brute_force_trie(
        turns_by_conversation(rows)
    )
    assert captured_dfs[0].select("stage").distinct().count() == 4
    assert (
        captured_dfs[0].groupBy("piece", "depth").count().agg(F.max("count")).first()[0]
        < 32
    )


def test_edge_case_conversations_round_trip_through_trie(spark):
    chat_df = make_chat_df(spark, make_edge_case_turns())
    turns_by_conv = turns_by_conversation(make_edge_case_turns())
    trie = build_prefix_trie(chat_df)
    assert collect_sorted_tuples(trie.nodes_with_end_digests()) == brute_force_trie(
        turns_by_conv
    )

    nodes = {
        (node.conv_id, node.depth): node
        for node in trie.nodes_with_turns(chat_df).collect()
    }

    def reconstruct_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        member: reconstruct_turns(conv_id, depth)
        for member, conv_id, depth in trie.endings().collect()
    } == turns_by_conv


def test_empty_conversations_end_at_root_and_token_counter_is_configurable(spark):
    chat_df = make_chat_df(
        spark, [(2, 0, "user", "one two three"), (3, 0, "user", "one two three")]
    )
    fingerprints_df = fingerprint_turns(
        chat_df, lambda text: F.size(F.split(text, " "))
    )
    trie = build_trie_from_fingerprints(
        fingerprints_df, spark.range(1, 4).toDF("conv_id")
    )
    assert collect_sorted_tuples(trie.nodes()) == [
        (1, 0, None, 3, 1, 1, 3),
        (2, 1, 1, 2, 0, 1, 3),
    ]
    assert collect_sorted_tuples(trie.endings()) == [(1, 1, 0), (2, 2, 1), (3, 2, 1)]


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(make_chat_df(spark, [])).nodes_with_end_digests().collect()
        == []
    )


@pytest.mark.parametrize("capacity", [4, 700, 10**6])
def test_spilling_queue_matches_heapq_and_cleans_up_spill_files(tmp_path, capacity):
    rng, heap = np.random.default_rng(2), []
    with SpillingQueue(str(tmp_path), capacity) as queue:
        for step in range(40):
            entries = rng.integers(0, 12, (rng.integers(0, 300), 3)) + [step, 0, 0]
            queue.add(entries)
            for entry in entries.tolist():
                heapq.heappush(heap, entry)
            expected = []
            while heap and heap[0][:2] <= [step, 5]:
                expected.append(heapq.heappop(heap))
            assert (
                sorted(
                    entry
                    for block in queue.pop_through((step, 5))
                    for entry in block.tolist()
                )
                == expected
            )
        assert any(tmp_path.iterdir()) == (capacity < 10**6)
    assert not any(tmp_path.iterdir())
