"""Tests for batch hashing, distributed sums and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import vectors
from gleanery.llm.arrays import batch_slices
from gleanery.llm.components import find_component_roots
from gleanery.llm.words import Words
from tests.llm.support import split_ascii_words, collect_sorted_tuples


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("abAÉé \t\n\x0b\x00\x1c ", max_size=60), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_ascii_words(text)]
    assert words.counts.tolist() == [len(split_ascii_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes.tolist())))
        == len(set(expected))
        == len(set(words.hashes.tolist()))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes.tolist())) == 100


def test_batch_slices_cover_all_items_and_bound_batch_size():
    sizes = np.array([3, 3, 3, 50, 1, 1, 9, 9])
    slices = list(batch_slices(sizes, 10))
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][:-1].sum() < 10 for batch_slice in slices)


@pytest.mark.parametrize(("rows", "partitions"), [(0, 2), (50_000, 1), (50_000, 7)])
def test_tree_aggregation_sums_vectors_at_any_depth(
    spark, monkeypatch, rows, partitions
):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 20_000, minlength=20_000)
            for batch in batches
        )

    monkeypatch.setattr(vectors, "_FAN_IN", 2)
    total = vectors.sum_over_partitions(
        spark.range(rows, numPartitions=partitions),
        compute_histogram,
        (2, 10_000),
        np.int64,
    )
    assert (
        total.ravel().tolist()
        == np.bincount(np.arange(rows) % 20_000, minlength=20_000).tolist()
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 400)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted_tuples(roots_df) == [
        *expected,
        (501, 500),
        (502, 500),
        (999, 300),
    ]
