"""Tests that operators return the same rows when there are too many join keys to broadcast."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm import sparse_joins
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.jaccard.join import drop_near_duplicates
from gleanery.llm.line_dedup import remove_repeated_chunks
from gleanery.llm.quality import filter_by_quality, train_quality_model
from gleanery.operators import joins
from tests.llm.support import (
    documents,
    substitute_words,
    in_order,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import column

PASSAGE = "\n".join(prose(Random(seed), 12) for seed in range(100, 112))


def without_the_passage(docs):
    return drop_contaminated(
        docs,
        docs.sparkSession.createDataFrame([(1, PASSAGE)], "item_id long, text string"),
    )


def unlike_the_passage(docs):
    labels_df = docs.sparkSession.createDataFrame(
        [(4, 1), (5, 1), (20, 0), (21, 0), (22, 0)], "doc_id int, quality int"
    )
    return filter_by_quality(
        docs, train_quality_model(docs, labels_df), accept_from=0.4
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_chunks,
        drop_near_duplicates,
        without_the_passage,
        unlike_the_passage,
    ],
)
def test_bloom_filter_join_matches_broadcast_join(spark, monkeypatch, operator):
    rows = make_edge_case_rows() + [
        (doc_id, substitute_words(Random(doc_id), PASSAGE, 1))
        for doc_id in range(20, 26)
    ]
    docs_df = documents(spark, rows)
    broadcast_df = operator(docs_df)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    bloom_df = operator(docs_df)
    assert bloom_df.dtypes == broadcast_df.dtypes and (
        actual := collect_sorted_tuples(bloom_df)
    ) == collect_sorted_tuples(broadcast_df)
    assert actual and [row[:2] for row in actual] != in_order(rows)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(6_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 101) as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "weight", [1, joins.BROADCAST_ROWS + 1, sparse_joins.BLOOM_FILTER_CAPACITY + 1]
)
def test_sparse_join_matches_regular_join_at_every_size(skewed, how, weight):
    left_df = skewed.selectExpr("id", "nullif(key, 3) as key")
    right_df = skewed.filter("id < 24").selectExpr(
        "nullif(id % 12, 3) as key", "id as fact"
    )
    joined_df = sparse_joins.join_sparse(left_df, right_df, ["key"], how, weight)
    assert_same_rows(joined_df, collect_dicts(left_df.join(right_df, "key", how)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "_SIEVE_CELLS", 512)
    candidate_ids = column(
        sparse_joins.apply_bloom_filter(
            spark.range(50_000), spark.range(2_500), F.xxhash64("id")
        ),
        "id",
    )
    assert (
        candidate_ids[:2_500] == list(range(2_500))
        and 2_500 < len(candidate_ids) < 3_500
    )
