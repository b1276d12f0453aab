"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
import re
from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from gleanery.catalog import load_equivalent_sql
from gleanery.llm import exact_dedup, queries
from gleanery.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    runs_python,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, run_sql


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in in_order(rows):
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return in_order(
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for rank, doc_id in enumerate(doc_ids)
    )


def make_skewed_rows():
    rng = Random(2)
    texts = ["the same old  story\nagain"] * 600 + [
        f"the same old story {prose(rng, 1)}" for _ in range(600)
    ]
    return list(zip(rng.sample(range(5_000), len(texts)), texts))


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    expected = run_sql(load_equivalent_sql(queries.exact_dedup), sample_dir)
    assert not runs_python(
        spark,
        lambda: assert_same_rows(queries.exact_dedup(spark, sample_dir), expected),
    )


def test_edge_case_rows_and_whitespace_normalization(spark):
    whitespace_variants = [
        "a b",
        "a\t\x0b\x0c\r\n b",
        "a  b",
        " a b",
        "a b",
        "A b",
        "a b\n",
        "a b ",
    ]
    rows = make_edge_case_rows() + list(enumerate(whitespace_variants, 100))
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == brute_force_dedup(rows)


def test_skewed_group_is_split_across_range_partitions_and_merged(spark):
    rows = make_skewed_rows()
    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(find_exact_duplicates(docs_df)) == brute_force_dedup(
        rows
    )
    partition_sizes = (
        exact_dedup._sorted_runs(docs_df, F.lit(True))
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(rows) / 4


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    rows = make_skewed_rows() + [
        (-5, "twice  over"),
        (-5, "twice  over"),
        (None, "twice over"),
        (-3, None),
        (-2, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (row[0], dict(rows)[row[0]]) for row in brute_force_dedup(rows) if row[3]
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
