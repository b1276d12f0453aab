"""Tests for line chunk deduplication: injected duplicate passages, a brute-force reference and a round trip."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import line_dedup, queries
from gleanery.llm.line_chunks import line_chunks
from gleanery.llm.line_dedup import remove_repeated_chunks
from gleanery.llm.words import HASH_MULTIPLIER, mix64, hash_spans
from tests.llm.support import (
    split_ascii_words,
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
)


def lines(rng, count):
    return [prose(rng, 6) for _ in range(count)]


def make_texts_with_shared_passage():
    """Return a passage and document rows: 40 that contain it at different offsets and 10 that don't."""
    rng = Random(3)
    passage = lines(rng, 40)
    texts = [
        lines(rng, offset) + passage + lines(rng, offset % 7) for offset in range(40)
    ]
    return passage, list(
        enumerate(map("\n".join, texts + [lines(rng, 20) for _ in range(10)]))
    )


def find_passage_spans(doc_lines, min_words):
    """Return the shortest inclusive spans of at least ``min_words`` words that start or end at each non-blank line."""
    word_counts = [len(split_ascii_words(line)) for line in doc_lines]
    spans = set()
    for anchor in (index for index, count in enumerate(word_counts) if count):
        for scan_range in (range(anchor, len(word_counts)), range(anchor, -1, -1)):
            total = 0
            for index in scan_range:
                if (total := total + word_counts[index]) >= min_words:
                    spans.add((min(anchor, index), max(anchor, index)))
                    break
    return sorted(spans)


def brute_force_line_dedup(rows, min_words=50):
    """Deduplicate line spans by comparing their text in order, without chunking or hashing."""
    first_seen, deduped_rows = {}, []
    for doc_id, text in sorted(rows):
        doc_lines, removed_indices = text.split("\n"), set()
        for first, last in find_passage_spans(doc_lines, min_words):
            if first_seen.setdefault(
                tuple(doc_lines[first : last + 1]), (doc_id, last)
            ) < (doc_id, first):
                removed_indices.update(range(first, last + 1))
        deduped_rows.append(
            (
                doc_id,
                "\n".join(
                    line
                    for index, line in enumerate(doc_lines)
                    if index not in removed_indices
                ),
            )
        )
    return deduped_rows


def test_rolling_hash_boundaries_are_sparse_and_shift_invariant(spark):
    def hash_line(line):
        data = f"{line}\n".encode()
        return hash_spans(data + b" " * 8, np.array([0]), np.array([len(data)]))

    (passage, rows), expected = make_texts_with_shared_passage(), set()
    for doc_id, text in rows:
        line_hashes = list(map(hash_line, text.split("\n")))
        rolling_hashes = [
            mix64(prev_hash * HASH_MULTIPLIER + next_hash)[0]
            for prev_hash, next_hash in pairwise(line_hashes)
        ]
        for first, last in find_passage_spans(text.split("\n"), 50):
            left, right = sorted(
                sorted(range(first, last), key=rolling_hashes.__getitem__)[:2]
            )
            expected.add((doc_id, left, right + 2 - left))
    assert (
        set(
            collect_sorted_tuples(
                line_chunks(documents(spark, rows)), "key.doc_id", "line", "n_lines"
            )
        )
        == expected
    )
    base_chunks = {(line, n_lines) for doc_id, line, n_lines in expected if doc_id == 0}
    assert len(base_chunks) < len(passage) / 2
    assert {
        (offset, line + offset, n_lines)
        for offset in range(40)
        for line, n_lines in base_chunks
    } <= expected


@pytest.mark.parametrize("min_words", [1, 9])
def test_low_cardinality_lines_match_brute_force(spark, min_words):
    rng = Random(7)
    line_pool = ["", "la", "la", "so far", "one two three", prose(Random(8), 10)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_chunks(documents(spark, rows), min_words=min_words)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == brute_force_line_dedup(rows, min_words)


def test_keeps_short_duplicates_and_first_overlapping_occurrence(spark):
    code_snippets = [
        "int f() {\n  if (a) {\n    x();\n  }\n}",
        "int g() {\n  while (b) {\n    y();\n  }\n}",
    ]
    unchanged_texts = [
        *code_snippets,
        "Do you drink?\nYes\nNo",
        "Do you smoke?\nYes\nNo\nThanks",
        "la\nla\nla",
        "\n".join(["do"] * 99),
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, list(enumerate([*unchanged_texts, "\n".join(["re"] * 500)])))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate([*unchanged_texts, "\n".join(["re"] * 50)])
    )


def test_removes_only_duplicate_passage_at_any_offset(spark):
    passage, rows = make_texts_with_shared_passage()
    deduped_rows = collect_sorted_tuples(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
    )
    assert deduped_rows == brute_force_line_dedup(rows)
    assert deduped_rows[0] == rows[0] and deduped_rows[40:] == rows[40:]
    for (_, before), (_, after) in zip(rows[1:40], deduped_rows[1:40]):
        assert not set(after.split("\n")) & set(passage)
        assert set(before.split("\n")) - set(after.split("\n")) <= set(passage)


def test_fully_removes_duplicates_over_fifty_words_spanning_few_lines(spark):
    rng, rows, expected = Random(5), [], []
    for n_lines in [1, 2, 3, 4, 5] * 20:
        passage = [prose(rng, 50 // n_lines + 1) for _ in range(n_lines)]
        for retained_lines in (passage, []):
            prefix = lines(rng, rng.randrange(6))
            suffix = lines(rng, rng.randrange(6))
            expected.append((len(rows), "\n".join(prefix + retained_lines + suffix)))
            rows.append((len(rows), "\n".join(prefix + passage + suffix)))
    assert (
        collect_sorted_tuples(
            remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_match_extends_to_equal_adjacent_lines_but_not_isolated_short_lines(spark):
    paragraph = prose(Random(6), 51)
    passage = f"title\n\n{paragraph}\n \nend"
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd\ntitle\ne\n{paragraph}")]
    deduped_df = remove_repeated_chunks(documents(spark, rows))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed.n_lines") == [
        (*rows[0], []),
        (2, "c\nd\ntitle\ne", [5, 1]),
    ]


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    def make_colliding_chunks(docs, min_words):
        colliding_passages = F.transform(
            "passages", lambda passage: passage.withField("hash", F.lit(0))
        )
        return line_chunks(docs, min_words).withColumns(
            {"hash": F.lit(0), "passages": colliding_passages}
        )

    rows = [(doc_id, prose(Random(doc_id % 5), 60)) for doc_id in range(6)]
    monkeypatch.setattr(line_dedup, "line_chunks", make_colliding_chunks)
    assert collect_sorted_tuples(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
    ) == [*rows[:5], (5, "")]


def test_removes_duplicates_within_long_document(spark):
    block = lines(Random(4), 2_000)
    rows = [(1, "\n".join(block * 3))]
    [(_, text)] = deduped_rows = collect_sorted_tuples(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
    )
    assert deduped_rows == brute_force_line_dedup(rows)
    assert text.startswith("\n".join(block)) and text.count("\n") < 2_020


def test_edge_case_rows_single_lines_and_blank_lines(spark):
    long_duplicate = dict(make_edge_case_rows())[7]
    unchanged_rows = [row for row in make_edge_case_rows() if row[0] != 7]
    two_line_text = "a " * 25 + "\n" + "b " * 25
    unchanged_rows += [
        (20, "one\n\n"),
        (21, "one\n\n"),
        (22, two_line_text),
        (22, two_line_text),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (7, long_duplicate), (23, two_line_text)]
    ).withColumn("removed", F.lit("clash"))
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == in_order(
        [*unchanged_rows, (7, ""), (23, "")]
    )
    expected_spans = [(7, 0, len(long_duplicate.encode()) + 1, 1), (23, 0, 102, 2)]
    assert (
        collect_sorted_tuples(deduped_df.select("doc_id", F.inline("removed")))
        == expected_spans
    )


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_reconciles_line_counts_and_matches_brute_force(spark, sample_dir):
    texts_by_id = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    deduped_rows = queries.line_dedup(spark, sample_dir).collect()
    assert len(deduped_rows) == len(texts_by_id) and any(
        row.removed_lines for row in deduped_rows
    )
    assert all(
        texts_by_id[row.doc_id].count("\n") == row.text.count("\n") + row.removed_lines
        for row in deduped_rows
        if row.text
    )
    assert sorted(
        (row.doc_id, row.text) for row in deduped_rows
    ) == brute_force_line_dedup(texts_by_id.items())
