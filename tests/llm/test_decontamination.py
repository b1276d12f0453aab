"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import re
from itertools import combinations
from random import Random

import pytest

from gleanery.errors import JobError
from gleanery.llm import decontamination, queries
from gleanery.llm.decontamination import (
    OverlapTolerance,
    flag_contaminated,
    drop_contaminated,
    find_overlaps,
    find_skipped_items,
)
from gleanery.operators import joins
from tests.llm.support import (
    documents,
    substitute_words,
    in_order,
    make_edge_case_rows,
    prose,
    runs_python,
    collect_sorted_tuples,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def has_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    window, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return window >= 8 and any(
        sum(
            map(
                str.__ne__,
                doc_words[doc_start : doc_start + window],
                item_words[item_start : item_start + window],
            )
        )
        <= max_mismatches
        for item_start in range(len(item_words) - window + 1)
        for doc_start in range(len(doc_words) - window + 1)
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_random_leaks_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, many_partitions, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(9)
    items = list(enumerate(prose(rng, length) for length in (5, 8, 12, 13, 20, 40)))
    rows = []
    for doc_id in range(200):
        leaked_text = " ".join(
            rng.choice(items)[1].split()[rng.choice([0, 0, 1]) :][: rng.randint(10, 24)]
        )
        parts = [
            prose(rng, rng.randrange(5)),
            substitute_words(rng, leaked_text, rng.randrange(5)),
            prose(rng, rng.randrange(5)),
        ]
        rows.append((doc_id, ", ".join(parts).title()))
    expected = [
        (doc_id, [item_id for item_id, item in items if has_overlap(text, item)])
        for doc_id, text in rows
    ]
    assert 30 < sum(bool(item_ids) for _, item_ids in expected) < 170
    assert (
        collect_sorted_tuples(
            flag_contaminated(documents(spark, rows), benchmark(spark, items)),
            "doc_id",
            "item_ids",
        )
        == expected
    )


@pytest.mark.parametrize("crowd", [decontamination.CROWD, 0])
def test_tolerates_two_substitutions_but_not_three(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    words = prose(Random(10), 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        "so "
        + " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, [(7, " ".join(words))]),
    )
    assert collect_sorted_tuples(overlaps_df.drop("key")) == [
        (doc_id, 7, 1, 13, 2) for doc_id in range(78)
    ]


def test_edge_case_rows_and_leak_at_end_of_long_document(spark):
    rng = Random(11)
    item = prose(rng, 20)
    null_id_item = prose(rng, 20)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, null_id_item)]
    )
    contaminated_rows = [
        (5, item),
        (None, item),
        (30, f"{prose(rng, 100_000)} {item}"),
        (31, null_id_item),
        (31, null_id_item),
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == in_order(make_edge_case_rows())
    flagged_rows = collect_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "item_ids",
        "longest_overlap",
    )
    assert flagged_rows == [
        (5, [1], 20),
        (30, [1], 20),
        (31, [], 20),
        (31, [], 20),
        (None, [1], 20),
    ]


def test_duplicate_items_are_compared_once_and_reported_for_every_id(spark):
    item = prose(Random(13), 20)
    docs_df = documents(spark, [(doc_id, f"{doc_id} {item}") for doc_id in range(30)])
    benchmark_df = benchmark(spark, [(item_id, item) for item_id in range(50)])
    assert (
        decontamination._find_alignments(
            docs_df, benchmark_df, OverlapTolerance()
        ).count()
        == 30
    )
    assert (
        collect_sorted_tuples(flag_contaminated(docs_df, benchmark_df), "item_ids")
        == [(list(range(50)),)] * 30
    )


def test_common_phrase_causes_no_spurious_candidates_or_missed_leaks(
    spark, monkeypatch
):
    rng = Random(14)
    candidate_dfs = []
    original_hits = decontamination._hits
    monkeypatch.setattr(
        decontamination,
        "_hits",
        lambda *args: candidate_dfs.append(original_hits(*args)) or candidate_dfs[-1],
    )
    common_phrase = prose(rng, 9)
    items = [
        (
            item_id,
            f"{prose(rng, item_id % 3)} {common_phrase} {prose(rng, 1 + item_id % 7)}",
        )
        for item_id in range(40)
    ]
    rows = [
        (doc_id, f"{prose(rng, 5)} {common_phrase} {prose(rng, 5)}")
        for doc_id in range(160)
    ]
    rows += [
        (200 + item_id, substitute_words(rng, item.strip(), item_id % 4))
        for item_id, item in items
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if has_overlap(text, item)])
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    clean_ids = [(doc_id,) for doc_id, item_ids in expected if not item_ids]
    assert (
        collect_sorted_tuples(
            flag_contaminated(docs_df, benchmark(spark, items)), "doc_id", "item_ids"
        )
        == expected
    )
    assert candidate_dfs[0].count() < len(rows) / 2 and 160 < len(clean_ids) < 185
    assert (
        collect_sorted_tuples(
            drop_contaminated(docs_df, benchmark(spark, items)), "doc_id"
        )
        == clean_ids
    )


def test_short_items_are_reported_as_skipped_or_matched_exactly(spark):
    benchmark_df = benchmark(
        spark, [(1, "Ka!"), (2, "lo mi ren"), (3, None), (4, prose(Random(15), 8))]
    )
    assert collect_sorted_tuples(find_skipped_items(benchmark_df), "item_id") == [
        (1,),
        (2,),
        (3,),
    ]
    docs_df = documents(
        spark, [(1, "so ka"), (2, "Lo, mi, ren and ka"), (3, "lo mi kas ren")]
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df, OverlapTolerance(min_words=1))
    assert collect_sorted_tuples(flagged_df, "doc_id", "item_ids") == [
        (1, [1]),
        (2, [1, 2]),
        (3, []),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(JobError, match="would miss"):
        OverlapTolerance(masks=("11111",))


def test_empty_corpus_or_benchmark(spark):
    rows = [(1, prose(Random(12), 20))]
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert collect_sorted_tuples(
        flag_contaminated(documents(spark, rows), benchmark(spark, []))
    ) == [(1, False, [], 0)]


def test_query_flags_all_verbatim_matches_without_python_udfs(spark, sample_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts_by_id = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    rows = []
    assert not runs_python(
        spark,
        lambda: rows.extend(
            queries.benchmark_decontamination(spark, sample_dir).collect()
        ),
    )
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    verbatim_ids = {
        doc_id
        for doc_id, text in texts_by_id.items()
        if any(item in text for item in items)
    }
    assert (
        len(rows) == len(texts_by_id) and verbatim_ids and verbatim_ids <= flagged_ids
    )
    assert all(
        any(has_overlap(texts_by_id[doc_id], item) for item in items)
        for doc_id in flagged_ids - verbatim_ids
    )
