"""Tests for the pipeline on a synthetic corpus with injected cases for every stage."""

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from gleanery.llm.__main__ import main
from gleanery.session import (
    CHECKPOINT_SETTING,
    changed_settings,
    materialize_to_parquet,
)
from tests.llm.support import (
    documents,
    substitute_words,
    in_order,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
)


def write_corpus(spark, folder, doc_rows, label_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def list_scratch_folders(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    return {*checkpoint_dir.glob("scratch-*"), *checkpoint_dir.glob("*/rdd-*")}


def test_each_stage_removes_only_its_injected_rows(spark, tmp_path):
    rng = Random(19)
    benchmark_text = prose(rng, 25)
    clean_rows = [(doc_id, prose(rng, 150)) for doc_id in range(100)]
    injected_by_stage = [
        [(100 + n, prose(rng, 80).upper().replace(" ", "!! ")) for n in range(40)],
        [(200 + n, text.replace(" ", "\n ", 3)) for n, text in clean_rows[:10]],
        [(300 + n, substitute_words(rng, text, 2)) for n, text in clean_rows[5:15]],
        [
            (
                400 + n,
                f"{prose(rng, 90)} {substitute_words(rng, benchmark_text, n % 3)}",
            )
            for n in range(10)
        ],
    ]
    label_rows = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 140, 2)]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + sum(injected_by_stage, []),
        label_rows,
        [(1, benchmark_text)],
    )

    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_tuples(docs_df, "doc_id", "text") == clean_rows + sum(
            injected_by_stage[stage_number:], []
        )
    scratch_before = list_scratch_folders(spark)
    assert collect_sorted_tuples(corpus_pipeline.run(spark, folder), "doc_id") == [
        (doc_id,) for doc_id, _ in clean_rows
    ]
    assert len(list_scratch_folders(spark) - scratch_before) == 1


def test_quality_filter_and_decontamination_handle_edge_case_rows(spark, tmp_path):
    rng = Random(20)
    high_quality = [(doc_id, prose(rng, 40)) for doc_id in range(100, 160)]
    low_quality = [
        (doc_id, prose(rng, 40).upper().replace(" ", "!! "))
        for doc_id in [*range(200, 230), None]
    ]
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id in range(100, 230)] + [
        (None, 1),
        (4, None),
    ]
    benchmark_rows = [
        (4, dict(make_edge_case_rows())[4]),
        (6, dict(make_edge_case_rows())[6][-200:]),
        (None, None),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        make_edge_case_rows() + high_quality + low_quality + low_quality[:1],
        label_rows,
        benchmark_rows,
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")

    accepted = collect_sorted_tuples(
        corpus_pipeline.keep_good_quality(spark, docs_df, folder), "doc_id", "text"
    )
    assert not set(accepted) & set(low_quality) and {
        *high_quality,
        *make_edge_case_rows()[7:12],
    } <= set(accepted)
    assert accepted.count(benchmark_rows[0]) == 2 and ((1, None) in accepted) == (
        (2, "") in accepted
    )
    clean_rows = [
        row
        for row in collect_sorted_tuples(docs_df, "doc_id", "text")
        if not (row[1] or "").endswith((benchmark_rows[0][1], benchmark_rows[1][1]))
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.keep_uncontaminated(spark, docs_df, folder),
            "doc_id",
            "text",
        )
        == clean_rows
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [([], []), (make_edge_case_rows(), [-9, 1, 3, 4, 5, 5, 6, 8, None])],
    ids=["empty", "odd"],
)
def test_handles_edge_case_corpora_without_labels_or_benchmark(
    spark, tmp_path, rows, ids
):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert collect_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == in_order(
        (doc_id,) for doc_id in ids
    )


def test_query_runs_from_cli(spark, tmp_path, out_dir):
    folder = write_corpus(spark, tmp_path, [(1, "a b"), (2, "a\nb")], [], [])
    with changed_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["exact_dedup", "--data", folder, "--out", out_dir])
    assert collect_sorted_tuples(spark.read.parquet(out_dir), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
