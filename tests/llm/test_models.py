"""Tests for the language model and quality classifier: exact counts, normalized probabilities and held-out results."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm import language_model, maxent, queries
from gleanery.llm.arrays import explode_indices
from gleanery.llm.language_model import score_documents, train_language_model
from gleanery.llm.linear import fit_hinge_loss
from gleanery.llm.maxent import SYMBOLS, MaxEnt
from gleanery.llm.quality import (
    filter_by_quality,
    extract_ngram_features,
    train_quality_model,
)
from tests.llm.support import (
    VOCABULARY,
    split_ascii_words,
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
)


def compute_unigram_stats(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_ascii_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    stats = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_ascii_words(text), None]]
        stats.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((count + 0.1) / total) for count in freqs),
            )
        )
    return counts.total(), [
        (*row[:3], pytest.approx(row[3])) for row in in_order(stats)
    ]


def train_step(model, symbols, words=None):
    counts = np.zeros((2, *model.factors.shape), np.float32)
    model.tally(counts, symbols, np.array([len(symbols)]), words, np.array([0]))
    model.step(counts, np.zeros_like(model.factors))


def compute_reference_score(model, counts, text):
    """Compute a text's log10 probability under the model token by token, summing logits one feature at a time."""
    tokens, _, symbols, _ = (
        column.tolist() for column in model.lexicon.read(pa.array([text]))
    )
    slots = model.maxent.slots[symbols].tolist()
    sizes = model.maxent.sizes.tolist()
    units = {
        "symbol": slots,
        "class": [slot // 32 for slot in slots],
        "word": [token ^ token >> 32 for token in tokens],
    }
    templates = maxent.COARSE_TEMPLATES + maxent.WORD_TEMPLATES
    log_prob = 0.0
    assert len(model.maxent.factors) == 8_192 * len(templates) and max(sizes) == 32

    def get_factor_index(template_id, pos, node):
        (unit, distances), feature_hash = templates[template_id], 0
        for distance in distances:
            feature_hash = (
                (
                    feature_hash
                    + (units[unit][pos - distance] + 1 if pos >= distance else 0)
                )
                * 0x9E3779B1
                % 2**32
            )
            feature_hash ^= feature_hash >> 15
        return (
            8_192 * template_id
            + (feature_hash + node) * 0x9E3779B1 % 2**32 * 8_192 // 2**32
        )

    for pos, (word, token, symbol, slot) in enumerate(
        zip([*split_ascii_words(text), None], tokens, symbols, slots)
    ):
        all_template_ids = range(len(templates))
        leaf = token % sizes[symbol]
        decisions = [
            (0, slot // 32, all_template_ids),
            (1 + slot // 32, slot % 32, all_template_ids),
        ]
        if sizes[symbol] > 1:
            decisions.append(
                (
                    33 + sizes[:symbol].count(32),
                    leaf,
                    all_template_ids[-maxent.LEAF_TEMPLATES :],
                )
            )
        for node, target, template_ids in decisions:
            factors = [
                model.maxent.factors[get_factor_index(template_id, pos, node)]
                for template_id in template_ids
            ]
            logits = np.log(np.array([model.maxent.priors[node], *factors], float)).sum(
                axis=0
            )
            log_prob += math.log10(math.exp(logits[target]) / np.exp(logits).sum())
        log_prob += math.log10(
            (counts[word] + 0.1) / model.masses[sum(sizes[:symbol]) + leaf]
        )
    return log_prob


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_language_model_beats_exact_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    train_tokens, expected = compute_unigram_stats(
        rows, [text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10]
    )
    scored_rows = queries.lm_scoring(spark, sample_dir).orderBy("doc_id").collect()
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ] == expected
    assert {row.train_tokens for row in scored_rows} == {train_tokens}
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.45 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_counts_are_exact_when_vocabulary_exceeds_lexicon_size(spark):
    train_rows = make_edge_case_rows()
    rows = [*make_edge_case_rows(), (50, "Never SEEN " + VOCABULARY[0].upper())]
    model = train_language_model(
        documents(spark, train_rows), steps=1, lexicon_size=600
    )
    scored_df = score_documents(documents(spark, rows), model)
    assert len(model.lexicon.counts) <= 600 < model.rare.count()
    assert (
        collect_sorted_tuples(scored_df.drop("score"))
        == compute_unigram_stats(rows, [text for _, text in train_rows])[1]
    )
    assert all(
        -math.inf < score < 0 for score, in collect_sorted_tuples(scored_df, "score")
    )


def test_scores_match_reference_softmax_regardless_of_training_task_count(
    spark, monkeypatch
):
    rows = [
        (doc_id, " ".join(map(str, Random(doc_id).choices(range(1_000), k=60))))
        for doc_id in range(150)
    ]
    eval_rows = [*rows[:3], (200, ""), (201, f"never seen {rows[0][1]}")]
    counts = Counter(
        token for _, text in rows for token in [*split_ascii_words(text), None]
    )
    serial_model = train_language_model(documents(spark, rows, partitions=1), steps=2)
    monkeypatch.setattr(language_model, "_MOST_TASK_TOKENS", 100)
    parallel_model = train_language_model(
        documents(spark, rows, partitions=32), steps=2
    )
    expected = [
        (
            doc_id,
            pytest.approx(
                compute_reference_score(serial_model, counts, text), rel=1e-5
            ),
        )
        for doc_id, text in eval_rows
    ]
    assert (
        collect_sorted_tuples(
            score_documents(documents(spark, eval_rows), parallel_model),
            "doc_id",
            "score",
        )
        == expected
    )


def test_learns_dependencies_between_non_adjacent_words(spark):
    rng = Random(14)

    def make_text(get_closing_id):
        return " ".join(
            f"open{n} {rng.choice('xyz')} shut{get_closing_id(n)}"
            for n in rng.choices(range(8), k=40)
        )

    model = train_language_model(
        documents(spark, [(n, make_text(lambda n: n)) for n in range(600)])
    )
    eval_df = documents(
        spark, [(1, make_text(lambda n: n)), (2, make_text(lambda n: 7 - n))]
    )
    [(_, matched_score), (_, mismatched_score)] = collect_sorted_tuples(
        score_documents(eval_df, model), "doc_id", "score"
    )
    assert matched_score > mismatched_score + 30


def test_distinguishes_infrequent_words_with_same_suffix_as_context_and_target(spark):
    rng = Random(20)
    frequent_text = " ".join(VOCABULARY[:600])
    pair_texts = [
        " ".join(f"a{n}ing b{n}ing" for n in rng.sample(range(8), 8))
        for _ in range(200)
    ]
    model = train_language_model(
        documents(spark, list(enumerate([frequent_text] * 250 + pair_texts)))
    )
    assert model.lexicon.counts[512] > 200
    eval_rows = [
        (8 * first + second, f"a{first}ing b{second}ing")
        for first in range(8)
        for second in range(8)
    ]
    scores = np.array(
        collect_sorted_tuples(
            score_documents(documents(spark, eval_rows), model), "doc_id", "score"
        )
    )[:, 1].reshape(8, 8)
    assert (
        scores.diagonal()
        > np.maximum(np.median(scores, axis=0), np.median(scores, axis=1)) + 0.3
    ).all()


def test_next_word_probabilities_sum_to_one():
    rng = np.random.default_rng(21)
    sizes = np.array([1] * (SYMBOLS - 4) + [32, 64, 1_024, 2_080])
    symbols, words = explode_indices(sizes)
    masses = rng.random(len(words)) + 0.1
    model = MaxEnt.untrained(masses, rng.poisson(1, (SYMBOLS, SYMBOLS)), sizes)
    token_ids = np.column_stack(
        [np.full(len(words), 3_000), np.arange(len(words))]
    ).ravel()
    eval_inputs = symbols[token_ids], np.full(len(words), 2), words[token_ids]
    assert 10 ** model.log10_probabilities(*eval_inputs)[1::2] == pytest.approx(
        masses / masses.sum(), 1e-4
    )
    train_ids = rng.integers(2_950, 3_050, 20_000)
    train_step(model, symbols[train_ids], words[train_ids])
    assert (10 ** model.log10_probabilities(*eval_inputs)[1::2]).sum() == pytest.approx(
        1, 1e-4
    )


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(15)
    model = MaxEnt.untrained(
        rng.random(SYMBOLS) + 0.1, rng.poisson(1, (SYMBOLS, SYMBOLS))
    )
    train_step(model, rng.integers(0, 50, 20_000))
    sequences = np.column_stack([np.tile([3, 1, 4], (SYMBOLS, 1)), np.arange(SYMBOLS)])
    assert (
        10 ** model.log10_probabilities(sequences.ravel(), np.full(SYMBOLS, 4))[3::4]
    ).sum() == pytest.approx(1, 1e-4)


def test_log_probabilities_stay_finite_after_long_runs_of_one_symbol():
    rng = np.random.default_rng(19)
    model = MaxEnt.untrained(np.ones(SYMBOLS), rng.poisson(1, (SYMBOLS, SYMBOLS)))
    for symbol in [7, 8, 900, 7] * 3:
        train_step(model, np.full(20_000, symbol))
    assert np.isfinite(np.log(model.factors)).all()
    log_probs = model.log10_probabilities(np.array([7] * 10 + [500]), np.array([11]))
    assert log_probs[-2] == pytest.approx(0, abs=1e-3) and -np.inf < log_probs[-1] < -4


def test_language_model_handles_empty_corpus(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    assert collect_sorted_tuples(
        score_documents(documents(spark, [(1, "a b")]), model).drop("score")
    ) == [(1, 3, 0, 0.0)]


def test_quality_classifier_predicts_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.94
        )


def test_log_count_ratios_match_reference_and_held_out_labels_do_not_leak(
    spark, tmp_path
):
    rows = [
        (doc_id, prose(Random(doc_id), 12) + " !!" * (doc_id % 3 == 0))
        for doc_id in range(60)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows]
    scores = []
    counts_by_class = [Counter(), Counter()]
    for (_, text), (_, quality) in zip(rows, label_rows):
        counts_by_class[quality].update(
            extract_ngram_features(pa.array([text]))[1].tolist()
        )
    features = sorted(counts_by_class[0] | counts_by_class[1])
    expected = [
        math.log(
            (counts_by_class[1][feature] / 40 + 4 / 60)
            / (counts_by_class[0][feature] / 20 + 4 / 60)
        )
        for feature in features
    ]
    model = train_quality_model(documents(spark, rows), labels(spark, label_rows))
    assert (
        model.ratios[features] == pytest.approx(expected, abs=1e-5)
        and not np.delete(model.ratios, features).any()
    )

    for flip in (0, 1):
        flipped_rows = [
            (doc_id, label ^ flip * (zlib.crc32(str(doc_id).encode()) % 4 == 2))
            for doc_id, label in label_rows
        ]
        documents(spark, rows).write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        labels(spark, flipped_rows).write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        scores.append(
            collect_sorted_tuples(
                queries.quality_classifier(spark, f"{tmp_path}/{flip}")
            )
        )
    assert scores[0] == scores[1] and flipped_rows != label_rows


def test_dual_coordinate_descent_finds_maximum_margin():
    rows = [(np.array([0]), np.float32([value])) for value in (0.5, 3, -0.5, -2)]
    weights, bias = fit_hinge_loss(
        rows, np.array([1, 1, -1, -1]), 1, cost=100, tolerance=1e-5, max_epochs=500
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-3)


def test_quality_model_handles_small_sample_invalid_labels_and_edge_case_rows(spark):
    rng = Random(16)
    low_quality = [
        (doc_id, prose(rng, 30).upper().replace(" ", "!! "))
        for doc_id in range(100, 200)
    ]
    high_quality = [(doc_id, prose(rng, 30)) for doc_id in range(200, 500)]
    label_rows = [
        *((doc_id, 0) for doc_id, _ in low_quality[:50]),
        *((doc_id, 1) for doc_id, _ in high_quality[:150]),
    ]
    docs_df = documents(spark, make_edge_case_rows() + low_quality + high_quality)
    model = train_quality_model(
        docs_df,
        labels(spark, [*label_rows, (100, 1), (None, 0), (4, None), (5, 7), (1, 1)]),
        sample_rows=60,
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted_tuples(filtered_df.filter("doc_id >= 100"), "doc_id", "text")
        == high_quality
    )
    scores = collect_sorted_tuples(docs_df.select("doc_id", model.score(F.col("text"))))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_quality_model_handles_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, [(1, "some text")])
    model = train_quality_model(docs_df, labels(spark, marks))
    assert collect_sorted_tuples(docs_df.select(model.score(F.col("text")))) == [
        (score,)
    ]
    assert filter_by_quality(documents(spark, []), model).collect() == []
