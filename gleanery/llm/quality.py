"""Document quality classifier: a linear SVM over binary n-gram features scaled by naive Bayes ratios (NBSVM).

Log-count ratios are computed over all labelled documents. The hinge loss is then minimised on a bounded sample
by dual coordinate descent, and the margins are calibrated to probabilities. See Wang and Manning, "Baselines
and Bigrams", ACL 2012, and Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.llm.arrays import counts_to_offsets, run_start_mask
from gleanery.llm.corpus import select_id_and_text
from gleanery.llm.linear import fit_hinge_loss, fit_sigmoid, sigmoid
from gleanery.llm.sparse_joins import join_sparse
from gleanery.llm.vectors import sum_over_partitions
from gleanery.llm.words import (
    HASH_MULTIPLIER,
    Words,
    rebatch_by_bytes,
    slice_by_bytes,
    mix64,
)
from gleanery.session import ensure_parallelism

ACCEPT_THRESHOLD = 0.7

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
# Each class's count vector ends with its document count and its text size, in whole KiB so that sums stay exact.
_DOCUMENTS = _NUM_FEATURES
_KIB = _NUM_FEATURES + 1
_SMOOTHING = 4.0

_NON_ASCII = "".join(map(chr, range(128, 256)))
_CHAR_CLASSES = {
    string.ascii_lowercase + _NON_ASCII: "a",
    string.ascii_uppercase: "A",
    string.digits: "0",
}
_BYTE_CLASSES = np.array(
    [
        ord(
            next(
                (
                    symbol
                    for chars, symbol in _CHAR_CLASSES.items()
                    if chr(byte) in chars
                ),
                chr(byte),
            )
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights of the hashed n-grams. Takes a few megabytes regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        margins = np.zeros(len(texts))
        for batch_slice in slice_by_bytes(texts):
            text_indices, features = extract_ngram_features(texts[batch_slice])
            values = _normalise_features(self.ratios[features], text_indices, features)
            margins[batch_slice] = np.bincount(
                text_indices,
                values * self.weights[features],
                batch_slice.stop - batch_slice.start,
            )
        return sigmoid(margins + self.bias)

    def score(self, text: Column) -> Column:
        """Apply :meth:`probabilities` to a column, without truncation. Null and empty texts are scored by the bias alone."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return quality_score(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_rows: int = 10_000,
    sample_bytes: int = 1 << 25,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1, ignoring other labels and null ids.

    Conflicting labels resolve to the lower one, and documents are not deduplicated. The hinge loss is
    fitted on at most ``sample_rows`` texts totalling about ``sample_bytes``, a budget split evenly between the
    classes. With no negative examples every text scores 1; with only negative examples every text scores 0.
    """
    doc_labels = labels.select(
        *alias_columns(
            doc_id=labels["doc_id"].cast("long"), label=labels[label].cast("int")
        )
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    examples = join_sparse(
        ensure_parallelism(select_id_and_text(docs)), doc_labels, ["doc_id"], "inner"
    )

    counts = sum_over_partitions(
        examples.select("text", "label"),
        _count_by_class,
        (2, _NUM_FEATURES + 2),
        np.float32,
    )
    n_negative, n_positive = counts[:, _DOCUMENTS]
    if not (n_negative and n_positive):
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, -np.inf if n_negative else np.inf)

    sample_rates = (
        np.minimum(
            sample_rows / counts[:, _DOCUMENTS], sample_bytes / 1024 / counts[:, _KIB]
        ).clip(max=2)
        / 2
    )
    sample_rate = F.when(F.col("label") == 1, float(sample_rates[1])).otherwise(
        float(sample_rates[0])
    )
    sampled_labels = doc_labels.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) / sample_rate
    ).filter("draw < 1")
    sample = join_sparse(select_id_and_text(docs), sampled_labels, ["doc_id"], "inner")
    sample = sample.repartition(1).sortWithinPartitions("draw").select("text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = _fit_sample(batches, counts, sample_rates, sample_rows)
        yield pa.record_batch(
            {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
        )

    [(weights, bias)] = sample.mapInArrow(fit, "weights binary, bias double").collect()
    return QualityModel(
        _log_count_ratios(counts), np.frombuffer(weights, np.float32), bias
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, accept_from: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``accept_from``. Scoring uses only the row's text and needs no shuffle."""
    return ensure_parallelism(docs).filter(model.score(F.col("text")) >= accept_from)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as parallel arrays, sorted by text index and then feature index.

    Features are 1- and 2-grams of words and 1- to 3-grams of word shapes. A shape encodes the class of a word's
    first, middle and last character and whether it repeats the previous word, so low-quality text is detected
    even when its words are out of vocabulary.
    """
    words = Words.of(texts)
    byte_values = np.frombuffer(words.data, np.uint8)
    text_indices = words.owners
    shapes = (~run_start_mask(text_indices, words.hashes)).astype(np.uint64)
    for offsets in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[byte_values[offsets]]

    pairs = []
    for is_shape, (unigram_hashes, max_order) in enumerate(
        [(words.hashes, 2), (mix64(shapes), 3)]
    ):
        ngram_hashes = unigram_hashes
        for lag in range(max_order):
            ngram_hashes = (
                ngram_hashes[:-1] + unigram_hashes[lag:] if lag else ngram_hashes
            ) * HASH_MULTIPLIER
            features = (ngram_hashes >> 65 - _FEATURE_BITS).view(
                np.int64
            ) << 1 | is_shape
            pairs.append(
                (text_indices[lag:] << _FEATURE_BITS | features)[
                    text_indices[lag:] == text_indices[: len(ngram_hashes)]
                ]
            )
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[run_start_mask(sorted_pairs)]
    return distinct_pairs >> _FEATURE_BITS, distinct_pairs & _NUM_FEATURES - 1


def _normalise_features(
    values: np.ndarray, text_indices: np.ndarray | int, features: np.ndarray
) -> np.ndarray:
    """Scale each text's word and shape features to an L2 norm of at most 1, separately because shapes are far fewer."""
    group_ids = 2 * text_indices + (features & 1)
    return (
        values
        / np.sqrt(1 + np.bincount(group_ids, values * values)).astype(np.float32)[
            group_ids
        ]
    )


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((2, _NUM_FEATURES + 2), np.int64)
    for batch in rebatch_by_bytes(batches):
        labels = batch["label"].to_numpy()
        text_indices, features = extract_ngram_features(batch["text"])
        np.add.at(counts.ravel(), labels[text_indices] * counts.shape[1] + features, 1)
        np.add.at(counts[:, _DOCUMENTS], labels, 1)
        np.add.at(
            counts[:, _KIB],
            labels,
            pc.binary_length(batch["text"]).to_numpy() // 1024 + 1,
        )
    return counts


def _log_count_ratios(
    counts: np.ndarray, leave_out_label: int | None = None
) -> np.ndarray:
    """Return each n-gram's log-count ratio of label 1 to label 0, optionally leaving out one ``leave_out_label`` document.

    Smoothing is proportional to class size, so an unseen n-gram has a log ratio of zero.
    """
    doc_counts = counts[:, [_DOCUMENTS]]
    feature_counts = (
        counts[:, :_NUM_FEATURES] - (np.arange(2) == leave_out_label)[:, None]
    ).clip(0)
    log_negative, log_positive = np.log(
        feature_counts / doc_counts + _SMOOTHING / doc_counts.sum()
    )
    return log_positive - log_negative


def _fit_sample(
    batches: Iterator[pa.RecordBatch],
    counts: np.ndarray,
    sample_rates: np.ndarray,
    max_rows: int,
) -> tuple[np.ndarray, float]:
    """Fit calibrated weights and bias. Leave-one-out ratios make training features match those of unseen texts."""
    ratios = [_log_count_ratios(counts, label) for label in (0, 1)]
    rows, labels = [], []
    for batch in rebatch_by_bytes(batches):
        if not len(batch := batch[: max_rows - len(rows)]):
            continue
        text_indices, features = extract_ngram_features(batch["text"])
        split_offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=len(batch))
        )[1:-1]
        for text_features, label in zip(
            np.split(features.astype(np.int32), split_offsets),
            batch["label"].to_pylist(),
        ):
            rows.append(
                (
                    text_features,
                    _normalise_features(ratios[label][text_features], 0, text_features),
                )
            )
            labels.append(label)

    labels = np.array(labels, int)
    weights, bias = fit_hinge_loss(rows, 2 * labels - 1, _NUM_FEATURES)
    margins = np.array(
        [weights[text_features] @ values + bias for text_features, values in rows]
    )
    slope, intercept = fit_sigmoid(margins, labels, 1 / sample_rates[labels])
    return slope * weights, slope * bias + intercept
