"""Train the DOM node classifier and use it to extract the main text of each page."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.llm.main_text.boosting import Tree, fit_trees, predict_log_odds
from gleanery.llm.main_text.dom import Forest
from gleanery.llm.main_text.features import node_features
from gleanery.llm.main_text.layouts import labelled_page
from gleanery.llm.words import rebatch_by_bytes, slice_by_bytes
from gleanery.session import materialize_and_measure, ensure_parallelism


def generate_synthetic_pages(
    spark: SparkSession, count: int = 3_000, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled pages with random layouts, as columns ``html, main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, texts = zip(*map(labelled_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": pages, "main_text": texts})

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def train_extractor(
    labelled_pages: DataFrame,
    *,
    sample_nodes: int = 300_000,
    rows_per_tree: int = 10_000,
) -> list[Tree]:
    """Train the main-text node classifier on pages with ``html`` and ``main_text`` (one block per line).

    Executors compute features for all nodes, and the trees are fitted on a random sample of about ``sample_nodes``.
    Each tree subsamples about ``rows_per_tree`` of those, favouring nodes that earlier trees misclassify.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            forest = Forest.of(batch["html"].to_pylist())
            main_blocks = [
                set((text or "").split("\n")) - {""}
                for text in batch["main_text"].to_pylist()
            ]
            is_main = [
                text in main_blocks[page]
                for text, page in zip(forest.texts, np.cumsum(forest.is_root) - 1)
            ]
            feature_rows = [row.tobytes() for row in node_features(forest).T.copy()]
            yield pa.record_batch(
                {"features": feature_rows, "label": forest.below(np.array(is_main)) > 0}
            )

    nodes = labelled_pages.select("html", "main_text").mapInArrow(
        featurize_batches, "features binary, label boolean"
    )
    nodes, metrics = materialize_and_measure(nodes, rows=F.count("*"))
    if not metrics["rows"]:
        raise JobError("there are no labelled pages to learn from")
    sample = nodes.sample(min(1.0, sample_nodes / metrics["rows"]), seed=0).toArrow()
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.uint8
    ).reshape(len(sample), -1)
    return fit_trees(
        features.T.copy(), sample["label"].to_numpy(), rows_per_tree=rows_per_tree
    )


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add or overwrite a ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order; ``br`` also ends a block. Null or empty pages, and pages without an article, yield an empty
    string. Pages are processed independently, in linear time regardless of nesting depth, and without a shuffle.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for batch_slice in slice_by_bytes(html)
                for text in predict_main_texts(html[batch_slice].to_pylist(), trees)
            ],
            pa.string(),
        )

    return ensure_parallelism(pages).withColumn("text", main_text("html"))


def predict_main_texts(pages: list[str | None], trees: list[Tree]) -> list[str]:
    """Return the main text of each page in a non-empty list."""
    forest = Forest.of(pages)
    keep_mask = decode(forest, predict_log_odds(trees, node_features(forest))).tolist()
    page_bounds = pairwise([*np.flatnonzero(forest.is_root).tolist(), len(keep_mask)])
    return [
        "\n".join(filter(None, compress(forest.texts[start:end], keep_mask[start:end])))
        for start, end in page_bounds
    ]


def decode(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds subject to tree consistency constraints.

    A node is kept only if its parent is, and an element only if it contains kept text. A strongly negative sidebar
    therefore excludes a high-scoring paragraph inside it, and a strongly positive article retains its best block.
    """
    parents = forest.parents.tolist()
    subtree_scores = scores.tolist()
    best_child = [-1] * len(subtree_scores)
    best_child_score = [0.0 if text else -np.inf for text in forest.texts]
    for node in reversed(range(len(subtree_scores))):
        subtree_scores[node] += min(best_child_score[node], 0.0)
        if (parent := parents[node]) != node:
            subtree_scores[parent] += max(subtree_scores[node], 0.0)
            if subtree_scores[node] >= best_child_score[parent]:
                best_child[parent], best_child_score[parent] = (
                    node,
                    subtree_scores[node],
                )

    keep_mask = []
    for node, parent in enumerate(parents):
        is_candidate = subtree_scores[node] > 0 or best_child[parent] == node
        keep_mask.append(is_candidate and (parent == node or keep_mask[parent]))
    return np.array(keep_mask)
