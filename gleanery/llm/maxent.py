"""Numerical routines for a hashed maximum-entropy next-word model.

The softmax is hierarchical: the first level selects one of 32 classes, the second one of that class's 32 symbols,
and further 32-way levels select among the leaves that the symbol's words hash to. At every level, each context
feature hashes to one row of weights, and the logits are the sum of these rows. See
Goodman, "Classes for Fast Maximum Entropy Training", 2001, and Mikolov et al., ASRU 2011.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gleanery.llm.arrays import explode_indices, counts_to_offsets
from gleanery.llm.words import mix64

WIDTH = 32
SYMBOLS = WIDTH * WIDTH

# A feature combines the words at these lags, or just their symbols or classes, which generalise better after rare
# words. Class and symbol prediction use all templates; leaf prediction uses only the last LEAF_TEMPLATES.
COARSE_TEMPLATES = (
    ("symbol", (1,)),
    ("symbol", (2,)),
    ("class", (3, 4)),
    ("class", (5, 6)),
)
WORD_TEMPLATES = (("word", (1, 2)), ("word", (1,)), ("word", (2,)))
LEAF_TEMPLATES = 2

_COARSE_ROWS = 1 << 13
_BATCH_TOKENS, _BATCH_LEAVES = 1 << 12, 1 << 17
# The smoothing pseudo-count for each weight, and the decay factor applied to counts from earlier steps.
_PRIOR_EVIDENCE, _MEMORY = 4.0, 0.5
# All features of a softmax correct the same error at once, so updates are damped to avoid overshooting.
_STEP_SIZE = 0.28
_CUMSUM_MATRIX = np.tril(np.ones((WIDTH, WIDTH), np.float32))
_LEAST_ODDS, _GREATEST_ODDS = np.exp(np.float32([-60, 20]))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MaxEnt:
    """Hashed maximum-entropy language model. ``slots`` maps each symbol to ``32 * class + index within the class``.

    ``sizes`` holds the number of leaves per symbol. Biases and weights are stored exponentiated, as ``priors``
    and ``factors``, so a softmax needs only multiplication. With all factors at 1 this is a unigram model. Each
    feature template has its own range of weight rows.

    The ``words`` arguments are the tokens' signed 64-bit hashes; if None, each symbol is treated as one word.
    """

    slots: np.ndarray
    sizes: np.ndarray
    priors: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls,
        leaf_masses: np.ndarray,
        bigrams: np.ndarray,
        sizes: np.ndarray | None = None,
        word_rows: int = 0,
    ) -> MaxEnt:
        """Initialise a unigram model from positive leaf masses, clustering symbols into classes by co-occurrence."""
        sizes = np.ones(SYMBOLS, np.int64) if sizes is None else sizes
        class_members = np.array(
            _bisect(np.arange(SYMBOLS), _embed_symbols(bigrams))
        ).reshape(WIDTH, WIDTH)
        leaf_offsets = counts_to_offsets(sizes)[:-1]
        symbol_masses = np.add.reduceat(leaf_masses, leaf_offsets)[class_members]
        odds = np.vstack(
            [
                symbol_masses.sum(axis=1),
                symbol_masses,
                np.zeros((_softmax_counts(sizes).sum(), WIDTH)),
            ]
        )
        for start in range(0, len(leaf_masses), _BATCH_LEAVES):
            leaves = np.arange(start, min(start + _BATCH_LEAVES, len(leaf_masses)))
            symbols = np.searchsorted(leaf_offsets, leaves, "right") - 1
            for active_indices, nodes, branches in _paths(
                sizes, symbols, leaves - leaf_offsets[symbols]
            ):
                np.add.at(odds, (nodes, branches), leaf_masses[start + active_indices])
        priors = (odds / odds.sum(axis=1, keepdims=True)).astype(np.float32)
        num_rows = len(COARSE_TEMPLATES) * _COARSE_ROWS + max(
            word_rows, len(WORD_TEMPLATES) * _COARSE_ROWS
        )
        return cls(
            np.argsort(class_members.ravel()).astype(np.uint32),
            sizes,
            priors,
            np.ones((num_rows, WIDTH), np.float32),
        )

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the conditional log10 probability of each token's leaf, for concatenated texts of ``lengths``."""
        probs = np.ones(len(symbols))
        for tokens, nodes, rows, targets in self.softmaxes(symbols, lengths, words):
            odds = self._odds(nodes, rows)
            probs[tokens] *= odds.take(np.arange(0, odds.size, WIDTH) + targets) / (
                odds @ _CUMSUM_MATRIX[-1]
            )
        return np.log10(probs)

    def tally(
        self,
        counts: np.ndarray,
        symbols: np.ndarray,
        lengths: np.ndarray,
        words: np.ndarray | None,
        seeds: np.ndarray,
    ) -> None:
        """Add both terms of the log-likelihood gradient to ``counts``: each weight's observed and expected counts.

        One sample from the model is an unbiased estimate of the expectation, so a token updates two entries per
        row instead of all of them. Sampling is seeded per text, so the sums do not depend on partitioning.
        """
        text_indices, positions = explode_indices(lengths)
        rng_state = mix64(
            seeds.view(np.uint64)[text_indices] + positions.view(np.uint64)
        ).astype(np.uint32)
        observed, expected = counts.reshape(2, -1)
        for tokens, nodes, rows, targets in self.softmaxes(symbols, lengths, words):
            rng_state[tokens] = draws = (
                rng_state[tokens] ^ rng_state[tokens] >> 15
            ) * _HASH_MULTIPLIER
            cum_odds = _CUMSUM_MATRIX @ self._odds(nodes, rows).T
            samples = (
                cum_odds[:-1] <= cum_odds[-1] * (draws.astype(np.float32) / 2**32)
            ).sum(axis=0, dtype=np.uint8)
            row_offsets = rows * WIDTH
            np.add.at(observed, (row_offsets + targets).ravel(), counts.dtype.type(1))
            np.add.at(expected, (row_offsets + samples).ravel(), counts.dtype.type(1))

    def step(self, counts: np.ndarray, decayed_counts: np.ndarray) -> None:
        """Update the weights in place with a Newton-style gradient step computed from the aggregated ``counts``.

        A weight's curvature is its expected count plus ``decayed_counts`` from earlier steps, also updated in place.
        """
        counts += decayed_counts + _PRIOR_EVIDENCE
        observed, expected = counts
        np.multiply(observed - _PRIOR_EVIDENCE, _MEMORY, out=decayed_counts)
        observed /= expected
        np.multiply(
            self.factors, np.power(observed, _STEP_SIZE, out=observed), out=self.factors
        )

    def softmaxes(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield token indices, softmax nodes, weight rows and targets for each token batch and hierarchy level."""
        words = symbols if words is None else words
        slots = self.slots[symbols]
        positions = explode_indices(lengths)[1]
        units = {
            "symbol": 1 + slots,
            "class": 1 + slots // WIDTH,
            "word": 1 + (words ^ words >> 32).astype(np.uint32),
        }
        templates = COARSE_TEMPLATES + WORD_TEMPLATES
        features = np.zeros((len(templates), len(slots)), np.uint32)
        for feature, (unit, lags) in zip(features, templates):
            for lag in lags:
                feature[:] = (
                    feature + np.roll(units[unit], lag) * (positions >= lag)
                ) * _HASH_MULTIPLIER
                feature ^= feature >> 15

        word_rows = (len(self.factors) - len(COARSE_TEMPLATES) * _COARSE_ROWS) // len(
            WORD_TEMPLATES
        )
        row_counts = np.array(
            [_COARSE_ROWS] * len(COARSE_TEMPLATES) + [word_rows] * len(WORD_TEMPLATES)
        )
        row_offsets, row_counts = (
            counts_to_offsets(row_counts)[:-1, None],
            row_counts[:, None],
        )

        def hash_to_rows(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            hashes = (context + nodes.astype(np.uint32)) * _HASH_MULTIPLIER
            return row_offsets[-len(context) :] + (
                hashes * row_counts[-len(context) :] >> 32
            )

        for start in range(0, len(slots), _BATCH_TOKENS):
            tokens = slice(start, start + _BATCH_TOKENS)
            classes = slots[tokens] // WIDTH
            member_indices = slots[tokens] & WIDTH - 1
            for nodes, targets in [
                (np.zeros_like(classes), classes),
                (1 + classes, member_indices),
            ]:
                yield tokens, nodes, hash_to_rows(features[:, tokens], nodes), targets
        for level in _paths(self.sizes, symbols, words % self.sizes.take(symbols)):
            for start in range(0, len(level[0]), _BATCH_TOKENS):
                tokens, nodes, targets = (
                    column[start : start + _BATCH_TOKENS] for column in level
                )
                yield tokens, nodes, hash_to_rows(
                    features[-LEAF_TEMPLATES:].take(tokens, axis=1), nodes
                ), targets

    def _odds(self, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        odds = self.priors.take(nodes, axis=0)
        with np.errstate(over="ignore"):
            for template_rows in rows:
                odds *= self.factors.take(template_rows, axis=0)
        return odds.clip(_LEAST_ODDS, _GREATEST_ODDS, out=odds)


def leaf_indices(
    sizes: np.ndarray, symbols: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return each word's global leaf index across all symbols."""
    return counts_to_offsets(sizes)[symbols] + words % sizes[symbols]


def _softmax_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of softmax nodes per level and symbol, ordered from the leaves up."""
    strides = WIDTH ** np.arange(len(np.base_repr(sizes.max() - 1, WIDTH)))[:, None]
    return np.where(sizes > strides, -(-sizes // (strides * WIDTH)), 0)


def _paths(
    sizes: np.ndarray, symbols: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's active indices, softmax nodes and branches for leaves at ``positions`` in their symbols."""
    node_counts = _softmax_counts(sizes)
    for counts, offsets in zip(
        node_counts,
        1
        + WIDTH
        + counts_to_offsets(node_counts.ravel())[:-1].reshape(node_counts.shape),
    ):
        active_indices = np.flatnonzero(counts.take(symbols))
        positions, branches = positions // WIDTH, positions & WIDTH - 1
        yield active_indices, (offsets.take(symbols) + positions).take(
            active_indices
        ), branches.take(active_indices)


def _embed_symbols(bigrams: np.ndarray) -> np.ndarray:
    """Compute a unit-length spectral embedding for each symbol from its bigram co-occurrence counts."""
    cooccurrence = (bigrams + bigrams.T) * (1 - np.eye(SYMBOLS)) + 1e-3
    scale = np.sqrt(cooccurrence.sum(axis=1))
    affinity = (
        cooccurrence / np.outer(scale, scale)
        - np.outer(scale, scale) / cooccurrence.sum()
    )
    embeddings = np.random.default_rng(0).normal(size=(SYMBOLS, WIDTH // 2))
    for _ in range(8):
        embeddings = affinity @ (affinity @ np.linalg.qr(embeddings).Q)
    return embeddings / (np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-30)


def _bisect(symbols: np.ndarray, embeddings: np.ndarray) -> list[int]:
    """Order symbols into consecutive clusters of 32 by recursive bisection along the first principal component."""
    if len(symbols) == WIDTH:
        return symbols.tolist()
    centred = embeddings[symbols] - embeddings[symbols].mean(axis=0)
    ordered = symbols[
        np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
    ]
    return [
        symbol for half in np.split(ordered, 2) for symbol in _bisect(half, embeddings)
    ]
