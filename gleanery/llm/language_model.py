"""Score texts with a maximum-entropy language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. The 512 most frequent tokens
get dedicated symbols. The rest are grouped into shared symbols by their two-byte suffix, then hashed to one of
that symbol's leaves (roughly one leaf per word). The model predicts the leaf from the preceding words, and a
token's probability within its leaf is proportional to its smoothed count. Each shared leaf reserves probability
mass for unseen words, so the probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.llm.arrays import to_list_array, counts_to_offsets
from gleanery.llm.corpus import select_id_and_text
from gleanery.llm.maxent import SYMBOLS, WIDTH, MaxEnt, leaf_indices
from gleanery.llm.vectors import sum_over_partitions
from gleanery.llm.words import Words, rebatch_by_bytes, mix64
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize_to_parquet, ensure_parallelism

SMOOTHING = 0.1

_END = 0
_DEDICATED_SYMBOLS = SYMBOLS // 2
_TOKENS_PER_COUNT_BATCH = 1 << 21
# Each task returns counts for every weight. The minimum amortizes that cost; the maximum bounds the work per task.
_FEWEST_TASK_TOKENS = 1 << 17
_MOST_TASK_TOKENS = 1 << 22
# Size ratio between consecutive training shards: frequent features converge early, while rare ones need more data.
_SHARD_GROWTH_FACTOR = 1.6


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens in descending order of count, shipped to every task."""

    tokens: pd.Index
    counts: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the token hashes, their lexicon ranks (-1 if absent), their symbols, and the token count per text."""
        tokens, suffix_symbols, lengths = _tokenize_and_hash(texts)
        ranks = self.tokens.get_indexer(tokens)
        return (
            tokens,
            ranks,
            np.where(
                (ranks >= 0) & (ranks < _DEDICATED_SYMBOLS), ranks, suffix_symbols
            ),
            lengths,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The ``rare`` token counts grow with the corpus, so they remain in a DataFrame."""

    lexicon: Lexicon
    rare: DataFrame
    masses: np.ndarray
    maxent: MaxEnt
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    steps: int = 6,
    lexicon_size: int = 1 << 19,
    hash_size: int = 1 << 22,
) -> LanguageModel:
    """Train on every token of every row. Null texts are treated as empty, and rows are not deduplicated.

    Rows are sharded by a hash of id and text, with one shard for each of the ``steps``. Within a step, tasks compute
    partial gradients at the same weights and their sum updates the weights. The model is therefore independent of
    partitioning and core count, up to rounding. ``lexicon_size`` caps the number of token counts shipped to tasks
    and does not affect scores.

    The number of leaves and of word feature weights grows with the vocabulary. Every task holds both in memory, so
    each is capped at about ``hash_size``. A larger vocabulary causes more hash collisions, but no word is dropped.
    """
    texts = _shard_documents(docs, steps)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token long, ending long, count long"
    )
    vocabulary = materialize_to_parquet(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    common, rare = _split_vocabulary(vocabulary, max(lexicon_size, _DEDICATED_SYMBOLS))
    lexicon = Lexicon(pd.Index(common["token"].to_numpy()), common["count"].to_numpy())

    distinct_per_symbol = np.zeros(SYMBOLS, np.int64)
    train_tokens = 0
    for symbol, n_tokens, n_distinct in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        distinct_per_symbol[symbol], train_tokens = n_distinct, train_tokens + n_tokens
    distinct_tokens = int(distinct_per_symbol.sum())
    n_buckets = min(distinct_tokens, hash_size)
    sizes = np.maximum(
        WIDTH
        * np.ceil(
            distinct_per_symbol / max(distinct_tokens, 1) * n_buckets / WIDTH
        ).astype(np.int64),
        1,
    )
    dedicated = Lexicon(
        lexicon.tokens[:_DEDICATED_SYMBOLS], lexicon.counts[:_DEDICATED_SYMBOLS]
    )
    masses = _leaf_masses(vocabulary, dedicated, sizes)

    maxent = MaxEnt.untrained(
        masses,
        _count_bigrams(_coalesce_by_token_count(texts, train_tokens), dedicated),
        sizes,
        n_buckets // WIDTH,
    )
    evidence = np.zeros_like(maxent.factors)
    for shard_id, fraction in enumerate(_shard_fractions(steps)):
        shard = _coalesce_by_token_count(
            texts.where(F.col("share") == shard_id), fraction * train_tokens
        )
        maxent.step(_compute_gradient(shard, dedicated, maxent), evidence)
    return LanguageModel(lexicon, rare, masses, maxent, train_tokens, distinct_tokens)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row, including duplicates and null ids.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is a smoothed unigram
    baseline for comparison. A null or empty text is scored as a single end-of-text token.
    """
    lexicon = model.lexicon
    masses = model.masses
    maxent = model.maxent

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rank -1 indexes the appended 0; counts for tokens outside the lexicon are joined in later.
        log_counts = np.log10(1 + np.append(lexicon.counts, 0) / SMOOTHING)
        for batch in rebatch_by_bytes(batches):
            tokens, ranks, symbols, lengths = lexicon.read(batch["text"])
            doc_starts = counts_to_offsets(lengths)[:-1]
            n_common = np.add.reduceat(ranks >= 0, doc_starts)
            log_unseen_fractions = np.log10(
                SMOOTHING / masses[leaf_indices(maxent.sizes, symbols, tokens)]
            )
            unseen_log_probs = (
                maxent.log10_probabilities(symbols, lengths, tokens)
                + log_unseen_fractions
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_common": n_common,
                    "common_logs": np.add.reduceat(log_counts[ranks], doc_starts),
                    "if_unseen": np.add.reduceat(unseen_log_probs, doc_starts),
                    "others": to_list_array(
                        tokens[ranks < 0], counts_to_offsets(lengths - n_common)
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_common long, common_logs double, if_unseen double, others array<long>"
    partial_scores = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(score_batches, schema)
    partial_scores = materialize_to_parquet(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_matches = skew_safe_join(
        partial_scores.select("row", F.explode("others").alias("token")),
        model.rare,
        ["token"],
        "inner",
    )
    rare_scores = rare_matches.groupBy("row").agg(
        *alias_columns(
            n_rare=F.count("*"),
            rare_logs=F.sum(F.log10(1 + F.col("count") / SMOOTHING)),
        )
    )
    log_count_sum = F.col("common_logs") + F.col("rare_logs")
    unseen_base_score = float(
        np.log10(
            SMOOTHING / (model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
        )
    )
    score_columns = alias_columns(
        n_known=F.col("n_common") + F.col("n_rare"),
        base_score=F.col("n_tokens") * unseen_base_score + log_count_sum,
        score=F.col("if_unseen") + log_count_sum,
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .fillna(0, ["n_rare", "rare_logs"])
        .select("doc_id", "n_tokens", *score_columns)
    )


def _shard_fractions(steps: int) -> np.ndarray:
    sizes = _SHARD_GROWTH_FACTOR ** np.arange(steps)
    return sizes / sizes.sum()


def _shard_documents(docs: DataFrame, steps: int) -> DataFrame:
    """Materialize ``text`` and ``seed``, partitioned by shard id (``share``) so each step reads only its own shard."""
    seeded = ensure_parallelism(select_id_and_text(docs)).select(
        "text", F.xxhash64("doc_id", "text").alias("seed")
    )
    hash_fraction = F.pmod("seed", F.lit(1 << 32)) / (1 << 32)
    shard_id = sum(
        (
            (hash_fraction >= bound).cast("int")
            for bound in _shard_fractions(steps).cumsum()[:-1].tolist()
        ),
        F.lit(0),
    )
    return materialize_to_parquet(
        seeded.withColumn("share", shard_id), partition_by=["share"]
    )


def _coalesce_by_token_count(texts: DataFrame, tokens: float) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        tokens / _MOST_TASK_TOKENS, min(parallelism, tokens / _FEWEST_TASK_TOKENS), 1
    )
    return texts.coalesce(int(np.ceil(n_partitions)))


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 64-bit token hashes, each token's shared suffix symbol, and the token count per text."""
    words = Words.of(texts)
    codes = np.frombuffer(words.data.lower(), np.uint8)
    suffixes = (
        codes[np.maximum(words.ends - 2, words.starts)].astype(np.uint16) << 8
        | codes[words.ends - 1]
    )
    suffix_to_symbol = _DEDICATED_SYMBOLS + (
        mix64(np.arange(1 << 16, dtype=np.uint64)) % (SYMBOLS - _DEDICATED_SYMBOLS)
    ).view(np.int64)
    tokens = words.padded(words.hashes.view(np.int64), _END, 1)
    return (
        tokens,
        words.padded(suffix_to_symbol[suffixes], _DEDICATED_SYMBOLS, 1),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts over buffers of a few million tokens, so a frequent word is shuffled once per buffer."""

    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(
            ["token", "ending"], use_threads=False
        )
        return (
            groups.aggregate([([], "count_all")])
            .rename_columns({"count_all": "count"})
            .to_batches()
        )

    buffer = []
    for batch in rebatch_by_bytes(batches):
        buffer.append(
            pa.record_batch(
                list(_tokenize_and_hash(batch["text"])[:2]), ["token", "ending"]
            )
        )
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _split_vocabulary(vocabulary: DataFrame, size: int) -> tuple[pa.Table, DataFrame]:
    """Return up to ``size`` of the most frequent tokens, sorted by descending count, and a DataFrame of the rest."""
    min_count, running_total = 1 << 62, 0
    bit_length_histogram = (
        vocabulary.groupBy(F.length(F.bin("count"))).count().collect()
    )
    for bits, n_distinct in sorted(bit_length_histogram, reverse=True):
        if (running_total := running_total + n_distinct) <= size:
            min_count = 1 << bits - 1
    dedicated = (
        vocabulary.orderBy(F.desc("count"), F.desc("token"))
        .limit(_DEDICATED_SYMBOLS)
        .collect()
    )
    last_count, last_token = (
        (dedicated[-1]["count"], dedicated[-1]["token"]) if dedicated else (0, 0)
    )
    count = F.col("count")
    is_common = (count >= min(min_count, last_count + 1)) | (
        (count == last_count) & (F.col("token") >= last_token)
    )
    common = (
        vocabulary.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "descending")])
    )
    return common, vocabulary.where(~is_common).select("token", "count")


def _leaf_masses(
    vocabulary: DataFrame, dedicated: Lexicon, sizes: np.ndarray
) -> np.ndarray:
    """Sum the smoothed token counts per leaf, including the mass that shared leaves reserve for unseen words."""
    symbols = pa.table(
        {
            "ending": np.arange(SYMBOLS),
            "first": counts_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    shared = vocabulary.where(~F.col("token").isin(dedicated.tokens.tolist()))
    shared = shared.join(
        F.broadcast(vocabulary.sparkSession.createDataFrame(symbols)), "ending"
    )
    leaves = shared.select(
        *alias_columns(
            leaf=F.col("first") + F.pmod("token", "size"),
            mass=F.col("count") + SMOOTHING,
        )
    )
    n_leaves = int(sizes.sum())

    def sum_masses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        masses = np.zeros(n_leaves)
        for batch in batches:
            np.add.at(masses, batch["leaf"].to_numpy(), batch["mass"].to_numpy())
        return masses

    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    masses = (
        sum_over_partitions(
            leaves.coalesce(parallelism), sum_masses, (n_leaves,), np.float32
        )
        + SMOOTHING
    )
    masses[: len(dedicated.counts)] += dedicated.counts
    return masses


def _count_bigrams(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bigrams = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in rebatch_by_bytes(batches):
            _, _, symbols, _ = lexicon.read(batch["text"])
            np.add.at(bigrams, np.roll(symbols, 1) * SYMBOLS + symbols, 1)
        return bigrams

    return sum_over_partitions(texts, count_partition, (SYMBOLS, SYMBOLS), np.float32)


def _compute_gradient(texts: DataFrame, lexicon: Lexicon, maxent: MaxEnt) -> np.ndarray:
    """Sum :meth:`MaxEnt.tally` over all texts. The weights, bounded by ``hash_size``, are broadcast for this call only."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(vars(maxent))
    shape = (2, *maxent.factors.shape)

    def tally_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = MaxEnt(**broadcast_weights.value)
        counts = np.zeros(shape, np.int32)
        for batch in rebatch_by_bytes(batches):
            tokens, _, symbols, lengths = lexicon.read(batch["text"])
            model.tally(counts, symbols, lengths, tokens, batch["seed"].to_numpy())
        return counts

    try:
        return sum_over_partitions(texts, tally_partition, shape, np.float32)
    finally:
        broadcast_weights.destroy()
