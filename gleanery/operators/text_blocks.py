"""Text block extraction, topic clustering and query similarity.

Embeddings are trained on the pages themselves using reflective random indexing: each word starts as a random
vector and is replaced by the mean of the blocks containing it, so words with similar contexts get similar
vectors. The vectors are stored in a table with one row per word, and no pairwise block comparison is needed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.expressions import ColumnLike, let, once
from gleanery.functions.text import SPACE, strip
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize

BLOCK_KEY = ("page_id", "block_no")

# One dimension for each bit of a word's hash.
_DIMENSIONS = range(64)
_WORD_PATTERN = r"\p{L}+"
_BLOCK_START_PATTERN = (
    r"(?=<\d+ (?:h[1-6]|body|nav|main|section|article|aside|footer|table|[ou]l)[ >])"
)


def extract_distinct_words(text: ColumnLike) -> Column:
    """Return the distinct lowercase words in a block or query."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )


def blocks(pages: DataFrame, min_words: int) -> DataFrame:
    """Split pages at headings and sections into ``block_no`` and ``text``, dropping blocks under ``min_words``."""
    sections = pages.select(
        "page_id",
        F.posexplode(F.split("page", _BLOCK_START_PATTERN)).alias("block_no", "markup"),
    )
    text = strip(F.regexp_replace(markup.strip_tags("markup", " "), f"{SPACE}+", " "))
    is_long_enough = F.regexp_count("text", F.lit(_WORD_PATTERN)) >= max(min_words, 1)
    return sections.select(*BLOCK_KEY, once(text).alias("text")).filter(is_long_enough)


def train_word_vectors(all_blocks: DataFrame, block_count: int) -> DataFrame:
    """Return each ``word`` with its trained unit ``vector`` and inverse document frequency ``weight``."""
    block_words = _explode_words(all_blocks)
    initial_vector = F.array(
        *(F.getbit(F.xxhash64("word"), F.lit(bit)) - 0.5 for bit in _DIMENSIONS)
    )
    idf_weights = materialize(
        block_words.groupBy("word").agg(
            F.log(1 + block_count / F.count("*")).alias("weight")
        )
    )
    block_vectors = embed(all_blocks, idf_weights.withColumn("vector", initial_vector))
    word_vectors = (
        skew_safe_join(block_words, block_vectors, BLOCK_KEY, "inner")
        .groupBy("word")
        .agg(_normalised_weighted_sum(F.lit(1)))
    )
    return materialize(word_vectors.join(idf_weights, "word"))


def embed(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Compute a unit ``vector`` for each block with at least one word in the vocabulary."""
    return (
        skew_safe_join(_explode_words(texts), word_vectors, ["word"], "inner")
        .groupBy(*BLOCK_KEY)
        .agg(_normalised_weighted_sum(F.col("weight")))
    )


def assign_topics(embeddings: DataFrame, num_topics: int) -> DataFrame:
    """Assign each block a ``topic`` by clustering the vectors with k-means."""
    features = embeddings.withColumn("features", array_to_vector(F.col("vector")))
    # Use the row solver: the block solver fails when there are fewer distinct points than topics.
    model = KMeans(
        k=num_topics, maxIter=8, seed=1, solver="row", predictionCol="topic"
    ).fit(features)
    return model.transform(features).drop("features")


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the dot product, which equals cosine similarity for unit vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        *BLOCK_KEY, F.explode(extract_distinct_words("text")).alias("word")
    )


def _normalised_weighted_sum(weight: Column) -> Column:
    """Return an aggregate expression for the L2-normalised weighted sum of the vectors."""

    def normalise(vector: Column) -> Column:
        return let(
            F.sqrt(dot(vector, vector)) + 1e-12,
            lambda norm: F.transform(vector, lambda value: value / norm),
        )

    return let(
        F.array(*(F.sum(weight * F.col("vector")[index]) for index in _DIMENSIONS)),
        normalise,
    ).alias("vector")
