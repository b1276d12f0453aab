"""Pipeline that turns raw documents into packed training sequences.

The ``sf_dir`` directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
filters rows and preserves the input schema, and empty input produces empty output. Every stage processes the full
text, up to the length that :mod:`gleanery.llm` supports, and places no restrictions on the names of other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.__main__ import main
from gleanery.llm.corpus import read_table
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.encoders import Vocabulary
from gleanery.llm.exact_dedup import drop_exact_duplicates
from gleanery.llm.jaccard.join import drop_near_duplicates
from gleanery.llm.packing import encode_and_split, pack_pieces
from gleanery.llm.quality import filter_by_quality, train_quality_model
from gleanery.llm.queries import END_ID
from gleanery.ownership import Run
from gleanery.session import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below 0.7.

    Null text is scored as an empty string. Scores depend only on the text, so duplicate rows get the same result.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest id.

    Fully duplicate rows and null or empty texts are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Texts with no words are always kept, null ids sort last, and duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows that contain a benchmark passage, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each chunk's token ids, checksum and position.

    Null text encodes to a single end token, duplicate rows are each packed, and equal-length chunks keep input order.
    """
    return pack_pieces(
        encode_and_split(docs, Vocabulary.load(), end_id=END_ID)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's scratch data and input are deleted once its output is written, so only the final output remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Run(spark) as pipeline_run:
        for _, stage in STAGES:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir))
            pipeline_run.clear_scratch(docs)
        return pipeline_run.keep(docs)


if __name__ == "__main__":
    main(choices={"run": run})
