"""Queries that run each operator on the full corpus in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, alias_columns
from gleanery.llm.chat.formatting import format_conversations
from gleanery.llm.corpus import select_id_and_text, read_table
from gleanery.llm.decontamination import flag_contaminated
from gleanery.llm.encoders import Vocabulary
from gleanery.llm.exact_dedup import find_exact_duplicates
from gleanery.llm.jaccard.join import find_similarity_groups
from gleanery.llm.language_model import score_documents, train_language_model
from gleanery.llm.line_dedup import remove_repeated_chunks
from gleanery.llm.main_text.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    train_extractor,
)
from gleanery.llm.packing import encode_and_split, pack_pieces
from gleanery.llm.quality import ACCEPT_THRESHOLD, train_quality_model
from gleanery.llm.token_counts import compute_document_lengths
from gleanery.llm.trie.prefixes import build_prefix_trie
from gleanery.llm.url_filter import flag_blocked_captures
from gleanery.llm.whitening import fit_whitening, whiten
from gleanery.session import ensure_parallelism

END_ID = 0


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a tree model trained on synthetic pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = encode_and_split(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(tokenizer),
        end_id=END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    lengths = compute_document_lengths(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )
    return lengths.withColumn("over_limit", F.col("n_tokens") > limit)


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows of ``captures`` that were blocked by the ``url_list`` rules in effect at fetch time."""
    return flag_blocked_captures(
        read_table(spark, data_dir, "captures"), read_table(spark, data_dir, "url_list")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_groups(
        docs, shingle_words=3, threshold=0.9, count_links=False
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines with 50 or more words that occur earlier, and count the removals per document."""
    cleaned = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_lines = F.aggregate(
        "removed.n_lines", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return cleaned.select(
        "doc_id",
        "text",
        *alias_columns(removed_chunks=F.size("removed"), removed_lines=removed_lines),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items it shares a 13-word n-gram with, allowing two substitutions."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring whitespace, and identify the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and a unigram baseline, with 10% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, with 25% of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = ensure_parallelism(select_id_and_text(docs)).select(
        "doc_id", *alias_columns(held_out=held_out, score=model.score(F.col("text")))
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count, subtree totals and prefix-sharing savings."""
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).nodes_with_end_digests()


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 16
) -> DataFrame:
    """Return each embedding's id and its whitened top principal components."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components=components)).select(
        "vec_id", "whitened"
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Format each conversation as templated text and token ids, with a mask of the assistant's tokens."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), Vocabulary.load(tokenizer)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. A null id belongs to no fold."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % n_folds == fold)
