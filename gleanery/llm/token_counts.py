"""Count tokens with an Arrow UDF that returns only lengths, to avoid sending token ids to the JVM."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.llm.corpus import select_id_and_text
from gleanery.llm.encoders import Encoder, Vocabulary
from gleanery.llm.words import slice_by_bytes
from gleanery.session import ensure_parallelism


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty.

    Long texts are split at boundaries that don't affect tokenization, and encoded in batches of similar byte size.
    """

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(vocabulary)
            lengths = np.zeros(len(texts), np.int64)
            for batch_slice in slice_by_bytes(texts):
                lengths[batch_slice] = encoder.lengths(texts[batch_slice].to_pylist())
            yield pa.array(lengths)

    return count_tokens(text)


def compute_document_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, including duplicates and null ids. Null text counts as empty."""
    length_cols = alias_columns(
        n_bytes=F.octet_length("text").cast("long"),
        n_tokens=token_count(F.col("text"), vocabulary),
    )
    return ensure_parallelism(select_id_and_text(docs)).select("doc_id", *length_cols)
