"""Deduplicate passages of whole lines across a corpus.

Candidates are found by shuffling only the hashes of the content-defined :mod:`~gleanery.llm.line_chunks`. A
duplicate chunk is extended over adjacent lines that also match, and is removed if the result covers a full passage
and is byte-identical to the earlier occurrence. Only the bytes needed for that comparison are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, let, alias_columns, fill_null
from gleanery.llm.corpus import to_keyed_rows, row_key
from gleanery.llm.line_chunks import MIN_WORDS, line_chunks
from gleanery.llm.sparse_joins import join_sparse
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import preceding_rows_window
from gleanery.session import (
    materialize,
    materialize_and_measure,
    materialize_to_parquet,
)

_SPAN_COLUMNS = ["key", "start", "length"]


def remove_repeated_chunks(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Return every row with duplicate line spans stripped from ``text`` and listed in ``removed``.

    A span is removed if it has at least ``min_words`` words, regardless of line count, and an exact copy occurs in a
    document with a smaller id (nulls first) or entirely before it in the same document. Shorter duplicates, such as
    closing braces or form answers, are kept, and blank lines are removed only inside a span. Rows with the same id
    and text are treated as one document and get the same result. Null and empty texts are unchanged. Any existing
    ``removed`` column is overwritten.
    """
    chunks = materialize_to_parquet(
        line_chunks(docs, min_words).select("key", "hash", "passages")
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = materialize(
        join_sparse(chunks, duplicate_hashes, ["hash"], "inner").select(
            "key", F.inline("passages")
        )
    )
    duplicate_spans = materialize(_find_duplicate_spans(candidates))

    source_spans = duplicate_spans.select(
        "source", F.col("start") + F.col("shift"), "length"
    )
    texts = docs.select(*alias_columns(key=row_key(docs), text=docs["text"]))
    texts_to_verify = _with_spans(
        texts, duplicate_spans.select(_SPAN_COLUMNS).union(source_spans), "inner"
    )
    occurrences = texts_to_verify.select(
        "key", F.inline(let(_to_terminated_bytes(F.col("text")), _extract_spans))
    )
    first_occurrences = (
        occurrences.groupBy("content")
        .agg(F.min(F.struct(*_SPAN_COLUMNS)).alias("first"))
        .select("first.*")
    )
    verified_spans = _merge_spans(
        skew_safe_join(duplicate_spans, first_occurrences, _SPAN_COLUMNS, "left_anti"),
        ["key"],
    ).drop("line")

    rows = _with_spans(to_keyed_rows(docs), verified_spans, "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        let(_to_terminated_bytes(F.col("row.text")), _remove_spans)
    )
    updated_row = (
        F.col("row")
        .withField("text", text)
        .withField("removed", F.coalesce("spans", F.array()))
    )
    return rows.select(updated_row.alias("row")).select("row.*")


def _find_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Find the maximal spans whose hashes match a single ``source`` document at a constant byte offset, ``shift``."""
    first_occurrences = passages.groupBy("hash").agg(
        F.min(F.struct("key", "start")).alias("first")
    )
    duplicates = skew_safe_join(passages, first_occurrences, ["hash"], "inner").filter(
        "key != first.key or start >= first.start + length"
    )
    aligned = duplicates.withColumns(
        {"source": F.col("first.key"), "shift": F.col("first.start") - F.col("start")}
    )
    return _merge_spans(
        aligned.drop("first", "hash").distinct(), ["key", "source", "shift"]
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans that share the same keys."""
    end = F.col("start") + F.col("length")
    preceding_window = preceding_rows_window(keys, ["start", "length"])
    runs = spans.withColumn(
        "opens", ~is_true(F.col("start") <= F.max(end).over(preceding_window))
    )
    runs = runs.withColumn(
        "run",
        F.count_if("opens").over(
            preceding_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    line_range = alias_columns(
        line=F.min("line"),
        n_lines=F.max(F.col("line") + F.col("n_lines")) - F.min("line"),
    )
    byte_range = alias_columns(start=F.min("start"), length=F.max(end) - F.min("start"))
    return runs.groupBy(*keys, "run").agg(*byte_range, *line_range).drop("run")


def _with_spans(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to a sorted array of its distinct ``spans``."""
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*spans.drop("key").columns))).alias("spans")
    )
    spans_by_doc, metrics = materialize_and_measure(
        spans_by_doc, total=fill_null(F.sum(F.size("spans")), 0)
    )
    return join_sparse(rows, spans_by_doc, ["key"], how, metrics["total"])


def _to_terminated_bytes(text: Column) -> Column:
    return F.concat(text, F.lit("\n")).cast("binary")


def _extract_spans(data: Column) -> Column:
    """Add a ``content`` field with the span's bytes to each element of ``spans``."""
    return F.transform(
        "spans",
        lambda span: span.withField(
            "content", _slice_bytes(data, span.start, span.length)
        ),
    )


def _remove_spans(data: Column) -> Column:
    """Return the text outside ``spans``, dropping the newline appended by :func:`_to_terminated_bytes`."""
    starts = F.array_prepend(
        F.transform("spans", lambda span: span.start + span.length),
        F.lit(0).cast("long"),
    )
    ends = F.array_append(F.col("spans.start"), F.length(data).cast("long"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes(data, start, end - start).cast("string"),
    )
    return let(F.array_join(parts, ""), lambda text: F.left(text, F.length(text) - 1))


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), length.cast("int"))
