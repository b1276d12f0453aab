"""Format conversations as training examples, and decode the examples for round-trip verification."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.llm.arrays import iter_rows
from gleanery.llm.chat.marks import with_special_tokens
from gleanery.llm.chat.offsets import OffsetEncoder, span_mask
from gleanery.llm.chat.template import ChatTemplate
from gleanery.llm.conversations import (
    TURN_ORDER,
    aggregate_preceding_by_range,
    normalise_turns,
    split_conversations,
)
from gleanery.llm.digests import sha256_in_order
from gleanery.llm.encoders import Vocabulary
from gleanery.llm.words import BATCH_BYTES
from gleanery.operators.ordering import total
from gleanery.session import limit_python_batches, materialize_to_parquet

PART_BYTES = 1 << 22

_TURN_BYTES = 64
_PART_COLUMNS = ("conv_id", "part", "is_whole")
_PART_SCHEMA = "conv_id long, part long, is_whole boolean"


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build an example per conversation: ``conv_id, part, is_whole``, rendered ``text``, ``ids`` and ``loss_mask``.

    Each conversation is rendered in full and encoded once. Token ids are little-endian uint32. The mask has one byte
    per token, set to 1 for the text of ``loss_roles`` turns and, with ``learn_end``, for their end-of-turn tokens.

    Only conversations larger than ``part_bytes``, far beyond any context window, are split. They are split at turn
    boundaries and formatted by multiple tasks; concatenating the parts in ascending order gives exactly the unsplit
    result. See :mod:`gleanery.llm.conversations` for how nulls, ties and duplicate rows are handled. Empty texts keep
    their special tokens, long texts are never truncated, and other columns are ignored.
    """
    chat_vocab = with_special_tokens(vocabulary, template)
    end_bytes = len(template.end.encode()) if learn_end else 0

    def build_examples(rows: Iterator[tuple]) -> Iterator[dict]:
        encoder = OffsetEncoder(chat_vocab)
        for part_key, group in groupby(rows, itemgetter(0, 1, 2)):
            turns = [(role, text) for *_, role, text in group]
            text, spans = template.render(turns)
            ids, offsets = encoder.encode(text)
            mask = span_mask(
                offsets,
                spans[[role in loss_roles for role, _ in turns]] + [0, end_bytes],
            )
            yield dict(
                zip(_PART_COLUMNS, part_key),
                text=text,
                ids=ids.tobytes(),
                loss_mask=mask.tobytes(),
            )

    limit_python_batches(turns_df.sparkSession)
    parts = _split_into_parts(normalise_turns(turns_df), part_bytes).repartition(
        "conv_id", "part"
    )
    sorted_df = parts.sortWithinPartitions("conv_id", "part", *TURN_ORDER).select(
        *_PART_COLUMNS, "role", "text"
    )
    return sorted_df.mapInArrow(
        _make_arrow_mapper(build_examples),
        f"{_PART_SCHEMA}, text string, ids binary, loss_mask binary",
    )


def decode_examples(
    examples: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each example's ``text``, ``turns`` and unescaped ``loss`` text from only its token ids and mask."""
    bytes_by_id = with_special_tokens(vocabulary, template).spellings

    def decode_rows(rows: Iterator[tuple]) -> Iterator[dict]:
        for *part_key, ids, mask in rows:
            tokens = bytes_by_id[np.frombuffer(ids, "<u4")]
            text, loss_text = (
                b"".join(seq.tolist()).decode()
                for seq in (tokens, tokens[np.frombuffer(mask, bool)])
            )
            turns = [
                {"role": role, "text": content}
                for role, content in template.parse(text)
            ]
            yield dict(
                zip(_PART_COLUMNS, part_key),
                text=text,
                turns=turns,
                loss=template.unescaped(loss_text),
            )

    schema = f"{_PART_SCHEMA}, text string, turns array<struct<role: string, text: string>>, loss string"
    return examples.select(*_PART_COLUMNS, "ids", "loss_mask").mapInArrow(
        _make_arrow_mapper(decode_rows), schema
    )


def compute_checksums(decoded_df: DataFrame) -> DataFrame:
    """Compute checksums and sizes per conversation from the output of :func:`decode_examples`.

    The result has the columns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    ``turns_sha256`` covers each turn's role and text, both followed by a line feed.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length("text"),
    }
    texts = {"turns": F.array_join(lines, ""), "loss": F.col("loss")}
    is_whole = F.col("is_whole")
    # Hash unsplit conversations without a shuffle; only split conversations need to retain their text.
    parts = materialize_to_parquet(
        decoded_df.select(
            *_PART_COLUMNS,
            *(size.cast("long").alias(name) for name, size in sizes.items()),
            *(
                F.when(is_whole, F.sha2(text, 256)).alias(f"{name}_sha256")
                for name, text in texts.items()
            ),
            *(F.when(~is_whole, text).alias(name) for name, text in texts.items()),
        )
    )
    totals = (
        parts.filter(~is_whole)
        .groupBy("conv_id")
        .agg(*(F.sum(name).alias(name) for name in sizes))
    )
    split_checksums = totals.join(
        sha256_in_order(parts.filter(~is_whole), ["conv_id"], "part", list(texts)),
        "conv_id",
    )
    columns = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    ]
    return parts.filter(is_whole).select(columns).unionByName(split_checksums)


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + _TURN_BYTES
    )
    regular, oversized = split_conversations(turns_df, F.sum(turn_bytes) > part_bytes)
    unsplit = regular.select(
        "*", *alias_columns(part=F.lit(0).cast("long"), is_whole=F.lit(True))
    )
    if oversized is None:
        return unsplit
    with_offsets = aggregate_preceding_by_range(
        oversized, TURN_ORDER, part=total(turn_bytes)
    )
    return unsplit.unionByName(
        with_offsets.withColumns(
            {"part": F.expr(f"part div {part_bytes}"), "is_whole": F.lit(False)}
        )
    )


def _make_arrow_mapper(
    transform: Callable[[Iterator[tuple]], Iterator[dict]],
) -> Callable:
    """Wrap ``transform`` for ``mapInArrow``, skipping empty partitions and emitting batches of similar size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _batch_by_text_size(
                transform(iter_rows(chain([first_batch], batches)))
            )

    return map_partition


def _batch_by_text_size(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        if (size := size + len(row["text"])) >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
