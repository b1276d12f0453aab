"""Tests for token counts and sequence packing against the reference tokenizer libraries."""

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gleanery.errors import JobError
from gleanery.llm import queries
from gleanery.llm.encoders import Encoder, Vocabulary
from gleanery.llm.packing import assemble_sequences, encode_and_split, pack_pieces
from gleanery.llm.token_counts import compute_document_lengths
from tests.llm.support import (
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<s>",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x85",
    "\x1c",
    "᠎",
    "'s",
    "'LL",
    "'",
]
TEXT_FRAGMENTS += [
    "the",
    "The",
    "é",
    "é",
    "ΣΑΣ",
    "漢字",
    "🌱",
    "12",
    "½",
    "_",
    "...",
    "\x00",
    "﻿",
    "▁",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_encoder(name="byte_bpe_50k.json"):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_tightly_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.005 * count_best_fit_decreasing_bins(
        [row.length for row in rows], capacity
    )


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_splitting_at_every_boundary_preserves_token_ids(name):
    rng = Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(1_500)
    ]
    encoder = Encoder(Vocabulary.load(get_tokenizer_path(name)), segment_chars=1)
    assert len(list(encoder._segments("three short words"))) == 3
    assert [ids.tolist() for ids in encoder.ids(texts)] == list(
        map(load_reference_encoder(name), texts)
    )


def test_unicode_encoding_matches_reference_tokenizer():
    code_points = [
        cp
        for cp in (*range(0x33500), *range(0xE0000, 0xE0200))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[start : start + 100])
        for start in range(0, len(code_points), 100)
    ]
    assert [ids.tolist() for ids in Encoder(Vocabulary.load()).ids(texts)] == list(
        map(load_reference_encoder(), texts)
    )


def test_rejects_unknown_tokenizer_file_format():
    with pytest.raises(JobError, match="known tokenizer files"):
        Vocabulary.load("vocabulary.txt")


def test_counts_bytes_and_tokens_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (10, " " * 1_200_000 + "x")]
    encode = load_reference_encoder()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        compute_document_lengths(documents(spark, rows), Vocabulary.load())
    ) == in_order(expected)


def test_token_count_and_packing_queries_match_reference_on_sample(spark, sample_dir):
    encode = load_reference_encoder()
    ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    counts = collect_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == sorted(
        (doc_id, len(ids), len(ids) > 1024) for doc_id, ids in ids_by_doc.items()
    )

    pieces = (
        queries.best_fit_packing(spark, sample_dir).orderBy("doc_id", "piece").collect()
    )
    doc_offsets = defaultdict(int)
    assert_tightly_packed(pieces, 2048)
    for row in pieces:
        assert row.start == doc_offsets[row.doc_id] and (
            row.piece == 0 or row.length == 2048
        )
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                [*ids_by_doc[row.doc_id], 0][row.start : doc_offsets[row.doc_id]], "<u4"
            )
        )
    assert doc_offsets == {doc_id: len(ids) + 1 for doc_id, ids in ids_by_doc.items()}


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*make_edge_case_rows(), (10, " a" * 511), (11, " a" * 512)]
    encode = load_reference_encoder()
    packed_df = pack_pieces(
        encode_and_split(
            documents(spark, rows), Vocabulary.load(), end_id=50256, capacity=512
        ),
        512,
    )
    actual = [
        (doc_id, piece.tolist())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, piece in zip(
            row.doc_ids, np.split(row.input_ids, row.offsets[1:]), strict=True
        )
    ]
    encoded_docs = [(doc_id, [*encode(text), 50256]) for doc_id, text in rows]
    expected = [
        (doc_id, ids[max(end - 512, 0) : end])
        for doc_id, ids in encoded_docs
        for end in range(len(ids), 0, -512)
    ]
    assert in_order(actual) == in_order(expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 100),
        lambda rng: 34,
        lambda rng: rng.choice([7, 7, rng.randint(1, 40)]),
    ],
    ids=["even", "all tied", "short with a hot length"],
)
def test_parallel_packing_is_within_tolerance_of_sequential_best_fit(spark, draw):
    rng = Random(6)
    pieces_df = spark.createDataFrame(
        [(draw(rng),) for _ in range(6_000)], "length int"
    )
    rows = pack_pieces(pieces_df, 100).collect()
    assert len(rows) == 6_000
    assert_tightly_packed(rows, 100)


def test_packing_handles_edge_case_lengths_and_column_name_collisions(spark):
    pieces_df = documents(spark, [(None, ""), (0, ""), (3, "")]).withColumns(
        {"length": F.col("doc_id"), "offset": F.lit("x")}
    )
    assert collect_sorted_tuples(pack_pieces(pieces_df, 4), "length", "offset") == [
        (0, None),
        (3, 0),
        (None, None),
    ]
    with pytest.raises(JobError, match="longer than a sequence"):
        pack_pieces(pieces_df, 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_document_lengths(documents(spark, []), Vocabulary.load()).collect()
        == []
    )
    assert (
        assemble_sequences(
            pack_pieces(
                encode_and_split(documents(spark, []), Vocabulary.load(), end_id=0)
            )
        ).collect()
        == []
    )
