"""Tests for chat formatting: lossless round trips and loss masks against tokenizer offsets. All turns are synthetic."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.errors import JobError
from gleanery.llm import queries
from gleanery.llm.arrays import counts_to_offsets
from gleanery.llm.chat.formatting import (
    compute_checksums,
    format_conversations,
    decode_examples,
)
from gleanery.llm.chat.marks import with_special_tokens
from gleanery.llm.chat.offsets import span_mask
from gleanery.llm.chat.template import ChatTemplate
from gleanery.llm.encoders import Vocabulary
from tests.llm.support import (
    make_chat_df,
    make_edge_case_turns,
    collect_sorted_tuples,
    turns_by_conversation,
)

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*TEMPLATE.controls, TEMPLATE.escape, *"<|[/s>a\n", "im_end|>"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def encode_turns_separately(vocabulary, turns, learn_end=False):
    """Return token IDs and the loss mask, encoding each role and text separately.

    Special tokens delimit the segments, so this is equivalent to encoding the whole conversation.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    token_ids = []
    loss_mask = []
    start_id, separator_id, end_id = range(
        tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3
    )
    for role, text in turns:
        role_ids, text_ids = (
            tokenizer.encode(TEMPLATE.escaped(segment), add_special_tokens=False).ids
            for segment in (role, text)
        )
        token_ids += [start_id, *role_ids, separator_id, *text_ids, end_id]
        loss_mask += (
            [0] * (len(role_ids) + 2)
            + [role == "assistant"] * len(text_ids)
            + [role == "assistant" and learn_end]
        )
    return np.array(token_ids, "<u4").tobytes(), bytes(loss_mask)


def expected_checksums(conversations):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def build_checksum_row(conv_id, turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        rendered = TEMPLATE.render(turns)[0]
        return (
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
            len(rendered),
        )

    return sorted(
        build_checksum_row(conv_id, turns) for conv_id, turns in conversations.items()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=4)
)
def test_turns_round_trip_without_special_token_injection(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert [rendered.count(token) for token in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0] * len(TEMPLATE.reserved)
    span_bytes = b"".join(rendered.encode()[start:end] for start, end in spans)
    assert TEMPLATE.unescaped(span_bytes.decode()) == "".join(text for _, text in turns)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), min_size=10, max_size=20),
    st.lists(st.integers(0, 10), max_size=8),
)
def test_span_mask_selects_tokens_overlapping_a_span(lengths, boundaries):
    offsets = counts_to_offsets(lengths)
    spans = np.array(sorted(boundaries)[: len(boundaries) // 2 * 2], np.int64).reshape(
        -1, 2
    )
    covered_bytes = {byte for start, end in spans for byte in range(start, end)}
    expected = [
        not covered_bytes.isdisjoint(range(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert span_mask(offsets, spans).tolist() == expected


def test_render_wraps_turn_in_special_tokens():
    assert (
        TEMPLATE.render([("user", "a\\b</s>")])[0]
        == "<|im_start|>user<|im_sep|>a\\b<␛/s><|im_end|>"
    )


def test_query_round_trips_sample_data(spark, sample_dir, vocabulary):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/conversations.parquet"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    decoded_df = decode_examples(queries.chat_formatting(spark, sample_dir), vocabulary)
    assert collect_sorted_tuples(compute_checksums(decoded_df)) == expected_checksums(
        turns_by_conversation(rows)
    )


@pytest.mark.parametrize("learn_end", [False, True])
def test_edge_case_ids_and_masks_match_tokenizer(spark, vocabulary, learn_end):
    examples_df = format_conversations(
        make_chat_df(spark, make_edge_case_turns()), vocabulary, learn_end=learn_end
    )
    assert collect_sorted_tuples(examples_df) == [
        (
            conv_id,
            0,
            True,
            TEMPLATE.render(turns)[0],
            *encode_turns_separately(vocabulary, turns, learn_end),
        )
        for conv_id, turns in sorted(
            turns_by_conversation(make_edge_case_turns()).items()
        )
    ]


def test_large_conversation_parts_concatenate_to_full_encoding(
    spark, vocabulary, many_partitions
):
    rows = make_edge_case_turns() + [
        (99, turn // 50, "assistant", f"answer {turn % 2}") for turn in range(600)
    ]
    conversations = turns_by_conversation(rows)
    examples_df = format_conversations(
        make_chat_df(spark, rows), vocabulary, part_bytes=4_000
    )
    _, token_ids, loss_masks = zip(
        *collect_sorted_tuples(
            examples_df.filter("conv_id = 99"), "part", "ids", "loss_mask"
        )
    )
    assert len(token_ids) > 10 and (
        b"".join(token_ids),
        b"".join(loss_masks),
    ) == encode_turns_separately(vocabulary, conversations[99])
    assert collect_sorted_tuples(
        compute_checksums(decode_examples(examples_df, vocabulary))
    ) == expected_checksums(conversations)


def test_empty_input(spark, vocabulary):
    assert (
        compute_checksums(
            decode_examples(
                format_conversations(make_chat_df(spark, []), vocabulary), vocabulary
            )
        ).collect()
        == []
    )


def test_rejects_ambiguous_templates_and_lossy_vocabularies(vocabulary):
    for overrides in [
        {"end": "<|im_sep|>"},
        {"start": "###"},
        {"separator": "s>x"},
        {"escape": "|"},
    ]:
        with pytest.raises(JobError):
            ChatTemplate(**overrides)
    with pytest.raises(JobError, match="must reserve"):
        with_special_tokens(vocabulary, ChatTemplate(reserved=()))
    with pytest.raises(JobError, match="byte-level"):
        with_special_tokens(
            Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
            TEMPLATE,
        )


def decoder_of_ranks(content):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "decoder", pat_str=".", mergeable_ranks=ranks, special_tokens={}
    ).decode


def decoder_of_pieces(content):
    """Build a SentencePiece decoder that temporarily prepends a newline, as the library would drop a leading space."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda token_ids: model.decode([model.piece_to_id("<0x0A>"), *token_ids])[1:]


@pytest.mark.parametrize(
    ("name", "decoder", "start_id"),
    [
        ("byte_bpe_multi_50k.tiktoken", decoder_of_ranks, 50_257),
        ("piece_bpe_32k.model", decoder_of_pieces, 32_000),
    ],
    ids=["ranks", "pieces"],
)
def test_reference_decoders_recover_assistant_text_from_loss_mask(
    spark, name, decoder, start_id
):
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))
    edge_case_texts = [
        "  two spaces ",
        "a\N{LOWER ONE EIGHTH BLOCK}b c",
        "<unk><0x41></s>\0\r\n🌱",
        "many words " * 5_000,
    ]
    rows = make_edge_case_turns() + [
        (98, turn, "assistant", text) for turn, text in enumerate(edge_case_texts)
    ]
    conversations = turns_by_conversation(rows)
    decode = decoder(vocabulary.content)
    examples_df = format_conversations(make_chat_df(spark, rows), vocabulary)
    for conv_id, packed_ids, loss_mask in collect_sorted_tuples(
        examples_df, "conv_id", "ids", "loss_mask"
    ):
        token_ids = np.frombuffer(packed_ids, "<u4")
        assistant_text = "".join(
            TEMPLATE.escaped(text)
            for role, text in conversations[conv_id]
            if role == "assistant"
        )
        assert (
            decode(token_ids[np.frombuffer(loss_mask, bool)].tolist()) == assistant_text
        )
        assert (token_ids[token_ids >= start_id] - start_id).tolist() == [
            0,
            1,
            2,
        ] * len(conversations[conv_id])
    assert collect_sorted_tuples(
        compute_checksums(decode_examples(examples_df, vocabulary))
    ) == expected_checksums(conversations)
