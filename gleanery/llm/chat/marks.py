"""Add a special token for each chat template marker, so that no token spans both a marker and message text."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import sentencepiece

from gleanery.errors import JobError
from gleanery.llm.chat.template import ChatTemplate
from gleanery.llm.encoders import Vocabulary, token_bytes

# The symbol SentencePiece uses to represent a space.
_SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialised protobuf for normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}.
# Appending it to a model overrides those fields.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# Detects normalisation or missing tokens using whitespace, uppercase, a ligature, a combining accent and an emoji.
_PROBE_TEXT = "  A\t\r\n\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{SEEDLING} "
_LOSSY_VOCABULARY_MESSAGE = "chat formatting needs a vocabulary that leaves texts as they are: byte-level, or with byte fallback"


@dataclass(frozen=True)
class ChatVocabulary:
    """A ``vocabulary`` adapted to a chat template.

    ``spellings`` maps each token id to its bytes. ``set_aside`` maps strings that bypass the tokenizer to their ids.
    """

    vocabulary: Vocabulary
    spellings: np.ndarray
    set_aside: Mapping[str, list[int]] = field(default_factory=dict)


def with_special_tokens(
    vocabulary: Vocabulary, template: ChatTemplate
) -> ChatVocabulary:
    """Add any missing template markers to the vocabulary as special tokens, using the next available ids.

    The vocabulary must encode any text losslessly, and its existing special tokens must be template control strings.
    """
    return {
        ".json": _adapt_tokenizers_vocabulary,
        ".tiktoken": _adapt_tiktoken_vocabulary,
        ".model": _adapt_sentencepiece_vocabulary,
    }[vocabulary.kind](vocabulary, template)


def _adapt_tokenizers_vocabulary(
    vocabulary: Vocabulary, template: ChatTemplate
) -> ChatVocabulary:
    spec = json.loads(vocabulary.content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if (
        spec.get("normalizer")
        or steps[-1].get("type") != "ByteLevel"
        or steps[-1].get("add_prefix_space")
    ):
        raise JobError(_LOSSY_VOCABULARY_MESSAGE)
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    if unreserved := added_tokens.keys() - set(template.controls):
        raise JobError(
            f"the template must reserve the vocabulary's special tokens {sorted(unreserved)}"
        )

    options = dict.fromkeys(
        ("single_word", "lstrip", "rstrip", "normalized"), False
    ) | {"special": True}
    next_id = 1 + max(*spec["model"]["vocab"].values(), *added_tokens.values())
    missing_tokens = enumerate(
        (marker for marker in template.marks if marker not in added_tokens), next_id
    )
    spec["added_tokens"] += [
        {"id": token_id, "content": marker, **options}
        for token_id, marker in missing_tokens
    ]
    bytes_by_id = {
        token_id: token_bytes(token)
        for token, token_id in spec["model"]["vocab"].items()
    }
    decode_table = _token_bytes_by_id(
        bytes_by_id, {token["content"]: token["id"] for token in spec["added_tokens"]}
    )
    return ChatVocabulary(
        Vocabulary(vocabulary.kind, json.dumps(spec, ensure_ascii=False).encode()),
        decode_table,
    )


def _adapt_tiktoken_vocabulary(
    vocabulary: Vocabulary, template: ChatTemplate
) -> ChatVocabulary:
    """Assign special token ids, skipping the id after the last rank, which is conventionally the end-of-text token."""
    bytes_by_id = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    special_ids = {
        marker: token_id
        for token_id, marker in enumerate(template.marks, max(bytes_by_id) + 2)
    }
    return ChatVocabulary(
        vocabulary,
        _token_bytes_by_id(bytes_by_id, special_ids),
        {marker: [token_id] for marker, token_id in special_ids.items()},
    )


def _adapt_sentencepiece_vocabulary(
    vocabulary: Vocabulary, template: ChatTemplate
) -> ChatVocabulary:
    """Assign special token ids, disable the dummy prefix, and encode literal ``_SPACE_PIECE`` characters as bytes."""
    patched_vocab = Vocabulary(
        vocabulary.kind, vocabulary.content + _PRESERVE_WHITESPACE_SPEC
    )
    model = sentencepiece.SentencePieceProcessor(model_proto=patched_vocab.content)
    piece_ids = {
        model.id_to_piece(token_id): token_id for token_id in range(len(model))
    }
    bytes_by_id = {
        token_id: (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_PIECE, " ").encode()
        )
        for piece, token_id in piece_ids.items()
    }
    if (
        b"".join(bytes_by_id[token_id] for token_id in model.encode(_PROBE_TEXT))
        != _PROBE_TEXT.encode()
    ):
        raise JobError(_LOSSY_VOCABULARY_MESSAGE)

    special_ids = {
        marker: piece_ids.setdefault(marker, len(piece_ids))
        for marker in template.marks
    }
    overrides = {marker: [token_id] for marker, token_id in special_ids.items()}
    overrides[_SPACE_PIECE] = [
        piece_ids[f"<0x{byte:02X}>"] for byte in _SPACE_PIECE.encode()
    ]
    return ChatVocabulary(
        patched_vocab, _token_bytes_by_id(bytes_by_id, special_ids), overrides
    )


def _token_bytes_by_id(
    bytes_by_id: dict[int, bytes], special_ids: Mapping[str, int]
) -> np.ndarray:
    bytes_by_id = bytes_by_id | {
        token_id: token.encode() for token, token_id in special_ids.items()
    }
    return np.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        object,
    )
