"""A common interface to public tokenizer formats that encodes texts of any length in evenly sized batches."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, permutations
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from gleanery.errors import JobError
from gleanery.llm.arrays import batch_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SEGMENT_CHARS = 1 << 14
BATCH_BYTES = 1 << 18

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A single space between two words is a safe split point because no token spans it.
_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_PROBE_TEXT = "One of the 12 cafés in New York isn't\nopen at 9 o'clock, so we go on"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_CODEPOINT_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)

EncodeBatch = Callable[[list[str]], list[Sequence[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, read once and shipped to executors with the tasks."""

    kind: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a ``.json``, ``.model`` or ``.tiktoken`` file. Defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise JobError("name a tokenizer file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.suffix not in _ENCODER_LOADERS:
            raise JobError(
                f"{file.name} is none of the known tokenizer files: {', '.join(_ENCODER_LOADERS)}"
            )
        return cls(file.suffix, file.read_bytes())


class Encoder:
    """Produces the same token ids as the vocabulary's native library, without extra tokens, padding or truncation."""

    def __init__(
        self, vocabulary: Vocabulary, segment_chars: int = SEGMENT_CHARS
    ) -> None:
        self._encode = _ENCODER_LOADERS[vocabulary.kind](vocabulary.content)
        self._segment_chars = segment_chars
        self._skipped = self._characters_skipped_at_cuts()

    def lengths(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return the token count of each text, holding only one batch of ids in memory at a time."""
        lengths = np.zeros(len(texts), np.int64)
        for text_index, ids in self._encoded_segments(texts):
            lengths[text_index] += len(ids)
        return lengths

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        chunks_by_text = [[] for _ in texts]
        for text_index, ids in self._encoded_segments(texts):
            chunks_by_text[text_index].append(np.asarray(ids, "<u4"))
        return [np.concatenate(chunks) for chunks in chunks_by_text]

    def _encoded_segments(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[int, Sequence[int]]]:
        segments = [
            (text_index, segment)
            for text_index, text in enumerate(texts)
            for segment in self._segments(text or "")
        ]
        for batch_slice in batch_slices(
            np.array([len(segment.encode()) + 1 for _, segment in segments]),
            BATCH_BYTES,
        ):
            text_indices, batch = zip(*segments[batch_slice])
            yield from zip(text_indices, self._encode(list(batch)))

    def _segments(self, text: str) -> Iterator[str]:
        """Split a long text at safe boundaries. Spans with no safe boundary are left unsplit."""
        start = 0
        while self._skipped is not None and (
            boundary := _BOUNDARY.search(text, start + self._segment_chars)
        ):
            yield text[start : boundary.start()]
            start = boundary.start() + self._skipped
        yield text[start:]

    def _characters_skipped_at_cuts(self) -> int | None:
        """Return 0 if segments keep their leading space, 1 if the tokenizer adds it, None if splitting changes ids."""
        split_points = [
            boundary.start() for boundary in _BOUNDARY.finditer(_PROBE_TEXT)
        ]
        expected_ids = list(self._encode([_PROBE_TEXT])[0])
        for skip_chars in (0, 1):
            tail_segments = [
                _PROBE_TEXT[start + skip_chars : end]
                for start, end in pairwise([*split_points, len(_PROBE_TEXT)])
            ]
            if [
                token
                for ids in self._encode(
                    [_PROBE_TEXT[: split_points[0]], *tail_segments]
                )
                for token in ids
            ] == expected_ids:
                return skip_chars
        return None


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _load_sentencepiece_encoder(content: bytes) -> EncodeBatch:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)


def _load_tiktoken_encoder(content: bytes) -> EncodeBatch:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [encoding.encode_to_numpy(text) for text in texts]


def _load_tokenizers_encoder(content: bytes) -> EncodeBatch:
    """Load a ``.json`` tokenizer. Plain byte-level BPE uses tiktoken, which gives the same ids six times as fast."""

    @cache
    def get_tokenizer() -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode_with_tokenizers(texts: list[str]) -> list[Sequence[int]]:
        return [
            encoded.ids
            for encoded in get_tokenizer().encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_with_tiktoken(text: str) -> Sequence[int]:
        # tiktoken's regex engine overflows its stack on very long spans with no boundary.
        if len(text) > 2 * SEGMENT_CHARS:
            return encode_with_tokenizers([text])[0]
        return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")

    tiktoken_encoding = _to_tiktoken_encoding(json.loads(content))
    return (
        encode_with_tokenizers
        if tiktoken_encoding is None
        else lambda texts: [encode_with_tiktoken(text) for text in texts]
    )


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer spec to tiktoken. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += [
        token["content"].startswith(other["content"])
        for token, other in permutations(added_tokens, 2)
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None

    alphabet = [
        chr(code)
        for code in [*range(256), *_CODEPOINT_TO_BYTE]
        if code not in _CODEPOINT_TO_BYTE.values()
    ]
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not vocab.keys() >= set(alphabet) or any(
        vocab[first] >= vocab[second] for first, second in pairwise(merged_tokens)
    ):
        return None
    ranks = {token_bytes(token): vocab[token] for token in alphabet + merged_tokens}
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "merges",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


_ENCODER_LOADERS = {
    ".json": _load_tokenizers_encoder,
    ".model": _load_sentencepiece_encoder,
    ".tiktoken": _load_tiktoken_encoder,
}
