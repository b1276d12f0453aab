"""Tokenize rendered conversations with byte offsets, and build token masks from byte spans."""

from __future__ import annotations

import re

import numpy as np

from gleanery.errors import JobError
from gleanery.llm.arrays import counts_to_offsets
from gleanery.llm.chat.marks import ChatVocabulary
from gleanery.llm.encoders import Encoder


class OffsetEncoder:
    """An encoder that tracks byte offsets. Requires a vocabulary whose tokens concatenate to the exact input bytes."""

    def __init__(self, chat_vocab: ChatVocabulary) -> None:
        self._encoder = Encoder(chat_vocab.vocabulary)
        self._lengths = np.fromiter(map(len, chat_vocab.spellings), np.int64)
        self._set_aside = {
            string: np.array(ids, "<u4") for string, ids in chat_vocab.set_aside.items()
        }
        self._cuts = re.compile(f"({'|'.join(map(re.escape, chat_vocab.set_aside))})")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their byte offsets: the start of each token, followed by the end of the last."""
        parts = self._cuts.split(text) if self._set_aside else [text]
        parts[::2], parts[1::2] = self._encoder.ids(parts[::2]), [
            self._set_aside[part] for part in parts[1::2]
        ]
        ids = np.concatenate(parts)
        offsets = counts_to_offsets(self._lengths[ids])
        if offsets[-1] != len(text.encode()):
            raise JobError(
                "the vocabulary has changed a text, so its mask would be misplaced"
            )
        return ids, offsets


def span_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted byte spans, using binary search for span bounds."""
    starts, ends = spans[spans[:, 0] < spans[:, 1]].T
    token_starts = np.searchsorted(offsets, starts, "right") - 1
    token_stops = np.searchsorted(offsets, ends)
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(offsets))
        for bounds in (token_starts, token_stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0
