"""Chat template rendering and parsing, with escaping to prevent control token injection."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from gleanery.errors import JobError
from gleanery.llm.arrays import counts_to_offsets

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Control strings are these three delimiters plus the ``reserved`` tokens of other formats. They are escaped in
    roles and texts by inserting ``escape`` after their first character, and literal escape characters are doubled.
    Escaping is reversible and leaves text that contains neither unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise JobError(
                "the escape must be one character, and a control string two or more others"
            )
        if len(set(self.marks)) < 3 or any(
            _can_overlap(*pair) for pair in product(self.marks, self.controls)
        ):
            raise JobError(
                "the marks must differ, and none may overlap a control string"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The start, separator and end delimiters of a turn."""
        return self.start, self.separator, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which can appear in escaped text."""
        return *self.marks, *self.reserved

    def escaped(self, text: str) -> str:
        """Return the text with all control strings escaped."""
        doubled = text.replace(self.escape, 2 * self.escape)
        return self._first_characters.sub(lambda match: match[0] + self.escape, doubled)

    def unescaped(self, text: str) -> str:
        """Invert :meth:`escaped`. Also works on a concatenation of escaped texts."""
        return self.escape.join(
            part.replace(self.escape, "") for part in text.split(2 * self.escape)
        )

    def render(self, turns: Sequence[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the start and end UTF-8 byte offsets of each turn's text."""
        segments = [
            segment
            for role, text in turns
            for segment in (
                self.start + self.escaped(role) + self.separator,
                self.escaped(text),
                self.end,
            )
        ]
        offsets = counts_to_offsets([len(segment.encode()) for segment in segments])[
            :-1
        ]
        return "".join(segments), offsets.reshape(-1, 3)[:, 1:]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into turns."""
        escaped_turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in rendered.split(self.end)[:-1]
        )
        return [
            (self.unescaped(role), self.unescaped(text)) for role, text in escaped_turns
        ]

    @cached_property
    def _first_characters(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                for control in self.controls
            )
        )


def _can_overlap(left: str, right: str) -> bool:
    """Return whether occurrences of the two strings can overlap, excluding a string's exact match with itself."""
    return any(
        (first != second and first in second)
        or any(
            first.endswith(second[:prefix_len]) for prefix_len in range(1, len(second))
        )
        for first, second in [(left, right), (right, left)]
    )
