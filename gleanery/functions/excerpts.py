"""Extract cards from normalised HTML, representing elements as offset intervals to avoid copying.

An unclosed card contains all subsequent cards, so copying each one in full would repeatedly copy the rest of the page.
Such a card is returned as an excerpt: its own tags wrapped around only the elements that the parser needs, located
by binary search over the intervals. Parsing the excerpt gives the same values as parsing the full card.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise

from gleanery.functions.markup_patterns import search, split_descendant_selector

_ANNOTATED_TAG = re.compile(r"(?:<\.[^>]*+>)*+(<(/?)\d++ [^>]*+>)")
# Matches a marker, the start of a tag (captured without its depth), or a short run of other characters.
_SOURCE_FRAGMENT = re.compile(r"<[.!][^>]*+>|(</?)\d++ |([^<]{1,256})")


@dataclass(frozen=True)
class CardSelectors:
    """The selectors that a card parser uses. The first ``cards`` selector to match on a page locates its cards.

    Within a card, the parser reads the first match of each ``first`` selector, all matches of each ``every``
    selector, and the matches of each ``made_of`` selector whose text consists only of the given character class.
    """

    cards: Sequence[str]
    first: Sequence[str] = ()
    every: Sequence[str] = ()
    made_of: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def finders(self) -> dict[str, re.Pattern]:
        """Compiled regexes, keyed by selector step."""
        selectors = [*self.cards, *self.first, *self.every, *self.made_of]
        return {
            step: re.compile(search(step, "(<)"), re.A)
            for selector in selectors
            for step in split_descendant_selector(selector)
        }


@dataclass(frozen=True)
class CardExtractor:
    """Extracts the cards from a single page. Elements are identified by the offset of their start tag."""

    page: str
    outline: CardSelectors

    def cards(self) -> Iterator[str]:
        """Yield cards in document order: an excerpt if the card contains another card, otherwise the full card."""
        return (
            self.page[start:end] if end else self._excerpt(start)
            for start, end in self._cards
        )

    def openings(self, length: int) -> Iterator[str]:
        """Yield the first ``length`` characters of each full card as plain HTML."""
        for start, end in self._cards:
            prefix = ""
            for fragment in _SOURCE_FRAGMENT.finditer(
                self.page, start, end or self._intervals[start][1]
            ):
                prefix += fragment[1] or fragment[2] or ""
                if len(prefix) >= length:
                    break
            yield prefix[:length]

    @cached_property
    def _cards(self) -> list[tuple[int, int | None]]:
        """The ``(start, end)`` offsets of each card. ``end`` is None if the card contains another card."""
        page = self.page
        starts = next(filter(None, map(self._matches, self.outline.cards)), [])
        cards = []
        for start, next_start in pairwise([*starts, len(page)]):
            end_tag = page.find(
                f"</{page[start + 1 : page.index(' ', start)]} ", start, next_start
            )
            cards.append(
                (start, page.index(">", end_tag) + 1 if end_tag >= 0 else None)
            )
        return cards

    def _excerpt(self, card_start: int) -> str:
        page = self.page
        end = self._intervals[card_start][1]
        selected_starts = []
        for starts, first_only in self._wanted:
            low = bisect_right(starts, card_start)
            high = bisect_right(starts, end - 1)
            selected_starts += starts[low : min(high, low + 1) if first_only else high]
        fragments = [page[card_start : page.index(">", card_start) + 1]]
        last_end = card_start
        for element_start, element_end in map(
            self._intervals.get, sorted(selected_starts)
        ):
            if element_end > last_end:
                fragments.append(page[element_start : (last_end := element_end)])
        return "".join([*fragments, page[page.rindex("<", card_start, end) : end]])

    @cached_property
    def _intervals(self) -> dict[int, tuple[int, int]]:
        """The half-open offset interval of each element, from its class markers through its end tag."""
        intervals, open_tags = {}, []
        for tag in _ANNOTATED_TAG.finditer(self.page):
            if tag[2]:
                start_tag = open_tags.pop()
                intervals[start_tag.start(1)] = start_tag.start(), tag.end()
            else:
                open_tags.append(tag)
        return intervals

    @cached_property
    def _wanted(self) -> list[tuple[list[int], bool]]:
        """For each field selector, the offsets of its required elements and whether the first per card is enough."""
        required = [(self._holders(selector), True) for selector in self.outline.first]
        required += [
            (self._holders(selector), False) for selector in self.outline.every
        ]
        for selector, char_class in self.outline.made_of.items():
            fullmatch = re.compile(f"(?:<[^>]*+>|{char_class})*+").fullmatch
            starts = [
                start
                for start in self._holders(selector)
                if fullmatch(self.page, *self._intervals[start])
            ]
            required.append((starts, False))
        return required

    def _starts(self, step: str) -> list[int]:
        return [
            match.start(1)
            for match in self.outline.finders[step].finditer(self.page)
            if match[1]
        ]

    def _matches(self, selector: str) -> list[int]:
        scopes, *inner_steps = map(self._starts, split_descendant_selector(selector))
        for inner in inner_steps:
            max_ends = [
                0,
                *accumulate((self._intervals[scope][1] for scope in scopes), max),
            ]
            scopes = [
                start
                for start in inner
                if start < max_ends[bisect_right(scopes, start - 1)]
            ]
        return scopes

    def _holders(self, selector: str) -> list[int]:
        """Return the offsets of elements that match the selector's first step and contain a full match."""
        inner, *outer_steps = map(
            self._starts, reversed(split_descendant_selector(selector))
        )
        for outer in outer_steps:
            ends = (self._intervals[start][1] - 1 for start in outer)
            inner = [
                start
                for start, end in zip(outer, ends)
                if bisect_right(inner, start) < bisect_right(inner, end)
            ]
        return inner
