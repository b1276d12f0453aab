"""Parse HTML pages in a single linear pass into trees of block elements and text runs, stored as flat arrays."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

TEXT = "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
).union(HEADING_TAGS)
# A custom element is treated as inline when it appears inside one of these tags or follows text.
_PROSE_TAGS = frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
).union(HEADING_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROLS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_AUTO_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_AUTO_CLOSED_TAGS |= {
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.S | re.I | re.A,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#[^\s"']""", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages in document order. The subtree of node ``i`` spans indices ``[i, ends[i])``."""

    tags: list[str]
    names: list[str]
    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray
    controls: np.ndarray

    @classmethod
    def of(cls, pages: Iterable[str | None]) -> Forest:
        """Parse one or more pages. Every page, even a null or empty one, gets a root node that is its own parent."""
        nodes = []
        for page in pages:
            _PageParser(nodes).read(page or "")
        tags, names, texts, *numeric_fields = zip(*nodes)
        return cls(list(tags), list(names), list(texts), *map(np.array, numeric_fields))

    @property
    def is_root(self) -> np.ndarray:
        """Boolean mask of the page root nodes."""
        return self.parents == np.arange(len(self.parents))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


class _PageParser:
    """Parses a page and appends its nodes to ``nodes``, each as a list of values in :class:`Forest` field order."""

    _END, _CONTROLS = 4, 7

    def __init__(self, nodes: list[list]) -> None:
        self.nodes = nodes
        self.stack: list[tuple[str, int | None]] = [("", len(nodes))]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.link_chars = self.inline_tags = self.link_depth = 0
        nodes.append(["", "", "", len(nodes), 0, 0, 0, 0])

    def read(self, page: str) -> None:
        position = int(page.startswith("﻿"))
        for markup in _MARKUP.finditer(page):
            if markup.start() > position:
                self._text(page[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(page[position:])
        while self.stack:
            self._close()

    def _text(self, raw: str) -> None:
        if self.stack[-1][1] is not None and (self.parts or raw.strip()):
            self.parts.append(_unescape_html(raw) if "&" in raw else raw)
            self.link_chars += len(self.parts[-1].strip()) if self.link_depth else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS or ("-" in tag and not self._is_in_sentence())
        while is_block and (
            self.stack[-1][0] == "p"
            or self.stack[-1][0] in _AUTO_CLOSED_TAGS.get(tag, ())
        ):
            self._close()
        parent = self.stack[-1][1]
        name, is_hidden = (
            _parse_name_and_hidden(attributes)
            if attributes and tag not in ("html", "body")
            else ("", False)
        )
        if parent is not None and tag in _CONTROLS:
            self.nodes[parent][self._CONTROLS] += 1

        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr") and parent is not None:
                self._end_run()
        elif parent is None or is_hidden or tag in _SKIPPED_TAGS:
            self._open(tag, None)
        elif is_block:
            self._end_run()
            self._open(tag, len(self.nodes))
            self.nodes.append([tag, name, "", parent, 0, 0, 0, 0])
        else:
            self.inline_tags += 1
            # A fragment link in a heading points back to that heading, so it does not count as link text.
            is_permalink = self.stack[-1][0] in HEADING_TAGS and _FRAGMENT_LINK.search(
                attributes
            )
            if tag == "a" and "href" in attributes.lower() and not is_permalink:
                self.link_depth = len(self.stack)

    def _is_in_sentence(self) -> bool:
        return self.stack[-1][0] in _PROSE_TAGS or bool(self.parts)

    def _end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag in ("p", "br") and self.stack[-1][1] is not None:
            self._end_run()

    def _open(self, tag: str, node: int | None) -> None:
        """Push an element onto the stack. ``node`` is None if the element's content is hidden or skipped."""
        self.stack.append((tag, node))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag, node = self.stack[-1]
        if node is not None:
            self._end_run()
            self.nodes[node][self._END] = len(self.nodes)
        self.stack.pop()
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.stack):
            self.link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                [
                    TEXT,
                    "",
                    text,
                    self.stack[-1][1],
                    len(self.nodes) + 1,
                    link_chars,
                    self.inline_tags,
                    0,
                ]
            )
        self.parts, self.link_chars, self.inline_tags = [], 0, 0


def _unescape_html(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int parsing limit and is invalid anyway.
        return html.unescape(re.sub(r"&#[0-9]{64,};?", "�", raw))


def _parse_name_and_hidden(attributes: str) -> tuple[str, bool]:
    """Return the element's name (class, role, itemprop and aria-label, then ``#id``) and whether it is hidden."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    name = " ".join(
        values[key]
        for key in ("class", "role", "itemprop", "aria-label")
        if key in values
    )
    name += f"#{values['id']}" if "id" in values else ""
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return name, bool(is_hidden)
