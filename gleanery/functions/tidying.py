"""Normalise arbitrary HTML in a single stack-based pass so it can be searched with simple regular expressions.

In normalised HTML every element is closed, and both tags are prefixed with its depth: ``<2 p id="x">text</2 p>``.
An element therefore ends at the next end tag of the same depth, regardless of nesting. It is preceded by one marker
per class, such as ``<.card>``, and ``<!>`` replaces comments and unmatched end tags. Names are lowercased. Text and
attribute values are decoded, then only the characters in ``ESCAPES`` are re-escaped as character references.
"""

from __future__ import annotations

import html
import html.entities
import re
from collections.abc import Collection

from gleanery.functions.nesting import IGNORED_MARKER, TreeBuilder

# '&' must be escaped first and decoded last.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
# A trailing '=' in an attribute value is escaped so it is not mistaken for the start of another value.
LAST_EQUALS = "&#61;"
# Synthetic attributes for script or style content and sibling position. These names cannot collide with a page's own.
CODE, PLACE = "#code", "#place"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_TOKEN = re.compile(
    rf"(<(?:(script|style|title|textarea)(?=[\s/>]){TAG_REST}.*?(?:</\2\s*+>|\Z)"
    rf"|/?[a-z](?:{TAG_REST}|.*)|!--.*?(?:-->|\Z)|[!?/][^>]*+>?))",
    re.S | re.I | re.A,
)
_TAG = re.compile(
    rf"<(/?)([a-z][^\s/>]*+)({TAG_REST})(.*?)(?:</\2\s*+>)?", re.S | re.I | re.A
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?|(/>)""", re.A
)
_NAME = re.compile(r"[\w:.-]+")
_CHAR_REFERENCE = re.compile(r"&#?\w++[;=]?", re.A)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?")
_LEADING_ZEROS = re.compile(r"(?<=&#)0+(?=[0-9])")
_NORMALISED_TAG = re.compile(r"<(/?)\d++ ([^ >]++)")


def normalise_html(pages: list[str | None]) -> list[str | None]:
    """Normalise each page, preserving nulls. See :mod:`gleanery.functions.nesting` for how elements are closed."""
    token_cache: dict[str, tuple[str, str, str, str | None]] = {}

    def normalise_page(page: str) -> str:
        parts, tree = _TOKEN.split(page), TreeBuilder()
        tree.text(IGNORED_MARKER + _text(parts[0]))
        for token, text in zip(parts[1::3], parts[3::3]):
            name, markers, attributes, content = token_cache.get(
                token
            ) or token_cache.setdefault(token, _parse_token(token))
            if attributes:
                tree.start(name, markers, attributes, content)
            else:
                tree.end(name)
            if text:
                tree.text(_text(text))
        return tree.finished()

    return [None if page is None else normalise_page(page) for page in pages]


def add_sibling_positions(page: str, tag_names: Collection[str]) -> str:
    """Add a ``PLACE`` attribute (parent id, position among matching siblings) to the given tags in normalised HTML."""
    stack, parent_count = [[0, 0]], 0

    def annotate_tag(tag: re.Match) -> str:
        nonlocal parent_count
        if tag[1]:
            stack.pop()
            return tag[0]
        parent = stack[-1]
        stack.append([0, 0])
        if tag[2] not in tag_names:
            return tag[0]
        if not parent[0]:
            parent[0] = parent_count = parent_count + 1
        parent[1] += 1
        return f'{tag[0]} {PLACE}="{parent[0]} {parent[1]}"'

    return _NORMALISED_TAG.sub(annotate_tag, page)


def _parse_token(token: str) -> tuple[str, str, str, str | None]:
    """Parse a token into (tag name, class markers, attributes including the closing '>', content).

    Only start tags have markers and attributes. Content is None unless the token is a complete element.
    """
    if not (tag := _TAG.fullmatch(token)):
        return "", "", "", None
    is_end_tag = tag[1]
    name = _escape_html(tag[2].lower())
    attributes = _ATTRIBUTE.findall(tag[3])
    content = tag[4]
    if is_end_tag:
        return name, "", "", None

    values = {}
    for key, *value_groups, _ in attributes:
        if _NAME.fullmatch(key):
            values.setdefault(
                key.lower(),
                _CHAR_REFERENCE.sub(_decode_attribute_reference, "".join(value_groups)),
            )
    if name in ("script", "style"):
        values[CODE], content = content, ""
    markers = "".join(
        f"<.{_escape_html(css_class)}>"
        for css_class in dict.fromkeys(values.get("class", "").split())
    )
    serialised_attributes = "".join(
        f" {key}={_quote_attribute_value(value)}" for key, value in values.items()
    )
    is_complete = (
        name in _VOID_TAGS
        or tag.end(3) < len(token)
        or (attributes and attributes[-1][-1])
    )
    return (
        name,
        markers,
        f"{serialised_attributes}>",
        _text(content) if is_complete else None,
    )


def _quote_attribute_value(value: str) -> str:
    return f'"{_escape_html(value)}"'.replace('="', f'{LAST_EQUALS}"')


def _text(raw: str) -> str:
    return _escape_html(_unescape_html(raw) if "&" in raw else raw)


def _unescape_html(raw: str) -> str:
    """Decode character references, first sanitising numeric ones that could exceed Python's integer digit limit."""
    return html.unescape(
        _LEADING_ZEROS.sub("", _OVERSIZED_CHAR_REFERENCE.sub("�", raw))
        if "&#" in raw
        else raw
    )


def _decode_attribute_reference(reference: re.Match) -> str:
    """Decode a character reference in an attribute. Like a browser, leave the ``&copy`` in ``?a=1&copy=2`` as is."""
    raw = reference[0]
    return (
        _unescape_html(raw) if raw[1] == "#" or raw[1:] in html.entities.html5 else raw
    )


def _escape_html(text: str) -> str:
    for character, reference in ESCAPES.items():
        if character in text:
            text = text.replace(character, reference)
    return text
