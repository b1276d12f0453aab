"""Resolve element nesting using the HTML standard's rules for optional end tags, scopes and tables.

Parsing differs from a browser's in three ways. ``<div/>`` is treated as an empty element. A formatting element such
as ``b`` is not reopened after its parent implicitly closes it. A ``td`` or ``tr`` outside a table is not treated as
a cell or row, but still wraps its content as a ``stray-td`` or ``stray-tr`` element.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's tree construction algorithm.
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_CELL_TAGS = _tag_set("caption td th")
_TABLE_STRUCTURE_TAGS = _tag_set("colgroup table tbody tfoot thead tr")
_SCOPE_TAGS = _CELL_TAGS | _tag_set("applet marquee object table template")
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul"
)
_SPECIAL_TAGS = (
    _PARAGRAPH_CLOSING_TAGS
    | _SCOPE_TAGS
    | _TABLE_STRUCTURE_TAGS
    | _tag_set("body button head html noscript select")
)
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - _tag_set("address div p")

# Open list items that a start tag implicitly closes, within the scope bounded by _LIST_ITEM_SCOPE_TAGS.
_AUTO_CLOSED_LIST_ITEMS = {
    "li": _tag_set("li"),
    "dd": _tag_set("dd dt"),
    "dt": _tag_set("dd dt"),
}
# Elements that a start tag implicitly closes only when they are the innermost open element.
_AUTO_CLOSED_SIBLINGS = {
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
    **dict.fromkeys(("rp", "rt"), _tag_set("rp rt")),
    "a": _tag_set("a"),
    "body": _tag_set("head"),
    "optgroup": _tag_set("optgroup option"),
    "option": _tag_set("option"),
}
# Valid parents of each table element. If none is open, the first is inserted implicitly.
_TABLE_PARENTS = {
    **dict.fromkeys(("caption", "colgroup", "tbody", "tfoot", "thead"), ("table",)),
    **dict.fromkeys(("td", "th"), ("tr",)),
    "col": ("colgroup",),
    "tr": ("tbody", "tfoot", "thead"),
}
# Scope boundaries that each end tag cannot cross. Unlisted end tags default to _SPECIAL_TAGS.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys([*_TABLE_PARENTS, "table"], _tag_set("table")),
    "li": _SCOPE_TAGS | _tag_set("ol ul"),
    "p": _SCOPE_TAGS | _tag_set("button"),
}
_TAGS_WITH_NESTING_RULES = _PARAGRAPH_CLOSING_TAGS.union(
    _AUTO_CLOSED_SIBLINGS, _TABLE_PARENTS
)

IGNORED_MARKER = "<!>"


class TreeBuilder:
    """Consumes tags and text in document order and emits HTML with every element closed and annotated with its depth.

    The depths of open elements are indexed by tag name, so lookups never scan the stack, regardless of its size.
    """

    def __init__(self) -> None:
        self._out: list[str] = []
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_table_frame = False
        # Foster parenting: content inside a table but outside any cell is moved before the table.
        # Holds the insertion index and the moved fragments for each open table.
        self._tables: list[tuple[int, list[str]]] = []
        # For each open foster-parented element: its depth and the output buffer to restore when it closes.
        self._detours: list[tuple[int, list[str]]] = []

    def text(self, text: str) -> None:
        """Append text that is already escaped."""
        is_misplaced = self._in_table_frame and text.strip(" \t\n\f\r")
        (self._tables[-1][1] if is_misplaced else self._out).append(text)

    def start(
        self,
        name: str,
        markers: str = "",
        attributes: str = ">",
        content: str | None = None,
    ) -> None:
        """Open an element after closing any that cannot contain it. If ``content`` is given, also close the element."""
        if name in _TAGS_WITH_NESTING_RULES:
            self._make_room(name := self._in_context(name))
        depth = len(self._open)
        if self._in_table_frame and name not in _TABLE_PARENTS:
            self._detours.append((depth, self._out))
            self._out = self._tables[-1][1]
        if name == "table":
            self._tables.append((len(self._out), []))
            self._out.append("")
        self._out.append(f"{markers}<{depth} {name}{attributes}{content or ''}")
        self._open.append(name)
        self._depths[name].append(depth)
        self._in_table_frame = name in _TABLE_STRUCTURE_TAGS
        if content is not None:
            self._close_from(depth)

    def end(self, name: str) -> None:
        """Close an in-scope element and its open descendants. End tags for ``body`` and ``html`` are ignored."""
        if name in ("", "body", "html"):
            self._out.append(IGNORED_MARKER)
        elif self._open and self._open[-1] == name:
            self._close_from(len(self._open) - 1)
        else:
            name = self._in_context(name)
            if not self._close_within(
                _HEADING_TAGS if name in _HEADING_TAGS else (name,),
                _END_TAG_SCOPES.get(name, _SPECIAL_TAGS),
            ):
                self._out.append(IGNORED_MARKER)

    def finished(self) -> str:
        """Close any remaining open elements and return the full page."""
        self._close_from(0)
        return "".join(self._out)

    def _in_context(self, name: str) -> str:
        return f"stray-{name}" if name in _TABLE_PARENTS and not self._tables else name

    def _make_room(self, name: str) -> None:
        if name in _TABLE_PARENTS:
            self._make_room_in_table(_TABLE_PARENTS[name])
        elif name in _AUTO_CLOSED_LIST_ITEMS:
            self._close_within(_AUTO_CLOSED_LIST_ITEMS[name], _LIST_ITEM_SCOPE_TAGS)
        elif name == "table":
            self._close_within(("table",), _CELL_TAGS)
        if self._depths["p"] and name in _PARAGRAPH_CLOSING_TAGS:
            self._close_within(("p",), _END_TAG_SCOPES["p"])
        while (
            name in _AUTO_CLOSED_SIBLINGS
            and self._open
            and self._open[-1] in _AUTO_CLOSED_SIBLINGS[name]
        ):
            self._close_from(len(self._open) - 1)

    def _make_room_in_table(self, parents: tuple[str, ...]) -> None:
        if (parent_depth := self._innermost(parents)) >= self._innermost(("table",)):
            self._close_from(parent_depth + 1)
        else:
            self.start(parents[0])

    def _close_within(self, names: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(names)
        is_in_scope = depth >= 0 and (
            depth == len(self._open) - 1 or depth >= self._innermost(scope_tags)
        )
        if is_in_scope:
            self._close_from(depth)
        return is_in_scope

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            (depths[-1] for name in names if (depths := self._depths.get(name))),
            default=-1,
        )

    def _close_from(self, min_depth: int) -> None:
        while (depth := len(self._open) - 1) >= min_depth:
            name = self._open.pop()
            self._depths[name].pop()
            self._out.append(f"</{depth} {name}>")
            if self._tables:
                self._leave_in_table(name, depth)

    def _leave_in_table(self, name: str, depth: int) -> None:
        if name == "table":
            insert_index, misplaced_fragments = self._tables.pop()
            self._out[insert_index] = "".join(misplaced_fragments)
        if self._detours and self._detours[-1][0] == depth:
            self._out = self._detours.pop()[1]
        self._in_table_frame = depth > 0 and self._open[-1] in _TABLE_STRUCTURE_TAGS
