"""A minimal DOM built with the standard library's HTML parser, used as a reference for regex-based extraction."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
BLOCK_TAGS = {
    *"address article aside blockquote dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li main".split(),
    *"nav ol p pre section table ul".split(),
}
# Required ancestors of each tag within a table, outermost first.
TABLE_ANCESTOR_TAGS = {
    "caption": [],
    "thead": [],
    "tbody": [],
    "tr": ["tbody"],
    "td": ["tbody", "tr"],
    "th": ["tbody", "tr"],
}
SCOPE_BOUNDARY_TAGS = {"table", "caption", "td", "th"}


@dataclass(eq=False)
class Element:
    """An element with its text nodes and child elements."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    children: list[Element | str] = field(default_factory=list)

    def descendants(self) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text_nodes(self) -> Iterator[str]:
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                yield from child.text_nodes()

    @property
    def text(self) -> str:
        return "".join(node.strip() for node in self.text_nodes())

    @property
    def content(self) -> str:
        return "".join(self.text_nodes()).strip()

    @property
    def hrefs(self) -> list[str]:
        return [link.attributes["href"] for link in self.select("a[href]")]

    def href_with(self, *substrings: str) -> str | None:
        return next(
            (
                href
                for href in self.hrefs
                if any(substring in href for substring in substrings)
            ),
            None,
        )

    def matches(self, selector_list: str) -> bool:
        return any(
            self._matches_compound(compound) for compound in selector_list.split(",")
        )

    def select(self, selector: str) -> list[Element]:
        scopes = [self]
        for step in selector.replace(", ", ",").split():
            candidates = {
                element for scope in scopes for element in scope.descendants()
            }
            scopes = [
                element
                for element in self.descendants()
                if element in candidates and element.matches(step)
            ]
        return scopes

    def first(self, *selectors: str) -> Element | None:
        return next(
            (element for selector in selectors for element in self.select(selector)),
            None,
        )

    def text_of(self, *selectors: str, default: str | None = None) -> str | None:
        element = self.first(*selectors)
        return element.text if element else default

    def texts_of(self, selector: str) -> list[str]:
        return [element.text for element in self.select(selector)]

    def attribute_of(self, selector: str, name: str) -> str | None:
        element = self.first(selector)
        return element.attributes.get(name) if element else None

    def _matches_compound(self, compound: str) -> bool:
        tag_and_classes, _, attribute_selector = compound.rstrip("]").partition("[")
        tag, *classes = tag_and_classes.split(".")
        if tag not in ("", self.tag) or not set(classes) <= set(
            self.attributes.get("class", "").split()
        ):
            return False
        name, operator, value = attribute_selector.replace('"', "").partition("=")
        if name.endswith("*"):
            return value in self.attributes.get(name[:-1], "")
        return (
            self.attributes.get(name) == value
            if operator
            else not name or name in self.attributes
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Element("#root", {})

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_ANCESTOR_TAGS and not self._enter_table(
            TABLE_ANCESTOR_TAGS[tag]
        ):
            return self.handle_comment("")
        if tag in ("li", "dd", "dt"):
            self._leave(
                {"li"} if tag == "li" else {"dd", "dt"},
                (BLOCK_TAGS | SCOPE_BOUNDARY_TAGS) - {"address", "div", "p"},
            )
        if tag in BLOCK_TAGS:
            self._leave({"p"}, SCOPE_BOUNDARY_TAGS)
        if tag == self.current.tag == "a":
            self._leave({"a"}, set())
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self.handle_comment("")
        if tag == "table" or tag in TABLE_ANCESTOR_TAGS:
            self._leave({tag}, {"table"})
        else:
            self._leave(
                {tag},
                SCOPE_BOUNDARY_TAGS
                | (
                    {"ol", "ul"}
                    if tag == "li"
                    else set() if tag in BLOCK_TAGS else BLOCK_TAGS
                ),
            )

    def _open_elements(self) -> Iterator[Element]:
        element = self.current
        while element:
            yield element
            element = element.parent

    def _leave(self, tags, boundary_tags):
        nearest = next(
            (
                element
                for element in self._open_elements()
                if element.tag in tags or element.tag in boundary_tags
            ),
            None,
        )
        if nearest and nearest.tag in tags:
            self.current = nearest.parent

    def _enter_table(self, ancestor_tags):
        path = list(self._open_elements())
        tags = [element.tag.replace("thead", "tbody") for element in path]
        if "table" in tags:
            path, tags = (items[tags.index("table") :: -1] for items in (path, tags))
            matched_depth = max(
                depth
                for depth in range(len(ancestor_tags) + 1)
                if tags[1 : depth + 1] == ancestor_tags[:depth]
            )
            self.current = path[matched_depth]
            for implied_tag in ancestor_tags[matched_depth:]:
                self.handle_starttag(implied_tag, [])
        return "table" in tags

    def handle_comment(self, data):
        self.current.children.append(Element("#break", {}))

    def handle_data(self, data):
        siblings = self.current.children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


def parse(html: str | None) -> Element:
    """Parse HTML into an element tree, returning an empty tree for ``None``."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
