"""Extract elements, attributes and text from HTML using Spark's regex functions.

A *node* is a string that begins with a start tag: either a full page normalised by
:func:`document`, or an element returned by :func:`first` or :func:`select`. Searches match a node's
descendants, never its own tag, and run in time linear in the size of the node and the result.

Selectors support the CSS subset needed for scraping: ``tag``, ``.class``, ``[attr]``, ``[attr=value]``,
``[attr^=value]``, ``[attr*=value]``, selector lists (``a, b``) and descendant combinators (``a b``).
Selector lists bind tighter than descendant combinators, as in ``:is(a, b) c``.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import markup_patterns as patterns
from gleanery.functions import tidying
from gleanery.functions.excerpts import CardExtractor, CardSelectors
from gleanery.functions.expressions import ColumnLike, let, record
from gleanery.functions.text import SPACE, strip, replace_literal

_TAG = "<[^>]*+>"


def document(html: ColumnLike, indexed_tags: Collection[str] = ()) -> Column:
    """Normalise raw HTML for searching, preserving nulls. Only this step and card extraction run in Python.

    Spark can't call a UDF inside a higher-order function's lambda, so apply this to a column. Elements whose tag
    name is in ``indexed_tags`` are assigned a :func:`sibling_position`.
    """

    @F.arrow_udf("string")
    def tidy_markup(pages: pa.Array) -> pa.Array:
        normalised = tidying.normalise_html(pages.to_pylist())
        if indexed_tags:
            normalised = [
                page and tidying.add_sibling_positions(page, indexed_tags)
                for page in normalised
            ]
        return pa.array(normalised, pa.string())

    return tidy_markup(html)


def cards(html: ColumnLike, selectors: CardSelectors) -> Column:
    """Like :func:`document`, but return only the cards, each with at least the elements that ``selectors`` needs."""

    @F.arrow_udf("array<string>")
    def tidy_markup(pages: pa.Array) -> pa.Array:
        page_cards = [
            page and list(CardExtractor(page, selectors).cards())
            for page in tidying.normalise_html(pages.to_pylist())
        ]
        return pa.array(page_cards, pa.list_(pa.string()))

    if not selectors.finders:
        raise ValueError("name a selector for the cards")
    return tidy_markup(html)


def cards_with_html_prefix(
    html: ColumnLike, selectors: CardSelectors, length: int
) -> Column:
    """Like :func:`cards`, but return ``array<struct<card, opening>>``, where ``opening`` is the card's HTML prefix."""

    def extract_with_prefixes(page: str) -> list[tuple[str, str]]:
        extractor = CardExtractor(page, selectors)
        return list(zip(extractor.cards(), extractor.openings(length)))

    @F.arrow_udf("array<struct<card string, opening string>>")
    def tidy_markup(pages: pa.Array) -> pa.Array:
        page_cards = [
            page and extract_with_prefixes(page)
            for page in tidying.normalise_html(pages.to_pylist())
        ]
        return pa.array(
            page_cards,
            pa.list_(pa.struct({"card": pa.string(), "opening": pa.string()})),
        )

    return tidy_markup(html)


def cards_from_document(page: ColumnLike, selectors: CardSelectors) -> Column:
    """Like :func:`cards`, but for a page already normalised by :func:`document`."""

    @F.arrow_udf("array<string>")
    def cut_cards(pages: pa.Array) -> pa.Array:
        page_cards = [
            html and list(CardExtractor(html, selectors).cards())
            for html in pages.to_pylist()
        ]
        return pa.array(page_cards, pa.list_(pa.string()))

    return cut_cards(page)


def extract_scripts(node: ColumnLike) -> Column:
    """Return the script elements in document order as ``array<struct<type, content>>``."""
    return F.transform(
        select(node, "script"),
        lambda script: record(
            type=get_attribute(script, "type"),
            content=get_attribute(script, tidying.CODE),
        ),
    )


def extract_raw_content(html: ColumnLike, tag: str) -> Column:
    """Return the raw HTML from the first ``tag`` to its end tag or the end of input, or null if the tag is absent."""
    name_pattern = rf"(?i:{tag})(?![^\s/>])"
    script_or_style = "|".join(
        rf"(?i:<{name}(?![^\s/>]){tidying.TAG_REST}.*?(?:</{name}\s*>|\z))"
        for name in ("script", "style")
    )
    token_pattern = rf"<!--.*?(?:-->|\z)|<[!?][^>]*+>?|{script_or_style}|</?[a-zA-Z](?:{tidying.TAG_REST}|.*+)|<"

    def match_until(stop_pattern: str) -> str:
        return rf"(?:[^<]+|(?!{stop_pattern})(?:{token_pattern}))*+"

    return F.get(
        _extract_all(
            html,
            rf"(?s)\A{match_until(f'<{name_pattern}')}<{name_pattern}{tidying.TAG_REST}({match_until(f'</{name_pattern}')})",
        ),
        0,
    )


def source(element: ColumnLike) -> Column:
    """Return the element as readable HTML, without markers or depth annotations."""
    return F.regexp_replace(element, r"<[.!][^>]*+>|(</?)\d++ ", "$1")


def select(node: ColumnLike, selector: str, made_of: str = "[^<]") -> Column:
    """Return all matches in document order, optionally only those whose text fits the ``made_of`` character class."""
    return _extract_by_selector(node, selector, patterns.element_pattern(made_of))


def first(node: ColumnLike, *selectors: str) -> Column:
    """Try the selectors in order and return the first matching element, or null if none match."""
    return F.coalesce(
        *(
            F.get(
                _extract_by_selector(
                    node, selector, patterns.element_pattern(), first_only=True
                ),
                0,
            )
            for selector in selectors
        )
    )


def count(node: ColumnLike, selector: str) -> Column:
    """Count the matching elements. Cheaper than :func:`select` because the elements aren't extracted."""
    return F.array_size(_extract_by_selector(node, selector, "(<)"))


def has(node: ColumnLike, selector: str) -> Column:
    """Check whether any element matches the selector."""
    return F.array_contains(
        _extract_by_selector(node, selector, "(<)", first_only=True), "<"
    )


def matches_selector(element: ColumnLike, selector: str) -> Column:
    """Check whether the element itself matches the selector. Descendant combinators are not supported."""
    return F.rlike(element, F.lit(rf"\A<{patterns.start_tag_pattern(selector)}"))


def get_attribute(element: ColumnLike, name: str) -> Column:
    """Return the decoded value of an attribute on the element itself, or null if it is absent."""
    return F.get(
        F.transform(
            _extract_all(
                element, rf'\A{patterns.attribute_prefix_pattern(name)}([^"]*+)'
            ),
            _unescape_html,
        ),
        0,
    )


def tag_name(element: ColumnLike) -> Column:
    """Return the element's lowercase tag name."""
    return F.regexp_extract(element, r"\A<\d++ ([^ >]++)", 1)


def sibling_position(element: ColumnLike) -> tuple[Column, Column]:
    """Return the element's parent id and its position among the siblings indexed by :func:`document`."""
    parent_id, position = (
        F.regexp_extract(element, rf'{tidying.PLACE}="(\d++) (\d++)', group)
        for group in (1, 2)
    )
    return parent_id.cast("int"), position.cast("int")


def hrefs(node: ColumnLike) -> Column:
    """Return the decoded ``href`` of every link, in document order."""
    links = _extract_by_selector(
        node, "a[href]", rf'{patterns.attribute_prefix_pattern("href")}([^"]*+")'
    )
    return F.transform(
        links, lambda raw_href: _unescape_html(F.substring_index(raw_href, '"', 1))
    )


def text(element: ColumnLike) -> Column:
    """Decode and trim each of the element's text nodes, and concatenate them without a separator."""
    tags_and_whitespace = (
        rf"(?s)(?:{_TAG}{SPACE}*+)++|{SPACE}(?<!{SPACE}.){SPACE}*+(?=<|\z)"
    )
    return let(F.regexp_replace(element, tags_and_whitespace, ""), _unescape_html)


def text_content(element: ColumnLike) -> Column:
    """Return the decoded text like DOM ``textContent``, trimming only leading and trailing whitespace."""
    return strip(strip_tags(element, ""))


def texts(node: ColumnLike, selector: str) -> Column:
    """Return the :func:`text` of every matching element."""
    return F.transform(select(node, selector), text)


def first_text(node: ColumnLike, *selectors: str) -> Column:
    """Return the :func:`text` of the element found by :func:`first`."""
    return text(first(node, *selectors))


def strip_tags(element: ColumnLike, separator: str) -> Column:
    """Return the element's decoded text, replacing each run of tags with ``separator``."""
    return let(F.regexp_replace(element, f"(?:{_TAG})++", separator), _unescape_html)


def _unescape_html(escaped: Column) -> Column:
    unescaped = replace_literal(escaped, tidying.LAST_EQUALS, "=")
    for character, entity in reversed(tidying.ESCAPES.items()):
        unescaped = replace_literal(unescaped, entity, character)
    return F.when(F.contains(escaped, F.lit("&")), unescaped).otherwise(escaped)


def _extract_by_selector(
    node: ColumnLike, selector: str, capture: str, first_only: bool = False
) -> Column:
    """Extract the ``capture`` pattern at each selector match. With ``first_only``, later matches may be omitted."""
    scope, target = _split_selector(selector)
    return _extract_in_scope(node, scope, patterns.search(target, capture), first_only)


def _extract_in_scope(
    node: ColumnLike, scope: str, pattern: str, first_only: bool = False
) -> Column:
    """Extract the pattern's captures from the node, or from its outermost ``scope`` elements if a scope is given."""
    if not scope:
        return F.array_remove(
            (
                F.array(F.regexp_extract(node, pattern, 1))
                if first_only
                else _extract_all(node, pattern)
            ),
            "",
        )
    outer, inner = _split_selector(scope)
    skip_pattern = rf"(?:\A<|[^<]++|<(?!{patterns.start_tag_pattern(inner)}))*+"
    scopes = _extract_in_scope(
        node, outer, f"{skip_pattern}{patterns.element_pattern()}?"
    )
    return F.flatten(
        F.transform(
            scopes, lambda element: _extract_in_scope(element, "", pattern, first_only)
        )
    )


def _split_selector(selector: str) -> tuple[str, str]:
    *scope, target = patterns.split_descendant_selector(selector)
    return " ".join(scope), target


def _extract_all(markup: ColumnLike, pattern: str) -> Column:
    return F.regexp_extract_all(markup, F.lit(pattern))
