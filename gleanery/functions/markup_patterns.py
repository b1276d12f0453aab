"""Java regex patterns for searching the normalised HTML produced by :mod:`gleanery.functions.tidying`.

All repeated groups use possessive quantifiers. Java evaluates these iteratively, which avoids
backtracking and stack overflows on long pages.
"""

from __future__ import annotations

import re

_SELECTOR_PART = re.compile(
    r"""\.([\w-]+)|\[([\w-]+)(?:([*^]?=)["']?([^\]"']+)["']?)?\]"""
)
_ATTRIBUTE_OPERATOR_PATTERNS = {
    "": "",
    "=": '{}"',
    "^=": "{}",
    "*=": '[^"]*?{}',
    "~=": r'(?:[^"]*?\s)??{}[\s"]',
}


def element_pattern(char_class: str = "[^<]") -> str:
    """Build a pattern that captures a full element as group 1 if its text consists only of ``char_class``."""
    return rf"(<(\d++ )[^>]*+>(?:{char_class}++|<(?!/\2)[^>]*+>)*+</[^>]*+>)"


def split_descendant_selector(selector: str) -> list[str]:
    """Split a selector on descendant combinators, returning its steps from outermost to innermost."""
    return selector.replace(", ", ",").split(" ")


def start_tag_pattern(selector: str) -> str:
    """Build a pattern for a start tag that matches any of the comma-separated selectors, without the leading ``<``."""
    alternatives = []
    for compound in selector.split(","):
        tag = _SELECTOR_PART.sub("", compound).strip()
        if not compound.strip() or not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(f"unsupported selector: {compound!r}")
        pattern = f"{tag.lower()}(?=[ >])" if tag else ""
        for class_name, name, operator, value in _SELECTOR_PART.findall(compound):
            escaped_value = re.escape((class_name or value).replace("&", "&amp;"))
            template = _ATTRIBUTE_OPERATOR_PATTERNS["~=" if class_name else operator]
            pattern += f"(?={attribute_prefix_pattern(name or 'class')}{template.format(escaped_value)})"
        alternatives.append(pattern)
    return rf"\d++ (?:{'|'.join(alternatives)})"


def attribute_prefix_pattern(name: str) -> str:
    """Build a pattern that matches from inside a start tag up to the named attribute's value."""
    return f'[^>]*? {name.lower()}="'


def search(selector: str, capture: str) -> str:
    """Build a pattern that applies ``capture`` at each tag matching the selector, skipping the root tag.

    If the selector includes a class, the pattern starts with that class's marker. Java locates it with
    Boyer-Moore search, which is faster than scanning tag by tag.
    """
    tag_pattern = start_tag_pattern(selector)
    classes = [
        class_name for class_name, *_ in _SELECTOR_PART.findall(selector) if class_name
    ]
    if classes and "," not in selector:
        return rf"<\.{max(classes, key=len)}>(?:<\.[^>]*+>)*+(?=<{tag_pattern})(?={capture})"
    # Match even when nothing is captured; otherwise Java would retry from every subsequent tag.
    return rf"<[^<]*+(?:<(?!{tag_pattern})[^<]*+)*+(?:(?={capture})|)"
