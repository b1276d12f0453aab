"""Text and number helpers with Unicode-aware semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, is_true

# Spark's trim() and Java's \s only handle ASCII whitespace, but scraped text often contains non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"
NUMBER = r"\d+\.?\d*"


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def null_if_empty(text: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def replace_literal(text: ColumnLike, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(text, F.lit(old), F.lit(new))


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire text matches the regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def mentions(text: ColumnLike, pattern: str, *, literal: bool = False) -> Column:
    """Check whether the text contains the pattern, ignoring case. Return false for null.

    The pattern is a regular expression unless ``literal`` is set.
    """
    return is_true(
        F.rlike(text, F.lit(case_insensitive_pattern(pattern, literal=literal)))
    )


def case_insensitive_pattern(pattern: str, *, literal: bool = False) -> str:
    """Build the case-insensitive regular expression used by :func:`mentions`."""
    if literal:
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    return f"(?iud){pattern}"


def extract(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match.

    ``regexp_extract`` returns '' instead, and casting that to a number incurs an exception per row.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def first_number(text: ColumnLike, as_type: str = "double") -> Column:
    """Extract the first decimal number, or null if there is none or it cannot be cast to ``as_type``."""
    return extract(text, NUMBER, 0).try_cast(as_type)


def first_integer(text: ColumnLike, *, thousands: bool = False) -> Column:
    """Extract the first integer. '1,450' parses as 1, or as 1450 if ``thousands`` separators are enabled."""
    if thousands:
        text = F.regexp_replace(text, r"(?<=\d),(?=\d{3}(?!\d))", "")
    return extract(text, r"\d+", 0).try_cast("int")


def title_case(text: ColumnLike) -> Column:
    """Convert text to title case. Unlike ``initcap``, this also capitalises after hyphens and apostrophes."""
    words = F.split(text, r"(?<!\p{L})(?=\p{L})")
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")


def percent_encode(text: ColumnLike) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``_.-~``, following RFC 3986."""
    encoded = F.url_encode(text)
    for form_style, url_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace_literal(encoded, form_style, url_style)
    return encoded


def preview(text: ColumnLike, length: int) -> Column:
    """Truncate text to ``length`` characters for diagnostic samples."""
    return F.substring(text, 1, length)


def stable_uuid(namespace: str, *parts: ColumnLike) -> Column:
    """Generate a deterministic, name-based UUID, so row ids are stable across task retries and job restarts."""
    digest = F.md5(F.concat_ws("\x1f", F.lit(namespace), *parts))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
