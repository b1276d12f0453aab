"""Match names against a table of regular expressions, using a trigram index of the patterns' literals.

A match must contain the literals that its pattern requires. Each pattern is therefore indexed by the required trigram
that occurs in the fewest names, and is evaluated only against those names. The query plan is the same for any number
of patterns. A pattern with no required literals is evaluated against every distinct name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import ColumnLike, let, fill_null
from gleanery.functions.text import case_insensitive_pattern
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.session import materialize

_NGRAM_SIZE = 3
_TOKEN_PATTERN = re.compile(
    r"\\(?P<escaped>[^0-9A-Za-z])|(?P<repeat>(?:[?*+]|\{[0-9,]+\})[?+]?)"
    r"|(?P<other>\\[AbBdDsSwWzZ]|\[\^?+(?:[^\[\]\\]|\\[^Qc])+\]|\((?:\?(?:[:=!>]|<[=!])|(?!\?))|[|).^$])"
    r"|(?P<unknown>[\\\[({])|(?P<plain>.)",
    re.S,
)


def build_pattern_table(
    spark: SparkSession, patterns: Sequence[str], *, literal: bool = False
) -> DataFrame:
    """Build a table of ``pattern_no, pattern, regex, demands``, where ``demands`` holds the required literals.

    Patterns are regular expressions unless ``literal`` is set. Any that the executors couldn't compile are
    rejected before the job writes anything.
    """
    if not literal:
        validate_patterns(spark, patterns)
    required_literals = [
        [[pattern]] if literal else extract_required_literals(pattern)
        for pattern in patterns
    ]
    columns = {
        "pattern_no": pa.array(range(len(patterns)), pa.int32()),
        "pattern": pa.array(patterns, pa.string()),
        "regex": pa.array(
            [
                case_insensitive_pattern(pattern, literal=literal)
                for pattern in patterns
            ],
            pa.string(),
        ),
        "demands": pa.array(required_literals, pa.list_(pa.list_(pa.string()))),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def validate_patterns(spark: SparkSession, patterns: Sequence[str]) -> None:
    """Raise ``JobError`` if a pattern would fail to compile as a Java regex on the executors."""
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for pattern in patterns:
        try:
            compile_pattern(pattern)
        except IllegalArgumentException as error:
            raise JobError(f"{pattern!r} is not a valid regular expression") from error


def extract_required_literals(pattern: str) -> list[list[str]]:
    """Return the literals that every match must contain, for each top-level alternative of a regular expression.

    Only literal characters outside groups count; an alternative without any yields the empty string. A pattern
    with unsupported syntax is treated as having no required literals.
    """
    alternatives, depth = [[""]], 0
    for token in _TOKEN_PATTERN.finditer(pattern):
        literals, character = alternatives[-1], token["plain"] or token["escaped"]
        if token["unknown"]:
            return [[""]]
        if character and not depth:
            literals[-1] += character
        elif token[0] == "|" and not depth:
            alternatives.append([""])
        else:
            literals[-1:] = [literals[-1][:-1] if token["repeat"] else literals[-1], ""]
            depth += token[0].startswith("(") - (token[0] == ")")
    return [list(filter(None, literals)) or [""] for literals in alternatives]


def find_candidate_matches(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Use the n-gram index to pair each distinct ``name`` with every candidate ``pattern_no`` and its ``regex``."""
    ngram_arrays = (
        _char_ngrams("name", F.lit(length)) for length in range(_NGRAM_SIZE + 1)
    )
    name_ngrams = names.select(
        "name", F.explode(F.array_distinct(F.concat(*ngram_arrays))).alias("gram")
    )
    required_literals = patterns.select(
        "pattern_no", "regex", F.posexplode("demands").alias("alternative", "texts")
    )
    required_literals = required_literals.withColumn("text", F.explode("texts"))
    pattern_ngrams = required_literals.withColumn(
        "gram",
        F.explode(_char_ngrams("text", F.least(F.length("text"), F.lit(_NGRAM_SIZE)))),
    )
    rarest_ngram = F.min_by("gram", F.struct(fill_null("count", 0), "gram")).alias(
        "gram"
    )
    index = skew_safe_join(
        pattern_ngrams, name_ngrams.groupBy("gram").count(), ["gram"]
    ).groupBy("pattern_no", "regex", "alternative")
    pairs = skew_safe_join(
        name_ngrams, broadcast_if_small(index.agg(rarest_ngram)), ["gram"], "inner"
    )
    return pairs.select("name", "pattern_no", "regex")


def matches(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct matching ``name, pattern_no`` pairs, given patterns from :func:`build_pattern_table`."""
    candidates = find_candidate_matches(
        names.select("name").dropna().distinct(), patterns
    )
    return (
        candidates.filter(F.rlike("name", "regex"))
        .select("name", "pattern_no")
        .distinct()
    )


def _char_ngrams(text: ColumnLike, length: Column) -> Column:
    """Return all character n-grams of the given length, case-folded for case-insensitive matching."""
    case_folded = F.transform(
        F.split(text, ""),
        lambda character: F.upper(F.lower(character).substr(1, 1)).substr(1, 1),
    )

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(characters) - length + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(characters, start, length), "")
        )

    return let(case_folded, build_ngrams)
