"""Sort-based exact deduplication on the full text, using only built-in Spark functions.

Sampled bounds split the sort order into balanced range partitions, and a large duplicate group may span several.
Each partition is sorted, spilling if needed, and every text is compared in full with the previous one. Runs at
partition boundaries are then merged, again by full text. Texts are shuffled once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, alias_columns, fill_null
from gleanery.llm.corpus import shuffle_partitions
from gleanery.operators.ordering import add_global_row_number
from gleanery.session import materialize

# Matches any run of whitespace except a single space, which needs no replacement.
_WHITE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
_PREFIX_BYTES = 16
_SAMPLES_PER_RANGE = 40
# Caps the range bounds sent to every task at about 15 MB. Larger partitions spill during the sort.
_MAX_RANGES = 1 << 17


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return F.regexp_replace(fill_null(text, ""), _WHITE_SPACE, " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Rows are grouped by their text after :func:`normalise_whitespace`, whatever its length, including null and
    empty texts. Exactly one row per group is marked ``kept``, even if that row is duplicated: the one with the
    smallest id. Null ids sort last.
    """
    runs = _sorted_runs(docs, F.lit(True))
    return _merge_runs(runs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all original columns unchanged."""
    run_heads = _sorted_runs(docs, F.struct("*")).filter("is_head")
    return _merge_runs(run_heads).filter("kept").select("payload.*")


def _sorted_runs(docs: DataFrame, payload: Column) -> DataFrame:
    """Assign rows to runs of equal text per range partition. Only runs that may span partitions retain their text."""
    bounds = _sample_range_bounds(docs)
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    with_range = _with_sort_key(docs, payload).withColumn(
        "range", _bisect_right(F.col("place"), bounds_array, len(bounds))
    )

    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    cumulative_window = sort_window.rowsBetween(Window.unboundedPreceding, 0)
    is_head = ~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
    at_lower_bound, at_upper_bound = (
        is_true(
            F.get(bounds_array, F.col("range") - offset).contains(F.col("text_sha256"))
        )
        for offset in (1, 0)
    )
    run_window = Window.partitionBy("range", "run")
    return (
        with_range.drop("place")
        .repartitionById(len(bounds) + 1, "range")
        .withColumn("is_head", is_head)
        .withColumn("run", F.count_if("is_head").over(cumulative_window))
        .withColumn(
            "content",
            F.when(
                F.col("is_head") & (at_lower_bound | at_upper_bound), F.col("content")
            ),
        )
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of equal text across partitions to compute group-wide ``keep_id``, ``group_size`` and ``kept``."""
    runs = materialize(runs)
    group_window = Window.partitionBy("content")
    boundary_runs = runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        *alias_columns(
            least_id=F.min("keep_id").over(group_window),
            whole_size=F.sum("group_size").over(group_window),
            is_first=F.row_number().over(
                group_window.orderBy(F.asc_nulls_last("keep_id"), "range")
            )
            == 1,
        ),
    )
    # Each partition has at most two boundary runs, which bounds the broadcast size.
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": F.coalesce("least_id", "keep_id"),
            "group_size": F.coalesce("whole_size", "group_size"),
            "kept": F.col("is_head") & fill_null("is_first", True),
        }
    )


def _with_sort_key(docs: DataFrame, payload: Column) -> DataFrame:
    """Add ``place``, a compact sort key for range partitioning.

    The key starts with the text prefix. The digest separates texts that share a prefix, and the id salts duplicates.
    """
    content = normalise_whitespace(docs["text"]).cast("binary")
    prefix = F.hex(F.substring("content", 1, _PREFIX_BYTES))
    return (
        docs.select(
            *alias_columns(doc_id=docs["doc_id"], content=content, payload=payload)
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "place",
            F.concat_ws(" ", prefix, "text_sha256", F.hex(F.xxhash64("doc_id"))),
        )
    )


def _sample_range_bounds(docs: DataFrame) -> list[str]:
    """Return the sort keys that start a new range. Executors sort the sample, so only the bounds are collected."""
    num_ranges = min(shuffle_partitions(docs.sparkSession), _MAX_RANGES)
    num_rows = max(docs.count(), 1)
    samples_per_range = min(_SAMPLES_PER_RANGE, -(-num_rows // num_ranges))
    sample = docs.sample(min(1.0, samples_per_range * num_ranges / num_rows), seed=0)
    ranked = add_global_row_number(
        materialize(_with_sort_key(sample, F.lit(True)).select("place")), ["place"]
    )
    return sorted(
        {
            row.place
            for row in ranked.filter(
                F.col("position") % samples_per_range == 0
            ).collect()
        }
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(sorted_array, index + step - 1) <= value, step
        ).otherwise(0)

    steps = F.array(*(F.lit(1 << bit) for bit in range(size.bit_length(), -1, -1)))
    return F.aggregate(steps, F.lit(0), advance)
