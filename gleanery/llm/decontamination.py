"""Detect benchmark contamination in training text with spaced seeds, using only built-in Spark functions.

A seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions. The masks guarantee
that every overlap within the tolerance has at least one matching seed. Documents and benchmark items are
joined on their seeds, and each hit is then verified by comparing the surrounding words.

A seed shared by many items, such as a question stem, is a hot key that would pair every document containing it with
all of those items. Hot seeds are therefore only used to locate candidate windows. The distinct windows are
re-seeded, ignoring at most the allowed number of substitutions. These seeds only match real overlaps, so the
cost scales with the output size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import let, alias_columns, once, fill_null, record
from gleanery.llm.corpus import row_key, exclude_keys
from gleanery.llm.sparse_joins import join_sparse, apply_bloom_filter
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import first_per_key
from gleanery.session import materialize, materialize_and_measure

# A seed is hot if it occurs more than this many times in the benchmark. Affects the query plan, not the results.
CROWD = 8

_WORD = r"[\p{L}\p{N}\p{M}]+"


def _set_bit_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapTolerance:
    """Matching thresholds: an overlap is ``window`` consecutive item words with at most ``substitutions`` mismatches.

    Shorter items must match exactly and in full. Items with fewer than ``min_words`` words are too short to indicate
    contamination and are reported by :func:`find_skipped_items`. Words are lowercased runs of letters and digits.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise JobError(
                    f"these masks would miss an overlap with substitutions at {substituted}"
                )
        if self.min_words < 1:
            raise JobError("an item needs at least one word")

    @property
    def shortest_mask(self) -> int:
        """The length of the shortest mask. Items with fewer words are hashed into a single seed."""
        return min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Return each alignment between a document and a benchmark item (``item_id, text``) that contains an overlap.

    The columns are ``key, doc_id, item_id, start_word, n_words, substitutions``, spanning the alignment's first
    overlap to its last. Null and empty texts never match, and duplicate rows on either side count once.
    """
    item_ids = benchmark.select(
        *alias_columns(item=F.xxhash64(_tokenize_words()), item_id=benchmark["item_id"])
    ).distinct()
    overlaps = skew_safe_join(
        _find_alignments(docs, benchmark, tolerance), item_ids, ["item"], "inner"
    )
    return overlaps.select(
        "key", "key.doc_id", "item_id", "start_word", "n_words", "substitutions"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Return ``doc_id, contaminated``, the sorted overlapping ``item_ids`` and ``longest_overlap`` for every row."""
    overlap_stats = (
        find_overlaps(docs, benchmark, tolerance)
        .groupBy("key")
        .agg(
            *alias_columns(
                item_ids=F.sort_array(F.collect_set("item_id")),
                longest_overlap=F.max("n_words"),
            )
        )
    )
    flag_columns = alias_columns(
        contaminated=F.col("longest_overlap").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        longest_overlap=fill_null("longest_overlap", 0),
    )
    return skew_safe_join(
        docs.select(row_key(docs).alias("key")), overlap_stats, ["key"]
    ).select("key.doc_id", *flag_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop rows that overlap any benchmark item. Each row is checked by its own text, regardless of its id.

    One match is enough, so a document is not joined to every item that shares a passage.
    """
    return exclude_keys(
        docs,
        _find_alignments(docs, benchmark, tolerance, any_item=True)
        .select("key")
        .distinct(),
    )


def find_skipped_items(
    benchmark: DataFrame, tolerance: OverlapTolerance = OverlapTolerance()
) -> DataFrame:
    """Return the benchmark rows with too few words to search for, including those with null or empty text."""
    return benchmark.filter(
        fill_null(F.array_size(_tokenize_words()), 0) < tolerance.min_words
    )


def _find_alignments(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance,
    *,
    any_item: bool = False,
) -> DataFrame:
    """Find overlaps with benchmark items, deduplicated by word sequence and keyed by its hash, ``item``."""
    texts = docs.select(*alias_columns(key=row_key(docs), text=docs["text"]))
    items = benchmark.select(
        *alias_columns(item=F.xxhash64(_tokenize_words()), words=_tokenize_words())
    )
    items, metrics = materialize_and_measure(
        items.filter(F.size("words") >= tolerance.min_words).distinct(),
        widths=F.collect_set(_window_width(tolerance)),
    )
    hits = _hits(texts, items, sorted(metrics["widths"]), tolerance, any_item)

    span_start = F.greatest(
        F.col("first_hit") - tolerance.window, -F.col("shift"), F.lit(0)
    )
    span = record(
        item="item",
        shift="shift",
        first=span_start,
        length=F.col("last_hit") + tolerance.window - span_start,
    )
    hit_texts = _join_collected_list(texts, hits, span).select(
        "key", _tokenize_words().alias("words"), "list"
    )
    spans = hit_texts.select("key", "words", F.inline_outer("list")).withColumn(
        "words", F.slice("words", F.col("first") + F.col("shift") + 1, "length")
    )
    return _verify_overlaps(
        skew_safe_join(spans, items.toDF("item", "item_words"), ["item"], "inner"),
        tolerance,
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _word_hashes() -> Column:
    return F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")


def _window_width(tolerance: OverlapTolerance) -> Column:
    """Return the overlap window size in words, capped at the item's length."""
    return F.least(F.size("words"), F.lit(tolerance.window))


def _join_collected_list(
    texts: DataFrame, hits: DataFrame, element: Column
) -> DataFrame:
    """Collect ``element`` from ``hits`` into a ``list`` column per key and inner-join it to ``texts``."""
    lists = hits.groupBy("key").agg(F.collect_list(element).alias("list"))
    lists, metrics = materialize_and_measure(
        lists, total=fill_null(F.sum(F.size("list")), 0)
    )
    return join_sparse(texts, lists, ["key"], "inner", metrics["total"])


def _generate_seeds(
    rows: DataFrame,
    key: str,
    position: str,
    masks: Sequence[str],
    full_text_masks: Sequence[str] = (),
) -> DataFrame:
    """Generate a seed per mask and word position. ``full_text_masks`` apply only when they cover the entire text.

    Outer generators prevent Spark from tokenizing each text twice.
    """
    word_positions = rows.select(key, _word_hashes()).select(
        "*", F.posexplode_outer("hashes").alias(position, "hash")
    )
    seeds = [
        F.when(
            (F.col(position) + len(mask) <= F.size("hashes"))
            & (mask in masks or F.size("hashes") == len(mask)),
            F.xxhash64(
                F.lit(mask_index),
                *(
                    F.get("hashes", F.col(position) + offset)
                    for offset in _set_bit_positions(mask)
                ),
            ),
        )
        for mask_index, mask in enumerate([*masks, *full_text_masks])
    ]
    return word_positions.select(
        key, position, F.explode_outer(F.array(*seeds)).alias("seed")
    )


def _hits(
    texts: DataFrame,
    items: DataFrame,
    widths: list[int],
    tolerance: OverlapTolerance,
    any_item: bool,
) -> DataFrame:
    """Return candidate alignments: ``key, item, shift`` and the item word positions ``first_hit`` and ``last_hit``."""

    def group_by_alignment(hits: DataFrame) -> DataFrame:
        hit_bounds = alias_columns(
            first_hit=F.min("first_hit"), last_hit=F.max("last_hit")
        )
        return hits.groupBy("key", "item", "shift").agg(*hit_bounds)

    def to_hits(matches: DataFrame) -> DataFrame:
        item_position = F.col("item_position")
        return matches.select(
            "key",
            "item",
            *alias_columns(
                shift=F.col("position") - item_position,
                first_hit=item_position,
                last_hit=item_position,
            ),
        )

    short_masks = ["1" * width for width in widths if width < tolerance.shortest_mask]
    item_seeds = _generate_seeds(
        items, "item", "item_position", tolerance.masks, short_masks
    ).dropna()
    item_seeds, seed_metrics = materialize_and_measure(
        skew_safe_join(item_seeds, item_seeds.groupBy("seed").count(), ["seed"]),
        rows=F.count("*"),
    )
    is_hot = F.col("count") > CROWD
    # Index each hot seed once, with a null item and position 0, so a hit's shift is its position in the document.
    hot_seeds = (
        item_seeds.filter(is_hot)
        .select("seed", F.lit(0).alias("item_position"))
        .distinct()
    )
    seed_index = (
        item_seeds.filter(~is_hot)
        .drop("count")
        .unionByName(hot_seeds, allowMissingColumns=True)
    )
    doc_seeds = _generate_seeds(
        texts.withColumn("words", _tokenize_words()),
        "key",
        "position",
        [*tolerance.masks, *short_masks],
    )
    candidate_seeds = apply_bloom_filter(doc_seeds, item_seeds, F.col("seed"))
    matches = skew_safe_join(
        candidate_seeds,
        broadcast_if_small(seed_index, seed_metrics["rows"]),
        ["seed"],
        "inner",
    )
    hits, hit_metrics = materialize_and_measure(
        group_by_alignment(to_hits(matches)), crowded=F.count_if(F.isnull("item"))
    )
    if not hit_metrics["crowded"]:
        return hits

    hot_seed_docs = _join_collected_list(
        texts, hits.filter("item is null"), F.col("shift")
    ).withColumn("words", _tokenize_words())
    hot_positions = (
        item_seeds.filter(is_hot)
        .groupBy("item")
        .agg(F.collect_set("item_position").alias("list"))
    )
    matches = _match_similar_windows(
        _candidate_windows(hot_seed_docs, "key", F.lit(widths), tolerance),
        _candidate_windows(
            items.join(hot_positions, "item"),
            "item",
            F.array(_window_width(tolerance)),
            tolerance,
        ),
        tolerance,
        any_item,
    )
    return group_by_alignment(
        hits.filter("item is not null").unionByName(to_hits(matches))
    )


def _candidate_windows(
    rows: DataFrame, key: str, widths: Column, tolerance: OverlapTolerance
) -> DataFrame:
    """Return ``position, hashes, window`` for windows of the given widths around the seed positions in ``list``."""
    width = F.col("width")
    start_ranges = F.transform(
        "list",
        lambda seed_position: F.sequence(
            seed_position + tolerance.shortest_mask - width, seed_position
        ),
    )
    starts = F.filter(
        F.array_distinct(F.flatten(start_ranges)),
        lambda start: start.between(0, F.size("hashes") - width),
    )
    windows = F.transform(
        starts,
        lambda start: record(
            position=start, hashes=F.slice("hashes", start + 1, width)
        ),
    )
    with_width = rows.select(
        key, "list", _word_hashes(), widths.alias("widths")
    ).withColumn("width", F.explode("widths"))
    window_rows = with_width.filter(width >= tolerance.shortest_mask).select(
        key, F.inline(windows)
    )
    return materialize(window_rows.withColumn("window", F.xxhash64("hashes")))


def _match_similar_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    tolerance: OverlapTolerance,
    any_item: bool,
) -> DataFrame:
    """Match deduplicated windows on one seed per combination of ignored words, then join their positions back."""
    combinations_json = json.dumps(
        list(combinations(range(tolerance.window), tolerance.substitutions))
    )
    all_combinations, exact_only = (
        F.from_json(F.lit(literal), "array<array<int>>")
        for literal in (combinations_json, "[[]]")
    )
    ignored_offsets = F.when(
        F.size("hashes") == tolerance.window, all_combinations
    ).otherwise(exact_only)

    def xor_word_hash(seed: Column, offset: Column) -> Column:
        return seed.bitwiseXOR(F.xxhash64(offset, F.get("hashes", offset)))

    full_hash = F.aggregate(
        F.sequence(F.lit(0), F.size("hashes") - 1),
        F.size("hashes").cast("long"),
        xor_word_hash,
    )
    seeds = let(
        full_hash,
        lambda seed: F.transform(
            ignored_offsets, lambda offsets: F.aggregate(offsets, seed, xor_word_hash)
        ),
    )
    doc_seeds, item_seeds = (
        windows.select("window", "hashes")
        .distinct()
        .select("window", F.explode(seeds).alias("seed"))
        for windows in (doc_windows, item_windows)
    )
    item_seeds = item_seeds.toDF("item_window", "seed")
    item_positions = item_windows.select(
        "item", *alias_columns(item_position="position", item_window="window")
    )
    if any_item:
        item_seeds = first_per_key(item_seeds, ["seed"], ["item_window"])
        item_positions = first_per_key(
            item_positions, ["item_window"], ["item", "item_position"]
        )
    pairs = (
        skew_safe_join(
            apply_bloom_filter(doc_seeds, item_seeds, F.col("seed")),
            item_seeds,
            ["seed"],
            "inner",
        )
        .drop("seed")
        .distinct()
    )
    return skew_safe_join(
        skew_safe_join(doc_windows.drop("hashes"), pairs, ["window"], "inner"),
        item_positions,
        ["item_window"],
        "inner",
    )


def _verify_overlaps(spans: DataFrame, tolerance: OverlapTolerance) -> DataFrame:
    """Verify spans with a sliding window over ``marks``, one byte per word pair: = for a match, x for a mismatch."""
    expected_words = F.slice("item_words", F.col("first") + 1, "length")
    match_flags = F.zip_with(
        "words",
        expected_words,
        lambda actual, expected: F.when(actual == expected, "=").when(
            actual != expected, "x"
        ),
    )
    window = F.least(F.size("item_words"), F.lit(tolerance.window))
    max_mismatches = F.when(
        window == tolerance.window, tolerance.substitutions
    ).otherwise(0)

    def count_mismatches(start: Column, length: Column) -> Column:
        return F.length(
            F.replace(
                F.substring("marks", start + 1, length).cast("string"), F.lit("=")
            )
        )

    starts = F.filter(
        F.sequence(F.lit(0), F.length("marks")),
        lambda start: (start + window <= F.length("marks"))
        & (count_mismatches(start, window) <= max_mismatches),
    )
    start = F.array_min("starts")
    n_words = F.array_max("starts") - F.array_min("starts") + window
    return (
        spans.withColumn("marks", once(F.array_join(match_flags, "").cast("binary")))
        .withColumn("starts", once(starts))
        .filter(F.size("starts") > 0)
        .select(
            "key",
            "item",
            *alias_columns(
                start_word=F.col("first") + F.col("shift") + start,
                n_words=n_words,
                substitutions=count_mismatches(start, n_words),
            ),
        )
    )
