"""Group near-duplicate documents by linking every pair that meets a Jaccard similarity threshold.

1. Deduplicate documents with identical shingle sets.
2. Group sets that share a MinHash band, and are therefore likely to be very similar, into families. Partition
   each family into bundles of bounded size. The core of a large family is proven to be linked without pairwise
   comparison. If links aren't counted, a mostly non-core family is connected through its shared changes.
3. Use an inverted index of set prefixes to find candidate pairs of bundles and cores.
4. Compare each bundle exactly with its candidates and itself, then merge the links into connected components.

Banding is only an optimization: the links found do not depend on how the sets are bundled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns, fill_null
from gleanery.llm.components import find_component_roots
from gleanery.llm.corpus import row_key, exclude_keys
from gleanery.llm.jaccard import families
from gleanery.llm.jaccard.bundles import LINK_SCHEMA, Bundle, link_batches, links
from gleanery.llm.jaccard.index import find_candidate_pairs
from gleanery.llm.jaccard.loose import find_loose_links
from gleanery.llm.jaccard.shingles import DIGEST, SKETCH_SCHEMA, Shingler
from gleanery.llm.words import rebatch_by_bytes
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize, materialize_to_parquet, ensure_parallelism

WORD_CELLS = 1 << 20

# Bit flags for a bundle's roles: left side of a pair, right side of a pair, or self-comparison.
_LEFT, _RIGHT, _WITHIN = 1, 2, 4


def find_similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    word_cells: int = WORD_CELLS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` per row, where ``component_id`` is the group's smallest id.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    produces one shingle; a null or blank text has no shingles and no links. The ``threshold`` is inclusive.
    Every row is treated as a separate document, so duplicate rows link to each other. A row with a null id
    is linked like any other but never supplies its group's ``component_id``.

    ``word_cells`` is the number of buckets in the hashed word count table that orders the shingles. It does not
    affect results; one bucket for every few distinct words keeps the posting lists short.

    A large group of near duplicates takes linear time for the members that are all linked to each other.
    Counting links for the rest requires comparing them with the whole group, bundle by bundle. Without
    ``count_links``, ``n_links`` is omitted and the cost is the same as in :func:`drop_near_duplicates`.
    """
    component_id = F.coalesce("first.key.doc_id", "key.doc_id").alias("component_id")
    grouped = _assign_groups(
        docs, shingle_words, threshold, word_cells, count_links=count_links
    )
    return grouped.select(
        "key.doc_id", "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    word_cells: int = WORD_CELLS,
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group from :func:`find_similarity_groups`.

    Rows with the same id and text are kept or dropped together. Since links aren't counted, a large group takes
    linear time as long as its texts link to the most representative one. Otherwise, as with templated pages,
    a text is compared only with those that differ from the representative in the same places.
    """
    grouped = _assign_groups(
        docs, shingle_words, threshold, word_cells, count_links=False
    )
    return exclude_keys(docs, grouped.filter("key != first.key"))


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    word_cells: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key``, its shingle and link counts, and the ``first`` row of its group.

    Without ``count_links``, ``n_links`` only indicates whether a row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise JobError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = ensure_parallelism(
        docs.select(*alias_columns(key=row_key(docs), text=docs["text"]))
    )
    shingler = Shingler.of_corpus(texts, shingle_words, word_cells)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {"key": batch["key"], **shingler.sketch(batch["text"], min_similarity)}
            )

    sketches = texts.mapInArrow(
        compute_sketches, f"key struct<doc_id long, text_hash long>, {SKETCH_SCHEMA}"
    )
    sketches = materialize_to_parquet(
        sketches.withColumn("set_id", F.monotonically_increasing_id())
    )
    assignments, loose_sets = families.assign_bundles(
        sketches, texts, shingler, min_similarity, mutual_cores=count_links
    )
    members = materialize(
        assignments.join(sketches.select("set_id", "key", "prefix", *DIGEST), "set_id")
    )
    edges = _compare_bundles(texts, members, shingler, min_similarity).unionByName(
        _core_links(members)
    )
    edges = materialize_to_parquet(
        edges
        if loose_sets is None
        else edges.unionByName(find_loose_links(loose_sets, min_similarity))
    )

    roots = find_component_roots(edges.select("set_id", "peer_id")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    component_cols = alias_columns(
        root=F.coalesce("root", "set_id"),
        n_links=F.col("copies") - 1 + fill_null("partners", 0),
    )
    sets = (
        members.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(*DIGEST, *component_cols)
    )

    rows = sketches.select("key", F.col("size").alias("n_shingles"), *DIGEST)
    rows = materialize_to_parquet(
        skew_safe_join(rows, sets.filter("n_links > 0"), DIGEST).drop(*DIGEST)
    )
    linked_rows = rows.filter("root IS NOT NULL")
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    representatives = linked_rows.groupBy("root").agg(F.min(sort_key).alias("first"))
    singletons = rows.filter("root IS NULL").fillna({"n_links": 0})
    return skew_safe_join(linked_rows, representatives, ["root"]).unionByName(
        singletons, allowMissingColumns=True
    )


def _core_links(members: DataFrame) -> DataFrame:
    """Return the links within each core, with the same schema as :func:`_compare_bundles`."""
    cores = members.filter("is_core").select("unit", "set_id", "copies")
    totals = cores.groupBy("unit").agg(
        *alias_columns(peer_id=F.min("set_id"), documents=F.sum("copies"))
    )
    return skew_safe_join(cores, totals, ["unit"]).selectExpr(
        "set_id", "peer_id", "documents - copies AS partners"
    )


def _compare_bundles(
    texts: DataFrame, members: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compare candidate bundles and return ``set_id``, a connected ``peer_id``, and the link count ``partners``."""

    def compare_pair(
        left_data: pa.BinaryScalar, right_data: pa.BinaryScalar
    ) -> Iterator[tuple[int, int, int]]:
        left = Bundle.from_bytes(left_data.as_py())
        return links(
            left,
            Bundle.from_bytes(right_data.as_py()) if right_data.is_valid else left,
            threshold,
        )

    is_core_or_loose = F.col("is_core") | F.col("is_loose")
    unit_bundles = members.filter(is_core_or_loose).select("unit", "bundle").distinct()
    pairs = find_candidate_pairs(members, threshold)
    for side in pairs.columns:
        pairs = (
            skew_safe_join(pairs, unit_bundles.toDF(side, "part"), [side])
            .withColumn(side, F.coalesce("part", side))
            .drop("part")
        )
    pairs = materialize_to_parquet(pairs)

    sides = pairs.select(
        F.stack(F.lit(2), "left", F.lit(_LEFT), "right", F.lit(_RIGHT)).alias(
            "bundle", "side"
        )
    )
    roles = fill_null("sides", 0) + F.when(
        F.col("is_alone") | is_core_or_loose, 0
    ).otherwise(_WITHIN)
    with_sides = members.join(
        sides.groupBy("bundle").agg(F.bit_or("side").alias("sides")), "bundle", "left"
    )
    bundles = materialize(
        families.encode_bundles(
            texts, with_sides.withColumn("roles", roles).filter("roles > 0"), shingler
        )
    )

    def filter_by_role(role: int, *column_names: str) -> DataFrame:
        return (
            bundles.filter(F.col("roles").bitwiseAND(role) > 0)
            .drop("roles")
            .toDF(*column_names)
        )

    # Only the left bundle, typically the smaller one, is shuffled once per pair.
    with_left = skew_safe_join(
        pairs, filter_by_role(_LEFT, "left", "one"), ["left"], "inner"
    )
    cross_pairs = skew_safe_join(
        with_left, filter_by_role(_RIGHT, "right", "other"), ["right"], "inner"
    )
    bundle_pairs = cross_pairs.unionByName(
        filter_by_role(_WITHIN, "left", "one"), allowMissingColumns=True
    ).select("one", "other")
    return bundle_pairs.mapInArrow(
        lambda batches: link_batches(batches, compare_pair), LINK_SCHEMA
    )
