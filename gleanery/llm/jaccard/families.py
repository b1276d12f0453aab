"""Partition similar sets into bundles and find the cores of large near-duplicate clusters."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.expressions import ColumnLike, is_true, alias_columns
from gleanery.llm.arrays import iter_rows, counts_to_offsets
from gleanery.llm.jaccard.bundles import Bundle
from gleanery.llm.jaccard.shingles import BANDS, DIGEST, Shingler
from gleanery.llm.sparse_joins import join_sparse
from gleanery.llm.words import rebatch_by_bytes
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize, materialize_to_parquet

# Upper bounds on the average number of shingles and sets per bundle.
BUNDLE_SHINGLES = 1 << 18
BUNDLE_SETS = 1_024
# Up to this many non-core bundles are compared directly with their whole family. This does not affect the links found.
OUTER_BUNDLES = 2


def assign_bundles(
    sketches: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    *,
    mutual_cores: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each distinct set to a bundle, returning the assignments and the sets of any loose families.

    The assignments have columns ``set_id, size, copies, bundle, unit, is_alone, is_core, is_loose``.
    A multi-bundle family may have a core, which is indexed as a single ``unit`` regardless of size. All sets
    in a core are linked to one common member, or to every other member if ``mutual_cores`` is set.

    Without ``mutual_cores``, a family with many non-core bundles is marked loose and indexed as a single unit.
    The sets of loose families are also returned as ``family, set_id, slack, changes`` (None if there are none).
    """
    set_aggs = [F.min(name).alias(name) for name in ("set_id", "size", *BANDS)]
    sets = materialize_to_parquet(
        sketches.filter("size > 0")
        .groupBy(*DIGEST)
        .agg(F.count("*").alias("copies"), *set_aggs)
    )
    members = _split_into_bundles(
        _assign_families(sets).withColumn("is_core", F.lit(False))
    )

    large_family_sets = members.filter("bundles > 1")
    is_loose = F.lit(False)
    loose_sets = None
    if not large_family_sets.isEmpty():
        bundle_pairs = _join_first_bundles(
            texts,
            large_family_sets.join(sketches.select("set_id", "key"), "set_id"),
            shingler,
        )
        cores = _find_core_members(bundle_pairs, threshold, mutual_cores).withColumn(
            "is_core", F.lit(True)
        )
        members = _split_into_bundles(
            members.select("set_id", "size", "family")
            .join(cores, "set_id", "left")
            .fillna(False)
        )
        loose_families = members.filter(
            ~F.col("is_core") & (F.col("bundles") > OUTER_BUNDLES)
        ).select("family")
        if not mutual_cores and not loose_families.isEmpty():
            loose_families = materialize_to_parquet(
                loose_families.distinct().withColumn("is_loose", F.lit(True))
            )
            members = skew_safe_join(members, loose_families, ["family"])
            is_loose = is_true(F.col("is_loose"))
            loose_sets = _diff_against_consensus(
                skew_safe_join(bundle_pairs, loose_families, ["family"], "inner"),
                threshold,
            )

    bundle = F.coalesce("bundle", _bundle_id(F.lit(0), "set_id"))
    is_core = is_true(F.col("is_core")) & ~is_loose
    unit = (
        F.when(is_loose, _bundle_id(F.lit(2), "family"))
        .when(is_core, F.col("first_bundle"))
        .otherwise(bundle)
    )
    assignment_cols = alias_columns(
        bundle=bundle,
        unit=unit,
        is_alone=F.isnull("family"),
        is_core=is_core,
        is_loose=is_loose,
    )
    return (
        sets.join(members.drop("size"), "set_id", "left").select(
            "set_id", "size", "copies", *assignment_cols
        ),
        loose_sets,
    )


def encode_bundles(
    texts: DataFrame, members: DataFrame, shingler: Shingler
) -> DataFrame:
    """Serialize each bundle to a ``bundle, roles, data`` row. This is the only step that shuffles full sets."""

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles, sizes = shingler.sets(batch["text"])
            serialized_sets = [
                array.tobytes()
                for array in np.split(shingles, counts_to_offsets(sizes)[1:-1])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(serialized_sets)
            )

    def serialize_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, roles, sets in zip(*batch.columns):
                ids, copies, shingles = sets.values.flatten()
                # Deduplicate by set id, since duplicate input rows produce the same set more than once.
                ids, first_indices = np.unique(ids.to_numpy(), return_index=True)
                arrays = [
                    np.frombuffer(shingles[index].as_py(), np.int64)
                    for index in first_indices
                ]
                data = Bundle.of(
                    ids, copies.to_numpy()[first_indices], arrays
                ).to_bytes()
                yield pa.record_batch(
                    {"bundle": [bundle_id], "roles": [roles], "data": [data]}
                )

    member_texts = join_sparse(
        texts,
        members.select("key", "bundle", "roles", "set_id", "copies"),
        ["key"],
        "inner",
    )
    schema = "bundle long, roles int, set_id long, copies long, shingles binary"
    sets = (
        member_texts.drop("key")
        .mapInArrow(compute_shingle_sets, schema)
        .repartition("bundle")
    )
    grouped_sets = sets.groupBy("bundle", "roles").agg(
        F.collect_list(F.struct("set_id", "copies", "shingles"))
    )
    return grouped_sets.mapInArrow(
        serialize_bundles, "bundle long, roles int, data binary"
    )


def _assign_families(sets: DataFrame) -> DataFrame:
    """Assign each set that shares a MinHash band to the ``family`` of the most central set in its bands.

    Centrality is the total member count of a set's shared bands. This groups a large cluster under one of its
    own members instead of splitting it among outliers that each happen to match one of its bands.
    """
    bands = sets.select("set_id", "size", F.explode(F.array(*BANDS)).alias("band"))
    collisions = skew_safe_join(
        bands, bands.groupBy("band").count().filter("count > 1"), ["band"], "inner"
    )
    collisions = materialize_to_parquet(
        collisions.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("set_id"))
        )
    )
    central_sets = collisions.groupBy("band").agg(
        F.max(F.struct("centrality", "set_id")).alias("head")
    )
    return (
        skew_safe_join(collisions, central_sets, ["band"])
        .groupBy("set_id", "size")
        .agg(F.max("head")["set_id"].alias("family"))
    )


def _split_into_bundles(members: DataFrame) -> DataFrame:
    """Hash-partition each family's core and non-core sets into separate bundles. ``first_bundle`` is never empty."""
    members = materialize_to_parquet(members)
    group_keys = ["family", "is_core"]
    required_bundles = F.greatest(
        F.sum("size") / BUNDLE_SHINGLES, F.count("*") / BUNDLE_SETS
    )
    bundle_counts = members.groupBy(*group_keys).agg(
        *alias_columns(bundles=F.ceil(required_bundles), first_set=F.min("set_id"))
    )
    bundle_cols = {
        name: _bundle_id(
            1 + F.col("is_core").cast("int"),
            "family",
            F.pmod(F.xxhash64(id_col), "bundles"),
        )
        for name, id_col in [("bundle", "set_id"), ("first_bundle", "first_set")]
    }
    return materialize_to_parquet(
        skew_safe_join(members, bundle_counts, group_keys).withColumns(bundle_cols)
    )


def _bundle_id(rank: Column, *key_cols: ColumnLike) -> Column:
    """Build an id that sorts by rank (singletons, families, cores), so the smaller bundle of a pair tends to come first."""
    return F.shiftleft(rank.cast("long"), 61) + F.shiftrightunsigned(
        F.xxhash64(*key_cols), 3
    )


def _join_first_bundles(
    texts: DataFrame, large_family_sets: DataFrame, shingler: Shingler
) -> DataFrame:
    """Join each bundle's serialized ``data`` to its ``family`` and to the data of that family's ``first`` bundle."""
    members = large_family_sets.withColumns(
        {"roles": F.lit(0), "copies": F.lit(1).cast("long")}
    )
    bundles = materialize(encode_bundles(texts, members, shingler).drop("roles"))
    with_first_id = bundles.join(
        large_family_sets.select("bundle", "family", "first_bundle").distinct(),
        "bundle",
    )
    return skew_safe_join(
        with_first_id, bundles.toDF("first_bundle", "first"), ["first_bundle"], "inner"
    )


def _find_core_members(
    bundle_pairs: DataFrame, threshold: Fraction, mutual_cores: bool
) -> DataFrame:
    """Return the ``set_id`` of each member that is close enough to the consensus of its family's first bundle."""

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                bundle, first_bundle = (
                    Bundle.from_bytes(data.as_py()) for data in pair
                )
                consensus = first_bundle.consensus()
                hub_slack = (
                    0
                    if mutual_cores
                    else max(first_bundle.slack(consensus, threshold).max(), 0)
                )
                yield pa.record_batch(
                    {
                        "set_id": bundle.ids[
                            bundle.slack(consensus, threshold) + hub_slack >= 0
                        ]
                    }
                )

    return bundle_pairs.select("data", "first").mapInArrow(
        filter_core_members, "set_id long"
    )


def _diff_against_consensus(bundle_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each member's ``slack`` and ``changes`` against the consensus of its family's first bundle."""

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family, data, first_data in iter_rows(batches):
            bundle = Bundle.from_bytes(data)
            consensus = Bundle.from_bytes(first_data).consensus()
            delta_cols = {
                "slack": bundle.slack(consensus, threshold),
                "changes": bundle.differences(consensus),
            }
            yield pa.record_batch(
                {
                    "family": np.full_like(bundle.ids, family),
                    "set_id": bundle.ids,
                    **delta_cols,
                }
            )

    schema = "family long, set_id long, slack long, changes array<long>"
    return bundle_pairs.select("family", "data", "first").mapInArrow(
        compute_deltas, schema
    )
