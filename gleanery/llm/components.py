"""Join-based connected components that never collect a whole component into one task or list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.operators.joins import skew_safe_join
from gleanery.session import materialize_to_parquet


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration hooks every node to its smallest neighbour and moves all edge
    endpoints to their parents (pointer jumping), so paths shrink geometrically until every component is a star.
    """
    current_edges = materialize_to_parquet(_canonicalise_edges(edges))
    while True:
        parents = current_edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = skew_safe_join(
            skew_safe_join(current_edges, parents, ["node"]),
            parents.toDF("root", "grandparent"),
            ["root"],
        )
        is_parent_edge = F.col("root") == F.col("parent")
        rewired_columns = alias_columns(
            upper=F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            lower=F.coalesce("grandparent", "root"),
            has_moved=~is_parent_edge | F.col("grandparent").isNotNull(),
        )
        rewired_edges = materialize_to_parquet(with_parents.select(*rewired_columns))
        if rewired_edges.filter("has_moved").isEmpty():
            return current_edges
        current_edges = materialize_to_parquet(
            _canonicalise_edges(rewired_edges.drop("has_moved"))
        )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return (
        edges.select(
            *alias_columns(node=F.greatest(*endpoints), root=F.least(*endpoints))
        )
        .filter("node > root")
        .distinct()
    )
