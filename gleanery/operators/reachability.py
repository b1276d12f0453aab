"""Link depth over the graph of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import top_n_per_key
from gleanery.session import materialize_to_parquet_with_count, materialize_to_parquet


def compute_link_depths(links: DataFrame, start: str) -> DataFrame:
    """Return every ``url`` reachable from ``start`` over distinct links (``url``, ``target``), with its ``depth``.

    Each iteration expands the URLs whose depth has just improved, and writes only the next frontier. A chain
    of pages would need one iteration per link, so each iteration also uses pointer doubling to add shortcut
    edges twice as long as the previous ones. A shortcut is weighted by the length of a real walk, so it
    doesn't change any depth. URLs without outgoing links are added only at the end.
    """
    links = materialize_to_parquet(links.withColumn("length", F.lit(1)))
    non_leaf_links = skew_safe_join(
        links, links.selectExpr("url as target").distinct(), ["target"], "left_semi"
    )
    edges, link_count = materialize_to_parquet_with_count(
        non_leaf_links.filter(~F.col("target").isin(start, F.col("url")))
    )
    walks, walk_count = materialize_to_parquet_with_count(_build_two_hop_walks(edges))

    frontier = known = links.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(url=F.lit(start), depth=F.lit(0))
    )
    frontier_size = stride = 1
    while frontier_size:
        if walk_count and stride < link_count:
            shortcuts = walks.select(
                *alias_columns(
                    url="first.url", target="last.target", length=F.lit(stride + 1)
                )
            )
            edges = edges.unionByName(shortcuts)
            stride = 2 * stride
            walks, walk_count = materialize_to_parquet_with_count(_double_walks(walks))
        frontier, frontier_size = materialize_to_parquet_with_count(
            _improvements(edges, broadcast_if_small(frontier, frontier_size), known)
        )
        known = known.unionByName(frontier)
    return _min_depth_per_url(
        known.unionByName(_expand_frontier(links, _min_depth_per_url(known)))
    )


def _build_two_hop_walks(links: DataFrame) -> DataFrame:
    """Pair each link (``last``) with one incoming link (``first``) that isn't its reverse.

    Picks the source page with the shortest URL, which is usually higher in the hierarchy or earlier in a series.
    """
    sources = top_n_per_key(links, ["target"], [F.length("url"), "url"], 2)
    sources_by_target = sources.groupBy("target").agg(
        F.sort_array(F.collect_list(F.struct("position", "url")))
    )
    source = F.get(F.array_remove("sources.url", F.col("target")), 0)
    return (
        skew_safe_join(
            links, sources_by_target.toDF("url", "sources"), ["url"], "inner"
        )
        .select(
            *alias_columns(
                first=F.struct(*alias_columns(url=source, target="url")),
                last=F.struct("url", "target"),
            )
        )
        .filter("first.url is not null")
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk by prepending the walk that ends with its first link."""
    joined = skew_safe_join(
        walks.toDF("middle", "last"), walks.toDF("first", "middle"), ["middle"], "inner"
    )
    return joined.select("first", "last")


def _improvements(steps: DataFrame, frontier: DataFrame, known: DataFrame) -> DataFrame:
    candidates = _min_depth_per_url(_expand_frontier(steps, frontier))
    is_not_shorter = (F.col("url") == F.col("known_url")) & (
        F.col("depth") >= F.col("known_depth")
    )
    return candidates.join(
        known.toDF("known_url", "known_depth"), is_not_shorter, "left_anti"
    )


def _expand_frontier(steps: DataFrame, frontier: DataFrame) -> DataFrame:
    return skew_safe_join(steps, frontier, ["url"], "inner").selectExpr(
        "target as url", "depth + length as depth"
    )


def _min_depth_per_url(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("url").agg(F.min("depth").alias("depth"))
