"""Exact k-nearest-neighbour search on the globe, without cross joining all venues of a city.

Places are converted to 3D Cartesian points, so the poles and the antimeridian need no special handling. The spatial
index is a hierarchy of cube grids whose side length halves at each level. A place's tile is the largest cube containing
it that stays within the limits on places and on sites, including sites in a surrounding margin. Most places are
resolved within their tile in one shuffle, because no site beyond the margin can be nearer.

For each remaining place, the site counts of its enclosing cubes give an upper bound on the search radius. The search
starts from the few nearby cubes of that size, subdivides the dense ones, and prunes any cube once enough sites are known
to be nearer. A place far from a cluster is therefore compared only with the sites at the cluster's near edge.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, record
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import top_n_per_key
from gleanery.session import materialize_to_parquet

EARTH_RADIUS_M = 6_371_000
COORDINATE_COLUMNS = ("latitude", "longitude")
# Cubes with more sites than this are subdivided into cubes of a quarter the side length, down to one metre.
CROWD = 16
# Maximum number of sites (including the margin) and places per tile.
TILE_SITES, TILE_PLACES = 1024, 2048

_TILE_SIDES = [1 << level for level in range(6, 17)]
# Margin width as a fraction of the tile's side length.
_MARGIN = 0.25
_REFINEMENT_FACTOR = 4
# Distances that round to the same metre differ by less than this.
_TIE_TOLERANCE_M = 1.01
_AXES = ("x", "y", "z")
_CUBE_KEY = ("side", "cube_x", "cube_y", "cube_z")


def find_nearest_sites(
    places: DataFrame, sites: DataFrame, count: int, within_m: int
) -> DataFrame:
    """Return the ``count`` nearest ``site`` structs within ``within_m`` of each distinct place.

    Results include ``position`` and ``distance_m``. Distances are rounded to metres, and ties go to the smaller
    struct. Each location is searched once and contributes only its first ``count`` sites, however many rows share it.
    """
    sites = materialize_to_parquet(
        top_n_per_key(sites, COORDINATE_COLUMNS, ["site"], count).select(
            "site", *_to_cartesian()
        )
    )
    places = materialize_to_parquet(
        places.select(*COORDINATE_COLUMNS).distinct()
    ).select(*COORDINATE_COLUMNS, *_to_cartesian())
    neighbours, unresolved = _search_tiles(places, sites, count, within_m)
    return (
        neighbours
        if unresolved.isEmpty()
        else neighbours.unionByName(_search_cubes(unresolved, sites, count, within_m))
    )


def _search_tiles(
    places: DataFrame, sites: DataFrame, count: int, within_m: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nearest sites of places resolved within their tile, and the unresolved places."""
    place_cubes = _assign_cubes(places, _TILE_SIDES).dropna(subset=COORDINATE_COLUMNS)
    site_cubes = _explode_to_nearby_cubes(
        _assign_cubes(sites, _TILE_SIDES), F.col("side") * _MARGIN
    )
    overfull_cubes = broadcast_if_small(
        _find_overfull_cubes(place_cubes, TILE_PLACES)
        .union(_find_overfull_cubes(site_cubes, TILE_SITES))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*_CUBE_KEY).orderBy("site"))
    ranked_sites = _assign_tiles(site_cubes, overfull_cubes).withColumn("rank", rank)
    tiles = (
        _assign_tiles(place_cubes, overfull_cubes)
        .groupBy(*_CUBE_KEY)
        .cogroup(ranked_sites.groupBy(*_CUBE_KEY))
    )
    schema = f"{places.select(*COORDINATE_COLUMNS).schema.toDDL()}, {sites.select('site').schema.toDDL()}"
    search = partial(_search_tile, count, within_m)
    results = materialize_to_parquet(
        tiles.applyInArrow(search, f"{schema}, distance_m int, position int")
    )

    without_tile = _assign_cubes(places, _TILE_SIDES[:1]).join(
        overfull_cubes, list(_CUBE_KEY), "left_semi"
    )
    unresolved = (
        results.filter("position is null")
        .select(*COORDINATE_COLUMNS)
        .union(without_tile.select(*COORDINATE_COLUMNS))
    )
    return results.filter("position is not null"), materialize_to_parquet(
        unresolved
    ).select(*COORDINATE_COLUMNS, *_to_cartesian())


def _find_overfull_cubes(points: DataFrame, most: int) -> DataFrame:
    return (
        points.groupBy(*_CUBE_KEY)
        .count()
        .filter(F.col("count") > most)
        .select(*_CUBE_KEY)
    )


def _assign_tiles(points: DataFrame, overfull_cubes: DataFrame) -> DataFrame:
    """Given points assigned to cubes at every level, keep the rows in the largest cubes that aren't overfull."""
    parent_key = record(
        side=F.col("side") * 2,
        **{name: F.shiftright(name, 1) for name in _CUBE_KEY[1:]},
    )
    split_parents = overfull_cubes.select(
        *alias_columns(parent=F.struct(*_CUBE_KEY), is_split=F.lit(True))
    )
    candidates = (
        points.join(overfull_cubes, list(_CUBE_KEY), "left_anti")
        .withColumn("parent", parent_key)
        .join(split_parents, "parent", "left")
    )
    return candidates.filter(
        F.col("is_split") | (F.col("side") == _TILE_SIDES[-1])
    ).select(*points.columns)


def _search_tile(
    count: int, within_m: int, places: pa.Table, sites: pa.Table
) -> pa.Table:
    """Find the nearest sites in one tile. A place whose search extends past the margin gets one row with a null site."""
    chords = np.sqrt(
        sum(
            np.subtract.outer(places[axis].to_numpy(), sites[axis].to_numpy()) ** 2
            for axis in _AXES
        )
    )
    kth_chord = (
        np.partition(chords, count - 1)[:, count - 1]
        if len(sites) >= count
        else np.full(len(places), np.inf)
    )
    radius = np.minimum(kth_chord, within_m) + _TIE_TOLERANCE_M
    side = places["side"].to_numpy()
    centre_offsets = [
        abs(places[axis].to_numpy() - (places[f"cube_{axis}"].to_numpy() + 0.5) * side)
        for axis in _AXES
    ]
    is_resolved = np.max(centre_offsets, axis=0) + radius < (0.5 + _MARGIN) * side

    place_idx, site_idx = np.nonzero(
        chords <= np.where(is_resolved, radius, -1)[:, None]
    )
    distance_m = np.floor(
        2
        * EARTH_RADIUS_M
        * np.arcsin(chords[place_idx, site_idx] / (2 * EARTH_RADIUS_M))
        + 0.5
    )
    order = np.lexsort((sites["rank"].to_numpy()[site_idx], distance_m, place_idx))
    place_idx = place_idx[order]
    site_idx = site_idx[order]
    distance_m = distance_m[order].astype(np.int32)
    position = (
        np.arange(len(place_idx)) - np.searchsorted(place_idx, place_idx) + 1
    ).astype(np.int32)
    is_neighbour, places = (position <= count) & (
        distance_m <= within_m
    ), places.select(COORDINATE_COLUMNS)
    columns = [
        *places.take(place_idx[is_neighbour]).columns,
        sites["site"].take(site_idx[is_neighbour]),
        distance_m[is_neighbour],
        position[is_neighbour],
    ]
    neighbours = pa.table(
        columns, [*COORDINATE_COLUMNS, "site", "distance_m", "position"]
    )
    return pa.concat_tables(
        [neighbours, places.filter(~is_resolved)], promote_options="default"
    ).combine_chunks()


def _search_cubes(
    places: DataFrame, sites: DataFrame, count: int, within_m: int
) -> DataFrame:
    """Find the nearest sites of arbitrary places, regardless of how the surrounding sites are distributed."""
    side = 1 << (within_m + 2).bit_length()
    nearby_cubes = (
        _explode_to_nearby_cubes(
            _assign_cubes(places, [side]), F.lit(within_m + _TIE_TOLERANCE_M)
        )
        .select(*_CUBE_KEY)
        .distinct()
    )
    sites = skew_safe_join(
        _assign_cubes(sites, [side]),
        broadcast_if_small(nearby_cubes),
        _CUBE_KEY,
        "left_semi",
    ).select(*sites.columns)
    candidate_cubes = cubes_to_search(places, sites, count, within_m)
    sides = candidate_cubes.agg(F.collect_set("side")).first()[0]
    site_cubes = _assign_cubes(sites, sides).select(
        *_CUBE_KEY, "site", F.struct(*_AXES).alias("other")
    )
    chord = _euclidean_norm([F.col(axis) - F.col(f"other.{axis}") for axis in _AXES])
    distance_m = F.floor(
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
        + 0.5
    ).cast("int")
    candidate_pairs = skew_safe_join(
        candidate_cubes, site_cubes, _CUBE_KEY, "inner"
    ).filter(chord <= F.col("reach"))
    nearby_sites = candidate_pairs.select(
        *COORDINATE_COLUMNS, "site", distance_m.alias("distance_m")
    ).filter(F.col("distance_m") <= within_m)
    return top_n_per_key(
        nearby_sites, COORDINATE_COLUMNS, ["distance_m", "site"], count
    )


def cubes_to_search(
    places: DataFrame, sites: DataFrame, count: int, within_m: int
) -> DataFrame:
    """Return each place's candidate cubes, with its search radius (``reach``) and each cube's site count (``sites``)."""
    sides = [1 << level for level in range((within_m + 2).bit_length() + 1)]
    bounds = [
        record(low=F.min(axis), high=F.max(axis)).alias(f"box_{axis}") for axis in _AXES
    ]
    cubes = materialize_to_parquet(
        _assign_cubes(sites, sides)
        .groupBy(*_CUBE_KEY)
        .agg(F.count("*").alias("sites"), *bounds)
    )
    parent_key = [
        F.col("side") * _REFINEMENT_FACTOR,
        *(F.floor(F.col(name) / _REFINEMENT_FACTOR) for name in _CUBE_KEY[1:]),
    ]
    children = cubes.select(*parent_key, F.struct("*")).toDF(*_CUBE_KEY, "child")

    search_areas = _add_search_radius(
        places, cubes.filter(F.col("sites") >= count), sides, within_m
    )
    search_areas = _explode_to_nearby_cubes(search_areas, F.col("reach"))

    should_split = (F.col("sites") > CROWD) & (F.col("side") >= _REFINEMENT_FACTOR)
    place_columns = [*places.columns, "reach"]
    pairs = skew_safe_join(search_areas, cubes, _CUBE_KEY, "inner")
    resolved = []
    while True:
        needs_refinement = F.bool_or(should_split).over(
            Window.partitionBy(*COORDINATE_COLUMNS)
        )
        pairs = materialize_to_parquet(
            _prune_by_search_radius(pairs, count).withColumn(
                "goes_on", needs_refinement
            )
        )
        resolved.append(
            pairs.filter("not goes_on").select(*place_columns, *_CUBE_KEY, "sites")
        )
        if (pairs := pairs.filter("goes_on").drop("goes_on")).isEmpty():
            return reduce(DataFrame.union, resolved)
        child_pairs = skew_safe_join(
            pairs.filter(should_split), children, _CUBE_KEY, "inner"
        ).select(*place_columns, "child.*")
        pairs = pairs.filter(~should_split).unionByName(child_pairs)


def _add_search_radius(
    places: DataFrame, eligible_cubes: DataFrame, sides: list[int], within_m: int
) -> DataFrame:
    """Add a search radius (``reach``) covering one enclosing eligible cube and all ties, and the initial cube ``side``."""
    radius = (
        F.least(F.min(_distance_to_far_corner()), F.lit(within_m)) + _TIE_TOLERANCE_M
    )
    return (
        skew_safe_join(_assign_cubes(places, sides), eligible_cubes, _CUBE_KEY)
        .groupBy(*places.columns)
        .agg(
            *alias_columns(
                reach=radius, side=F.pow(2, F.round(F.log2(radius))).cast("int")
            )
        )
    )


def _prune_by_search_radius(pairs: DataFrame, count: int) -> DataFrame:
    """Shrink each place's search radius to one guaranteed to contain ``count`` sites, and drop the cubes outside it."""
    place_window = Window.partitionBy(*COORDINATE_COLUMNS)
    with_counts = pairs.withColumn("far", _distance_to_far_corner()).withColumn(
        "held", F.sum("sites").over(place_window.orderBy("far"))
    )
    radius_bound = (
        F.min(F.when(F.col("held") >= count, F.col("far"))).over(place_window)
        + _TIE_TOLERANCE_M
    )
    min_distance = _euclidean_norm(
        [
            F.expr(f"greatest(box_{axis}.low - {axis}, {axis} - box_{axis}.high, 0)")
            for axis in _AXES
        ]
    )
    return (
        with_counts.withColumn("reach", F.least("reach", radius_bound))
        .filter(min_distance <= F.col("reach"))
        .drop("far", "held")
    )


def _distance_to_far_corner() -> Column:
    return _euclidean_norm(
        [
            F.expr(f"greatest({axis} - box_{axis}.low, box_{axis}.high - {axis})")
            for axis in _AXES
        ]
    )


def _assign_cubes(points: DataFrame, sides: list[int]) -> DataFrame:
    levels = points.withColumn("side", F.explode_outer(F.lit(sides).cast("array<int>")))
    return levels.withColumns(
        {f"cube_{axis}": F.floor(F.col(axis) / F.col("side")) for axis in _AXES}
    )


def _explode_to_nearby_cubes(points: DataFrame, reach: Column) -> DataFrame:
    """Replicate each point to every cube of its ``side`` that is within ``reach`` along all axes."""
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + sign * reach) / F.col("side")) for sign in (-1, 1)
        )
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
    return points


def _to_cartesian() -> list[Column]:
    latitude, longitude = map(F.radians, COORDINATE_COLUMNS)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return alias_columns(
        x=xy_radius * F.cos(longitude),
        y=xy_radius * F.sin(longitude),
        z=EARTH_RADIUS_M * F.sin(latitude),
    )


def _euclidean_norm(differences: list[Column]) -> Column:
    return F.sqrt(sum(difference * difference for difference in differences))
