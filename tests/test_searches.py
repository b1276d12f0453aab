"""Tests that the pattern index and nearest-site search match brute-force results with far fewer comparisons."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.functions.text import mentions
from gleanery.operators import nearby
from gleanery.operators.patterns import (
    find_candidate_matches,
    extract_required_literals,
    matches,
    build_pattern_table,
)
from gleanery.plans.tracker.edits import trigger_cities_by_pattern
from gleanery.sources.tables import CITY_TRACKER
from tests.support.frames import executed_plans, frame
from tests.support.tables import append_to_table, read_latest_report

NAMES = [
    "St. Elm",
    "São Verdim",
    "STRAẞE",
    "ΟΔΟΣ",
    "İzmit",
    "Dravenmoor",
    "moorland",
    "a|b",
    "color",
    "",
    "x",
    "🌱 Bay",
]
PATTERNS = [
    *(
        "^st. ",
        r"st\. e",
        "SÃO",
        "sao",
        "straße",
        "οδος",
        "izm",
        "moor$",
        "elm|bay",
        "(draven|x)moor",
        r"a\|b",
    ),
    *(
        "colou?r",
        "colr*or",
        "x{0}bay",
        "[ab]|zzz",
        "",
        "^$",
        "(?!moor)....land|m",
        r"\Qa|b\E",
        "(?x) m o o r",
        "🌱+ b",
    ),
    *(r"\x6door", "[]m]oor", "mo(zzz)?or"),
]


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        ("^st. lou?is$", [["st", " lo", "is"]]),
        (r"a\.b|(c|d)+e", [["a.b"], ["e"]]),
        ("[a|b]", [[""]]),
        (r"a\1", [[""]]),
    ],
)
def test_extracts_only_literals_required_by_every_match(pattern, texts):
    assert extract_required_literals(pattern) == texts


@pytest.mark.parametrize("literal", [False, True])
def test_pattern_index_finds_all_matches(spark, literal):
    names_df = frame(spark, [{"name": name} for name in [*NAMES, NAMES[0], None]])
    brute_force_df = names_df.select(
        "name",
        F.array(*(mentions("name", pattern, literal=literal) for pattern in PATTERNS)),
    )
    expected = {
        (name, i)
        for name, hits in brute_force_df.collect()
        for i, hit in enumerate(hits)
        if hit
    }
    assert sorted(
        matches(
            names_df, build_pattern_table(spark, PATTERNS, literal=literal)
        ).collect()
    ) == sorted(expected)


def test_plan_size_and_candidate_count_stay_bounded_for_10k_patterns(
    spark, tmp_path, out_dir
):
    rng = Random(9)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(10_000)
    ]
    append_to_table(
        tmp_path,
        CITY_TRACKER,
        [{"row_no": i, "city": name.title()} for i, name in enumerate(names[3:])],
    )
    (pattern_file := tmp_path / "wanted.txt").write_text(
        "\n".join(f"^{name}$" for name in names)
    )
    plans = executed_plans(
        spark,
        lambda: trigger_cities_by_pattern(
            spark, tmp_path, out_dir, pattern_file=str(pattern_file)
        ),
    )
    assert max(map(len, plans)) < 40_000 and not any(
        "NestedLoop" in plan for plan in plans
    )
    unmatched = [f"^{name}$" for name in names[:3]]
    assert read_latest_report(out_dir, "triggered_cities") == {
        "updates": 9_997,
        "patterns_without_match": unmatched,
    }
    candidates_df = find_candidate_matches(
        frame(spark, [{"name": name} for name in names]),
        build_pattern_table(spark, names, literal=True),
    )
    assert candidates_df.count() < 4 * len(names)


def test_search_from_suburbs_scans_only_near_edge_of_dense_centre(spark, monkeypatch):
    rng = np.random.default_rng(10)
    searched_cubes = []
    original_cubes_to_search = nearby.cubes_to_search
    monkeypatch.setattr(
        nearby,
        "cubes_to_search",
        lambda *args: searched_cubes.append(original_cubes_to_search(*args))
        or searched_cubes[-1],
    )
    centre = np.array([40.0, -100.0]) + rng.uniform(0, 0.002, (3_000, 2))
    angles = rng.uniform(0, 2 * np.pi, 1_000)
    radii = rng.uniform(0.02, 0.045, 1_000)
    suburbs = (
        centre[0] + np.column_stack([np.sin(angles), np.cos(angles)]) * radii[:, None]
    )
    sites_df, places_df = (
        frame(
            spark,
            [
                dict(zip(nearby.COORDINATE_COLUMNS, place), site=i)
                for i, place in enumerate(coords.tolist())
            ],
        )
        for coords in (centre, suburbs)
    )
    nearest_df = nearby.find_nearest_sites(places_df, sites_df, 5, 10_000).select(
        *nearby.COORDINATE_COLUMNS, "distance_m", "site"
    )

    expected, (latitudes, longitudes) = [], np.radians(centre).T
    for place, (latitude, longitude) in zip(suburbs.tolist(), np.radians(suburbs)):
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        central_angles = 2 * np.arcsin(
            np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + longitude_term)
        )
        distances_m = np.floor(nearby.EARTH_RADIUS_M * central_angles + 0.5)
        expected += [
            (*place, distances_m[site], site)
            for site in np.argsort(distances_m, kind="stable")[:5]
        ]
    assert sorted(nearest_df.collect()) == sorted(expected)
    assert searched_cubes[0].agg(F.sum("sites")).first()[0] < 50 * len(suburbs)


def find_nearest_brute_force(places, sites, k, max_distance_m):
    expected, (latitudes, longitudes) = [], np.radians(sites).T
    for place, (latitude, longitude) in zip(places.tolist(), np.radians(places)):
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        central_angles = 2 * np.arcsin(
            np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + longitude_term)
        )
        distances_m = np.floor(nearby.EARTH_RADIUS_M * central_angles + 0.5)
        ranked = enumerate(np.argsort(distances_m, kind="stable")[:k], 1)
        expected += [
            (*place, site, distances_m[site], rank)
            for rank, site in ranked
            if distances_m[site] <= max_distance_m
        ]
    return sorted(set(expected))


def find_nearest_by_search(spark, places, sites, k, max_distance_m):
    places, sites = (
        frame(
            spark,
            [
                dict(zip(nearby.COORDINATE_COLUMNS, place), site=i)
                for i, place in enumerate(coords.tolist())
            ],
        )
        for coords in (places, sites)
    )
    return sorted(nearby.find_nearest_sites(places, sites, k, max_distance_m).collect())


def test_cube_search_is_skipped_when_places_are_surrounded_by_sites(spark, monkeypatch):
    monkeypatch.setattr(
        nearby, "cubes_to_search", lambda *_: pytest.fail("a place was left unsettled")
    )
    places = np.array([40.0, -100.0]) + np.random.default_rng(11).uniform(
        0, 0.2, (6_000, 2)
    )
    search_args = (places, places[::2], 5, 10_000)
    assert find_nearest_by_search(spark, *search_args) == find_nearest_brute_force(
        *search_args
    )


def test_combined_tile_and_cube_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearby, "TILE_SITES", 40)
    monkeypatch.setattr(nearby, "TILE_PLACES", 60)
    rng = np.random.default_rng(12)
    clusters = [
        ((40, -100), 0.00002),
        ((40, -100), 0.01),
        ((40, -100), 0.4),
        ((0, 180), 0.05),
        ((89.9, 0), (0.02, 90)),
    ]
    places = np.vstack(
        [rng.normal(centre, stddev, (300, 2)) for centre, stddev in clusters]
    )
    places[:, 1] = (places[:, 1] + 180) % 360 - 180
    search_args = (places.round(5), places.round(5)[::2], 6, 10_000)
    assert find_nearest_by_search(spark, *search_args) == find_nearest_brute_force(
        *search_args
    )
