"""Tests for column functions against known inputs and expected outputs."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from gleanery.functions import json_values, numbers, paths, policies, text, venues
from gleanery.settings import SITE_URL
from tests.support.compare import collect_dicts
from tests.support.frames import evaluate, frame


def as_list(column_fn):
    return lambda value: F.array(*column_fn(value).values())


KNOWN_VALUES = {
    "strip": (text.strip, {"\t a b\u00a0\n": "a b", "\u3000": "", None: None}),
    "title_case": (
        text.title_case,
        {"winston-salem": "Winston-Salem", "SÃO o'dell 9a": "São O'Dell 9A"},
    ),
    "first_number": (
        text.first_number,
        {"4,5": 4.0, "about 3.25 stars": 3.25, "7.": 7.0, "none": None, "٣": None},
    ),
    "first_integer": (
        text.first_integer,
        {"(1,207)": 1, "(81)": 81, "99999999999": None},
    ),
    "first_integer_with_thousands": (
        partial(text.first_integer, thousands=True),
        {"(1,207)": 1207, "4,5": 4},
    ),
    "percent_encode": (
        text.percent_encode,
        {"a b|ã*~_.-+": "a%20b%7C%C3%A3%2A~_.-%2B"},
    ),
    "mentions": (
        partial(text.mentions, pattern="^sã. "),
        {"SÃO Verdim": True, "sao ": False, None: False},
    ),
    "mentions_literally": (
        partial(text.mentions, pattern=r"a.\E(", literal=True),
        {r"xA.\E(": True, r"ab\E(": False},
    ),
    "city_path": (
        paths.city_path,
        {f"{SITE_URL}/a/b/": "a/b", "a|b": "a/b", SITE_URL: "", "//a//": "a"},
    ),
    "place_names": (
        as_list(paths.place_names),
        {"a/new_york/st_louis/": ["St Louis", "New York"], "": ["Unknown"] * 2},
    ),
    "queue_key": (
        lambda state: paths.queue_key(F.lit("los_angeles"), state),
        {"New York": "los_angeles_new_york"},
    ),
    "priority": (
        policies.priority_by_size,
        {99: "low", 100: "medium", 499: "medium", 500: "high", None: "low"},
    ),
    "thresholds": (
        as_list(policies.size_thresholds),
        {10: [2, 10], 25: [2, 20], 30: [5, 50], 200: [5, 50], 201: [8, 100]},
    ),
    "backoff": (policies.backoff_millis, {1: 1000, 2: 2000, 3: 4000, 90: None}),
    "success_rate": (
        lambda attempts: numbers.success_rate(F.lit(3), attempts),
        {0: 0.0, 4: 75.0},
    ),
    "rounded_percent": (
        lambda total: numbers.rounded_percent(F.lit(1), total, 1).cast("string"),
        {16: "6.3", 0: None},
    ),
    "coordinates": (
        as_list(partial(venues.map_coordinates, after=("[?&]q=", "@"))),
        {
            "/@1,2?q=40.7128,-74.0060": [40.7128, -74.006],
            "/@1.5,2,17z": [1.5, 2.0],
            "?faq=1,2": [None, None],
        },
    ),
    "price_text": (
        lambda level: venues.price_text(level.cast("int")),
        {0: "$", 3: "$$$", 5: "$", None: "$"},
    ),
    "split_tags": (
        venues.split_tags,
        {" Thai, ,Raw\u00a0,": ["Thai", "Raw"], None: []},
    ),
    "slug": (
        lambda name: venues.slug(name, F.lit("7")),
        {"Joe's  Café - Bar": "joes-caf-bar-7", " a ": "-a--7"},
    ),
    "clean_phone": (venues.clean_phone, {"Tel. +1 (555) 01-00 ": "+1 (555) 01-00"}),
    "resized_image": (
        partial(venues.resized_image, size="large"),
        {"/a/500/87/1.jpg": "/a/1024/87/1.jpg", "/a": "/a"},
    ),
    "vegan_category": (
        venues.vegan_category,
        {
            "Vegan Restaurant": "vegan",
            "vegan-friendly": "veg-friendly",
            "veg-options": None,
            "Vegetarian & vegan": "vegan",
        },
    ),
}


@pytest.mark.parametrize("name", KNOWN_VALUES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, expected = KNOWN_VALUES[name]
    assert evaluate(spark, column_fn, list(expected)) == list(expected.values())


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (json_values.string, {'"1"': "1", '""': "", '"\\u00e9"': "é"}),
        (json_values.integer, {"1": 1}),
        (json_values.number, {"1": 1.0, "1.5": 1.5, "1e2": 100.0}),
        (json_values.boolean, {"true": True}),
        (json_values.strings, {'["a", 1]': ["a", None]}),
    ],
)
def test_json_readers_accept_only_matching_types(spark, reader, expected):
    values = (
        '"1"',
        '""',
        '"\\u00e9"',
        "1",
        "1.5",
        "1e2",
        "true",
        "null",
        '["a", 1]',
        '{"a": 1}',
    )
    parsed_df = json_values.with_parsed_json(
        frame(spark, [{"text": raw_json} for raw_json in values]), "text", "parsed"
    )
    assert (
        dict(parsed_df.select("text", reader("parsed")).dropna().collect()) == expected
    )


def test_malformed_json_and_type_mismatches_return_null(spark):
    # Most of these documents are intentionally invalid.
    expected = {
        ' {"n": 1}\n': 1,
        '{"n": 1, "n": 2}': 2,
        '{"n": "1"}': None,
        '{"n": 1.0}': None,
        '{"n": 4294967296}': None,
        '{"n": 1} junk': None,
        '{"n": 1}]': None,
        '{"n": 1}, 2': None,
        '{"n": 1': None,
        "{'n': 1}": None,
        "": None,
    }
    parsed_df = json_values.with_parsed_json(
        frame(spark, [{"text": raw_json} for raw_json in expected]), "text", "parsed"
    )
    actual = collect_dicts(
        parsed_df.select("text", json_values.integer("parsed", "$.n").alias("n"))
    )
    assert {row["text"]: row["n"] for row in actual} == expected
