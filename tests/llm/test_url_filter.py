"""Tests for the temporal URL filter on synthetic lists, using hand-written cases and a per-capture reference replay."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.catalog import load_equivalent_sql
from gleanery.llm import queries
from gleanery.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import documents, runs_python, collect_sorted_tuples
from tests.support.compare import assert_same_rows, run_sql


def make_dated_list_df(spark, entries):
    entries_df = spark.createDataFrame(
        entries, "pattern string, action string, effective_at long, expires_at long"
    )
    return entries_df.withColumn("category", F.lit(None).cast("string"))


def captures(spark, rows):
    """Build a captures DataFrame from (epoch seconds, URL) pairs."""
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "fetched_at", "text": "url"}
    )


def replay_entries(entries, fetched_at, host, path):
    action_by_pattern = {}
    for pattern, action, start, expiry in sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or 10**9)
    ):
        if start <= fetched_at:
            action_by_pattern[pattern] = (
                action if fetched_at < (expiry or 10**9) else "remove"
            )
    matching_rules = [
        (len(domain), len(prefix), action)
        for pattern, action in action_by_pattern.items()
        for domain, _, prefix in [pattern.partition("/")]
        if action != "remove" and f".{host}".endswith(f".{domain}")
        if f"{path}/".startswith(f"/{prefix}".rstrip("/") + "/")
    ]
    return max(matching_rules)[2] if matching_rules else None


@pytest.mark.usefixtures("many_partitions")
def test_matches_reference_on_random_histories_with_skewed_host(spark):
    rng = Random(13)
    hosts = ["a.example"] * 4 + ["x.a.example", "y.x.a.example", "xa.example"]
    paths = ["", "", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 5]),
        )
        for start in rng.choices(range(1, 60), k=120)
    ]
    fetches = [
        (rng.randrange(70), rng.choice(hosts), rng.choice(paths)) for _ in range(600)
    ]
    captures_df = captures(
        spark, [(ts, f"http://{host}{path}") for ts, host, path in fetches]
    )
    actual = []

    def run_filter():
        actual.extend(
            collect_sorted_tuples(
                flag_blocked_captures(captures_df, make_dated_list_df(spark, entries)),
                "fetched_at",
                "url",
                "action",
            )
        )

    assert not runs_python(spark, run_filter)
    assert actual == sorted(
        (ts, f"http://{host}{path}", replay_entries(entries, ts, host, path))
        for ts, host, path in fetches
    )


def test_query_matches_equivalent_sql_on_sample_urls(spark, sample_dir, tmp_path):
    rng = Random(21)
    urls = [
        url
        for url, in collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/pages.parquet"), "url"
        )
    ]
    patterns = [
        None,
        *(
            "/".join(url.split("/")[2 : rng.randint(3, 5)]).removeprefix("www.")
            for url in urls
        ),
    ]
    entries = [
        (pattern, rng.choice(ACTIONS), rng.randrange(60), rng.choice([None, 40]))
        for pattern in patterns
    ]
    fetches = [
        (rng.choice([None, *range(70)]), url) for url in [None, "", *urls, *urls]
    ]
    tables = {
        "captures": captures(spark, fetches).select("fetched_at", "url"),
        "url_list": make_dated_list_df(spark, entries),
    }
    for name, df in tables.items():
        timestamp_columns = {
            column: F.timestamp_seconds(column)
            for column in df.columns
            if column.endswith("_at")
        }
        df.withColumns(timestamp_columns).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = run_sql(load_equivalent_sql(queries.url_filtering), tmp_path)
    assert {row["action"] for row in expected} == {"block", "allow", None}
    assert_same_rows(queries.url_filtering(spark, tmp_path), expected)


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        ("A.example/", "block", 10, None),
        ("a.example", "allow", 10, None),
        ("a.example", "remove", 20, None),
    ]
    entries += [
        ("a.example", "allow", 30, 35),
        ("a.example", "block", 40, None),
        ("a.example", "block", 40, None),
    ]
    entries += [
        (None, "block", 1, None),
        ("a.example", None, 12, None),
        ("a.example", "block", None, None),
    ]
    bounds = [F.unix_seconds(name) for name in ("valid_from", "valid_to")]
    intervals_df = build_validity_intervals(make_dated_list_df(spark, entries)).select(
        *bounds, "action"
    )
    assert collect_sorted_tuples(intervals_df) == [
        (10, 20, "block"),
        (30, 35, "allow"),
        (40, None, "block"),
    ]


def test_normalizes_urls_and_handles_edge_case_rows(spark):
    blocked_urls = [
        "HTTPS://me:pw@WWW.Bad.Example.:8443//ads/x?y#z",
        " bad.example/ads",
        "//bad.example/ads/",
    ]
    blocked_urls += [
        "http://" + "x." * 20_000 + "bad.example/ads" + "/x" * 20_000,
        "http://[::1]:80/",
        "http://[::1]:80/",
    ]
    unmatched_urls = [
        None,
        "",
        "://",
        "http://bad.example.org/ads",
        "http://ok.example/?bad.example/ads",
        "bad.example/ADS",
    ]
    captures_df = captures(
        spark,
        [
            *((5, url) for url in blocked_urls + unmatched_urls),
            (None, blocked_urls[1]),
            (4, blocked_urls[1]),
        ],
    )
    entries_df = make_dated_list_df(
        spark, [("bad.example/ads", "block", 5, None), ("[::1]", "block", 0, None)]
    )
    flagged_df = flag_blocked_captures(
        captures_df.withColumn("rule", F.lit(1)), entries_df
    )
    assert (
        flagged_df.count() == captures_df.count()
        and flagged_df.columns.count("rule") == 1
    )
    assert collect_sorted_tuples(
        flagged_df.filter("blocked"), "fetched_at", "url"
    ) == sorted((5, url) for url in blocked_urls)


def test_handles_empty_captures_or_empty_url_list(spark):
    assert (
        flag_blocked_captures(
            captures(spark, []),
            make_dated_list_df(spark, [("a.example", "block", 0, None)]),
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        flag_blocked_captures(
            captures(spark, [(1, "a.example")]), make_dated_list_df(spark, [])
        ),
        "blocked",
    ) == [(False,)]
