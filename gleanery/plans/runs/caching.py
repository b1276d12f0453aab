"""Result caching that reduces load on the site by reusing a city's recent scrape result."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.paths import city_path
from gleanery.functions.text import null_if_empty
from gleanery.operators.joins import KeyedBatch
from gleanery.operators.ordering import last_per_key, deduplicate_by_id
from gleanery.operators.result_cache import replay_calls
from gleanery.session import materialize_to_parquet, ensure_parallelism
from gleanery.sources.calls import parse_requests, parse_results
from gleanery.sources.tables import SCRAPE_CALLS
from gleanery.workspace import Workspace


def cache_scrape_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lifetime_hours: float = 24,
) -> DataFrame:
    """Cache successful results for ``lifetime_hours``, and return each call's cache outcome and the source of any hit.

    The ``result_cache`` output holds each city's latest cached result and its expiry time. The report counts the
    scrapes avoided by cache hits.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    raw_calls = workspace.read(SCRAPE_CALLS)
    parsed = parse_results(parse_requests(ensure_parallelism(raw_calls))).withColumn(
        "path", null_if_empty(city_path("url"))
    )
    calls = materialize_to_parquet(
        parsed.select(
            "call_id", "path", "called_at", "finished_at", "succeeded"
        ).distinct()
    )

    outcome_by_metric = {
        "scrapes_avoided": "hit",
        "results_stored": "stored",
        "failed": "failed",
        "invalid": "invalid",
    }
    metrics = {
        name: F.count_if(F.col("outcome") == outcome)
        for name, outcome in outcome_by_metric.items()
    }
    replayed_calls = workspace.save(
        "cached_calls",
        replay_calls(calls, timedelta(hours=lifetime_hours)),
        report=metrics,
    )

    latest_cached = last_per_key(
        replayed_calls.filter("outcome = 'stored'"),
        ["path"],
        ["finished_at", "call_id"],
    )
    cache_entries = KeyedBatch(
        latest_cached.select("path", "call_id", "finished_at", "expires_at"), "call_id"
    )
    results = deduplicate_by_id(
        cache_entries.narrow(raw_calls.select("call_id", "result_json")), "call_id"
    )
    workspace.save("result_cache", cache_entries.rows.join(results, "call_id"))
    return replayed_calls.select(
        "call_id", "path", "outcome", "served_by", "expires_at"
    )
