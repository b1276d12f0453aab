"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from gleanery.catalog import discover_jobs
from gleanery.operators import joins
from tests.support.frames import executed_plans

JOBS = discover_jobs()

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_plan_operators(spark, data_dir, job_name):
    """Return a job's physical plan operators as ``(name, node)`` pairs in breadth-first order."""
    nodes = [JOBS[job_name](spark, data_dir)._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return [(node.nodeName().strip(), node) for node in nodes]


def get_scan_details(spark, data_dir, job_name):
    """Return the pushed filters and read schema of a job's single Parquet scan."""
    [metadata] = [
        node.metadata()
        for op_name, node in get_plan_operators(spark, data_dir, job_name)
        if op_name == "Scan parquet"
    ]
    return metadata.apply("PushedFilters"), metadata.apply("ReadSchema")


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("next_city", "EqualTo(trigger_status,pending)", "error_message"),
        ("run_performance_24h", "GreaterThan(started_at", "error_message"),
        ("menu_items", "EqualTo(page_kind,venue)", None),
        ("validate_scrape_requests", None, "result_json"),
        ("classify_vegan_category", None, "kind"),
        ("detail_page_targets", "IsNotNull(venue_id)", "description"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, unread
):
    filters, schema = get_scan_details(spark, sample_dir, name)
    assert pushed is None or pushed in filters
    assert unread is None or unread not in schema


@pytest.mark.parametrize(
    "name",
    [
        "lenient_listing_scrape",
        "pagination_audit",
        "extraction_coverage",
        "weekly_hours",
        "selector_usage",
    ],
)
def test_markup_is_parsed_once_and_not_shuffled_by_key(spark, sample_dir, name):
    operators = get_plan_operators(spark, sample_dir, name)
    plan_text = operators[0][1].toString()
    shuffle_schemas = [
        node.schema().simpleString()
        for op_name, node in operators
        if "Exchange hash" in node.simpleString(1)
    ]
    assert shuffle_schemas and not any(
        re.search(r"\b(body|html|markup|page):", schema) for schema in shuffle_schemas
    )
    assert plan_text.count("parseJson(") <= 1 and plan_text.count("tidy_markup(") == 1
    assert [
        op_name
        for op_name, _ in operators
        if "Python" in op_name or "Pandas" in op_name
    ] == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "name",
    [
        "scraping_dashboard",
        "success_scorecard",
        "top_states_by_entries",
        "region_statistics",
        "unfinished_runs",
    ],
)
def test_metrics_are_combined_without_cross_joins(spark, sample_dir, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & {
        op_name for op_name, _ in get_plan_operators(spark, sample_dir, name)
    }


@pytest.mark.parametrize(
    "name",
    [
        "next_city",
        "top_runs_by_found",
        "city_priority_order",
        "top_cities_by_restaurants",
    ],
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, name):
    assert "TakeOrderedAndProject" in {
        op_name for op_name, _ in get_plan_operators(spark, sample_dir, name)
    }


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("harvest_city_hierarchy", 2),
        ("stream_ingest_responses", 1),
        ("paged_city_scrape", 1),
        ("cloud_queue_cycle", 1),
        ("tracker_cycle", 0),
        ("land_scraped_venues", 1),
    ],
)
def test_documents_are_not_reparsed_or_shuffled_across_writes(
    spark, odd_dir, monkeypatch, name, parses
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    plans = executed_plans(spark, lambda: JOBS[name](spark, odd_dir).collect())
    operators = [operator for plan in plans for operator in plan.split("\n\n")]
    shuffles = [
        operator
        for operator in operators
        if re.search("Arguments: (hash|range)partitioning", operator)
    ]
    assert shuffles and not any(
        re.search(r"\b(body|html|markup|result_json)#", operator)
        for operator in shuffles
    )
    assert (
        sum(len(set(re.findall(r"tidy_markup\(.*", plan))) for plan in plans) == parses
    )
    assert any("WriteFiles" in plan for plan in plans)
    assert not any(
        re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        for plan in plans
    )
