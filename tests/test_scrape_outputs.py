"""Tests for the files and reports written by the discovery and scraping jobs."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from gleanery.errors import JobError
from gleanery.operators.cards import KNOWN_SELECTORS
from gleanery.plans.diagnostics.layouts import empty_page_diagnostics
from gleanery.plans.discovery.addresses import listing_request_urls
from gleanery.plans.discovery.frontier import discover_crawl_frontier
from gleanery.plans.discovery.hierarchy import harvest_city_hierarchy
from gleanery.plans.queue.loading import repopulate_city_queue
from gleanery.plans.scraping.city_pages import (
    build_venue_profiles,
    rendered_page_scrape,
    rich_listing_scrape,
)
from gleanery.plans.scraping.listing_audits import (
    card_rejects,
    classify_listing_responses,
)
from gleanery.plans.scraping.listing_pages import (
    linked_city_scrape,
    paged_city_scrape,
    service_city_scrape,
)
from gleanery.plans.venues.profile_checks import validate_venue_profiles
from gleanery.sources.tables import VENUE_PROFILES
from tests.support import models
from tests.support.compare import collect_dicts
from tests.support.frames import column
from tests.support.odd_markup import CITY_PATHS
from tests.support.tables import (
    read_latest_report,
    read_csv_output,
    read_json_output,
    read_parquet_output,
    read_results_output,
)


def test_city_listings_are_sorted_and_populate_queue(spark, sample_dir, out_dir):
    cities = collect_dicts(harvest_city_hierarchy(spark, sample_dir, out_dir))
    entries = [int(row["entries"]) for row in read_csv_output(out_dir, "city_listings")]
    assert entries == column(cities, "entries")[::-1]
    assert read_latest_report(out_dir, "city_listings") == {
        "cities": len(cities),
        "entries": sum(entries),
    }
    assert column(repopulate_city_queue(spark, sample_dir, out_dir), "url") == column(
        cities, "url"
    )


def test_fetch_list_contains_unfetched_urls(spark, odd_dir, out_dir):
    unfetched_urls = column(
        discover_crawl_frontier(spark, odd_dir, out_dir).filter("not landed"), "url"
    )
    assert (
        unfetched_urls
        and column(read_parquet_output(out_dir, "fetch_list"), "url") == unfetched_urls
    )


def test_listing_filters_become_query_parameters(spark, odd_dir):
    requests = listing_request_urls(
        spark, odd_dir, filters={"diet": "raw & vegan"}, max_pages=2
    ).collect()
    assert {row.request_url.partition("?")[2] for row in requests} == {
        "diet=raw%20%26%20vegan",
        "page=2&diet=raw%20%26%20vegan",
    }


def test_writes_one_result_document_per_first_page(spark, odd_dir, out_dir):
    card_counts = Counter(
        column(service_city_scrape(spark, odd_dir, out_dir), "response_id")
    )
    usable_by_id = {
        row["response_id"]: bool(row["tree"])
        for row in models.responses(odd_dir)
        if row["page_number"] == 1
    }
    documents = read_json_output(out_dir, "service_results")
    assert column(documents, "response_id") == sorted(usable_by_id)
    for document in documents:
        assert (
            document["success"]
            == usable_by_id[document["response_id"]]
            == (document["error"] is None)
        )
        assert (
            document["total_restaurants"]
            == len(document["restaurants"] or [])
            == card_counts[document["response_id"]]
        )


def test_selected_cities_are_written_to_configured_directories(
    spark, odd_dir, tmp_path
):
    csv_dir = str(tmp_path / "csv")
    json_dir = str(tmp_path / "json")
    options = {
        "city_paths": CITY_PATHS[:1],
        "max_pages": 2,
        "csv_dir": csv_dir,
        "json_dir": json_dir,
    }
    records = collect_dicts(paged_city_scrape(spark, odd_dir, **options))
    assert {(row["city_path"], row["page_number"]) for row in records} == {
        (CITY_PATHS[0], 1),
        (CITY_PATHS[0], 2),
    }
    csv_rows = read_csv_output(csv_dir, "paged_records")
    assert column(csv_rows, "name") == column(records, "name")
    assert sorted(json.loads(row["features"]) for row in csv_rows) == column(
        records, "features"
    )

    with pytest.raises(JobError, match="no listing pages have landed for atlantis"):
        paged_city_scrape(spark, odd_dir, city_paths=[CITY_PATHS[0], "atlantis"])


def read_csv_partitions(out_dir, name):
    return [
        read_csv_output(out_dir, name, folder.name)
        for folder in Path(out_dir, name).glob("*/*=*")
    ]


def test_paged_scrape_writes_csv_and_result_or_error_per_run(spark, odd_dir, out_dir):
    records_by_run = models.group_rows(
        models.paged_city_scrape(odd_dir), "run_id", "city_path"
    )
    venue_ids_by_run = {
        run: [record["venue_id"] for record in records]
        for run, records in records_by_run.items()
    }
    paged_city_scrape(spark, odd_dir, out_dir)
    csv_ids_by_run = {
        (int(csv_rows[0]["run_id"]), csv_rows[0]["city_path"]): [
            row["venue_id"] for row in csv_rows
        ]
        for csv_rows in read_csv_partitions(out_dir, "paged_records")
    }
    assert csv_ids_by_run == venue_ids_by_run

    documents = read_results_output(out_dir, "paged_results")
    assert len(documents) == len(list(models.runs(odd_dir))) > len(records_by_run)
    for document in documents:
        expected_ids = venue_ids_by_run.get(
            (document["run_id"], document["city_path"]), []
        )
        assert document["success"] == bool(expected_ids) == (document["error"] is None)
        assert [
            record["venue_id"] for record in document["records"]
        ] == expected_ids and document["count"] == len(expected_ids)


def test_review_counts_can_be_parsed_with_thousands_separators(spark, sample_dir):
    options = {
        "city_paths": [
            Counter(
                row["city_path"] for row in models.responses(sample_dir)
            ).most_common(1)[0][0]
        ]
    }
    baseline_counts, full_counts = (
        column(
            paged_city_scrape(spark, sample_dir, **options, thousands=enabled),
            "review_count",
        )
        for enabled in (False, True)
    )
    assert (
        len(baseline_counts) == len(full_counts)
        and sum(full_counts) > sum(baseline_counts) + 990
    )


def test_linked_records_are_partitioned_by_city(spark, odd_dir, out_dir):
    venues = collect_dicts(linked_city_scrape(spark, odd_dir, out_dir))
    cities = sorted(
        column(csv_rows, "city_path")
        for csv_rows in read_csv_partitions(out_dir, "linked_records")
    )
    assert cities == sorted(
        column(group, "city_path")
        for group in models.group_rows(venues, "city_path").values()
    )
    assert column(read_csv_output(out_dir, "linked_records"), "venue_id") == column(
        venues, "venue_id"
    )
    assert read_latest_report(out_dir, "linked_records") == {
        "venues": len(venues),
        "with_coordinates": sum(venue["latitude"] is not None for venue in venues),
        "vegan": sum(venue["type"] == "vegan" for venue in venues),
        "top_rated": sum(venue["is_top"] for venue in venues),
        "partners": sum(venue["is_partner"] for venue in venues),
    }


def test_writes_one_result_document_per_rendered_page(spark, odd_dir, out_dir):
    card_counts = Counter(
        column(rendered_page_scrape(spark, odd_dir, out_dir), "page_id")
    )
    documents = read_json_output(out_dir, "rendered_results")
    assert column(documents, "page_id") == column(
        models.pages(odd_dir, "city"), "page_id"
    )
    for document in documents:
        assert document["count"] == card_counts[document["page_id"]]
        assert (document["error"] is None) == (document["count"] > 0)


def test_additional_card_selectors_match_more_layouts(spark, odd_dir):
    expected_count = sum(
        len(models.find_matching_cards(page["tree"], KNOWN_SELECTORS)[1])
        for page in models.pages(odd_dir, "city")
    )
    assert (
        rendered_page_scrape(spark, odd_dir, card_selectors=KNOWN_SELECTORS).count()
        == expected_count
    )


def test_built_profiles_match_schema_and_feed_downstream_validation(
    spark, sample_dir, out_dir
):
    profiles_df = build_venue_profiles(spark, sample_dir, out_dir)
    assert (
        profiles_df.schema.simpleString()
        == StructType.fromDDL(VENUE_PROFILES.schema).simpleString()
    )
    valid_flags = column(validate_venue_profiles(spark, sample_dir, out_dir), "valid")
    assert len(valid_flags) == profiles_df.count() and set(valid_flags) == {True, False}


def test_rich_listings_are_written_per_city_with_timestamp_and_version(
    spark, odd_dir, out_dir
):
    venue_count = rich_listing_scrape(spark, odd_dir, out_dir).count()
    documents = read_results_output(out_dir, "rich_listings")
    assert len(documents) == len(set(column(documents, "city_path")) & set(CITY_PATHS))
    assert sum(len(document["records"]) for document in documents) == venue_count
    assert {
        (document["generated_at"], document["version"]) for document in documents
    } == {("2025-03-31T00:00:00.000000Z", "2.0.0")}


def test_usable_and_quarantined_responses_are_written_separately(
    spark, odd_dir, out_dir
):
    response_count = classify_listing_responses(spark, odd_dir, out_dir).count()
    usable, quarantined = (
        read_parquet_output(out_dir, "listing_markup", route)
        for route in ("usable", "quarantined")
    )
    assert len(usable) + len(quarantined) == response_count
    assert all(len(row["markup"]) == row["markup_length"] for row in usable)
    assert all(
        row["outcome"] != "usable" and len(row["body_start"] or "") <= 200
        for row in quarantined
    )


def test_rejected_cards_are_quarantined_with_html_sample(spark, odd_dir, out_dir):
    samples = column(card_rejects(spark, odd_dir, out_dir), "html_sample")
    assert all(
        sample.lower().startswith(("<div", "<li")) and len(sample) <= 200
        for sample in samples
    )
    assert (
        column(read_parquet_output(out_dir, "quarantine/faulty_cards"), "html_sample")
        == samples
    )


def test_empty_page_report_lists_selectors_tried(spark, odd_dir, out_dir):
    empty_page_diagnostics(spark, odd_dir, out_dir)
    assert read_latest_report(out_dir, "empty_pages") == {
        "selectors_tried": list(KNOWN_SELECTORS)
    }
