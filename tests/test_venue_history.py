"""Tests for page landing, venue history, profile enrichment and location search, using synthetic data."""

import json
from decimal import Decimal
from operator import itemgetter
from random import Random

import pytest

from gleanery.catalog import load_equivalent_sql
from gleanery.plans.scraping.city_pages import build_venue_profiles
from gleanery.plans.venues.history import venue_presence_history
from gleanery.plans.venues.landing import land_scraped_venues
from gleanery.plans.venues.search import nearest_vegan_venues
from gleanery.sources.tables import (
    LISTING_RESPONSES,
    RESTAURANTS,
    SCRAPED_VENUES,
    SITE_PAGES,
)
from gleanery.streaming.venues import stream_dedup_venues
from gleanery.workspace import Workspace
from tests.support import models
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tests.support.frames import column
from tests.support.tables import at, append_to_table, load


def make_response(run_id, page_number, venue_ids):
    cards = "".join(
        f'<div class="venue-list-item" data-id="{venue_id}"></div>'
        for venue_id in venue_ids
    )
    key_fields = {
        "response_id": 10 * run_id + page_number,
        "run_id": run_id,
        "page_number": page_number,
    }
    return key_fields | {
        "city_path": "usa/new_vel/elm",
        "fetched_at": at(run_id),
        "http_status": 200,
        "body": json.dumps({"data": cards}),
    }


def test_detects_closure_between_runs_and_merges_late_page_into_its_run(
    spark, tmp_path, out_dir
):
    data_dir = append_to_table(
        tmp_path,
        LISTING_RESPONSES,
        [make_response(1, 1, range(10)), make_response(2, 1, range(1, 11))],
    )
    land_scraped_venues(spark, data_dir, out_dir)
    events_df = venue_presence_history(spark, data_dir, out_dir).select(
        "venue_id", "event"
    )
    assert sorted(events_df.collect()) == [("0", "closed"), ("10", "added")]

    append_to_table(tmp_path, LISTING_RESPONSES, [make_response(2, 2, [0, 11])])
    runs_df = land_scraped_venues(spark, data_dir, out_dir).select(
        "source_run_id", "records", "appeared", "vanished"
    )
    assert sorted(runs_df.collect()) == [(1, 10, None, None), (2, 12, 2, 0)]
    locations_df = (
        Workspace(spark, data_dir, out_dir)
        .read(SCRAPED_VENUES)
        .select("city_name", "state_name", "country_code")
    )
    assert set(locations_df.collect()) == {("Elm", "New Vel", "US")}
    assert stream_dedup_venues(spark, data_dir, out_dir).count() == 12


@pytest.mark.parametrize("write", ["/scraped_venues/", "/landed_pages/"])
def test_landing_recovers_from_interruption_and_appends_each_card_once_in_order(
    spark, odd_dir, out_dir, stop_at, write
):
    stop_at(write)
    with pytest.raises(InterruptedError):
        land_scraped_venues(spark, odd_dir, out_dir)
    source_run_ids = dict(
        land_scraped_venues(spark, odd_dir, out_dir)
        .filter("origin = 'landed'")
        .select("run_id", "source_run_id")
        .collect()
    )
    records = sorted(
        collect_dicts(Workspace(spark, odd_dir, out_dir).read(SCRAPED_VENUES)),
        key=itemgetter("record_id"),
    )
    assert_same_rows(
        [row for row in records if row["run_id"] not in source_run_ids],
        load(odd_dir, SCRAPED_VENUES),
    )

    landed_records = [
        row | {"run_id": source_run_ids[row["run_id"]]}
        for row in records
        if row["run_id"] in source_run_ids
    ]
    expected = sorted(
        models.paged_city_scrape(odd_dir),
        key=itemgetter("run_id", "city_path", "page_number", "card_no"),
    )
    get_fields = itemgetter(*expected[0].keys() - {"card_no"})
    assert list(map(get_fields, landed_records)) == list(map(get_fields, expected))
    assert len(
        set(column(landed_records, "record_id"))
        - set(column(load(odd_dir, SCRAPED_VENUES), "record_id"))
    ) == len(landed_records)


def test_profile_status_is_derived_only_from_its_card(spark, tmp_path):
    cases = [
        ("green", "Shut for repairs until spring", "temporarily_closed"),
        ("red", "Permanently closed", "closed"),
        ("green", "Closing down in May", "closing_soon"),
        ("yellow", "Closed on Mondays", "open"),
        ("red", "Moved two doors down", None),
    ]
    html = "".join(
        f'<div class="venue-list-item card-listing"><div class="venue-hours-text text-{colour}-500">Hours</div>'
        f'<p class="venue-item-note">{note}</p></div>'
        for colour, note, _ in cases
    )
    data_dir = append_to_table(
        tmp_path,
        SITE_PAGES,
        [
            {
                "page_id": 1,
                "page_kind": "city",
                "url": "/",
                "fetched_at": at(1),
                "html": html,
            }
        ],
    )
    profiles_df = (
        build_venue_profiles(spark, data_dir)
        .orderBy("profile_id")
        .select("hours.status_text", "metadata.operational_status")
    )
    assert profiles_df.collect() == [
        (f"Hours; {note}", status) for _, note, status in cases
    ]


@pytest.mark.usefixtures("many_partitions")
def test_nearest_venues_handles_dense_clusters_duplicate_coordinates_pole_and_antimeridian(
    spark, tmp_path
):
    rng = Random(4)
    coords = [(40, -100)] * 300 + [
        (rng.gauss(40, scale), rng.gauss(-100, scale))
        for scale in (1e-5, 1e-3, 0.2) * 200
    ]
    coords += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [(90, 0), (0, 0), (0, 0), (0, 180)]
    coords += [
        (rng.uniform(-0.05, 0.05), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(60)
    ]
    venues = [
        {
            "id": str(i),
            "venue_id": str(rng.randrange(2_000)),
            "name": "Hut",
            "type": rng.choice(["vegan", "Vegan"]),
        }
        | {
            "latitude": Decimal(f"{latitude:.8f}"),
            "longitude": Decimal(f"{longitude:.8f}"),
        }
        for i, (latitude, longitude) in enumerate(coords)
    ]
    data_dir = append_to_table(tmp_path, RESTAURANTS, venues)
    assert_same_rows(
        nearest_vegan_venues(spark, data_dir),
        run_sql(load_equivalent_sql(nearest_vegan_venues), data_dir),
    )
