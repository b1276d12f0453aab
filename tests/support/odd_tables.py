"""Generate a small synthetic dataset dominated by nulls, ties, duplicates, boundary values and malformed text."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from gleanery.settings import SITE_URL
from gleanery.sources import tables
from tests.support.odd_markup import (
    CITY_PATHS,
    STATES,
    VENUE_IDS,
    EdgeCaseMarkupGenerator,
)
from tests.support.tables import at, append_to_table

NAMES = (
    "Dravenmoor",
    "Lake DRAVENMOOR",
    "St. Orvane",
    "Sta Koro",
    "são verdim",
    'Elm, "Upper"',
    " Port Quillon ",
    "Port Quillon",
)
FREE_TEXT = (
    "plain",
    "",
    " padded\t",
    "\u00a0",
    'say "hi", \\ then\r\ngo\n',
    "#1 🌱 é",
    "null",
    "\\N",
)
MESSAGES = (
    "NetworkError: reset",
    "networkerror",
    "ParseError: CAPTCHA",
    "Captcha shown",
    "ValidationError",
    "a\nb ",
    "",
)
ENTRIES = (0, 1, 10, 11, 19, 29, 30, 99, 100, 200, 201, 499, 500, 999_999_999)
QUEUE_KEYS = (*CITY_PATHS, *(f"town{number}_new_ostrenna" for number in range(30)))


class EdgeCaseRowGenerator(EdgeCaseMarkupGenerator):
    """Seeded random generator of edge-case rows for each source table."""

    def maybe(self, *values: object) -> object:
        return None if self.random() < 0.1 else self.choice(values)

    def instant(self) -> datetime:
        return at(self.choice((1, 2, 15.5, 29.9, 30, 30, 30.5, 31, 32))) + timedelta(
            microseconds=self.choice((-1, 0, 0, 1))
        )

    def city_url(self) -> str:
        path = self.choice(CITY_PATHS)
        return self.choice(
            (f"{SITE_URL}/{path}/",) * 4
            + (f"{SITE_URL}/{path}", path, path.replace("/", "|"), SITE_URL)
        )

    def spoiled(self, document: dict) -> str | None:
        """Serialize the document to JSON, occasionally dropping keys, corrupting the text or returning None."""
        sampled_fields = {
            key: value for key, value in document.items() if self.random() < 0.95
        }
        text = json.dumps(sampled_fields, ensure_ascii=self.random() < 0.5)
        return self.choice(
            (text,) * 50
            + (
                f" {text}\n",
                text[:-1],
                f"{text} x",
                f"[{text}]",
                f"{text},1",
                "{}",
                "",
                None,
            )
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def listing_responses(self) -> Iterator[dict]:
        pages = [(0, CITY_PATHS[0], number, True) for number in range(1, 23)]
        for run_id in range(1, 25):
            path = self.choice(CITY_PATHS)
            pages += [
                (run_id // 2 + 1, path, number, False)
                for number in self.choices((1, 1, 1, 2, 2, 3, 0), k=5)
            ]
        for response_id, (run_id, path, page_number, force_valid) in enumerate(pages):
            markup = self.listing(
                15 if force_valid else self.choice((0, 2, 11, 12, 12))
            )
            payload = {
                "data": markup,
                "paginated": {"next": self.maybe(2, 2, 0, "2", 2.0)},
                "a.b": [[{"c": {"d": 1}}], 2],
            }
            document = {
                "success": self.maybe(*[True] * 9, False, 0),
                "data": self.maybe(*[payload] * 9, markup, "", []),
            }
            valid_body = json.dumps(
                {"data": {"data": markup, "paginated": {"next": 2}}}
            )
            yield {
                "response_id": response_id,
                "run_id": run_id,
                "city_path": path,
                "page_number": page_number,
                "fetched_at": self.instant(),
                "http_status": (
                    200 if force_valid else self.choice((200,) * 20 + (429, 500, None))
                ),
                "body": valid_body if force_valid else self.spoiled(document),
            }

    def site_pages(self) -> Iterator[dict]:
        pages = [("country", "north_america/usa/", self.index_page()) for _ in range(3)]
        for state in STATES * 3:
            pages.append(
                (
                    "state",
                    f"north_america/usa/{state}/{self.choice(('', '?page=2'))}",
                    self.index_page(),
                )
            )
        pages += [
            ("city", f"{path}/{self.choice(('', '', '?a=1'))}", self.city_page())
            for path in CITY_PATHS * 6
        ]
        pages += [
            ("venue", f"reviews/hut-{self.choice('0123456789x')}", self.venue_page())
            for _ in range(50)
        ]
        for page_id, (kind, path, html) in enumerate(pages):
            url = f"{SITE_URL}/{path}"
            yield {
                "page_id": page_id,
                "page_kind": kind,
                "url": url,
                "fetched_at": self.instant(),
                "html": html,
            }

    def venue(self) -> dict:
        return {
            "venue_id": self.maybe(*VENUE_IDS, ""),
            "name": self.maybe(*FREE_TEXT),
            "type": self.maybe(
                "vegan",
                "vegan",
                "vegetarian",
                "veg-options",
                "veg-friendly",
                "Vegan",
                "",
            ),
            "rating": self.maybe(0.0, 4.75, 4.85, 5.0, 5.01, 9.94, 9.95, -1.0, 3.3),
            "review_count": self.maybe(-1, 0, 1, 2, 5, 8, 40),
            "address": self.maybe(*FREE_TEXT),
            "latitude": self.maybe(
                0.0, 44.123456785, -90.0, 90.5, 12.5, 12.5, 99.999999996
            ),
            "longitude": self.maybe(
                0.0, -118.1234564, 180.0, 181.0, 7.25, 7.25, 1000.0
            ),
            "phone": self.maybe("", "+1 555 0100"),
            "website": self.maybe("", "https://hut.example/"),
            "cuisine_tags": self.maybe(
                [], ["Thai", "Thai"], ["Raw", None, ""], ["thai", "Raw"]
            ),
            "price_range": self.maybe("", "$", "$$", "$$", "$$$$", "$$$$$"),
            "features": self.maybe([], ["Patio", None]),
            "city_path": self.choice(CITY_PATHS[:4]),
            "city_name": self.maybe("Port Quillon", "port quillon", ""),
            "state_name": self.maybe("Velmora"),
            "country_code": self.maybe("US", ""),
            "page_number": self.maybe(1, 2),
        }

    def scraped_venues(self) -> Iterator[dict]:
        for record_id in range(500):
            overrides = (
                {"latitude": self.choice((float("nan"), float("inf")))}
                if record_id % 50 == 0
                else {}
            )
            metadata = {
                "record_id": record_id,
                "run_id": self.randrange(6),
                "scraped_at": self.instant(),
            }
            yield self.venue() | overrides | metadata

    def restaurants(self) -> Iterator[dict]:
        for index, venue_id in enumerate(
            (*VENUE_IDS[::2], *(f"old-{index}" for index in range(400)))
        ):
            yield self.venue() | {
                "id": f"stored-{index}",
                "venue_id": venue_id,
                "name": self.choice(FREE_TEXT),
                "type": self.choice(
                    ("vegan", "vegetarian", "veg-options", "veg-friendly")
                ),
                "rating": self.maybe(0, 3, 4, 7),
                "latitude": self.maybe(0, 44),
                "longitude": self.maybe(0, -118),
                "price_range": self.maybe("$", "$$"),
                "city_path": self.choice((self.city_url(), CITY_PATHS[0])),
                "city_name": self.choice(NAMES),
                "state_name": self.choice(("Velmora",) * 6 + ("",)),
                "country_code": "US",
                **{
                    name: self.maybe(at(-5))
                    for name in ("scraped_at", "created_at", "updated_at")
                },
            }

    def scrape_calls(self) -> Iterator[dict]:
        for call_id in range(150):
            wrong_types = self.venue() | {
                "venue_id": 7,
                "rating": "4",
                "review_count": 1.5,
                "cuisine_tags": [1, "a"],
            }
            entries = (
                self.venue(),
                self.venue(),
                self.venue() | {"rating": 4},
                wrong_types,
                {"error": "bad", "index": 1},
                None,
            )
            summary = {
                "total_restaurants": self.maybe(3, "3", 0),
                "pages_scraped": self.maybe(2, 2.5),
            }
            result = {
                "success": self.maybe(True, True, True, False, "true"),
                "restaurants": self.maybe(
                    self.sample(entries, 4), self.sample(entries, 2), [], "none"
                ),
                "error": self.maybe(*MESSAGES, 500),
                "summary": self.maybe(summary, {}),
                "total_restaurants": self.maybe(9),
            }
            request = {
                "url": self.maybe(self.city_url(), self.city_url(), "", 5),
                "full_path": self.maybe(*QUEUE_KEYS[:3], ""),
                "city": self.maybe(*NAMES, "", 5),
                "state": self.maybe("Velmora"),
            }
            called_at = self.instant()
            yield {
                "call_id": call_id,
                "called_at": called_at,
                "finished_at": self.maybe(
                    *(
                        called_at + timedelta(seconds=duration)
                        for duration in (0, 1.999999, -1.5, 90)
                    )
                ),
                "request_json": self.spoiled(request),
                "result_json": self.spoiled(result),
            }

    def venue_profiles(self) -> Iterator[dict]:
        def make_struct(**field_choices: tuple) -> object:
            return self.maybe(
                {name: self.maybe(*values) for name, values in field_choices.items()}
            )

        urls = (
            f"{SITE_URL}/reviews/hut-1",
            "https://img.example/a/500/87/1.jpg",
            "http://a",
            "https:///a",
            "http://a b",
            "",
        )
        statuses = ("open", "closing_soon", "closed", "temporarily_closed", "Closed")
        for profile_id in range(400):
            image = make_struct(url=urls, alt_text=("", "Photo"))
            coordinates = make_struct(
                lat=(0.0, 90.0, -90.5, 1e-7), lng=(0.0, -180.0, 200.0)
            )
            yield {
                "profile_id": profile_id,
                "venue_id": self.maybe(*VENUE_IDS, *["1"] * 15, ""),
                "name": self.maybe(*FREE_TEXT, "Süß - İ  Hut-"),
                "url": self.maybe(
                    *urls, "directory.example/reviews/hut1", "http://a\n"
                ),
                "description": self.maybe(*FREE_TEXT, "a\rb", '"', '\0"', "\\"),
                "category": make_struct(
                    kind=("vegan", "veg-options", "veg-friendly", "unknown", ""),
                    label=(
                        "VEGAN",
                        "Vegan-Friendly",
                        "Vegetarian & vegan",
                        "vegetarian-friendly",
                        "Veg-options",
                        "",
                    ),
                ),
                "location": make_struct(
                    street_address=FREE_TEXT,
                    city=NAMES[:2],
                    state=("Velmora", ""),
                    coordinates=(coordinates,),
                ),
                "rating": make_struct(
                    score=(0.0, 3.9, 4.0, 5.0, 5.5), review_count=(-1, 0, 3)
                ),
                "cuisine": make_struct(
                    tags=([], [None], ["Thai"]),
                    features=([], [None], ["a", None, ""], [""]),
                ),
                "hours": make_struct(
                    current_status=("open_now", "closed", "OPEN_NOW", "")
                ),
                "pricing": make_struct(price_range=(-1, 0, 1, 4, 5)),
                "contact": make_struct(
                    phone=("+1 (555) 01-00", "\u00a0555 ext. 2", "555\u00a00100", ""),
                    website=urls,
                    email=("a@b.example", "a@b", "a b@c.d", ""),
                ),
                "media": make_struct(
                    primary_image=(image,),
                    additional_images=([], [image], [image, None]),
                ),
                "metadata": make_struct(
                    is_top_rated=(True, False), operational_status=statuses
                ),
                "scraped_at": self.instant(),
            }

    def city_listing_lines(self) -> Iterator[dict]:
        for line_no in self.sample(range(2000), 450):
            name = self.choice(NAMES)
            city = (
                '"' + name.replace('"', '""') + '"'
                if "," in name or self.random() < 0.1
                else name
            )
            entries = self.choice(
                (
                    *map(str, ENTRIES),
                    "007",
                    " 5",
                    "-1",
                    "1234567890",
                    '"1,038"',
                    "٣",
                    '"12"',
                )
            )
            state = self.choice(
                (
                    "New Ostrenna",
                    "NEW OSTRENNA",
                    *(f"État {number}" for number in range(12)),
                    '""',
                )
            )
            line = f"{state},s,{city},town{self.randrange(900)},{entries},{self.choice(QUEUE_KEYS)},{self.city_url()}"
            malformed_lines = (
                "",
                f"{line},",
                f"{line},x",
                line + "," * 30_000,
                line.rpartition(",")[0],
                "state,state_path,city,city_path,entries,a,b",
            )
            yield {
                "line_no": line_no,
                "line_text": self.choice((line,) * 30 + malformed_lines),
            }

    def city_tracker(self) -> Iterator[dict]:
        for row_no in self.sample(range(500), 80):
            yield {
                "row_no": row_no,
                "state": self.maybe("Velmora", ""),
                "city": self.maybe(*NAMES),
                "entries": self.maybe(*ENTRIES),
                "full_path": self.maybe(*QUEUE_KEYS[:14]),
                "url": self.maybe(self.city_url(), self.city_url(), ""),
                "trigger_status": self.maybe(
                    "pending",
                    "pending",
                    "pending",
                    "ready",
                    "error",
                    "error ",
                    "Pending",
                    "skip",
                ),
                "last_scraped": self.maybe(self.instant()),
                "scrape_priority": self.maybe("high", "low", "urgent"),
                "restaurants_found": self.maybe(4),
                "last_error": self.maybe(*FREE_TEXT),
                "retry_count": self.maybe(0, 2),
                "created_at": self.maybe(self.instant()),
            }

    def city_queue(self) -> Iterator[dict]:
        for index, queue_key in enumerate(QUEUE_KEYS):
            yield {
                "id": f"queued-{index}",
                "state": "Velmora",
                "city": self.choice(NAMES),
                "entries": self.choice((*ENTRIES, -3)),
                "full_path": queue_key,
                "url": self.city_url(),
                "trigger_status": self.choice(
                    ("pending",) * 5
                    + ("error", "error", "running", "completed", "skip")
                ),
                "scrape_priority": self.choice(("high", "medium", "low")),
                "error_message": self.maybe(*MESSAGES),
                "retry_count": self.maybe(-1, 0, 1, 2, 3, 90),
                **{
                    name: self.maybe(self.instant())
                    for name in ("last_scraped", "created_at", "updated_at")
                },
            }

    def scraping_logs(self) -> Iterator[dict]:
        for index in range(400):
            yield {
                "id": f"logged-{index}",
                "city_path": self.choice(
                    (*QUEUE_KEYS[:25], *QUEUE_KEYS[:1] * 12, "unqueued")
                ),
                "city_name": self.choice(NAMES),
                "state_name": self.choice(("Velmora", "")),
                "status": self.choice(("started", "started", "completed", "error")),
                "restaurants_found": self.maybe(0, 7, 7, 30),
                "error_message": self.maybe(*MESSAGES, None, None),
                "duration_seconds": self.maybe(*range(300)),
                "workflow_id": self.maybe(*"abcdefghijklmnopqrst"),
                **{
                    name: self.maybe(self.instant())
                    for name in ("started_at", "completed_at", "created_at")
                },
            }

    def run_log_lines(self) -> Iterator[dict]:
        timestamps = (
            *(f"2025-03-{day:02d}T09:11:41.136Z" for day in range(1, 15)),
            "yesterday",
            "2025-02-30T00:00:00.000Z",
            5,
        )
        log_lines = [
            self.spoiled(
                {
                    "timestamp": self.choice(timestamps),
                    "city": self.maybe(*NAMES, 5),
                    "full_path": self.maybe(*QUEUE_KEYS[:10], *QUEUE_KEYS[:1] * 5, 5),
                    "success": self.maybe(True, True, False, False, "true"),
                    "restaurants_found": self.maybe(4, "4", 4.0, 2**40),
                    "pages_scraped": self.maybe(1),
                    "error": self.maybe(*MESSAGES, {"code": 1}),
                }
            )
            for _ in range(300)
        ]
        for line_no in self.sample(range(2000), 400):
            yield {"line_no": line_no, "line_text": self.choice(log_lines) or ""}

    def city_config(self) -> Iterator[dict]:
        city_urls = {
            name: f"{SITE_URL}/{path}/"
            for name, path in zip(reversed(NAMES), (CITY_PATHS[0], *CITY_PATHS))
        }
        config = {
            "cities": city_urls | {"Faraway": f"{SITE_URL}/isles/faraway/"},
            "priority_cities": [
                "Nowhere",
                "St. Orvane",
                "Dravenmoor",
                "St. Orvane",
                *NAMES[4:],
            ],
            "regions": {
                "West": [*NAMES[5:], NAMES[7]],
                "East": [NAMES[7], "Nowhere"],
                "Bare": [],
            },
        }
        yield {"file_name": "cities.json", "config_json": json.dumps(config)}
        yield {"file_name": "other.json", "config_json": "{}"}


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all twelve tables to ``folder`` as three files each, so duplicates are colocated only after a shuffle."""
    generator = EdgeCaseRowGenerator(seed)
    for table in tables.ALL_TABLES:
        rows = list(getattr(generator, table.name)())
        if table in (
            tables.LISTING_RESPONSES,
            tables.SCRAPED_VENUES,
            tables.SCRAPE_CALLS,
        ):
            rows = generator.with_copies(rows)
        for file_index in range(3):
            append_to_table(folder, table, rows[file_index::3])
    return str(folder)
