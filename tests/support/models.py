"""Brute-force, row-by-row reference implementations of jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import batched, pairwise
from operator import itemgetter
from pathlib import Path

from gleanery.catalog import load_equivalent_sql
from gleanery.plans.listings.work_list import enhance_city_listings
from gleanery.settings import AS_OF, SITE_URL
from gleanery.sources.tables import (
    CITY_QUEUE,
    LISTING_RESPONSES,
    REDESIGNED_PAGES,
    RESTAURANTS,
    SCRAPE_CALLS,
    SCRAPED_VENUES,
    SITE_PAGES,
    VENUE_PROFILES,
)
from tests.support.compare import run_sql
from tests.support.dom import Element, parse
from tests.support.tables import load

REFERENCE_MODELS: dict[str, Callable[[str], Iterable[dict]]] = {}

TITLE_SELECTOR = "[data-analytics=listing-card-title]"
SELECTORS = (
    "div.venue-list-item.card-listing",
    "div.venue-list-item",
    ".card-listing",
    "[data-id]",
    ".venue-card",
    ".restaurant-item",
)


def model(function):
    REFERENCE_MODELS[function.__name__] = function
    return function


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def get_typed_value(value: object, expected_type: type, *path: str) -> object:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def parse_json_object(text: str | None) -> dict | None:
    try:
        return get_typed_value(json.loads(text or ""), dict)
    except ValueError:
        return None


def number(text: str | None, default: float | None = None) -> float | None:
    match = re.search(r"[0-9]+\.?[0-9]*", text or "")
    return float(match[0]) if match else default


def round_half_up(value: object, precision: str) -> Decimal:
    return Decimal(str(value)).quantize(Decimal(precision), ROUND_HALF_UP)


def coordinates(
    card: Element, prefixes: Iterable[str] = ("q=",), signs: str = "-"
) -> dict:
    coord_pattern = rf"([{signs}]?[0-9]+\.?[0-9]*)"
    for prefix in prefixes:
        if match := re.search(
            f"{prefix}{coord_pattern},{coord_pattern}",
            card.href_with("maps.example/maps") or "",
        ):
            return {"latitude": float(match[1]), "longitude": float(match[2])}
    return {"latitude": None, "longitude": None}


def phone(card: Element) -> str | None:
    return next((href[4:] for href in card.hrefs if href.startswith("tel:")), None)


def responses(data_dir: str) -> list[dict]:
    """Return deduplicated responses, oldest first, with parsed HTML in ``tree`` (None if invalid)."""
    rows_by_id = {row["response_id"]: row for row in load(data_dir, LISTING_RESPONSES)}
    for row in rows_by_id.values():
        body = parse_json_object(row["body"])
        markup = get_typed_value(body, str, "data", "data") or get_typed_value(
            body, str, "data"
        )
        is_valid = (
            row["http_status"] == 200 and markup and body.get("success") is not False
        )
        row.update(
            tree=parse(markup) if is_valid else None,
            next=get_typed_value(body, int, "data", "paginated", "next"),
        )
    return sorted(rows_by_id.values(), key=itemgetter("fetched_at", "response_id"))


def runs(data_dir: str) -> Iterator[tuple[dict, dict[int, dict]]]:
    for group in group_rows(responses(data_dir), "run_id", "city_path").values():
        yield select_fields(group[0], "run_id", "city_path"), {
            row["page_number"]: row for row in group
        }


def pages(data_dir: str, kind: str | None = None) -> list[dict]:
    """Return pages, optionally filtered by kind, oldest first, with parsed HTML in ``tree``."""
    parsed_pages = [
        row | {"tree": parse(row["html"])}
        for row in load(data_dir, SITE_PAGES)
        if kind in (None, row["page_kind"])
    ]
    return sorted(parsed_pages, key=itemgetter("fetched_at", "page_id"))


def venue_trees(data_dir: str) -> dict[str, Element]:
    return {
        page["url"]: page["tree"]
        for page in pages(data_dir, "venue")
        if page["tree"].first("h1")
    }


def find_cards_with_id(tree: Element) -> list[Element]:
    return [
        card
        for card in tree.select("div.venue-list-item")
        if card.attributes.get("data-id")
    ]


def parse_flat_record(card: Element, long_classes: bool) -> dict:
    def get_selector(long: str, short: str) -> str:
        return long.replace("P", "venue-list-item") if long_classes else short

    digits = re.search(
        "[0-9]+",
        card.text_of(
            get_selector("span.P-review-count", "span.review-count"), default=""
        ),
    )
    return {
        "venue_id": card.attributes.get("data-id", ""),
        "name": card.text_of(
            get_selector("a.P-name-link", "h3.venue-name"), default="Unknown"
        ),
        "type": card.attributes.get("data-type", "unknown"),
        "rating": number(
            card.text_of(get_selector("div.P-rating", "div.venue-rating")), 0.0
        ),
        "review_count": int(digits[0]) if digits and int(digits[0]) < 2**31 else 0,
        "address": card.text_of(
            get_selector("div.P-address", "div.venue-address"), default=""
        ),
        **coordinates(card, ["q="] if long_classes else ["[?&]q=", "@"]),
        "phone": (phone(card) if long_classes else card.text_of("span.venue-phone"))
        or "",
        "website": card.attribute_of(
            get_selector("a.P-website", "a.venue-website"), "href"
        )
        or "",
        "cuisine_tags": card.texts_of(
            get_selector("span.P-cuisine", "span.cuisine-tag")
        ),
        "price_range": card.text_of(
            get_selector("span.P-price", "span.price-range"), default=""
        ),
        "features": card.texts_of(get_selector("span.P-feature", "span.venue-feature")),
    }


def headline(card: Element, *title_selectors: str) -> dict:
    return {
        "venue_id": card.attributes.get("data-id"),
        "name": card.text_of(*title_selectors),
        "type": card.attributes.get("data-type"),
        **{
            f"is_{badge}": card.attributes.get(f"data-{badge}") == "1"
            for badge in ("top", "new", "partner")
        },
        **coordinates(card, signs="+-"),
    }


def find_complete_cards(tree: Element) -> list[Element]:
    cards = tree.select(".venue-list-item.card-listing")
    return [
        card
        for card in cards
        if card.attributes.get("data-id") and card.text_of(TITLE_SELECTOR)
    ]


def read_until_short_page(pages_by_number: dict[int, dict]) -> tuple[list[dict], str]:
    pages_read = []
    for page_number in range(1, 21):
        page = pages_by_number.get(page_number)
        if page is None or page["tree"] is None:
            return pages_read, "bad_response" if page else "missing_page"
        card_count = len(find_cards_with_id(page["tree"]))
        if card_count == 0:
            return pages_read, "no_cards"
        pages_read.append(page)
        if card_count < 10:
            return pages_read, "short_page"
    return pages_read, "page_limit"


def merge_cards(
    data_dir: str, source_pages: Iterable[dict], long_classes: bool
) -> Iterator[dict]:
    columns = (
        "venue_id",
        "name",
        "type",
        "rating",
        "price_range",
        "city_path",
        "scraped_at",
    )
    stored = {row["venue_id"]: row for row in load(data_dir, RESTAURANTS)}
    merged = {
        key: select_fields(row, *columns) | {"action": "kept", "response_id": None}
        for key, row in stored.items()
    }
    for page in sorted(source_pages, key=itemgetter("fetched_at", "response_id")):
        for card in find_cards_with_id(page["tree"]):
            row = parse_flat_record(card, long_classes) | {
                "city_path": page["city_path"],
                "scraped_at": page["fetched_at"],
            }
            row.update(
                rating=round_half_up(row["rating"], "0.1"),
                price_range=row["price_range"] or None,
            )
            is_valid_type = row["type"] in (
                "vegan",
                "vegetarian",
                "veg-options",
                "veg-friendly",
            )
            if (
                is_valid_type
                and row["price_range"] in (None, "$", "$$", "$$$", "$$$$")
                and row["rating"] < 10
            ):
                action = "updated" if row["venue_id"] in stored else "inserted"
                merged[row["venue_id"]] = select_fields(row, *columns) | {
                    "action": action,
                    "response_id": page["response_id"],
                }
    yield from merged.values()


@model
def service_city_scrape(data_dir):
    for page in responses(data_dir):
        if page["page_number"] == 1 and page["tree"]:
            *_, state, city = ["unknown", *page["city_path"].split("/")]
            names = {
                "city_name": city.replace("_", " ").title(),
                "state_name": state.replace("_", " ").title(),
            }
            for card_no, card in enumerate(
                page["tree"].select("div.venue-list-item"), 1
            ):
                metadata = select_fields(page, "response_id", "city_path") | {
                    "card_no": card_no,
                    "scraped_at": page["fetched_at"],
                }
                yield metadata | names | parse_flat_record(card, long_classes=True)


@model
def paged_city_scrape(data_dir):
    for run, pages_by_number in runs(data_dir):
        for page in read_until_short_page(pages_by_number)[0]:
            for card_no, card in enumerate(find_cards_with_id(page["tree"]), 1):
                metadata = {
                    "page_number": page["page_number"],
                    "card_no": card_no,
                    "scraped_at": page["fetched_at"],
                }
                yield run | metadata | parse_flat_record(card, long_classes=False)


@model
def pagination_audit(data_dir):
    for run, run_pages in runs(data_dir):
        pages_read, reason = read_until_short_page(run_pages)
        card_count = sum(len(find_cards_with_id(page["tree"])) for page in pages_read)
        yield run | {
            "pages_landed": len(run_pages),
            "pages_read": len(pages_read),
            "cards_read": card_count,
            "stop_reason": reason,
        }


@model
def paged_scrape_to_restaurants(data_dir):
    pages_read = [
        page
        for _, pages_by_number in runs(data_dir)
        for page in read_until_short_page(pages_by_number)[0]
    ]
    for row in merge_cards(data_dir, pages_read, long_classes=False):
        yield select_fields(row, *row.keys() - {"response_id"})


@model
def stream_ingest_responses(data_dir):
    for row in merge_cards(
        data_dir,
        (page for page in responses(data_dir) if page["tree"]),
        long_classes=True,
    ):
        yield select_fields(row, *row.keys() - {"action"})


@model
def linked_city_scrape(data_dir):
    class_suffixes = {
        "address": "address",
        "cuisine": "cuisine",
        "price_range": "price",
        "hours_status": "hours-text",
    }
    for run, pages_by_number in runs(data_dir):
        for page_number in range(1, 11):
            page = pages_by_number.get(page_number)
            cards = find_complete_cards(page["tree"]) if page and page["tree"] else []
            for card_no, card in enumerate(cards, 1):
                yield {
                    **run,
                    "page_number": page_number,
                    "card_no": card_no,
                    **headline(card, TITLE_SELECTOR),
                    **{
                        name: card.text_of(f".venue-{suffix}")
                        for name, suffix in class_suffixes.items()
                    },
                    "url": card.href_with("/reviews/"),
                    "rating": number(card.text_of(".venue-rating")),
                    "distance": card.text_of(".venue-distance"),
                    "features": card.texts_of(".venue-features .feature-tag"),
                }
            if not cards or page["next"] is None:
                break


@model
def lenient_listing_scrape(data_dir):
    for page in filter(itemgetter("tree"), responses(data_dir)):
        select = page["tree"].select
        cards = (
            select(".venue-list-item.card-listing")
            or select(".venue-list-item")
            or select("[data-id]")
        )
        venues = [
            headline(card, TITLE_SELECTOR, ".venue-title, .listing-title, h3, h2")
            | {
                "url": card.href_with("/reviews/") or card.href_with(""),
                "address": card.text_of(".venue-address"),
            }
            for card in cards
        ]
        for card_no, venue in enumerate(
            (venue for venue in venues if venue["venue_id"] and venue["name"]), 1
        ):
            yield select_fields(page, "response_id", "city_path", "page_number") | {
                "card_no": card_no
            } | venue


@model
def card_rejects(data_dir):
    for page in filter(itemgetter("tree"), responses(data_dir)):
        for card_no, card in enumerate(
            page["tree"].select(".venue-list-item.card-listing"), 1
        ):
            errors = ["no_id"] * (not card.attributes.get("data-id")) + ["no_name"] * (
                not card.text_of(TITLE_SELECTOR)
            )
            if errors:
                yield select_fields(page, "response_id", "city_path") | {
                    "card_no": card_no,
                    "faults": errors,
                }


@model
def extraction_coverage(data_dir):
    for city_path, group in group_rows(
        filter(itemgetter("tree"), responses(data_dir)), "city_path"
    ).items():
        card_count = sum(
            len(page["tree"].select(".venue-list-item.card-listing")) for page in group
        )
        venues = [
            headline(card, TITLE_SELECTOR)
            for page in group
            for card in find_complete_cards(page["tree"])
        ]
        coord_count, type_counts = sum(
            bool(venue["latitude"]) for venue in venues
        ), Counter(map(itemgetter("type"), venues))
        yield {
            "city_path": city_path,
            "cards": card_count,
            "extracted": len(venues),
            "success_rate": 100 * len(venues) / card_count if card_count else 0.0,
            "with_coordinates": coord_count,
            "coordinate_pct": (
                round_half_up(Decimal(100 * coord_count) / len(venues), "0.1")
                if venues
                else None
            ),
            **{
                name.replace("-", "_"): type_counts[name]
                for name in ("vegan", "vegetarian", "veg-options")
            },
            "top_rated": sum(venue["is_top"] for venue in venues),
            "partners": sum(venue["is_partner"] for venue in venues),
        }


@model
def cloud_queue_cycle(data_dir):
    first_pages = {
        page["city_path"]: page
        for page in responses(data_dir)
        if page["page_number"] == 1
    }
    stored_ids = {row["venue_id"] for row in load(data_dir, RESTAURANTS)}
    for city in load(data_dir, CITY_QUEUE):
        page = first_pages.get(
            city["url"].replace("|", "/").removeprefix(SITE_URL).strip("/")
        )
        is_due = (
            city["last_scraped"] is None
            or (AS_OF - city["last_scraped"]).total_seconds() > 86_400
        )
        if page and is_due and city["trigger_status"] == "pending":
            failed, tree = page["tree"] is None, page["tree"] or parse("")
            yield {
                **select_fields(city, "id", "full_path"),
                "response_id": page["response_id"],
                "trigger_status": "error" if failed else "completed",
                "last_scraped": city["last_scraped"] if failed else AS_OF,
                "retry_count": (
                    None
                    if city["retry_count"] is None
                    else city["retry_count"] + failed
                ),
                "restaurants_found": len(tree.select("div.venue-list-item")),
                "unseen_venues": len(
                    {card.attributes["data-id"] for card in find_cards_with_id(tree)}
                    - stored_ids
                ),
            }


def get_link_counts(
    data_dir: str, kind: str, href_pattern: str
) -> dict[str, tuple[str, int]]:
    latest_by_href = {}
    for page in pages(data_dir, kind):
        for link in reversed(page["tree"].select("a[href]")):
            href_match = re.fullmatch(href_pattern, link.attributes["href"])
            text_match = re.match(r"(.+?)\s*\(([0-9]{1,9})\)", link.text)
            if (
                href_match
                and text_match
                and (
                    kind == "country"
                    or page["url"].split("?")[0].endswith(f"/{href_match[1]}/")
                )
            ):
                latest_by_href[href_match[0]] = text_match[1].strip(), int(
                    text_match[2]
                )
    return latest_by_href


@model
def state_index(data_dir):
    links = get_link_counts(data_dir, "country", "/north_america/usa/([^/]+)/")
    states = [
        {
            "state_path": href.split("/")[3],
            "state": name,
            "total_entries": count,
            "url": SITE_URL + href,
        }
        for href, (name, count) in links.items()
    ]
    for position, state in enumerate(
        sorted(states, key=lambda row: (-row["total_entries"], row["state_path"])), 1
    ):
        yield state | {"position": position}


@model
def harvest_city_hierarchy(data_dir):
    states = {row["state_path"]: row for row in state_index(data_dir)}
    for href, (name, count) in get_link_counts(
        data_dir, "state", "/north_america/usa/([^/]+)/[^/]+/"
    ).items():
        state_path, city_path = href.split("/")[3:5]
        if state_path in states:
            city = {
                "city": name,
                "city_path": city_path,
                "entries": count,
                "full_path": href[1:-1],
            }
            yield select_fields(states[state_path], "state", "state_path") | city | {
                "url": SITE_URL + href
            }


@model
def discover_crawl_frontier(data_dir):
    links = {}
    for page in filter(itemgetter("html"), pages(data_dir)):
        paths = (
            href.removeprefix(SITE_URL).split("#")[0] for href in page["tree"].hrefs
        )
        targets = {
            SITE_URL + path
            for path in paths
            if path.startswith(("/north_america/usa/", "/reviews/"))
        }
        links.setdefault(page["url"], set()).update(targets)
    for url, depth in compute_bfs_depths(
        links, f"{SITE_URL}/north_america/usa/"
    ).items():
        yield {"url": url, "depth": depth, "landed": url in links}


def compute_bfs_depths(links: dict[str, set[str]], seed_url: str) -> dict[str, int]:
    depths, queue = {seed_url: 0}, [seed_url]
    for url in queue:
        for target in links.get(url, set()).difference(depths):
            depths[target] = depths[url] + 1
            queue.append(target)
    return depths


def find_matching_cards(
    tree: Element, selectors: Iterable[str]
) -> tuple[str, list[Element]]:
    return next(
        (
            (selector, cards)
            for selector in selectors
            if (cards := tree.select(selector))
        ),
        ("none", []),
    )


@model
def rendered_page_scrape(data_dir):
    for page in pages(data_dir, "city"):
        for card_no, card in enumerate(
            find_matching_cards(page["tree"], SELECTORS[:4])[1], 1
        ):
            link = card.first(
                "h4.venue-list-item-name a",
                ".venue-list-item-name a",
                "h4 a",
                'a[href*="/reviews/"]',
            )
            address = card.first(
                "span.venue-list-item-address", ".venue-list-item-address", ".address"
            )
            rating = card.first("[class*=rating]")
            yield {
                "page_id": page["page_id"],
                "card_no": card_no,
                **select_fields(headline(card), "venue_id", "type"),
                "name": link.content if link else f"Unknown Restaurant {card_no}",
                "venue_url": link and link.attributes.get("href"),
                "address": address and address.content,
                "rating": rating
                and number(rating.attributes.get("title") or rating.content),
                "maps_url": card.href_with("maps.example/maps"),
                **coordinates(card),
            }


@model
def rich_listing_scrape(data_dir):
    status_by_selector = {
        ".text-green-500": "open_now",
        ".text-red-500": "closed",
        ".text-yellow-500": "closing_soon",
        "": "closed",
    }
    for page in pages(data_dir, "city"):
        for card_no, card in enumerate(page["tree"].select(SELECTORS[0]), 1):
            review_counts = [
                int(text[1:-1])
                for text in card.texts_of("div")
                if re.fullmatch(r"\([0-9]{1,9}\)", text)
            ]
            hours = card.first("div.venue-hours-text")
            price_level = min(
                4,
                max(
                    1,
                    len(
                        card.select(
                            "span.price-range svg.price-range-item.text-yellow-500"
                        )
                    ),
                ),
            )
            tags = card.text_of("div.line-clamp-2", default="").split(",")
            yield {
                "page_id": page["page_id"],
                "card_no": card_no,
                **select_fields(
                    headline(card, f"h4{TITLE_SELECTOR}"), "venue_id", "name"
                ),
                "category_label": card.text_of("div.category-label"),
                "description": card.text_of("p.line-clamp-3"),
                "special_notes": card.text_of("p.venue-item-note"),
                "image_url": card.attribute_of("img.card-listing-image", "src"),
                "rating": number(card.text_of("div.mr-1")),
                "review_count": review_counts[0] if review_counts else 0,
                "cuisine_tags": [tag.strip() for tag in tags if tag.strip()],
                "current_status": hours
                and next(
                    status
                    for selector, status in status_by_selector.items()
                    if hours.matches(selector)
                ),
                "price_level": price_level,
                "price_text": "$" * price_level,
                "phone": phone(card) and phone(card).strip(),
            }


@model
def build_venue_profiles(data_dir):
    page_cards = [
        (page, card)
        for page in pages(data_dir, "city")
        for card in page["tree"].select(SELECTORS[0])
    ]
    for profile_id, ((page, card), listing) in enumerate(
        zip(page_cards, rich_listing_scrape(data_dir)), 1
    ):
        path = page["url"].split("?")[0].removeprefix(SITE_URL).strip("/")
        *_, state, city = f"unknown/{path}".replace("_", " ").title().split("/")
        href = card.attribute_of("a.venue-item-link", "href")
        address = card.text_of("a[href*=maps.example/maps]")
        zip_code = re.search(r"\b[0-9]{5}$", address or "")
        badges = headline(card)
        latitude, longitude = coordinates(card).values()
        image = {
            "url": listing["image_url"],
            "alt_text": card.attribute_of("img.card-listing-image", "alt"),
        }
        notes = [
            text
            for text in (card.text_of("div.venue-hours-text"), listing["special_notes"])
            if text is not None
        ]
        is_closed = "Shut for repairs" in (listing["special_notes"] or "")
        open_status = (
            "open"
            if listing["current_status"] in ("open_now", "closing_soon")
            else None
        )
        yield {
            "profile_id": profile_id,
            **select_fields(listing, "venue_id", "name", "description"),
            "url": SITE_URL + href if href and href.startswith("/") else href,
            "category": {"kind": badges["type"], "label": listing["category_label"]},
            "location": {
                "street_address": address,
                "city": city,
                "state": state,
                "zip_code": zip_code and zip_code[0],
                "coordinates": (
                    None if latitude is None else {"lat": latitude, "lng": longitude}
                ),
            },
            "rating": {
                "score": listing["rating"],
                "review_count": listing["review_count"],
            },
            "cuisine": {"tags": listing["cuisine_tags"], "features": []},
            "hours": {
                "current_status": listing["current_status"],
                "status_text": "; ".join(notes) if notes else None,
            },
            "pricing": {"price_range": listing["price_level"]},
            "contact": {"phone": listing["phone"], "website": None, "email": None},
            "media": {
                "primary_image": None if image["url"] is None else image,
                "additional_images": [],
            },
            "metadata": {
                "is_top_rated": badges["is_top"],
                "operational_status": (
                    "temporarily_closed" if is_closed else open_status
                ),
            }
            | select_fields(badges, "is_new", "is_partner"),
            "scraped_at": page["fetched_at"],
        }


@model
def selector_usage(data_dir):
    usage = defaultdict(list)
    for page in pages(data_dir, "city"):
        selector, cards = find_matching_cards(page["tree"], SELECTORS)
        usage[page["fetched_at"].astimezone(AS_OF.tzinfo).date(), selector].append(
            len(cards)
        )
    for (fetch_date, selector), card_counts in usage.items():
        yield {
            "fetch_date": fetch_date,
            "selector": selector,
            "pages": len(card_counts),
            "cards": sum(card_counts),
        }


@model
def empty_page_diagnostics(data_dir):
    for page in pages(data_dir, "city"):
        if not page["tree"].first(*SELECTORS):
            title = page["tree"].first("title")
            body = re.search(
                r"(?is)<body\b[^>]*>(.*?)(?:</body>|\Z)", page["html"] or ""
            )
            yield {
                **select_fields(page, "page_id", "url"),
                "page_title": title and title.content,
                "body_classes": page["tree"].attribute_of("body", "class"),
                "sample_html": body and body[1][:500],
            }


def script_text(script: Element) -> str:
    return "".join(script.text_nodes())


@model
def resolve_city_paths(data_dir):
    for page in pages(data_dir, "city"):
        url_path = page["url"].removeprefix(SITE_URL).strip("/")
        breadcrumbs = page["tree"].select(".breadcrumb li")
        scripts = [
            text
            for text in map(script_text, page["tree"].select("script"))
            if "path" in text.lower()
        ]
        path_matches = [
            re.search(r"""["']([^"']*north_america[^"']*)["']""", text)
            for text in scripts
        ]
        yield {
            "page_id": page["page_id"],
            "url_path": url_path,
            "breadcrumb_path": (
                (breadcrumbs[-1].attributes.get("data-path") or url_path)
                if breadcrumbs
                else None
            ),
            "script_path": next(
                (match[1] for match in path_matches if match and "/" in match[1]),
                url_path,
            ).replace("/", "|"),
        }


@model
def json_ld_entries(data_dir):
    for page in pages(data_dir):
        for block_no, script in enumerate(
            page["tree"].select("script[type=application/ld+json]"), 1
        ):
            block = parse_json_object(script_text(script))
            items = get_typed_value(block, list, "itemListElement")
            for entry_no, entry in enumerate(
                [block] * (block is not None) if items is None else items, 1
            ):
                yield {
                    "page_id": page["page_id"],
                    "block_no": block_no,
                    "entry_no": entry_no,
                    "schema_type": get_typed_value(entry, str, "@type"),
                    "position": get_typed_value(entry, int, "position"),
                    "url": get_typed_value(entry, str, "url"),
                }


@model
def venue_detail_scrape(data_dir):
    networks = ("facebook", "instagram", "twitter")
    denylist = (
        *networks,
        "order",
        "delivery",
        "reservation",
        "booking",
        "directory.example",
        "maps.example",
    )
    for url, tree in venue_trees(data_dir).items():
        venue_id = re.search("-([0-9]+)$", url)
        websites = [
            href
            for href in tree.hrefs
            if "http" in href and not any(keyword in href for keyword in denylist)
        ]
        yield {
            "url": url,
            "venue_id": venue_id and venue_id[1],
            "name": tree.text_of("h1"),
            "website": websites[0] if websites else None,
            **{network: tree.href_with(network) for network in networks},
            "ordering_url": tree.href_with("order", "delivery"),
            "reservation_url": tree.href_with("reservation", "booking"),
            "amenities": tree.texts_of(".amenities, .features li"),
            "accessibility": tree.text_of(".accessibility-info"),
            "parking": tree.text_of(".parking-info"),
        }


@model
def venue_page_extras(data_dir):
    image_selectors = {
        "gallery_images": ".venue-images, .photo-gallery",
        "menu_images": ".menu-images, .menu-photos",
        "user_photos": ".user-photos",
    }
    for url, tree in venue_trees(data_dir).items():
        yield {
            "url": url,
            "holiday_hours": tree.text_of(".holiday-hours, .special-hours"),
            "owner_info": tree.text_of(".owner-info, .business-info"),
            "owner_responses": tree.texts_of(".owner-response"),
            "reviews": tree.texts_of(".review, .user-review"),
            **{
                name: [
                    img.attributes["src"] for img in tree.select(f"{selector} img[src]")
                ]
                for name, selector in image_selectors.items()
            },
        }


@model
def weekly_hours(data_dir):
    days = (
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    )
    for url, tree in venue_trees(data_dir).items():
        if tree.first(".hours-table, .operating-hours"):
            values_by_column = {name: [] for name in (*days, "special_notes")}
            for row in tree.select(".hours-table, .operating-hours tr"):
                label = row.text_of("th")
                value = row.text_of("td")
                if label is not None and value and label.lower() in days:
                    values_by_column[label.lower()].append(value)
                elif label is not None and value:
                    values_by_column["special_notes"].append(f"{label}: {value}")
            yield {"url": url} | {
                name: ", ".join(values) or None
                for name, values in values_by_column.items()
            }


@model
def venue_open_status(data_dir, now=4 * 1_440 + 18 * 60, margin=60):
    days = [
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    ]
    for url, tree in venue_trees(data_dir).items():
        is_open = [False] * 10_080
        for row in tree.select(".hours-table, .operating-hours tr"):
            day = row.text_of("th", default="").lower()
            value = row.text_of("td", default="")
            times = re.fullmatch(
                r"([0-9]{1,2}):([0-5][0-9])[-–]([0-9]{1,2}):([0-5][0-9])", value
            )
            if day in days and times and max(int(times[1]), int(times[3])) < 24:
                start = 60 * int(times[1]) + int(times[2])
                end = 60 * int(times[3]) + int(times[4])
                for minute in range(start, end if end > start else end + 1_440):
                    is_open[(days.index(day) * 1_440 + minute - now) % 10_080] = True
        if any(is_open):
            next_change = None if all(is_open) else is_open.index(not is_open[0])
            status = (
                "closed"
                if not is_open[0]
                else (
                    "closing_soon"
                    if next_change and next_change <= margin
                    else "open_now"
                )
            )
            yield {
                "url": url,
                "current_status": status,
                "minutes_to_change": next_change,
                "weekly_minutes": sum(is_open),
            }


@model
def list_items_and_cells(data_dir):
    for table in (SITE_PAGES, REDESIGNED_PAGES):
        for page in (
            load(data_dir, table)
            if Path(data_dir, f"{table.name}.parquet").exists()
            else []
        ):
            groups, sizes = {}, Counter()
            for item_no, item in enumerate(
                parse(page["html"]).select("li, dt, dd, th, td"), 1
            ):
                sizes[item.parent] += 1
                position = {
                    "group_no": groups.setdefault(item.parent, len(groups) + 1),
                    "position": sizes[item.parent],
                }
                key_fields = {
                    "source": table.name,
                    "page_id": page["page_id"],
                    "item_no": item_no,
                }
                yield key_fields | position | {"tag": item.tag, "item_text": item.text}


def simulate_cache(calls: Iterable[dict]) -> Iterator[dict]:
    ttl = timedelta(hours=24)
    cache = defaultdict(list)
    for call in sorted(calls, key=itemgetter("called_at", "call_id")):
        unexpired = [
            entry
            for entry in cache[call["path"]]
            if call["called_at"] - ttl <= entry[0] <= call["called_at"]
        ]
        if call["path"] is None:
            result = "invalid", None, None
        elif unexpired:
            result = "hit", max(unexpired)[1], max(unexpired)[0] + ttl
        elif call["succeeded"] and call["finished_at"]:
            result = "stored", None, call["finished_at"] + ttl
            cache[call["path"]].append((call["finished_at"], call["call_id"]))
        else:
            result = "failed", None, None
        yield select_fields(call, "call_id", "path") | dict(
            zip(("outcome", "served_by", "expires_at"), result)
        )


@model
def cache_scrape_results(data_dir):
    def get_json_field(text, expected_type, key):
        try:
            return get_typed_value(json.loads(text or ""), expected_type, key)
        except ValueError:
            return None

    def parse_call(call):
        path = (
            (get_json_field(call["request_json"], str, "url") or "")
            .replace("|", "/")
            .removeprefix(SITE_URL)
            .strip("/")
        )
        return call | {
            "path": path or None,
            "succeeded": get_json_field(call["result_json"], bool, "success"),
        }

    return simulate_cache(
        {
            call["call_id"]: parse_call(call) for call in load(data_dir, SCRAPE_CALLS)
        }.values()
    )


def dishes(tree: Element) -> Iterator[dict]:
    for item in tree.select(".menu-item, .dish-item"):
        price_text = item.text_of(".price, .menu-price")
        price = (
            None
            if number(price_text) is None
            else round_half_up(number(price_text), "0.01")
        )
        in_range = price is not None and price < 10**8
        yield {
            "dish": item.text_of(".dish-name"),
            "price_text": price_text,
            "price": price if in_range else None,
        }


@model
def menu_items(data_dir):
    for url, tree in venue_trees(data_dir).items():
        for item_no, dish in enumerate(dishes(tree), 1):
            yield {"url": url, "item_no": item_no} | dish


def get_latest_venue_pages(data_dir: str) -> dict[str, dict]:
    valid_pages = [
        page for page in pages(data_dir, "venue") if page["tree"].first("h1")
    ]
    return {
        match[1]: page
        for page in valid_pages
        if (match := re.search(r"-([0-9]+)\Z", page["url"]))
    }


def get_latest_profiles(data_dir: str) -> dict[str, dict]:
    sorted_profiles = sorted(
        load(data_dir, VENUE_PROFILES), key=itemgetter("scraped_at", "profile_id")
    )
    return {
        profile["venue_id"]: profile
        for profile in sorted_profiles
        if profile["venue_id"]
    }


def extract_labels(profile: dict | None, tree: Element) -> list[str]:
    profile_features = get_typed_value(profile, list, "cuisine", "features") or []
    return [
        label
        for label in profile_features + tree.texts_of(".amenities, .features li")
        if label
    ]


@model
def menu_price_summary(data_dir):
    for venue_id, page in get_latest_venue_pages(data_dir).items():
        menu = list(dishes(page["tree"]))
        prices = [dish["price"] for dish in menu if dish["price"]]
        yield {
            "venue_id": venue_id,
            "page_id": page["page_id"],
            "dishes": len(menu),
            "priced_dishes": len(prices),
            "avg_price": float(sum(prices) / len(prices)) if prices else None,
            "min_price": min(prices, default=None),
            "max_price": max(prices, default=None),
        }


@model
def venue_service_flags(data_dir):
    profiles = get_latest_profiles(data_dir)
    venue_pages = get_latest_venue_pages(data_dir)
    for venue_id in profiles | venue_pages:
        tree = venue_pages[venue_id]["tree"] if venue_id in venue_pages else parse("")
        labels = [
            label.strip().lower()
            for label in extract_labels(profiles.get(venue_id), tree)
        ]
        access, parking = (
            tree.text_of(selector, default="").lower()
            for selector in (".accessibility-info", ".parking-info")
        )
        parking_type = next(
            (kind for kind in ("free", "paid", "street", "valet") if kind in parking),
            None,
        )
        yield {
            "venue_id": venue_id,
            **{
                label.replace("-", "_"): label in labels
                for label in ("delivery", "takeout", "dine-in")
            },
            "catering": "catering" in labels or None,
            "has_wifi": "wi-fi" in labels or None,
            "has_outdoor_seating": "outdoor seating" in labels or None,
            "pet_friendly": "dogs welcome" in labels or None,
            "wheelchair_accessible": "step-free entry" in labels
            or "ramp" in access
            or "lift" in access
            or None,
            "accepts_reservations": bool(tree.href_with("reservation", "booking"))
            or None,
            "has_parking": bool(parking_type) or None,
            "parking_type": parking_type,
        }


@model
def enrich_venue_profiles(data_dir):
    venue_pages = get_latest_venue_pages(data_dir)
    details, hours = (
        {row["url"]: row for row in job(data_dir)}
        for job in (venue_detail_scrape, weekly_hours)
    )
    detail_columns = (
        "facebook",
        "instagram",
        "twitter",
        "ordering_url",
        "reservation_url",
        "accessibility",
        "parking",
    )
    days = (
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    )
    for venue_id, profile in get_latest_profiles(data_dir).items():
        page = venue_pages.get(
            venue_id, {"page_id": None, "url": None, "tree": parse("")}
        )
        page_fields = details.get(page["url"], {}) | hours.get(page["url"], {})
        yield {
            **select_fields(profile, "venue_id", "profile_id", "name"),
            "page_id": page["page_id"],
            "operational_status": get_typed_value(
                profile, str, "metadata", "operational_status"
            ),
            "website": get_typed_value(profile, str, "contact", "website")
            or page_fields.get("website"),
            "features": list(dict.fromkeys(extract_labels(profile, page["tree"]))),
            **{name: page_fields.get(name) for name in detail_columns + days},
        }


@model
def land_scraped_venues(data_dir):
    stored = {row["record_id"]: row for row in load(data_dir, SCRAPED_VENUES)}.values()
    all_runs = sorted(
        (city_path, min(row["scraped_at"] for row in rows), is_landed, run_id, rows)
        for is_landed, records in enumerate([stored, paged_city_scrape(data_dir)])
        for (run_id, city_path), rows in group_rows(
            records, "run_id", "city_path"
        ).items()
    )
    ids_by_city = {}
    for city_path, started_at, is_landed, run_id, rows in all_runs:
        previous_ids = ids_by_city.get(city_path)
        current_ids = {row["venue_id"] for row in rows if row["venue_id"]}
        ids_by_city[city_path] = current_ids
        yield {
            "origin": "landed" if is_landed else "stored",
            "source_run_id": run_id,
            "city_path": city_path,
            "started_at": started_at,
            "records": len(rows),
            "venues": len(current_ids),
            "appeared": (
                None if previous_ids is None else len(current_ids - previous_ids)
            ),
            "vanished": (
                None if previous_ids is None else len(previous_ids - current_ids)
            ),
        }


@model
def menu_changes(data_dir):
    valid_pages = [
        page for page in pages(data_dir, "venue") if page["tree"].first("h1")
    ]
    for page in valid_pages:
        page["menu"] = {
            item["dish"]: item["price"]
            for item in reversed(list(dishes(page["tree"])))
            if item["dish"]
        }
    for snapshots in group_rows(valid_pages, "url").values():
        for previous, current in pairwise(snapshots):
            old_menu, new_menu = previous["menu"], current["menu"]
            for dish in {dish for dish, _ in old_menu.items() ^ new_menu.items()}:
                change = (
                    "added"
                    if dish not in old_menu
                    else "removed" if dish not in new_menu else "repriced"
                )
                prices = {
                    "old_price": old_menu.get(dish),
                    "new_price": new_menu.get(dish),
                }
                yield select_fields(current, "page_id", "url") | {
                    "dish": dish,
                    "change": change,
                } | prices


@model
def queue_batch_insert(data_dir, batch_size=100):
    rows = sorted(
        run_sql(load_equivalent_sql(enhance_city_listings), data_dir),
        key=itemgetter("line_no"),
    )
    inserted_keys = set()
    for batch_no, batch in enumerate(batched(rows, batch_size), 1):
        keys = {
            f"{row['city_path']}_{row['state'].lower().replace(' ', '_')}"
            for row in batch
        }
        accepted = len(keys) == len(batch) and not keys & inserted_keys
        if accepted:
            inserted_keys |= keys
        batch_stats = {
            "first_line_no": batch[0]["line_no"],
            "last_line_no": batch[-1]["line_no"],
            "cities": len(batch),
        }
        yield {
            "batch_no": batch_no,
            **batch_stats,
            "accepted": accepted,
            "inserted_so_far": len(inserted_keys),
        }


@model
def response_json_shape(data_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
    }
    occurrences = defaultdict(list)

    def walk(response_id, path, value, depth):
        length = len(value) if isinstance(value, dict | list | str) else None
        occurrences[path, type_names.get(type(value), "null")].append(
            (response_id, length)
        )
        if isinstance(value, dict) and depth < 4:
            for key, child in value.items():
                walk(response_id, f"{path}.{key}", child, depth + 1)
        elif isinstance(value, list) and value and depth < 4:
            walk(response_id, f"{path}[0]", value[0], depth + 1)

    for row in load(data_dir, LISTING_RESPONSES):
        try:
            walk(row["response_id"], "$", json.loads(row["body"] or ""), 0)
        except ValueError:
            occurrences["$", "invalid"].append((row["response_id"], None))
    for (path, json_type), entries in occurrences.items():
        ids, lengths = zip(*entries)
        max_length = None if None in lengths else max(lengths)
        yield {
            "json_path": path,
            "json_type": json_type,
            "responses": len(set(ids)),
            "max_length": max_length,
        }
