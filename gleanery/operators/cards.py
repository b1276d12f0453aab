"""Extract venue cards from the site's HTML layouts.

Each extractor maps raw HTML to an array with one struct per card. Extraction therefore runs in the
scan task, and only the extracted fields are shuffled. A field that can't be parsed gets null or its default,
so a malformed card never fails the others. An extractor's ``CardSelectors`` must list every selector it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import markup
from gleanery.functions.excerpts import CardSelectors
from gleanery.functions.expressions import (
    ColumnLike,
    is_true,
    matching_labels,
    let,
    fill_null,
    record,
)
from gleanery.functions.paths import UNKNOWN
from gleanery.functions.text import (
    SPACE,
    first_integer,
    first_number,
    is_full_match,
    null_if_empty,
    strip,
)
from gleanery.functions.venues import (
    MAX_PRICE_LEVEL,
    first_link_containing,
    map_coordinates,
    extract_phone_number,
    split_tags,
)
from gleanery.settings import MAPS_LINK, VENUE_ROOT

# The site's selectors for a card and its title.
LIST_ITEM = "div.venue-list-item"
LISTING_CARD = ".venue-list-item.card-listing"
RICH_CARD = "div.venue-list-item.card-listing"
CARD_TITLE = "[data-analytics=listing-card-title]"
MAP_LINK = f'a[href*="{MAPS_LINK}"]'
_VENUE_LINK = f'a[href*="{VENUE_ROOT}"]'
PHONE_LINK = 'a[href^="tel:"]'

# Card selectors in priority order; the first one that matches on a page is used.
RENDERED_SELECTORS = (RICH_CARD, LIST_ITEM, ".card-listing", "[data-id]")
KNOWN_SELECTORS = (*RENDERED_SELECTORS, ".venue-card", ".restaurant-item")
LENIENT_SELECTORS = (LISTING_CARD, ".venue-list-item", "[data-id]")

# The CSS colour class of the opening hours indicates a venue's status.
STATUS_BY_CLASS = {
    "text-green-500": "open_now",
    "text-red-500": "closed",
    "text-yellow-500": "closing_soon",
}

# Field selectors for the cards on city pages.
_RICH_TEXT_SELECTORS = {
    "name": f"h4{CARD_TITLE}",
    "category_label": "div.category-label",
    "description": "p.line-clamp-3",
    "special_notes": "p.venue-item-note",
}
_IMAGE = "img.card-listing-image"
_RATING = "div.mr-1"
_TAGS = "div.line-clamp-2"
_HOURS = "div.venue-hours-text"
_ACTIVE_PRICE_ICONS = "span.price-range svg.price-range-item.text-yellow-500"
_RICH_OUTLINE = CardSelectors(
    cards=[RICH_CARD],
    first=[*_RICH_TEXT_SELECTORS.values(), _IMAGE, _RATING, _TAGS, _HOURS, PHONE_LINK],
    every=[_ACTIVE_PRICE_ICONS],
    made_of={"div": r"[\d()\s]"},
)


@dataclass(frozen=True)
class FlatLayout:
    """Selectors for the fields of a flat venue record under one CSS class naming scheme."""

    name: str
    rating: str
    review_count: str
    address: str
    website: str
    cuisine_tags: str
    price_range: str
    features: str
    phone: str | None
    coordinates_after: tuple[str, ...]


LONG_CLASS_LAYOUT = FlatLayout(
    name="a.venue-list-item-name-link",
    rating="div.venue-list-item-rating",
    review_count="span.venue-list-item-review-count",
    address="div.venue-list-item-address",
    website="a.venue-list-item-website",
    cuisine_tags="span.venue-list-item-cuisine",
    price_range="span.venue-list-item-price",
    features="span.venue-list-item-feature",
    phone=None,
    coordinates_after=("q=",),
)

SHORT_CLASS_LAYOUT = FlatLayout(
    name="h3.venue-name",
    rating="div.venue-rating",
    review_count="span.review-count",
    address="div.venue-address",
    website="a.venue-website",
    cuisine_tags="span.cuisine-tag",
    price_range="span.price-range",
    features="span.venue-feature",
    phone="span.venue-phone",
    coordinates_after=("[?&]q=", "@"),
)


def explode_cards(
    pages: DataFrame, before: Sequence[ColumnLike], after: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Explode ``cards`` into rows with the ``before`` columns, a 1-based ``card_no``, the card fields and ``after``."""
    exploded = pages.select("*", F.posexplode("cards").alias("index", "card"))
    return exploded.select(*before, F.expr("index + 1 as card_no"), "card.*", *after)


def select_card_elements(
    html: ColumnLike,
    *,
    need_id: bool,
    first: Sequence[str] = (),
    every: Sequence[str] = (),
) -> Column:
    """Return a listing's card elements, dropping those without an id if ``need_id`` is set.

    ``first`` and ``every`` list the selectors whose matches will be read from each card.
    """
    cards = markup.cards(html, CardSelectors([LIST_ITEM], first, every))
    return (
        F.filter(cards, lambda card: _extract_venue_id(card) != "")
        if need_id
        else cards
    )


def find_matching_selector(page: ColumnLike) -> Column:
    """Return ``struct<selector, cards>`` for the first known selector that matches the page, or null if none does."""
    return F.coalesce(
        *(
            F.when(
                markup.has(page, selector),
                record(selector=F.lit(selector), cards=markup.count(page, selector)),
            )
            for selector in KNOWN_SELECTORS
        )
    )


def extract_flat_cards(
    html: ColumnLike, layout: FlatLayout, *, need_id: bool, thousands: bool = False
) -> Column:
    """Extract flat venue records, with defaults for missing fields.

    The phone number comes from ``tel:`` links if the layout has no phone selector.
    A review count of '1,450' is parsed as 1 unless ``thousands`` separators are enabled.
    """

    def parse_card(card: Column, links: Column) -> Column:
        return record(
            venue_id=fill_null(_extract_venue_id(card), ""),
            name=fill_null(markup.first_text(card, layout.name), UNKNOWN),
            type=fill_null(markup.get_attribute(card, "data-type"), "unknown"),
            rating=fill_null(first_number(markup.first_text(card, layout.rating)), 0.0),
            review_count=fill_null(
                first_integer(
                    markup.first_text(card, layout.review_count), thousands=thousands
                ),
                0,
            ),
            address=fill_null(markup.first_text(card, layout.address), ""),
            **map_coordinates(
                first_link_containing(links, MAPS_LINK), layout.coordinates_after
            ),
            phone=fill_null(
                (
                    markup.first_text(card, layout.phone)
                    if layout.phone
                    else extract_phone_number(links)
                ),
                "",
            ),
            website=fill_null(
                markup.get_attribute(markup.first(card, layout.website), "href"), ""
            ),
            cuisine_tags=markup.texts(card, layout.cuisine_tags),
            price_range=fill_null(markup.first_text(card, layout.price_range), ""),
            features=markup.texts(card, layout.features),
        )

    first = [
        layout.name,
        layout.rating,
        layout.review_count,
        layout.address,
        layout.website,
        layout.price_range,
    ]
    first += [layout.phone or PHONE_LINK, MAP_LINK]
    cards = select_card_elements(
        html, need_id=need_id, first=first, every=[layout.cuisine_tags, layout.features]
    )
    return _read_with_links(cards, parse_card)


def extract_badged_cards(html: ColumnLike) -> Column:
    """Extract cards that have an id and a name, including their badges, opening status and distance."""
    text_selectors = {
        name: f".venue-{name}"
        for name in ("address", "rating", "cuisine", "price", "hours-text", "distance")
    }
    feature_selector = ".venue-features .feature-tag"

    def parse_card(card: Column, links: Column) -> Column:
        text = {
            name: markup.first_text(card, selector)
            for name, selector in text_selectors.items()
        }
        return record(
            **_extract_header_fields(card, CARD_TITLE),
            url=first_link_containing(links, VENUE_ROOT),
            address=text["address"],
            rating=first_number(text["rating"]),
            **_extract_signed_coordinates(links),
            cuisine=text["cuisine"],
            price_range=text["price"],
            hours_status=text["hours-text"],
            distance=text["distance"],
            features=markup.texts(card, feature_selector),
        )

    selectors = CardSelectors(
        [LISTING_CARD],
        [CARD_TITLE, _VENUE_LINK, MAP_LINK, *text_selectors.values()],
        [feature_selector],
    )
    return F.filter(
        _read_with_links(markup.cards(html, selectors), parse_card), has_essentials
    )


def extract_card_summaries(html: ColumnLike) -> Column:
    """Extract only the id, name, type, badges and coordinates of every listing card."""
    return _read_with_links(
        markup.cards(html, CardSelectors([LISTING_CARD], [CARD_TITLE, MAP_LINK])),
        lambda card, links: record(
            **_extract_header_fields(card, CARD_TITLE),
            **_extract_signed_coordinates(links),
        ),
    )


def extract_lenient_cards(html: ColumnLike) -> Column:
    """Extract cards that have an id and a name, using fallback selectors for the card, its title and its link."""
    title_selectors = [CARD_TITLE, ".venue-title, .listing-title, h3, h2"]
    address_selector = ".venue-address"

    def parse_card(card: Column, links: Column) -> Column:
        return record(
            **_extract_header_fields(card, *title_selectors),
            url=F.coalesce(first_link_containing(links, VENUE_ROOT), F.get(links, 0)),
            address=markup.first_text(card, address_selector),
            **_extract_signed_coordinates(links),
        )

    selectors = CardSelectors(
        LENIENT_SELECTORS,
        [*title_selectors, address_selector, _VENUE_LINK, MAP_LINK, "a[href]"],
    )
    return F.filter(
        _read_with_links(markup.cards(html, selectors), parse_card), has_essentials
    )


def has_essentials(card: Column) -> Column:
    """Check whether a parsed card has both an id and a name."""
    return is_true((card["venue_id"] != "") & (card["name"] != ""))


def find_missing_card_fields(card: Column) -> Column:
    """Return a label (``no_id``, ``no_name``) for each required field missing from a card element."""
    required_fields = {
        "no_id": _extract_venue_id(card),
        "no_name": markup.first_text(card, CARD_TITLE),
    }
    return matching_labels(
        {label: fill_null(value, "") == "" for label, value in required_fields.items()}
    )


def extract_rendered_cards(html: ColumnLike, selectors: Sequence[str]) -> Column:
    """Extract cards from any layout using fallback selectors, with text as a browser would return it."""
    title_selectors = (
        "h4.venue-list-item-name a",
        ".venue-list-item-name a",
        "h4 a",
        _VENUE_LINK,
    )
    address_selectors = (
        "span.venue-list-item-address",
        ".venue-list-item-address",
        ".address",
    )
    rating_selector = "[class*=rating]"

    def parse_card(card: Column, index: Column) -> Column:
        title = markup.first(card, *title_selectors)
        address = markup.first(card, *address_selectors)
        card_parts = record(
            title=title,
            stars=markup.first(card, rating_selector),
            map=first_link_containing(markup.hrefs(card), MAPS_LINK),
        )

        def build_record(parts: Column) -> Column:
            title = parts["title"]
            stars = parts["stars"]
            maps_url = parts["map"]
            stars_text = F.coalesce(
                null_if_empty(markup.get_attribute(stars, "title")),
                markup.text_content(stars),
            )
            return record(
                venue_id=_extract_venue_id(card),
                type=markup.get_attribute(card, "data-type"),
                name=F.coalesce(
                    markup.text_content(title),
                    F.format_string("Unknown Restaurant %d", index + 1),
                ),
                venue_url=markup.get_attribute(title, "href"),
                address=markup.text_content(address),
                rating=first_number(stars_text),
                maps_url=maps_url,
                **map_coordinates(maps_url),
            )

        return let(card_parts, build_record)

    cards = markup.cards(
        html,
        CardSelectors(
            selectors, [*title_selectors, *address_selectors, rating_selector, MAP_LINK]
        ),
    )
    return let(
        cards,
        lambda elements: F.when(
            F.size(elements) > 0, F.transform(elements, parse_card)
        ),
    )


def extract_rich_cards(html: ColumnLike) -> Column:
    """Extract the descriptive fields of the cards on city pages."""
    return F.transform(
        markup.cards(html, _RICH_OUTLINE),
        lambda card: record(**_extract_rich_fields(card)),
    )


def extract_profile_cards(html: ColumnLike) -> Column:
    """Extract rich cards plus the remaining venue profile fields. The address comes from the map link's text."""
    venue_link_selector = "a.venue-item-link"

    def extract_context(card: Column) -> Column:
        return record(
            **_extract_type_and_badges(card),
            href=markup.get_attribute(markup.first(card, venue_link_selector), "href"),
            address=markup.first_text(card, MAP_LINK),
            maps_url=first_link_containing(markup.hrefs(card), MAPS_LINK),
            status_text=markup.first_text(card, _HOURS),
            alt_text=markup.get_attribute(markup.first(card, _IMAGE), "alt"),
        )

    selectors = replace(
        _RICH_OUTLINE, first=[*_RICH_OUTLINE.first, venue_link_selector, MAP_LINK]
    )
    return F.transform(
        markup.cards(html, selectors),
        lambda card: record(
            **_extract_rich_fields(card), context=extract_context(card)
        ),
    )


def _extract_rich_fields(card: Column) -> dict[str, Column]:
    numeric_texts = F.transform(
        markup.select(card, "div", made_of=rf"[\d(){SPACE}]"), markup.text
    )
    bracketed_counts = F.filter(
        numeric_texts, lambda text: is_full_match(text, r"\(\d{1,9}\)")
    )
    return {
        "venue_id": _extract_venue_id(card),
        **{
            name: markup.first_text(card, selector)
            for name, selector in _RICH_TEXT_SELECTORS.items()
        },
        "image_url": markup.get_attribute(markup.first(card, _IMAGE), "src"),
        "rating": first_number(markup.first_text(card, _RATING)),
        "review_count": fill_null(first_integer(F.get(bracketed_counts, 0)), 0),
        "cuisine_tags": split_tags(markup.first_text(card, _TAGS)),
        "current_status": let(markup.first(card, _HOURS), _extract_opening_status),
        "price_level": F.greatest(
            F.lit(1),
            F.least(markup.count(card, _ACTIVE_PRICE_ICONS), F.lit(MAX_PRICE_LEVEL)),
        ),
        "phone": strip(extract_phone_number(markup.hrefs(card))),
    }


def _extract_opening_status(hours: Column) -> Column:
    status_cases = (
        F.when(markup.matches_selector(hours, f".{css_class}"), status)
        for css_class, status in STATUS_BY_CLASS.items()
    )
    return F.coalesce(*status_cases, F.when(F.isnotnull(hours), "closed"))


def _read_with_links(
    cards: Column, parse_card: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        cards,
        lambda card: let(markup.hrefs(card), lambda links: parse_card(card, links)),
    )


def _extract_header_fields(card: Column, *title_selectors: str) -> dict[str, Column]:
    return {
        "venue_id": _extract_venue_id(card),
        "name": markup.first_text(card, *title_selectors),
        **_extract_type_and_badges(card),
    }


def _extract_type_and_badges(card: Column) -> dict[str, Column]:
    badges = {
        f"is_{name}": is_true(markup.get_attribute(card, f"data-{name}") == "1")
        for name in ("top", "new", "partner")
    }
    return {"type": markup.get_attribute(card, "data-type"), **badges}


def _extract_signed_coordinates(links: Column) -> dict[str, Column]:
    return map_coordinates(first_link_containing(links, MAPS_LINK), signs="+-")


def _extract_venue_id(card: Column) -> Column:
    return markup.get_attribute(card, "data-id")
