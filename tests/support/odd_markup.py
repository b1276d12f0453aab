"""Generate synthetic HTML pages and venue cards with deliberately malformed and misleading markup."""

from __future__ import annotations

import json
from random import Random

from gleanery.settings import SITE_URL

STATES = ("velmora", "new_ostrenna", "são_lume")
CITY_PATHS = (
    *(
        f"north_america/usa/{state}/{city}"
        for state in STATES
        for city in ("port_quillon", "o'dell-upon_tesk", "île_9a")
    ),
    "ossiqua",
)
VENUE_IDS = (*map(str, range(1, 40)), "007", " 7", "x-1")
TEXTS = (
    "Fennel Hut",
    "",
    " \n\t&nbsp;",
    "\u2003Süß &amp; Sauer\u00a0",
    "<b>Unclosed Grill",
    "Two <small>(new)</small> Nodes",
    "A<!-- note --> B<br/> C",
    "&lt;i&gt;Tag&lt;/i&gt; &amp;amp; D&apos;Or &#x1F331;&#233;",
    "1 < 2 > 0",
    "素食 🌱\nsecond line",
)
RATINGS = (
    "4.8",
    "4,5",
    "9.95",
    "9.94",
    "10.0",
    "4.75",
    "3.",
    "Not rated yet",
    "",
    "<i class='star'></i> 2.25 stars",
)
COUNTS = ("(12)", "(1,450)", "3 reviews", "", "(99999999999)", "( 4 )", "(<b>7</b>)")
PRICES = ("$", "$$", " $$$ ", "$$$$", "$$$$$", "", "€€")
MAP_LINKS = (
    "?q=44.5,-118.25",
    "?hl=en&amp;q=0,1",
    "/place/@3.5,-4.,17z",
    "?q=+1.5,+2",
    "?q=-118.2,44.5",
    "?faq=1,2",
    "",
)
DECOYS = (
    '<!-- <div class="venue-list-item card-listing" data-id="9">draft</div> -->',
    """<script>var slot = '<div class="venue-list-item card-listing" data-id="9"></div>';</script>""",
    """<p title='<div class="venue-list-item card-listing" data-id="9">'>advert</p>""",
    '<div class="venue-list-item-ad"><a href="tel:0">Advertise</a></div>',
    "</span>",
    "\n",
)


class EdgeCaseMarkupGenerator(Random):
    """Seeded random generator of edge-case HTML."""

    def some(self, *fragments: str, share: float = 0.8) -> str:
        return "".join(fragment for fragment in fragments if self.random() < share)

    def tag(self, tag_name: str, content: str, **attributes: str | None) -> str:
        quote = self.choice('""\'')
        separator = self.choice((" ", " ", "\n  "))
        attribute_pairs = [
            f"{key.strip('_').replace('_', '-')}={quote}{value.replace(quote, f'&#{ord(quote)};')}{quote}"
            for key, value in attributes.items()
            if value is not None
        ]
        self.shuffle(attribute_pairs)
        tag_name = tag_name.upper() if self.random() < 0.05 else tag_name
        return f"<{separator.join([tag_name, *attribute_pairs])}>{content}</{tag_name}>"

    def card(
        self, tag_name: str, classes: str, content: str, include_id: bool = True
    ) -> str:
        return self.tag(
            tag_name,
            content,
            class_=classes,
            data_id_group="5",
            data_id=self.choice((*VENUE_IDS, "", None)) if include_id else None,
            data_type=self.choice(
                (
                    "vegan",
                    "vegan",
                    "vegetarian",
                    "veg-options",
                    "veg-friendly",
                    "Vegan",
                    "",
                    None,
                )
            ),
            data_top=self.choice(("1", "0", "true", None)),
            data_partner=self.choice(("1", "", None)),
        )

    def links(self) -> str:
        return self.some(
            self.tag(
                "a",
                "Call",
                href=self.choice(("tel:+1-555-0100", "tel: 555 ", "tel:", "hotel:1")),
            ),
            self.tag("link", "", href="https://maps.example/maps?q=9,9"),
            self.tag(
                "a", "Map", href=f"https://maps.example/maps{self.choice(MAP_LINKS)}"
            ),
        )

    def listing_card(self) -> str:
        def make_field(
            tag_name: str,
            class_suffix: str,
            short_classes: str,
            values: tuple[str, ...],
        ) -> str:
            classes = self.some(
                f"venue-list-item-{class_suffix} ", short_classes, share=0.9
            )
            return self.tag(tag_name, self.choice(values), class_=classes)

        link = self.tag(
            "a",
            self.choice(TEXTS),
            class_="venue-list-item-name-link",
            href="/reviews/hut-1?a=1&amp;b=2",
        )
        analytics_label = self.choice(
            ("listing-card-title",) * 5 + ("listing-card-title-2",)
        )
        body = self.some(
            self.tag(
                "h3",
                link,
                class_="venue-list-item-name venue-name",
                data_analytics=analytics_label,
            ),
            make_field("div", "rating", "venue-rating", RATINGS),
            make_field("span", "review-count", "review-count", COUNTS),
            make_field("div", "address", "venue-address", TEXTS),
            self.tag(
                "div",
                make_field("span", "cuisine", "cuisine-tag", TEXTS) * 2,
                class_="venue-cuisine",
            ),
            make_field("span", "price", "price-range venue-price", PRICES),
            make_field(
                "span", "phone", "venue-phone venue-distance venue-hours-text", TEXTS
            ),
            self.tag(
                "div",
                make_field("span", "feature", "venue-feature feature-tag", TEXTS),
                class_="venue-features",
            ),
            make_field("span", "feature", "venue-feature feature-tag", TEXTS),
            self.tag(
                "a",
                "Site",
                class_="venue-list-item-website venue-website",
                href=self.choice(("/a>b", "", None)),
            ),
        )
        for _ in range(self.choice((0, 1, 1, 12))):
            body = self.tag("div", body)
        classes = self.choice(
            ("venue-list-item card-listing",) * 8
            + ("card-listing\tvenue-list-item x", "venue-list-item")
        )
        return self.card(
            self.choice(("div",) * 20 + ("li",)), classes, body + self.links()
        )

    def listing(self, num_cards: int) -> str:
        return "<p>Results</p>" + "".join(
            self.choice(DECOYS) + self.listing_card() for _ in range(num_cards)
        )

    def city_card(self, tag_name: str, classes: str, include_id: bool) -> str:
        link = self.tag(
            "a",
            self.choice(TEXTS),
            href=self.choice((f"/reviews/hut-{self.randrange(9)}#menu", "/top", None)),
        )
        icon_classes = (
            self.choice(("text-yellow-500", "text-gray-300"))
            for _ in range(self.randrange(9))
        )
        colour_classes = self.some(
            " text-yellow-500", " text-red-500", " text-green-500", share=0.4
        )
        body = self.some(
            self.tag(
                self.choice(("h4", "div")),
                link,
                class_=self.choice(("venue-list-item-name", None)),
            ),
            self.tag("h4", self.choice(TEXTS), data_analytics="listing-card-title"),
            self.choice(
                (
                    '<img class="card-listing-image" src="/5/a.jpg?w=1&amp;h=2">',
                    "<img class=card-listing-image>",
                )
            ),
            self.tag("div", self.choice(TEXTS), class_="category-label"),
            self.tag(
                "span",
                self.choice(RATINGS),
                class_="my-rating-stars",
                title=self.choice(("3.5 stars", "", None)),
            ),
            self.tag(
                "div",
                self.tag("div", self.choice(RATINGS), class_="mr-1")
                + self.tag("div", self.choice(COUNTS)),
            ),
            self.tag(
                "div",
                self.choice(("Thai, ,Raw&nbsp;,", "", "Thai")),
                class_="line-clamp-2",
            ),
            self.tag("div", "Hours", class_=f"venue-hours-text{colour_classes}"),
            self.tag(
                "span",
                "".join(
                    f'<svg class="price-range-item {icon}"/>' for icon in icon_classes
                ),
                class_="price-range",
            ),
            self.tag(
                "p",
                self.choice(TEXTS),
                class_=self.choice(("line-clamp-3", "venue-item-note")),
            ),
            self.tag(
                self.choice(("span", "p")),
                self.choice(TEXTS),
                class_=self.choice(("venue-list-item-address", "address")),
            ),
        )
        return self.card(tag_name, classes, body + self.links(), include_id)

    def page(self, body: str, head: str = "") -> str | None:
        title = self.choice(
            ("<title> Caf&eacute; list&hellip; </title>", "<title></title>", "")
        )
        body_tag = self.choice(
            ("<body>", "<body class='city wide'>", '<BODY class="">')
        )
        html = f"<!DOCTYPE html><html><head>{title}{head}</head>{body_tag}{body}</body></html>"
        return self.choice(
            (html,) * 12
            + (
                html.removesuffix("</body></html>"),
                None,
                "",
                "<p>Solve the captcha.</p>",
            )
        )

    def city_page(self) -> str | None:
        tag_name, classes, include_id = self.choice(
            (
                ("div", "venue-list-item card-listing", True),
                ("div", "venue-list-item card-listing", True),
                ("div", "venue-list-item", True),
                ("article", "card-listing", True),
                ("section", "entry", True),
                ("div", "venue-card", False),
                ("div", "Wide restaurant-item", False),
            )
        )
        cards = "".join(
            self.choice(DECOYS) + self.city_card(tag_name, classes, include_id)
            for _ in range(self.randrange(5))
        )
        breadcrumbs = "".join(
            self.tag("li", "x", data_path=self.choice(("a/b", "", None)))
            for _ in range(self.randrange(3))
        )
        items = [
            {"@type": "ListItem", "position": 2, "url": "/a"},
            {"@type": ["A"], "position": "3"},
            {"position": 1.0},
            5,
        ]
        payloads = (
            {"itemListElement": items},
            {"itemListElement": []},
            {"itemListElement": 1, "url": "/b"},
            items,
            {},
        )
        json_ld = json.dumps(self.choice(payloads))
        head = self.some(
            "<!-- <script>var path = 'north_america/hidden';</script> -->",
            '<script>track("north_america/ignored");</script>',
            "<script>var zone = 'north_america', path = 'north_america/second';</script>",
            "<SCRIPT>load({PATH: '/north_america/usa/a/'});</SCRIPT>",
            *(
                self.tag("script", text, type="application/ld+json")
                for text in (json_ld[:-1], json_ld, json_ld + "}")
            ),
            share=0.5,
        )
        nearby_link = self.tag(
            "a",
            "Near",
            href=f"{self.choice(('', SITE_URL))}/{self.choice(CITY_PATHS)}/",
        )
        return self.page(
            self.tag("ol", breadcrumbs, class_="breadcrumb") + cards + nearby_link, head
        )

    def index_page(self) -> str | None:
        link_paths = (
            *(f"north_america/usa/{state}" for state in (*STATES[:2], "x/y/z")),
            *CITY_PATHS,
        )
        labels = (
            "{} (12)",
            "{}&nbsp;(7) new",
            "\n {} <span>(0012)</span>",
            "{} (Old) (3)",
            "{} (1,450)",
            "{}",
            "(5)",
        )
        links = (
            self.tag(
                "a",
                self.choice(labels).format(
                    self.choice(
                        ("Port Quillon", "São &quot;Lume&quot;, Upper", "Two\nlines")
                    )
                ),
                href=f"/{self.choice(link_paths)}{self.choice(('/', '/', '/', '', '/?page=2'))}",
            )
            for _ in range(25)
        )
        return self.page("".join(links))

    def venue_page(self) -> str | None:
        url_keywords = (
            "hut",
            "facebook/order",
            "Instagram",
            "instagram",
            "twitter",
            "delivery",
            "booking",
            "directory.example",
        )
        links = (
            self.tag("a", "Visit", href=f"https://{keyword}/?a&amp;b")
            for keyword in self.sample(url_keywords, 4)
        )
        day_labels = ("Monday", "MONDAY", " sunday ", "Holidays", "", "Mondays")
        hours = ("9&ndash;5", "", "17:30-1:00")
        hours_rows = (
            self.tag(
                "tr",
                self.some(
                    self.tag("th", self.choice(day_labels)),
                    self.tag("td", self.choice(hours)),
                ),
            )
            for _ in range(self.randrange(6))
        )
        prices = ("$9", "$9.00", "12.345", "Market price", "$123456789", "7.")
        menu_items = (
            self.tag(
                "div",
                self.some(
                    self.tag(
                        "span",
                        self.choice(("Soup", "soup", "Wrap", "Stew", "")),
                        class_="dish-name",
                    ),
                    self.tag(
                        "span",
                        self.choice(prices),
                        class_=self.choice(("price", "menu-price")),
                    ),
                ),
                class_=self.choice(("menu-item", "dish-item", "menu-item dish-item")),
            )
            for _ in range(self.randrange(5))
        )
        amenities = self.tag(
            "ul", self.tag("li", self.choice(TEXTS)) * 2, class_="features"
        )
        note_classes = (
            "accessibility-info",
            "parking-info",
            "special-hours",
            "owner-info",
            "owner-response",
            "review",
        )
        gallery_class = self.choice(("photo-gallery", "menu-images", "user-photos"))
        return self.page(
            self.some(
                self.tag("h1", self.choice(TEXTS)),
                *links,
                self.tag(
                    "table",
                    "".join(hours_rows),
                    class_=self.choice(("hours-table", "operating-hours")),
                ),
                self.tag(
                    "div",
                    amenities + "<ol><li>Patio</li></ol>",
                    class_=self.choice(("amenities", "other")),
                ),
                *(
                    self.tag("div", self.choice(TEXTS), class_=note_class)
                    for note_class in note_classes
                ),
                self.tag(
                    "div", "<img src='/1.jpg'><img alt='none'>", class_=gallery_class
                ),
                *menu_items,
            )
        )
