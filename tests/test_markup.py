"""Test regex-based element selection against a reference HTML parser and handwritten cases."""

import time
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.functions import markup
from tests.support.dom import parse
from tests.support.frames import evaluate

SELECTORS = (
    "div",
    "div.a",
    ".a.b",
    "span, p.b",
    "[data-x]",
    "[data-x=1]",
    "[class*=a-]",
    ".a span",
    "div .b, p a",
)


def random_tree(rng, depth):
    """Generate random HTML with misleading attributes, comments and scripts, and missing or misplaced end tags."""
    if depth == 0 or rng.random() < 0.2:
        leaves = (
            " x ",
            "&amp;&nbsp;",
            "é\n",
            "<br>",
            "<img class='a'/>",
            "<span class=a />",
            "<!-- <div class='a'> -->",
        )
        entities = (
            "&dollar;4&period;5",
            "&amp &nbsp&#39",
            "Joe&#146;s",
            '&star;"&amp;lt;',
            "&nosuch;",
        )
        return rng.choice(
            (
                *leaves,
                *entities,
                "<script>'</div><p class=b>'</script>",
                "1 < 2",
                "&lt;p&gt;",
                "y",
                "z\u00a0",
            )
        )
    tag = rng.choice(("div", "div", "DIV", "span", "p", "a", "divx"))
    attributes = (
        'class="a"',
        "class='b a'",
        'CLASS="a-b"',
        "class=b",
        'data-x="1"',
        "data-x",
        'data-x-y="1"',
    )
    edge_case_attributes = (
        """title='class="a" >'""",
        'alt="</div>"',
        'alt="x class="',
        'class="&#97;&#32;b"',
        "data-x=&#x31;",
    )
    start_tag = " ".join(
        [tag, *rng.sample(attributes + edge_case_attributes, rng.randrange(3))]
    )
    end_tag = rng.choice([f"</{tag}>"] * 7 + ["", "</div>", f"</span></{tag}>"])
    return f"<{start_tag}>{''.join(random_tree(rng, depth - 1) for _ in range(rng.randrange(4)))}{end_tag}"


def texts(spark, html, selector):
    return evaluate(
        spark, lambda value: markup.texts(markup.document(value), selector), [html]
    )[0]


@pytest.mark.parametrize("selector", SELECTORS)
def test_selection_matches_reference_parser(spark, selector):
    def extract(html):
        page = markup.document(html)
        return F.struct(
            markup.texts(page, selector).alias("texts"),
            markup.text_content(markup.first(page, selector)).alias("first"),
            markup.get_attribute(markup.first(page, selector), "class").alias("class"),
            markup.count(page, selector).alias("count"),
            markup.has(page, selector).alias("has"),
        )

    rng = Random(7)
    pages = [random_tree(rng, 6) for _ in range(300)]
    for html, actual in zip(pages, evaluate(spark, extract, pages), strict=True):
        elements = parse(html).select(selector)
        assert actual == {
            "texts": [element.text for element in elements],
            "first": elements[0].content if elements else None,
            "class": elements[0].attributes.get("class") if elements else None,
            "count": len(elements),
            "has": bool(elements),
        }, html


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 300])
def test_end_tags_are_matched_at_any_nesting_depth(spark, depth):
    nested = "<div>(" * depth + "<div />" + ")</div>" * depth
    card = f'<div class="card">{nested}{nested}end</div>'
    expected = ("(" * depth + ")" * depth) * 2 + "end"
    assert texts(spark, f"<div>{card}{card}outside</div>", ".card") == [
        expected,
        expected,
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div><p class=x>open <b>bold</b><br>on</div><div>next</div>", ["openboldon"]),
        ("<p class=x><b>unclosed</p>after", ["unclosed"]),
        ("<div class=x><div><div>in</div></div>cut<a href='/y", ["incut"]),
        (
            "<p class=x>stray</b>end</p><br class=x>void</br><p class=x />closed</p>",
            ["strayend", "", ""],
        ),
        ("<a class=x href=/a/>link</a>", ["link"]),
        ("<p class=x>a<!-- never closed <p class=x>b</p>", ["a"]),
        ("<p class=x>a</p><style>p > b {}<p class=x>b</p>", ["a"]),
        ("<p class=x>a &#99999999; &amp; b</p>", ["a \ufffd & b"]),
        ("", []),
        ("<li><div class=x>one</li><li>two</li></div>", ["one"]),
        (
            "<div><p class=x>a"
            + "<span>" * 40
            + "b"
            + "</span>" * 40
            + "TAIL</div>out",
            ["abTAIL"],
        ),
        (
            "<p class=x>&dollar;4&period;5&star; &amp &#39 Joe&#146;s&nbsp</p>",
            ["$4.5☆ & ' Joe’s"],
        ),
        ("<title class=x>a <b>&amp;</title>", ["a <b>&"]),
    ],
)
def test_malformed_markup_is_parsed_leniently(spark, html, expected):
    assert texts(spark, html, ".x") == expected


def test_attributes_are_decoded_before_matching(spark):
    html = '<a href="&#x2F;reviews&#x2F;hut-1?a=1&copy=2&amp;b=">Hut</a>'
    assert texts(spark, html, 'a[href*="/reviews/"]') == ["Hut"]
    assert evaluate(
        spark, lambda value: markup.hrefs(markup.document(value)), [html]
    ) == [["/reviews/hut-1?a=1&copy=2&b="]]


@pytest.mark.parametrize(
    "wrapper", ["<li>{}</li>", "{}"], ids=["closed by the parent", "never closed"]
)
def test_parsing_unclosed_cards_scales_near_linearly(spark, wrapper):
    def extract(html):
        page = markup.document(html)
        return F.array(
            F.size(markup.texts(page, ".x .name")),
            F.length(markup.first_text(page, "div.x")),
        )

    def measure_parse_time(num_cards):
        start_time = time.perf_counter()
        html = (
            wrapper.format(f"<div class=x><div class=name>{'<b>word</b> ' * 60}</div>")
            * num_cards
        )
        assert evaluate(spark, extract, [html])[0][0] == num_cards
        return time.perf_counter() - start_time

    measure_parse_time(500)
    assert measure_parse_time(4_000) < 20 * measure_parse_time(500)


def test_large_page_is_not_truncated(spark):
    items = "".join(
        f"<li class='item'><b>{number}</b></li><!-- -->" for number in range(50_000)
    )
    assert texts(spark, f"<ul class=all>{items}</ul>", ".all .item") == list(
        map(str, range(50_000))
    )


def test_long_unicode_text_and_attributes_are_not_truncated(spark):
    text = "a🌱 " * 100_000 + "z"
    html = f"<!--{text}--><script>{text}</script><p title='{text}' class='{text} x'>{text}</p>"
    assert texts(spark, html, "p.x") == [text]


def test_distinguishes_missing_from_empty_values(spark):
    def extract(html):
        link = markup.first(markup.document(html), "a")
        return F.array(markup.text(link), markup.get_attribute(link, "href"))

    pages = [None, "<p></p>", "<a></a>", "<a href>null</a>", "<a href='?a&amp;b'> </a>"]
    assert evaluate(spark, extract, pages) == [
        [None, None],
        [None, None],
        ["", None],
        ["null", ""],
        ["", "?a&b"],
    ]


def test_script_and_raw_content_extraction_skips_comments(spark):
    html = "<!--<body><script>a</script>--><style>b</style><body x='>'><script type=j>'</body>'</script>&amp;</body>c"
    scripts = evaluate(
        spark, lambda value: markup.extract_scripts(markup.document(value)), [html]
    )
    assert scripts == [[{"type": "j", "content": "'</body>'"}]]
    assert evaluate(
        spark, lambda value: markup.extract_raw_content(value, "body"), [html, "<p>"]
    ) == [
        "<script type=j>'</body>'</script>&amp;",
        None,
    ]


@pytest.mark.parametrize("selector", ["ul > li", "a:hover", "#main", ""])
def test_rejects_unsupported_selectors(spark, selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        markup.select("page", selector)
