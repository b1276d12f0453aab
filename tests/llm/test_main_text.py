"""Tests for main text extraction: held-out accuracy, hand-written synthetic pages, and decoding vs. brute force."""

import html
import re
import time
from itertools import product
from random import Random

import numpy as np
import pytest

from gleanery.errors import JobError
from gleanery.llm import queries
from gleanery.llm.main_text import boosting, features
from gleanery.llm.main_text.dom import Forest
from gleanery.llm.main_text.extraction import (
    generate_synthetic_pages,
    decode,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from gleanery.llm.main_text.layouts import labelled_page
from tests.llm.support import documents, prose, collect_sorted_tuples

MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"
# In these layouts, {main} is a placeholder for an article block and {other} for a boilerplate paragraph.
LAYOUTS = [
    "<header><h1><a href=/>Daily</a></h1><nav>{menu}</nav></header><div class='cookie-bar'><p>{other}</p></div><main>"
    "<article><h1>{title}</h1><p>{main}</p><div class='ad-slot'>{other}</div><h2>{title}</h2><p>{main}</p><ul>"
    "<li>{title}<li>{title}</ul></article><section id=comments><h2>Comments</h2><article><p>{other}</p></article>"
    "<article><p>{other}</p></article></section></main><aside><p>{other}</p><p>{other}</p></aside><footer>"
    "<p>{other}</p></footer>",
    "<div id=top>{menu}</div><div class='wrap has-sidebar'><div class=postBody><h1>{title}</h1><p>{main}<p>{main}"
    "<blockquote><p>{main}</p></blockquote></div><div class=sidebar><p>{other}</p>{menu}</div></div>"
    "<div class=commentList><div><b>kim</b><p>{other}</p></div><div><b>lou</b><p>{other}</p></div></div>"
    "<div id=footer>{other}</div>",
    "<div class=x1>{menu}</div><div class=k7><div class=q><h1>{title}</h1><div>{main}</div><div>{main}</div>"
    "<div>{main}</div></div><div class=z><h3>More</h3>{menu}<p>{other}</p></div></div><div class=w><h3>Replies</h3>"
    "<div class=r><a href=/u>kim</a><p>{other}</p></div><div class=r><a href=/u>lou</a><p>{other}</p></div></div>"
    "<div class=f>&copy; Daily</div>",
    "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{main}<br><br>{main}<br><br>{main}<tr>"
    "<td colspan=2>&copy; Daily</table>",
    "<nav>{menu}</nav><article><h1>{title}</h1><p>{main}</p><aside><p>{other}</p></aside><form><p>{other}</p>"
    "<input></form><p>{main}</p><footer>{other}</footer><div class=comments><p>{other}</p><p>{other}</p>"
    "<p>{other}</p></div></article>",
    "<nav>{menu}</nav><div role=dialog class=consent>{other}</div><aside><p>{other}</p></aside>"
    "<footer>{other}</footer>",
]
# Articles with content that resembles boilerplate.
LAYOUTS += [
    f"<nav>{{menu}}</nav><article><h1>{{title}}</h1>{body}</article><footer>{{other}}</footer>"
    for body in (
        "<p>{main}</p><h2><a href='#s'>{title}</a></h2><p>{main}</p><h2><a href=/s>{title}</a></h2><p>{main}</p>",
        "<p>{main}</p><p><a href=/source>{title}</a></p><p>{main}</p>",
        "<p>{main}</p><section id=related-work><h2>{title}</h2><p>{main}</p></section><section id=social-history>"
        "<h2>{title}</h2><p>{main}</p></section><section id=reader-comments><h2>Yours</h2><p>{other}</p></section>",
        "<div><div>{main}</div></div>" * 3,
        "<div><div><p>{main}</p></div></div>" * 3,
        "<p>{main}</p><details><summary>{title}</summary><p>{main}</p></details><dl><dt>{title}<dd>{main}</dl>",
        "<p>{main}</p><div class=callout><p>{main}</p></div><p>{main}</p>",
        "<p>{main}</p><section class=ingredients><h2>{title}</h2><ul><li>{title}<li>{title}</ul></section>"
        "<section class=method><h2>{title}</h2><ol><li>{main}<li>{main}</ol></section>",
    )
]


@pytest.fixture(scope="module")
def trees(spark):
    return train_extractor(generate_synthetic_pages(spark))


def filled(layout, rng):
    blocks = []

    def fill_placeholder(match):
        text = (
            MENU
            if match[1] == "menu"
            else prose(rng, 5 if match[1] == "title" else rng.randint(15, 70))
        )
        blocks.extend([text] * (match[1] in ("title", "main")))
        return text

    return re.sub(r"\{(\w+)}", fill_placeholder, layout), "\n".join(blocks)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_accuracy_on_hand_written_layouts(trees, layout):
    pages, expected = zip(
        *(filled(LAYOUTS[layout], Random(seed)) for seed in range(40))
    )
    assert np.mean(np.array(predict_main_texts(pages, trees)) == expected) >= 0.95


def test_precision_and_recall_on_held_out_layouts(trees):
    pages, texts = zip(*map(labelled_page, range(10**6, 10**6 + 400)))
    predicted, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(page_texts)
            for line in text.splitlines()
        }
        for page_texts in (predict_main_texts(pages, trees), texts)
    )
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_html_extraction_returns_every_sample_article(spark, sample_dir):
    expected = []
    for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((row.page_id, row.url, text, len(text)))
    assert collect_sorted_tuples(queries.html_extraction(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>e&nbsp;&amp f &#146;&lt;p&gt;",
            ["a bc d", "e & f ’<p>"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p title='>'>1 < 2<br>x<span hidden>no</span><svg/><svg><text>no</text></svg>y</p>cut<a href='",
            ["1 < 2", "xy", "cut"],
        ),
        (
            "<div style='display: none'><p>no</div><template><p>no</template>yes<script>never closed",
            ["yes"],
        ),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        (
            "<p><x-t>On</x-t> day <x-t>one</x-t>.</p><x-box>a <x-t>b</x-t></x-box>c",
            ["On day one.", "a b", "c"],
        ),
    ],
    ids=[
        "inline",
        "raw text",
        "hidden inline",
        "hidden block",
        "huge reference",
        "custom elements",
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert list(filter(None, Forest.of([markup]).texts)) == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<p a='", "</b>", "<!--", "<a b=", "<", "<li><ul>"]
)
def test_malformed_markup_takes_linear_time(trees, unit):
    def measure_cpu_seconds(repeats):
        start_time = time.process_time()
        predict_main_texts([unit * repeats], trees)
        return time.process_time() - start_time

    assert measure_cpu_seconds(16_000) < 24 * measure_cpu_seconds(2_000) + 0.2


def test_decode_finds_highest_scoring_consistent_mask():
    forest = Forest.of(["<div><p>a</p><p>b<br>c</p></div><aside>d</aside>"])
    children = [
        np.flatnonzero((forest.parents == node) & ~forest.is_root)
        for node in range(len(forest.tags))
    ]
    consistent_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=len(forest.tags)))
        if all(
            mask[node] == mask[child_ids].any()
            for node, child_ids in enumerate(children)
            if len(child_ids)
        )
    ]
    for scores in np.random.default_rng(17).normal(size=(200, len(forest.tags))):
        assert (
            decode(forest, scores).tolist()
            == max(consistent_masks, key=lambda mask: scores @ mask).tolist()
        )


def test_subtree_and_sibling_features_match_tree_traversal():
    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    forest = Forest.of(labelled_page(seed)[0] for seed in range(5))
    children = [
        np.flatnonzero((forest.parents == node) & ~forest.is_root)
        for node in range(len(forest.tags))
    ]
    stats = features._PageStats(forest)
    (plain_chars, text_runs, *_, link_density, _, _, _), (siblings, *_) = (
        stats.subtree_features(),
        stats.sibling_features(),
    )
    for node, parent in enumerate(forest.parents):
        texts = [forest.texts[i] for i in get_subtree(node)]
        link_chars = forest.link_chars[get_subtree(node)].sum()
        counts = [
            sum(map(len, texts)) - link_chars,
            sum(map(bool, texts)),
            len(children[parent]),
        ]
        assert [plain_chars[node], text_runs[node], siblings[node]] == pytest.approx(
            2 * np.log2(1 + np.array(counts))
        )
        assert link_density[node] == np.ceil(
            31 * link_chars / max(sum(map(len, texts)), 1)
        )


def test_tree_selects_split_with_highest_gain():
    def compute_gain(left_mask):
        return sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + 3)
            for mask in (left_mask, ~left_mask)
        )

    rng = np.random.default_rng(22)
    for _ in range(20):
        feature_bins, residuals, hessians = (
            rng.integers(0, 6, (4, 50)),
            rng.normal(size=50),
            rng.random(50),
        )
        [([feature], [threshold])] = boosting._grow_tree(
            feature_bins, residuals, hessians, depth=1
        ).levels
        best_gain = max(
            compute_gain(bins <= candidate)
            for bins in feature_bins
            for candidate in range(6)
        )
        assert compute_gain(feature_bins[feature] <= threshold) == pytest.approx(
            best_gain
        )


def test_handles_edge_case_rows_and_very_long_page(spark, trees):
    rng = Random(18)
    blocks = [prose(rng, 30) for _ in range(8_000)]
    long_page = f"<nav>{MENU}</nav><article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article><footer>Bye</footer>"
    page, text = filled(LAYOUTS[0], rng)
    pages_df = documents(
        spark, [(1, None), (2, ""), (3, long_page), (4, page), (4, page), (None, page)]
    )
    extracted_df = extract_main_text(pages_df.withColumn("html", pages_df.text), trees)
    assert extracted_df.columns == [*pages_df.columns, "html"]
    assert collect_sorted_tuples(extracted_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "\n".join(blocks)),
        (4, text),
        (4, text),
        (None, text),
    ]


def test_empty_input_extracts_nothing_and_fails_training(spark, trees):
    assert extract_main_text(generate_synthetic_pages(spark, 0), trees).collect() == []
    with pytest.raises(JobError, match="no labelled pages"):
        train_extractor(generate_synthetic_pages(spark, 0))
