"""Synthetic training pages for when no labelled data is available: filler text in randomly generated site layouts.

A site marks its components with semantic tags, descriptive class names, both or neither, so the tree model
also has to learn from structure alone. The features ignore the meaning of the text, so filler is sufficient.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

from gleanery.llm.main_text.features import NAME_TOKENS

_SYLLABLES = "ka lo mi ren tas u vi ne sol a dri em".split()
_FILLER_WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "ste")
]
_NEUTRAL_NAMES = "box block col container grid inner item layout page panel row section wrap wrapper".split()
_ALL_NAMES = " ".join(NAME_TOKENS.values()).split()
_WRAPPER_NAMES = [
    "has-sidebar",
    "content-area",
    "site-content",
    "main-wrap",
    "with-nav",
    *_NEUTRAL_NAMES,
]


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text. The output is deterministic for a given seed."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.main_text)


class _SyntheticSite(random.Random):
    """Page generator for one synthetic site with randomly chosen markup conventions."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.semantic, self.telling = self.choice([0, 0, 0.6, 1, 1]), self.choice(
            [0, 0, 0.5, 0.9, 1]
        )
        self.other_names = self.choice([0, 0.5, 1, 1])
        outer_attr, inner_attr = (
            self.maybe(
                self.other_names, lambda: f" class={self.choice(_NEUTRAL_NAMES)}"
            )
            for _ in "ab"
        )
        content = self.choice(
            [
                f"<div{inner_attr}>{{}}</div>",
                "<p>{}</p>",
                f"<div{inner_attr}><p>{{}}</p></div>",
            ]
        )
        self.paragraph_box = f"<div{outer_attr}>{content}</div>"
        self.main_text: list[str] = []

    def page(self) -> str:
        # A missing article is only detectable when all other components have descriptive names.
        content = "" if self.telling == 1 and self.chance(0.3) else self.article()
        content = (
            self.maybe(0.15, self.links)
            + self.maybe(0.2, self.choice([self.advert, self.notice]))
            + content
        )
        content += (
            self.maybe(0.25, self.teasers)
            + self.maybe(0.15, self.advert)
            + self.maybe(0.45, self.comments)
        )
        if self.chance(0.5):
            content = self.box("main", "content")(content)
        columns = [
            self.maybe(0.1, self.links),
            content,
            self.maybe(0.55, self.sidebar),
        ][:: self.choice([1, 1, -1])]
        top = [
            self.maybe(0.6, self.masthead),
            self.maybe(0.6, self.links),
            self.maybe(0.3, self.advert),
        ]
        bottom = [
            self.maybe(0.1, self.comments),
            self.maybe(0.15, self.form),
            self.maybe(0.85, self.footer),
        ]
        if self.chance(0.15):
            rows = (
                [[part] for part in top if part]
                + [columns]
                + [[part] for part in bottom if part]
            )
            rows = [
                [self.choice([cell, self.unboxed(cell)]) for cell in row]
                for row in rows
            ]
            parts = [
                "<table>"
                + "".join("<tr><td>" + "<td>".join(row) for row in rows)
                + "</table>"
            ]
        else:
            parts = [*top, self.wrapped("".join(columns)), *bottom]
        parts.insert(self.randint(0, len(parts)), self.maybe(0.4, self.notice))
        return f"<html><body>{self.wrapped(''.join(parts))}</body></html>"

    def article(self) -> str:
        headline = self.maybe(
            0.75,
            lambda: self.kept(
                self.choice(["h1", "h1", "h1", "h2"]), self.randint(1, 12)
            ),
        )
        header = headline + self.maybe(0.2, self.byline)
        if self.chance(0.2):
            header = self.box("header", "content", "-header")(header)

        tag = self.choice(["p"] * 7 + ["div", "br", "boxed"])
        max_paragraphs = self.choice([1, 2, 4, 4, 8, 16])
        if self.chance(0.15):
            wrap_section = self.box("section", "content")
            body = self.repeat(
                2,
                4,
                lambda: wrap_section(self.prose(tag, 1 + max_paragraphs // 3))
                + self.maybe(0.2, self.advert),
            )
        elif self.chance(0.2):
            body = self.maybe(0.6, lambda: self.prose(tag, 3)) + self.chapters(
                tag, 1 + max_paragraphs // 3
            )
        else:
            body = self.prose(tag, max_paragraphs)
        if self.chance(0.35):
            body = self.box("div", "content")(body)
        html = (
            header + body + self.maybe(0.15, self.links) + self.maybe(0.1, self.footer)
        )
        html += self.maybe(0.1, self.comments)
        return self.box("article", "content")(html) if self.chance(0.93) else html

    def chapters(self, tag: str, max_paragraphs: int) -> str:
        """Generate article sections, each with a class or a slug id. Slugs may contain any word, even a role token."""
        section_tag = self.choice(["section", "section", "div"])
        has_classes = self.semantic and self.chance(0.5)

        def render_section() -> str:
            if has_classes:
                content = (
                    self.subheading()
                    + self.choice(
                        [self.bullets, lambda: self.prose(tag, max_paragraphs)]
                    )()
                )
                return (
                    f"<section class={self.choice(_FILLER_WORDS)}>{content}</section>"
                )
            words = [
                self.choice(self.choice([_FILLER_WORDS, _ALL_NAMES])),
                self.choice(_FILLER_WORDS),
            ][:: self.choice([1, -1])]
            return f"<{section_tag} id={'-'.join(words)}>{self.subheading()}{self.prose(tag, max_paragraphs)}</{section_tag}>"

        return self.repeat(1, 4, render_section)

    def subheading(self) -> str:
        return self.kept(
            self.choice(["h2", "h3"]),
            self.randint(1, 8),
            self.choice(["", "", "", "#part", "/"]),
        )

    def prose(self, tag: str, max_paragraphs: int) -> str:
        inset_renderers = [
            self.subheading,
            self.subheading,
            lambda: self.kept(tag, self.length(10), link="/"),
            lambda: f"<details>{self.kept('summary', self.length(5))}{self.kept('p', self.length(25))}</details>",
            lambda: f"<dl>{self.repeat(1, 3, lambda: self.kept('dt', 3) + self.kept('dd', self.length(15)))}</dl>",
            lambda: self.kept(self.choice(["blockquote", "pre"]), self.length(25)),
            lambda: f"<blockquote>{self.kept('p', self.length(25))}</blockquote>",
            lambda: f"<figure><img src=a.png>{self.kept('figcaption', self.length(8))}</figure>",
            lambda: f"<div class={self.choice(NAME_TOKENS['boxed'].split())}>{self.kept('p', self.length(25))}</div>",
            self.bullets,
            self.data_table,
        ]
        boilerplate_renderers = [
            self.advert,
            self.advert,
            self.links,
            self.form,
            self.teasers,
            self.byline,
        ]

        def render_paragraph() -> str:
            blocks = self.maybe(0.3, self.choice(inset_renderers)) + self.kept(
                tag, self.length(30)
            )
            return blocks + self.maybe(0.07, self.choice(boilerplate_renderers))

        # A single div-wrapped paragraph would be indistinguishable from an advert.
        min_paragraphs = 2 if tag == "boxed" else 1
        return self.repeat(
            min_paragraphs, max(min_paragraphs, max_paragraphs), render_paragraph
        ) + self.maybe(0.2, self.choice(inset_renderers))

    def bullets(self) -> str:
        return f"<ul>{self.repeat(1, 5, lambda: self.kept('li', self.length(8)))}</ul>"

    def data_table(self) -> str:
        rows = self.repeat(
            1, 3, lambda: "<tr>" + self.kept("td", 2) + self.kept("td", self.length(3))
        )
        return f"<table>{rows}</table>"

    def kept(self, tag: str, num_words: int, link: str = "") -> str:
        """Generate and record a main text block, with random links and emphasis or entirely linked to ``link``."""
        words = self.choices(_FILLER_WORDS, k=num_words)
        self.main_text.append(" ".join(words))
        for _ in range(
            self.choice([0, 0, 0, 1, 3]) if num_words > 2 and not link else 0
        ):
            index = self.randrange(num_words)
            words[index] = self.choice(["<a href=/>{}</a>", "<em>{}</em>"]).format(
                words[index]
            )
        content = f"<a href={link}>{' '.join(words)}</a>" if link else " ".join(words)
        return (
            {"br": "{}<br>", "boxed": self.paragraph_box}
            .get(tag, f"<{tag}>{{}}</{tag}>")
            .format(content)
        )

    def masthead(self) -> str:
        title_template = self.choice(
            [
                "<h1><a href=/>{}</a></h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
                "<h1>{}</h1>",
            ]
        )
        extras = (
            self.maybe(0.35, lambda: self.blurb(7))
            + self.maybe(0.6, self.links)
            + self.maybe(0.2, self.form)
        )
        return self.box("header", "frame")(
            title_template.format(self.words(2)) + extras
        )

    def footer(self) -> str:
        return self.box("footer", "frame")(
            self.maybe(0.4, self.links) + self.repeat(1, 2, lambda: self.blurb(14))
        )

    def sidebar(self) -> str:
        wrap_widget = self.box("section", "side") if self.chance(0.5) else str
        renderers = [self.links, self.teasers, self.advert, self.form]
        renderers += [lambda: self.repeat(1, 3, lambda: self.blurb(30))] * 2
        return self.box("aside", "side")(
            self.repeat(
                1,
                3,
                lambda: wrap_widget(
                    self.maybe(0.5, self.caption) + self.choice(renderers)()
                ),
            )
        )

    def comments(self) -> str:
        tag = self.choice(["article", "div", "div"])
        wrap_comment = (
            self.box(tag, "comment") if self.chance(0.75) else "<li>{}</li>".format
        )
        wrap_comment = str if self.telling == 1 and self.chance(0.3) else wrap_comment
        author = self.choice(
            ["<div>{}</div>", "<b>{}</b>", "<p><a href=/>{}</a></p>", "<h4>{}</h4>", ""]
        )
        reply = self.maybe(0.4, lambda: self.link(1))
        thread = self.repeat(
            1,
            7,
            lambda: wrap_comment(
                f"{author.format(self.words(2))}<p>{self.words(25)}</p>{reply}"
            ),
        )
        thread = f"<ol>{thread}</ol>" if thread.startswith("<li>") else thread
        return self.box("section", "comment")(
            self.maybe(0.6, self.caption) + thread + self.maybe(0.3, self.form)
        )

    def teasers(self) -> str:
        wrap_teaser = self.box(self.choice(["article", "div"]), "side")
        has_blurb = self.chance(0.6)
        title_template = self.choice(["<h3>{}</h3>", "<p>{}</p>", "{} "])
        items = self.repeat(
            2,
            4,
            lambda: wrap_teaser(
                title_template.format(self.link(6)) + has_blurb * self.blurb(16)
            ),
        )
        return self.box(self.choice(["aside", "section"]), "side")(
            self.maybe(0.6, self.caption) + items
        )

    def links(self) -> str:
        list_template, item_template = self.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3
            + [("{}", "{} | "), ("<p>{}</p>", "{} ")]
        )
        median_words = self.choice([1, 1, 5])
        return self.box("nav", "menu")(
            list_template.format(
                self.repeat(2, 7, lambda: item_template.format(self.link(median_words)))
            )
        )

    def advert(self) -> str:
        return self.box(
            self.choice(["aside", "div", "div"]), "advert", always_named=True
        )(self.blurb(12))

    def notice(self) -> str:
        return self.box("div", "notice")(
            self.blurb(22) + self.maybe(0.5, lambda: "<button>OK</button>")
        )

    def byline(self) -> str:
        return self.box("div", "extra", always_named=True)(
            f"{self.words(1)} {self.link(2)}"
        )

    def form(self) -> str:
        return f"<form>{self.maybe(0.6, lambda: self.blurb(12))}<label>{self.words(2)}</label><input></form>"

    def caption(self) -> str:
        return self.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<div>{}</div>"]).format(
            self.words(2)
        )

    def blurb(self, median_words: int) -> str:
        return self.choice(["<p>{}</p>", "<p>{}</p>", "{}"]).format(
            self.words(median_words) + self.maybe(0.3, lambda: self.link(2))
        )

    def link(self, median_words: int) -> str:
        return f"<a href=/>{self.words(median_words)}</a>"

    def wrapped(self, html: str) -> str:
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            class_attr = self.maybe(
                max(self.telling, self.other_names),
                lambda: f" class={self.choice(_WRAPPER_NAMES)}",
            )
            html = (
                f"<form>{html}</form>"
                if self.chance(0.02)
                else f"<div{class_attr}>{html}</div>"
            )
        return html

    def unboxed(self, html: str) -> str:
        """Strip the outer tag of a single-element fragment, since a table cell may contain the content directly."""
        match = re.fullmatch(r"<(\w+)[^>]*>((?:(?!</?\1\b).)*)</\1>", html)
        return match[2] if match else html

    def box(
        self, tag: str, role: str, suffix: str = "", always_named: bool = False
    ) -> Callable[[str], str]:
        """Return a function that wraps content in a container for ``role``, using the same markup on every call."""
        tag = tag if self.chance(self.semantic) else "div"
        class_attr = ""
        if self.chance(self.telling) or (always_named and self.chance(0.4)):
            class_attr = f" class={self.choice(NAME_TOKENS[role].split())}{suffix}"
        elif always_named or self.chance(self.other_names):
            class_attr = (
                f" class={self.choice(_NEUTRAL_NAMES)}-{self.choice(_FILLER_WORDS)}"
            )
        return f"<{tag}{class_attr}>{{}}</{tag}>".format

    def words(self, median_words: int) -> str:
        """Generate boilerplate text, capitalised so that it never equals a main text block."""
        return " ".join(
            self.choices(_FILLER_WORDS, k=self.length(median_words, 0.6))
        ).capitalize()

    def length(self, median: int, sigma: float = 1.1) -> int:
        return max(1, round(median * self.lognormvariate(0, sigma)))

    def repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.randint(min_count, max_count)))

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random() < probability
