"""DOM node features for the tree model: tag type, attribute tokens, subtree, position and sibling statistics.

All features are language-independent and quantised to integer levels from 0 to 31.
"""

from __future__ import annotations

import re

import numpy as np

from gleanery.llm.main_text.dom import HEADING_TAGS, TEXT, Forest

LEVELS = 32

# Common tokens in class, id and role attributes, grouped by the page component they usually indicate.
NAME_TOKENS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "boxed": "admonition callout code example figure highlight infobox lead note quote summary tip",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tabs tags toolbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header legal masthead top topbar",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promoted promotion sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr login modal newsletter notice popup signup subscribe",
    "extra": "author bio byline meta share sharing social",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses thread",
}
# Generic layout tokens that accompany NAME_TOKENS. An id with a token in neither list may be a heading slug.
PART_TOKENS = (
    "area articles bar block box col container grid inner item items layout left list page panel posts reader readers "
    "right row section site stories user wrap wrapper"
).split()
_KINDS = {
    "text": (TEXT,),
    "paragraph": ("p",),
    "headline": HEADING_TAGS[:1],
    "heading": HEADING_TAGS[1:],
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"),
    "inset": ("blockquote", "pre", "figure", "figcaption", "details", "summary"),
    "article": ("article",),
    "main": ("main",),
    "nav": ("nav", "menu", "dialog"),
    "header": ("header", "hgroup"),
    "footer": ("footer", "address"),
    "aside": ("aside",),
    "form": ("form", "fieldset", "search"),
}
_KIND_OF_TAG = {
    tag: index for index, tags in enumerate(_KINDS.values()) for tag in tags
}
_BIT_OF_TOKEN = {
    token: 1 << index
    for index, tokens in enumerate(NAME_TOKENS.values())
    for token in tokens.split()
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FLOW_KINDS = ("text", "paragraph", "headline", "heading", "list", "inset")
_BOILERPLATE = (
    "nav",
    "footer",
    "aside",
    "form",
    "menu",
    "frame",
    "side",
    "advert",
    "notice",
    "extra",
    "comment",
)


def node_features(forest: Forest) -> np.ndarray:
    """Return the quantised feature matrix, with one row per feature and one column per node."""
    stats = _PageStats(forest)
    flags, parents = stats.flags, forest.parents
    subtree_features = stats.subtree_features()
    sibling_features = stats.sibling_features()
    context_nodes = stats.nodes, stats.holders, parents[stats.holders]
    features = [
        *flags.values(),
        *(forest.above(flag) for name, flag in flags.items() if name != "text"),
        *(
            forest.below(flags[name])
            for name in ("headline", "heading", "article", "main", "content")
        ),
        *(
            forest.below(flags[name])[stats.roots]
            for name in ("headline", "article", "main")
        ),
        forest.above(np.ones(len(parents))),
        *stats.landmark_features(),
        *(
            values[indices]
            for values in subtree_features + sibling_features
            for indices in context_nodes
        ),
    ]
    return np.array(
        [np.clip(values, 0, LEVELS - 1).astype(np.uint8) for values in features]
    )


class _PageStats:
    """Statistics shared by several features. ``holders`` maps flow nodes to their container, others to themselves."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.nodes = np.arange(len(forest.tags))
        self.roots = np.maximum.accumulate(np.where(forest.is_root, self.nodes, 0))
        self.chars = np.fromiter(map(len, forest.texts), np.int64)
        self.plain_chars = self.chars - forest.link_chars

        element_keys = list(zip(forest.tags, forest.names))
        style_ids = {}
        encodings = {
            key: _encode_element(*key, style_ids) for key in dict.fromkeys(element_keys)
        }
        kinds, token_bits, self.styles, is_slug = np.array(
            [encodings[key] for key in element_keys]
        ).T
        self.flags = {name: kinds == index for index, name in enumerate(_KINDS)}
        # An article section may have a slug id such as "related-work", which does not indicate its role.
        self.flags["chapter"] = (is_slug == 1) & (
            self.flags["heading"] | np.roll(self.flags["heading"], -1)
        )
        token_bits = token_bits * ~self.flags["chapter"]
        self.flags |= {
            name: token_bits >> index & 1 == 1 for index, name in enumerate(NAME_TOKENS)
        }
        self.is_clutter = np.any([self.flags[name] for name in _BOILERPLATE], 0)

        is_flow = np.any([self.flags[name] for name in _FLOW_KINDS], 0)
        # A generic wrapper of one text node is also flow if it is the direct parent, or is in a repeated wrapper.
        wraps_single_text = (
            (kinds == -1) & (forest.below(self.flags["text"]) == 1) & ~forest.is_root
        )
        self.alike = np.unique(
            forest.parents * len(self.nodes) + self.styles, return_inverse=True
        )[1]
        is_repeated = (
            wraps_single_text
            & ~self.is_clutter
            & (np.bincount(self.alike, wraps_single_text)[self.alike] > 1)
        )
        is_flow |= wraps_single_text & (
            (forest.ends == self.nodes + 2) | (forest.above(is_repeated) > 0)
        )
        self.holders = self.nearest(~is_flow)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.forest.parents)
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, breaking ties by document order."""
        return np.lexsort((-scores, self.roots))[self.roots]

    def is_within(self, nodes: np.ndarray, subtree_roots: np.ndarray) -> np.ndarray:
        """Return whether each node is in the corresponding subtree, including its root."""
        return (subtree_roots <= nodes) & (nodes < self.forest.ends[subtree_roots])

    def subtree_features(self) -> list[np.ndarray]:
        """Compute text length, link density, tag density and form control features for each subtree."""
        forest = self.forest
        chars = forest.below(self.chars)
        plain_chars = forest.below(self.plain_chars)
        runs = forest.below(self.flags["text"])
        return [
            _log_scale(plain_chars),
            _log_scale(runs),
            _log_scale(chars / np.maximum(runs, 1)),
            _log_scale(chars / forest.below(1 + forest.inline_tags)),
            _quantise_ratio(chars - plain_chars, chars),
            _quantise_ratio(plain_chars, plain_chars[self.roots]),
            _quantise_ratio(plain_chars, plain_chars[forest.parents]),
            forest.below(forest.controls),
        ]

    def sibling_features(self) -> list[np.ndarray]:
        """Compute total and same-style sibling counts, and the distribution of the parent's text among siblings."""
        forest, parents = self.forest, self.forest.parents
        is_child = ~forest.is_root
        plain_chars = forest.below(self.plain_chars)
        style_groups = self.alike
        char_offsets = np.cumsum(self.plain_chars) - self.plain_chars
        return [
            _log_scale(np.bincount(parents, is_child)[parents]),
            _log_scale(np.bincount(style_groups)[style_groups]),
            _quantise_ratio(
                np.bincount(style_groups, plain_chars)[style_groups],
                plain_chars[parents],
            ),
            _quantise_ratio(char_offsets - char_offsets[parents], plain_chars[parents]),
            np.array([bool(name) for name in forest.names]),
        ]

    def landmark_features(self) -> list[np.ndarray]:
        """Compute each node's position relative to the headline, its article and the main prose container."""
        forest = self.forest
        flags = self.flags
        nodes = self.nodes
        parents = self.forest.parents
        is_boilerplate = self.is_clutter
        # A wrapper that looks like boilerplate (a form, or a "has-sidebar" class) may still contain the article.
        wraps_article = (forest.below(flags["headline"] | flags["main"]) > 0) & (
            forest.below(self.chars > 80) > 0
        )
        boilerplate_depth = forest.above(is_boilerplate & ~wraps_article)
        heading_depth = forest.above(
            flags["headline"] | flags["heading"] | flags["header"]
        )
        prose_chars = self.plain_chars * (boilerplate_depth + heading_depth == 0)
        subtree_prose = forest.below(prose_chars)

        in_content = (
            forest.above(
                (flags["article"] | flags["main"] | flags["content"])
                & (boilerplate_depth == 0)
            )
            > 0
        )
        rank = (2 * flags["headline"] + flags["heading"]) * (
            forest.below(self.plain_chars) > 0
        )
        headline = self.best_of_page(
            np.where(
                rank > 0, 3 * rank + 2 * in_content + 2 * (boilerplate_depth == 0), 0
            )
        )
        article = self.nearest(subtree_prose > 0)[headline]
        own_prose = np.bincount(self.holders, prose_chars, len(nodes))
        main_body = self.best_of_page(
            own_prose * (1 + 3 * in_content) * (1 + 15 * self.is_within(nodes, article))
        )
        lead_container = self.holders[
            self.best_of_page(1 * ((prose_chars > 0) & (nodes > headline)))
        ]

        features = [
            boilerplate_depth,
            is_boilerplate,
            wraps_article,
            in_content,
            rank[headline],
            np.sign(nodes - headline) + 1,
        ]
        features += [
            _log_scale(subtree_prose),
            _quantise_ratio(subtree_prose, subtree_prose[self.roots]),
            _log_scale(own_prose[main_body]),
        ]
        features += [
            _quantise_ratio(own_prose[self.holders], own_prose[main_body]),
            in_content[main_body],
            article == self.roots,
        ]
        for landmark in (headline, article, main_body, lead_container):
            features += [
                self.is_within(nodes, landmark),
                self.is_within(landmark, nodes),
            ]
        for container in (main_body, lead_container):
            has_same_style = self.styles[self.holders] == self.styles[container]
            features += [
                self.holders == container,
                has_same_style,
                parents[self.holders] == parents[container],
            ]
            features.append(nodes >= forest.ends[container])
        return features


def _encode_element(
    tag: str, name: str, style_ids: dict[tuple, int]
) -> tuple[int, int, int, bool]:
    """Return an element's kind, token group bitmask, style id and slug flag, adding new styles to ``style_ids``."""
    tokens = [
        token.lower()
        for token in _TOKEN.findall(f"{tag} {name}" if "-" in tag else name)
    ]
    token_bits = sum({_BIT_OF_TOKEN.get(token, 0) for token in tokens})
    is_slug = name.startswith("#") and any(
        token not in _BIT_OF_TOKEN and token not in PART_TOKENS for token in tokens
    )
    style_id = style_ids.setdefault(
        (tag, "#") if is_slug else (tag, *tokens), len(style_ids)
    )
    return _KIND_OF_TAG.get(tag, -1), token_bits, style_id, is_slug


def _log_scale(values: np.ndarray) -> np.ndarray:
    return 2 * np.log2(1 + values)


def _quantise_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.ceil((LEVELS - 1) * numerators / np.maximum(denominators, 1))
