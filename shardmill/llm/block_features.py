"""Extract features for a page's leaf blocks from their DOM ancestors and text.

A block's features are encoded as an integer bitmask, in the order of ``FEATURES``.
"""

import re
from bisect import bisect
from collections import Counter

from shardmill.llm.dom_blocks import HEADING_TAGS, Block, Element, Page

# Each feature's initial weight for the main-content label, before training.
FEATURES = {
    "bias": -1.5,
    "in_furniture": -24.0,
    "in_article": 2.5,
    "in_main": 1.5,
    "in_named_content": 1.0,
    "outside_landmark": -5.0,
    "in_densest": 3.5,
    "in_list": -0.3,
    "in_table": 0.0,
    "in_quotation": 0.5,
    "in_link_list": -12.0,
    "paragraph": 0.5,
    "headline": 1.5,
    "subheading": 0.3,
    "repeats_title": 3.0,
    "before_headline": -4.0,
    "after_closing_heading": -16.0,
    "no_links": 0.0,
    "some_links": 0.0,
    "mostly_links": -2.0,
    "under_4_words": -1.0,
    "under_10_words": -0.5,
    "under_30_words": 0.0,
    "long": 0.5,
    "ends_sentence": 0.3,
    "notice_wording": -2.0,
    "boxed_notice": -12.0,
}
BIT = {name: 1 << index for index, name in enumerate(FEATURES)}

# Tags and class, id and role tokens that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar skip
    header masthead banner footer foot contentinfo copyright legal
    sidebar side aside complementary widget widgets related recommended trending share sharing social tags
    notice notification alert cookie cookies consent gdpr modal popup overlay dialog
    ad ads advert adverts advertisement advertising adsense sponsor sponsored promo
    form search login signup subscribe newsletter
    comment comments commentlist reply replies respond discussion disqus""".split()
)
CONTENT_NAMES = frozenset("article content entry post story prose".split())
TAG_FEATURES = {
    "article": "in_article",
    "main": "in_main",
    "ul": "in_list",
    "ol": "in_list",
    "dl": "in_list",
    "table": "in_table",
    "blockquote": "in_quotation",
    "pre": "in_quotation",
}
# Tags that structure body text rather than define page regions.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
# Patterns for notices and for headings that follow an article. Both expect lowercased text.
NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|subscribe|newsletter|advertisement|sponsored"
)
CLOSING_HEADING = re.compile(
    r"(?:reader |user )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|\d+ (?:comments?|responses?|replies)|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)

_LANDMARK_MASK = BIT["in_article"] | BIT["in_main"]
_MARKUP_MASK = _LANDMARK_MASK | BIT["in_furniture"] | BIT["in_named_content"]
_NON_CONTENT_MASK = (
    BIT["in_furniture"]
    | BIT["outside_landmark"]
    | BIT["in_link_list"]
    | BIT["after_closing_heading"]
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(
    r"(?:has|with|without|no|is|tag|category)[-_].*|.*[-_](?:open|closed|enabled|free)"
)
_WORD_BOUNDS = (4, 10, 30)
_WORD_FEATURES = ("under_4_words", "under_10_words", "under_30_words", "long")
_LINK_BOUNDS = (1e-9, 0.6)
_LINK_FEATURES = ("no_links", "some_links", "mostly_links")


def extract_block_features(
    page: Page, use_markup: bool = True
) -> tuple[list[int], list[bool]]:
    """Return each block's feature bitmask and whether it is in the same page region as the previous block.

    If ``use_markup`` is false, landmark tags and class, id and role hints are ignored.
    """
    outline = _Outline(page)
    inherited = outline.ancestor_features()
    mask = -1 if use_markup else ~_MARKUP_MASK
    features = [
        inherited[block.element] & mask | outline.text_features(block)
        for block in page.blocks
    ]
    features = _with_position_features(page.blocks, features)

    candidates = [
        block
        for block, bits in zip(page.blocks, features)
        if not bits & _NON_CONTENT_MASK
    ]
    densest = outline.descendants(outline.densest_region(candidates))
    features = [
        bits | BIT["in_densest"] * (block.element in densest)
        for block, bits in zip(page.blocks, features)
    ]
    regions = [outline.region[block.element] for block in page.blocks]
    return features, [
        current is previous for current, previous in zip(regions, [None, *regions])
    ]


def labels_from_markup(features: list[int]) -> list[bool] | None:
    """Derive main-content labels from markup, or return None if there is no ``article`` or ``main`` landmark."""
    return (
        [not bits & (_NON_CONTENT_MASK | BIT["boxed_notice"]) for bits in features]
        if _find_narrowest_landmark(features)
        else None
    )


def _find_narrowest_landmark(features: list[int]) -> int:
    """Return the feature bit of the narrowest landmark containing non-boilerplate text, or 0 if there is none."""
    for bit in (BIT["in_article"], BIT["in_main"]):
        if any(bits & (bit | BIT["in_furniture"]) == bit for bits in features):
            return bit
    return 0


def _with_position_features(blocks: list[Block], features: list[int]) -> list[int]:
    """Add features for each block's position relative to the page's landmark, headline and closing heading."""
    candidates = [
        i
        for i, bits in enumerate(features)
        if not bits & (BIT["in_furniture"] | BIT["mostly_links"])
    ]
    headlines = [
        i for i in candidates if features[i] & (BIT["headline"] | BIT["repeats_title"])
    ]
    start = next(
        (i for i in headlines if features[i] & BIT["repeats_title"]),
        headlines[0] if headlines else 0,
    )
    body_start = next(
        (
            i
            for i in candidates
            if i >= start and features[i] & (BIT["long"] | BIT["under_30_words"])
        ),
        start,
    )
    end_candidates = (
        i
        for i in candidates
        if i > body_start
        and blocks[i].element.tag not in ("td", "th", "li", "dt", "dd")
    )
    closing_headings = (
        i
        for i in end_candidates
        if CLOSING_HEADING.fullmatch(blocks[i].text[:40].lower())
    )
    end = next(closing_headings, len(blocks))
    landmark = _find_narrowest_landmark(features)
    return [
        bits
        | BIT["outside_landmark"] * bool(landmark and not bits & landmark)
        | BIT["before_headline"] * (i < start)
        | BIT["after_closing_heading"] * (i >= end)
        for i, bits in enumerate(features)
    ]


def _name_words(element: Element) -> set[str]:
    """Tokenize an element's class, id and role names, skipping state modifiers such as ``has-sidebar``."""
    names = [name for name in element.names.split() if not _STATE_NAME.fullmatch(name)]
    return {word.lower() for name in names for word in _NAME_WORD.findall(name)}


class _Outline:
    """Subtree text statistics and the enclosing region for each element of a page."""

    def __init__(self, page: Page):
        self._page = page
        self._chars = Counter()
        self._link_chars = Counter()
        self._headlines = Counter()
        for block in page.blocks:
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
            self._headlines[block.element] += self._is_headline(block)
        for element in reversed(page.elements):
            self._headlines[element] += element.tag == "main"
            for totals in (self._chars, self._link_chars, self._headlines):
                totals[element.parent] += totals[element]
        self.region: dict[Element, Element] = {}
        for element in page.elements:
            self.region[element] = (
                self.region[element.parent] if element.tag in PROSE_TAGS else element
            )

    def ancestor_features(self) -> dict[Element | None, int]:
        inherited = {None: 0}
        in_article_header = {None: False}
        for element in self._page.elements:
            parent_bits = inherited[element.parent]
            tokens = _name_words(element)
            bits = parent_bits | BIT.get(TAG_FEATURES.get(element.tag), 0)
            bits |= BIT["in_named_content"] * bool(tokens & CONTENT_NAMES)
            in_article_header[element] = in_article_header[element.parent]
            boilerplate_hints = (
                tokens & BOILERPLATE_NAMES | {element.tag} & BOILERPLATE_TAGS
            )
            if boilerplate_hints and not self._wraps_page(element):
                is_in_content = (
                    bits & _MARKUP_MASK and not parent_bits & BIT["in_furniture"]
                )
                in_article_header[element] = boilerplate_hints == {"header"} and bool(
                    is_in_content
                )
                bits |= BIT["in_furniture"]
            # An article's header contains its headline as well as bylines and dates, so keep its headings.
            if element.tag in HEADING_TAGS and in_article_header[element]:
                bits &= ~BIT["in_furniture"]
            inherited[element] = bits
        return inherited

    def text_features(self, block: Block) -> int:
        text, element = block.text, block.element
        num_words = text.count(" ") + 1
        link_feature = _LINK_FEATURES[
            bisect(_LINK_BOUNDS, block.link_chars / len(text))
        ]
        group = element.parent if element.tag in PROSE_TAGS else element
        is_notice = num_words < 50 and NOTICE_PATTERN.search(text.lower()) is not None
        return (
            BIT["bias"]
            | BIT[link_feature]
            | BIT[_WORD_FEATURES[bisect(_WORD_BOUNDS, num_words)]]
            | BIT["in_link_list"]
            * (
                link_feature == "mostly_links"
                and 2 * self._link_chars[group] > self._chars[group]
            )
            | BIT["paragraph"] * (element.tag == "p")
            | BIT["headline" if element.tag == "h1" else "subheading"]
            * (element.tag in HEADING_TAGS)
            | BIT["repeats_title"] * self._repeats_title(block)
            | BIT["ends_sentence"] * (text[-1] in '.!?。…"”')
            | BIT["notice_wording"] * is_notice
            | BIT["boxed_notice"] * (is_notice and self._is_boxed(block))
        )

    def densest_region(self, blocks: list[Block]) -> Element | None:
        """Return the region with the most non-link text, counting its direct child regions at a lower weight.

        The score of the region containing the headline is boosted.
        """
        scores = Counter()
        headline_regions = {
            self._around(block.element) for block in blocks if self._is_headline(block)
        }
        for block in blocks:
            region = self.region[block.element]
            chars = len(block.text) - block.link_chars
            # Treat a div containing a single text block as a paragraph of its parent.
            if (
                region.tag == "div"
                and region is block.element
                and self._chars[region] == len(block.text)
            ):
                scores[region] += chars * 1.2
                region = region.parent
            scores[region] += chars * (3 if region in headline_regions else 1)
            if region.parent:
                scores[region.parent] += chars * (
                    1.1 if region.parent in headline_regions else 0.55
                )
        return max(scores, key=scores.get, default=None)

    def descendants(self, ancestor: Element | None) -> set[Element]:
        subtree = set()
        for element in self._page.elements:
            if element is ancestor or element.parent in subtree:
                subtree.add(element)
        return subtree

    def _repeats_title(self, block: Block) -> bool:
        title = self._page.title
        return (
            block.element.tag in HEADING_TAGS
            and 2 * len(block.text) >= len(title)
            and block.text in title
        )

    def _is_headline(self, block: Block) -> bool:
        return block.element.tag == "h1" or self._repeats_title(block)

    def _wraps_page(self, element: Element) -> bool:
        """Return whether an element wraps the page, including its headline, as a form or layout container may."""
        contains_most_content = (
            self._headlines[element] > 0
            and 2 * self._chars[element] > self._chars[None]
        )
        return contains_most_content or element.tag in ("html", "body", "main")

    def _is_boxed(self, block: Block) -> bool:
        """Return whether a non-heading block makes up most of a region with less than half of the page's text."""
        chars = self._chars[self.region[block.element]]
        return (
            chars < 2 * len(block.text)
            and 2 * chars < self._chars[None]
            and block.element.tag not in HEADING_TAGS
        )

    def _around(self, headline: Element) -> Element:
        """Return the headline's region, or that region's parent if it contains little other text."""
        region = self.region[headline]
        return (
            region.parent
            if region.parent and self._chars[region] < 3 * self._chars[headline]
            else region
        )
