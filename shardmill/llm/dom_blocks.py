"""Split a web page into leaf blocks: runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories: void (no end tag), inline, and ignored (no visible prose).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head", "title"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role."""

    tag: str
    names: str = ""
    parent: Element | None = field(default=None, repr=False)


@dataclass
class Block:
    """A run of whitespace-normalized text, with its link character count and enclosing element."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page: its title, leaf blocks in document order, and elements with parents before children."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None) -> Page:
    """Parse any string as HTML, decoding character references and tolerating unclosed or unmatched tags."""
    parser = _BlockParser()
    # Python rejects integer strings with thousands of digits, and no code point needs that many anyway.
    parser.feed(_OVERLONG_REFERENCE.sub("�", html or ""))
    return parser.finish()


@dataclass
class _OpenElement:
    tag: str
    element: Element
    element_depth: int
    is_link: bool
    is_silent: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = Page("", [], [Element("")])
        self._stack = [_OpenElement("", self._page.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = 0

    def finish(self) -> Page:
        # If the page is truncated inside a tag or comment, the remaining buffer is markup, not text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        return self._page

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._stack[-1].element.tag in HEADING_TAGS:
            tag = self._stack[-1].element.tag
        if not self._depths[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        depth = self._depths[tag][-1]
        # An inline end tag never closes a block, regardless of nesting.
        if tag not in INLINE_TAGS or depth > self._stack[-1].element_depth:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.is_silent:
            self._texts.append(data)
            self._link_chars += len(" ".join(data.split())) if top.is_link else 0
        elif top.tag == "title" and not self._page.title:
            self._page.title = " ".join(data.split())

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in IGNORED_TAGS
        while is_block and self._is_ended_by(tag):
            self._close_from(self._stack[-1].element_depth)
        top = self._stack[-1]
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        skip_text = top.is_silent or is_hidden or tag in IGNORED_TAGS
        element, depth = top.element, top.element_depth
        if is_block and not top.is_silent:
            self._end_block()
            # A heading's id is derived from its text and does not indicate its role.
            name_attrs = (
                ("class",)
                if tag in HEADING_TAGS
                else ("class", "id", "role", "itemprop")
            )
            names = " ".join(
                attributes[name] for name in name_attrs if name in attributes
            )
            element = Element(tag, names, top.element)
            depth = len(self._stack)
            self._page.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                element,
                depth,
                top.is_link or (tag == "a" and "href" in attributes),
                skip_text,
            )
        )

    def _is_ended_by(self, tag: str) -> bool:
        top = self._stack[-1]
        if (
            top.is_silent
            and not self._stack[top.element_depth].is_silent
            and tag != "body"
        ):
            return False
        return top.element.tag == "p" or top.element.tag in IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _close_from(self, depth: int) -> None:
        if depth <= self._stack[-1].element_depth:
            self._end_block()
        for closed in self._stack[depth:]:
            self._depths[closed.tag].pop()
        del self._stack[depth:]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self._page.blocks.append(
                Block(text, self._link_chars, self._stack[-1].element)
            )
        self._texts, self._link_chars = [], 0
