"""Parse an HTML page into text blocks and the element subtrees that span them.

Pages are rarely well formed, so the parser never fails: it closes unclosed elements and ignores unmatched end tags.
It runs in linear time without recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Tag categories for text extraction: block-level elements, void elements, elements with no readable text, and
# boilerplate around the main content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate menus, headers, footers, sidebars, notices, ads and user comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_NON_CONTENT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Outline(NamedTuple):
    """A page's text ``blocks`` in document order, with None for those that the markup identifies as boilerplate.

    Each entry in ``subtrees`` holds a hash of an element's tags and text, its start block index, its exclusive end
    index, and whether it overlaps the main content. ``story`` is a hash of the retained blocks, so duplicate pages
    have the same value.
    """

    blocks: list[str | None]
    subtrees: list[tuple[int, int, int, bool]]
    story: int


class _Element:
    """A parsed HTML element and the range of text blocks it spans.

    ``is_furniture`` marks definite boilerplate. ``is_suspect`` is a weaker, name-based signal, since page-wide
    wrappers often use the same names.
    """

    __slots__ = (
        "tag",
        "first",
        "end",
        "block",
        "parts",
        "hash",
        "prose",
        "is_furniture",
        "is_suspect",
    )

    def __init__(self, tag: str, first: int, block: _Element | None):
        self.tag, self.first, self.end = tag, first, first
        self.block = block or self
        self.parts = [tag]
        self.hash = 0
        self.prose: list[int] = []
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.is_suspect = tag == "form"

    def read_attributes(self, attributes: str) -> None:
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower()):
            if name in ("class", "id", "role") and self.tag not in (
                "html",
                "body",
                "main",
                "h1",
            ):
                self.is_suspect |= not _BOILERPLATE_KEYWORDS.isdisjoint(
                    re.findall("[a-z]+", value)
                )
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_RE.search(value)
            ):
                self.is_furniture = True


def _hash(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "replace")) >> 1


class _OutlineParser:
    """Collects a page's text blocks, whether each is mostly link text, and the block elements that contain text."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.is_links: list[bool] = []
        self.elements: list[_Element] = []
        self._stack = [_Element("", 0, None)]
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._text: list[str] = []
        self._link_length = self._muted = 0

        position = 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._stack:
            self._pop()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._text.append(unescape(text))
            self._link_length += len(self._text[-1].strip()) if self._open["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        element = _Element(
            tag, len(self.blocks), None if is_block else self._stack[-1].block
        )
        element.is_furniture |= tag == "header" and not self._open["article"]
        if attributes:
            element.read_attributes(attributes)
        if not is_block:
            element.is_furniture |= element.is_suspect and not (
                self._open["pre"] or self._open["code"]
            )
            self._muted += element.is_furniture
        self._stack.append(element)
        self._open[tag].append(element)

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            if element.block is element or element.block is self._stack[-1].block:
                while self._pop() is not element:
                    pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> _Element:
        element = self._stack[-1]
        if element.block is element:
            self._end_block()
        self._stack.pop()
        if element.tag:
            self._open[element.tag].pop()
        if element.block is not element:
            self._muted -= element.is_furniture
        elif len(self.blocks) > element.first:
            element.end, element.hash = len(self.blocks), _hash(element.parts)
            self.elements.append(element)
            if self._stack:
                parent = self._stack[-1].block
                parent.parts.append(str(element.hash))
                parent.prose += (
                    element.prose if element.end - element.first == 1 else ()
                )
        return element

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                parent = self._stack[-1].block
                parent.parts.append(text)
                parent.prose.append(len(self.blocks))
                self.blocks.append(text)
                self.is_links.append(2 * self._link_length > len(text))
            self._text, self._link_length = [], 0


def outline(html: str) -> Outline:
    """Split a page into text blocks, decoding character references and collapsing whitespace.

    A block is boilerplate if it is inside navigation, a page header, a footer, a sidebar, a form, or an element that
    is hidden or named like one of these; if it is outside the ``article`` or ``main`` elements, when there are any; or
    if it is mostly links and outside the main content. The main content is the article, falling back to the element
    with the most paragraph text.
    """
    page = _OutlineParser(html)
    n_blocks = len(page.blocks)
    elements = page.elements

    def count_coverage(selected: Iterable[_Element]) -> list[int]:
        deltas = [0] * (n_blocks + 1)
        for element in selected:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    def prefix_sums(values: Iterable[int]) -> list[int]:
        return list(accumulate(values, initial=0))

    def range_sum(sums: list[int], element: _Element) -> int:
        return sums[element.end] - sums[element.first]

    length_sums = prefix_sums(map(len, page.blocks))
    title_sums = prefix_sums(
        count_coverage(element for element in elements if element.tag == "h1")
    )
    boilerplate_mask = count_coverage(
        element
        for element in elements
        if element.is_furniture
        or (
            element.is_suspect
            and not (
                range_sum(title_sums, element)
                and 2 * range_sum(length_sums, element) > length_sums[-1]
            )
        )
    )

    retained_sums = prefix_sums(
        not is_boilerplate for is_boilerplate in boilerplate_mask
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" and range_sum(retained_sums, element)
    ]
    content_roots = articles or [
        element
        for element in elements
        if element.tag == "main" and range_sum(retained_sums, element)
    ]
    if content_roots:
        boilerplate_mask = [
            is_boilerplate or not in_root
            for is_boilerplate, in_root in zip(
                boilerplate_mask, count_coverage(content_roots)
            )
        ]

    def content_length(element: _Element) -> int:
        return sum(
            len(page.blocks[index])
            for index in element.prose
            if not (boilerplate_mask[index] or page.is_links[index])
        )

    main_content_mask = count_coverage(
        articles or sorted(elements, key=content_length)[-1:]
    )
    blocks = [
        None if is_boilerplate or (is_link_heavy and not is_main_content) else text
        for text, is_boilerplate, is_link_heavy, is_main_content in zip(
            page.blocks, boilerplate_mask, page.is_links, main_content_mask
        )
    ]
    main_content_sums = prefix_sums(main_content_mask)
    subtrees = [
        (
            element.hash,
            element.first,
            element.end,
            range_sum(main_content_sums, element) > 0,
        )
        for element in elements
    ]
    return Outline(blocks, subtrees, _hash(filter(None, blocks)))
