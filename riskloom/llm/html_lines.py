"""Parse possibly malformed HTML into lines of text, each classified by its markup."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import compress
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from riskloom.llm.html_roles import (
    EMBEDDED_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Role,
    role_of,
)

# HTML element categories.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SELF_CLOSABLE_TAGS = EMBEDDED_TAGS | {"math"}
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# XHTML allows self-closing scripts and frames. The trailing slash of an unquoted URL does not count.
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_WORD_CHAR_PATTERN = re.compile(r"\w")
_SENTENCE_ENDS = tuple(".!?。！？")
_CLOSING_MARKS = "\"')]”’»」"

_BOILERPLATE_ROLES = (Role.FURNITURE, Role.NAMED_FURNITURE)
_ARTICLE_ROLES = (Role.ARTICLE, Role.ARTICLE_BODY)


class LineCategory(IntEnum):
    """Classification of a line by markup alone, regardless of its length or share of the page."""

    FURNITURE = 0
    UNDECLARED = 1
    ARTICLE_PROSE = 2


class Line(NamedTuple):
    """A block of text, matched across pages by ``key``.

    The key is a hash of the text. In a template slot, such as an ad that varies between pages, it
    is a hash of the element's DOM path instead.
    """

    text: str
    key: int
    standing: LineCategory
    in_slot: bool
    is_prose: bool


class Page(NamedTuple):
    """A parsed page. ``headline`` is its first h1 that is neither boilerplate nor link-only.

    ``story`` holds the line indices of the paragraphs that the markup groups under that headline.
    """

    lines: list[Line]
    headline: str = ""
    story: frozenset[int] = frozenset()


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM node. ``own_lines`` counts its lines, excluding headings and nested boilerplate."""

    tag: str
    role: Role | None
    parent: "_Element | None"
    block_depth: int
    own_lines: int = 0
    headlines: int = 0
    holds_region: bool = False
    path: int = 0
    in_furniture: bool = False
    in_header: bool = False
    in_slot: bool = False
    in_main: bool = False
    in_article: bool = False
    in_article_body: bool = False
    in_headed_article: bool = False


class _Block(NamedTuple):
    """A text block. ``bare_links`` is its link count if it has no words outside links, else 0."""

    element: _Element
    text: str
    bare_links: int


def parse_page(html: str) -> Page:
    """Parse HTML into ordered text blocks, decoding entities and collapsing whitespace.

    Only scripts, styles, and inline controls or hidden text are dropped. Elements marked up as
    menus, headers, footers, sidebars, notices, ads, forms or comments are classified as boilerplate,
    as is everything outside the main element or outside an article element with its own headline.
    """
    parser = _PageParser()
    parser.read(html)
    blocks = parser.blocks
    _resolve_roles(parser.elements, blocks)
    is_content = _flag_content_candidates(blocks)
    lines = list(map(_build_line, blocks, is_content))
    content_blocks = compress(enumerate(blocks), is_content)
    for _, block in content_blocks:
        if block.element.tag == "h1" and not block.bare_links:
            return Page(
                lines,
                block.text,
                _find_story_paragraphs(
                    block.element, dict(content_blocks), parser.elements
                ),
            )
    return Page(lines)


class _PageParser:
    """Single-pass, linear-time HTML parser that tracks the stack of open elements."""

    def __init__(self) -> None:
        self.elements = [_Element("body", None, None, 0)]
        self.blocks: list[_Block] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unseen_from: int | None = None
        self._parts: list[str] = []
        self._links, self._has_plain_word = 0, False

    def read(self, html: str) -> None:
        position = 0
        while tag_match := _MARKUP_PATTERN.search(html, position):
            if position < tag_match.start():
                self._add_text(html[position : tag_match.start()])
            position = tag_match.end()
            is_end_tag, tag, attributes = tag_match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not _SELF_CLOSING_PATTERN.search(attributes[-2:]):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        if self._unseen_from is None:
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if not self._depths["a"] and _WORD_CHAR_PATTERN.search(text):
                self._has_plain_word = True

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            bare_links = 0 if self._has_plain_word else self._links
            self.blocks.append(_Block(self._block(), text, bare_links))
        self._parts, self._links, self._has_plain_word = [], 0, False

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br":
            self._end_line()
        while is_block and (
            (enclosing_tag := self._block().tag) == "p"
            or tag in _CLOSED_BY_SIBLING.get(enclosing_tag, ())
        ):
            self._close(enclosing_tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag in _SELF_CLOSABLE_TAGS
        ):
            return
        parent = self._open[-1]
        depth = len(self._open)
        role = role_of(tag, attributes)
        if (
            not is_block
            and self._unseen_from is None
            and _is_hidden_inline(role, self._block())
        ):
            self._unseen_from = depth
        self.elements.append(
            _Element(tag, role, parent, depth if is_block else parent.block_depth)
        )
        self._open.append(self.elements[-1])
        self._depths[tag].append(depth)
        self._links += tag == "a"

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if depth < self._open[-1].block_depth:
            self._end_line()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._unseen_from is not None and self._unseen_from >= depth:
            self._unseen_from = None


def _is_hidden_inline(role: Role | None, block: _Element) -> bool:
    """Return whether to drop an inline element. In prose, a class like "comment" is likely styling."""
    return role is Role.FURNITURE or (
        role is Role.NAMED_FURNITURE and block.tag not in PROSE_TAGS
    )


def _resolve_roles(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate each element's contents bottom-up, then propagate roles top-down."""
    for block in blocks:
        block.element.own_lines += block.element.tag not in HEADING_TAGS
    body, *descendants = elements
    for element in reversed(descendants):
        element.headlines += element.tag == "h1"
        if (
            element.tag == "article"
            and element.headlines
            and element.role is not Role.FURNITURE
        ):
            element.role = Role.ARTICLE
        parent, role = element.parent, element.role
        if role is Role.MAIN or (element.headlines and role in _ARTICLE_ROLES):
            element.holds_region = True
        if role not in _BOILERPLATE_ROLES and role is not Role.HEADER:
            parent.own_lines += element.own_lines
        parent.headlines += element.headlines
        parent.holds_region |= element.holds_region

    for element in descendants:
        parent = element.parent
        role = (
            None if element.role is None or _is_wrapper(element, body) else element.role
        )
        element.path = xxh3_64_intdigest(
            element.tag.encode(), parent.path + (role is not None)
        )
        element.in_furniture = parent.in_furniture or role in _BOILERPLATE_ROLES
        element.in_header = parent.in_header or role is Role.HEADER
        element.in_slot = parent.in_slot or (
            role is Role.SLOT and not element.headlines
        )
        element.in_main = parent.in_main or role is Role.MAIN
        element.in_article = parent.in_article or role in _ARTICLE_ROLES
        element.in_article_body = parent.in_article_body or role is Role.ARTICLE_BODY
        element.in_headed_article = parent.in_headed_article or (
            element.tag == "article" and element.headlines > 0
        )


def _is_wrapper(element: _Element, body: _Element) -> bool:
    """Return whether apparent boilerplate, such as a form or unclosed menu, wraps the main text."""
    if element.role is Role.HEADER:
        return element.holds_region and element.own_lines > 0
    if element.role not in _BOILERPLATE_ROLES:
        return False
    if 0 < element.headlines == body.headlines:
        contains_all_text = element.own_lines > 0 and not body.own_lines
        return element.holds_region or element.tag == "form" or contains_all_text
    return element.holds_region and (
        element.role is Role.NAMED_FURNITURE or not body.own_lines
    )


def _flag_content_candidates(blocks: list[_Block]) -> list[bool]:
    """Return one flag per block, true unless the markup identifies it as boilerplate."""
    headline_idx = next(
        (idx for idx, block in enumerate(blocks) if block.element.tag == "h1"), 0
    )
    candidates = {
        idx: block.element
        for idx, block in enumerate(blocks)
        if not _is_boilerplate(block, above_headline=idx < headline_idx)
    }
    for region_attr in ("in_main", "in_headed_article"):
        tags = {
            element.tag
            for element in candidates.values()
            if getattr(element, region_attr)
        }
        if tags - HEADING_TAGS:
            candidates = {
                idx: element
                for idx, element in candidates.items()
                if getattr(element, region_attr)
                or element.in_article_body
                or (element.tag == "h1" and "h1" not in tags)
            }
    return [idx in candidates for idx in range(len(blocks))]


def _is_boilerplate(block: _Block, above_headline: bool) -> bool:
    """Return whether a block is boilerplate.

    Outside the main content, a link-only block counts as navigation if it has several links or
    precedes the headline.
    """
    element = block.element
    in_content_region = element.in_main or element.in_article
    if element.in_furniture:
        return True
    if element.in_header:
        return not (in_content_region and element.tag in HEADING_TAGS)
    if in_content_region or element.tag == "p" or element.tag in HEADING_TAGS:
        return False
    return block.bare_links > 1 or (block.bare_links == 1 and above_headline)


def _find_story_paragraphs(
    headline: _Element, following_blocks: dict[int, _Block], elements: list[_Element]
) -> frozenset[int]:
    """Return the indices of the paragraphs that belong to a headline.

    These follow the headline within the lowest common ancestor of it and its first sentence.
    """
    lead = next(
        (block.element for block in following_blocks.values() if _is_sentence(block)),
        None,
    )
    if lead is None:
        return frozenset()
    headline_ancestors = set(_iter_self_and_ancestors(headline))
    subtree = {
        next(
            element
            for element in _iter_self_and_ancestors(lead)
            if element in headline_ancestors
        )
    }
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    tags = PROSE_TAGS | {lead.tag}
    return frozenset(
        idx
        for idx, block in following_blocks.items()
        if block.element in subtree and block.element.tag in tags
    )


def _is_sentence(block: _Block) -> bool:
    is_complete = block.text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_ENDS)
    return (
        is_complete and block.element.tag not in HEADING_TAGS and not block.bare_links
    )


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element is not None:
        yield element
        element = element.parent


def _build_line(block: _Block, may_be_content: bool) -> Line:
    element = block.element
    is_prose = element.tag in PROSE_TAGS
    if not may_be_content:
        category = LineCategory.FURNITURE
    elif element.in_article and (is_prose or element.role in _ARTICLE_ROLES):
        category = LineCategory.ARTICLE_PROSE
    else:
        category = LineCategory.UNDECLARED
    in_content_region = element.in_main or element.in_article
    in_slot = not may_be_content or (element.in_slot and not in_content_region)
    key = element.path if in_slot else xxh3_64_intdigest(block.text.encode())
    return Line(block.text, key, category, in_slot, is_prose and not block.bare_links)
