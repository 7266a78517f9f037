"""Parse possibly malformed HTML into text blocks within nested containers, in a single pass."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# HTML tags grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate. Only the advert keywords apply to
# inline elements, where "comment" is more likely to be part of a code snippet.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising consent cookie gdpr "
    "newsletter promo share sharing sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "contentinfo cookies copyright dialog disclaimer discussion feedback foot footer header legal "
    "masthead menu modal nav navbar navigation notice pager pagination popular popup rail "
    "reactions recommended related replies reply respond responses search side sidebar signup "
    "social subscribe toolbar topbar trending widget".split()
)
# Words indicating that a class describes a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category closed enabled has no open tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|(?:title|iframe)(?![^>]*+(?<=/)))(?=[\s/>])"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Truncate long numeric character references: eight digits already exceed the Unicode range, and
# Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.first = self.end = 0
        self.is_container = tag in _CONTAINER_TAGS or parent is None
        self.classes = attributes.get("class", "").split()
        self.id = attributes.get("id", "")
        self.words = _extract_name_words(tag, attributes) if attributes else set()
        self.is_hidden = parent is not None and (
            parent.is_hidden or _is_hidden(attributes)
        )
        self.is_furniture = tag in _BOILERPLATE_TAGS or not self.words.isdisjoint(
            _BOILERPLATE_WORDS
        )


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace normalised."""

    text: str
    links: int
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page, with elements in pre-order (root first) and blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page's structure, skipping scripts, styles, comments and hidden content."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.text(html[position:])
    return builder.finish()


class _PageBuilder:
    """Track open elements to build a page. Inline tags matter only for links and hidden text."""

    def __init__(self) -> None:
        self._current = Element("body", {}, None)
        self._page = Page([self._current], [])
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links = 0
        self._link_chars = 0
        self._in_link = False
        self._hidden_tag = None
        self._hidden_open = Counter()

    def text(self, raw_text: str) -> None:
        if self._hidden_tag is None:
            self._pieces.append(
                text := unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            )
            if self._in_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if self._hidden_tag is not None:
            self._hidden_open[tag] += 1
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in _VOID_TAGS:
            if tag in _BLOCK_TAGS:
                self._end_block()
        elif tag in _NON_TEXT_TAGS or (attributes and _is_skipped(tag, attributes)):
            if not _SELF_CLOSING_PATTERN.search(raw_attributes):
                self._hidden_tag, self._hidden_open = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._current = Element(tag, attributes, self._current)
            self._current.first = len(self._page.blocks)
            self._page.elements.append(self._current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._hidden_tag is not None and self._hidden_open[tag]:
            self._hidden_open[tag] -= 1
            if not self._hidden_open[self._hidden_tag]:
                self._hidden_tag = None
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._hidden_tag, self._in_link = None, False
            self._end_block()
            while self._leave() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while self._current is not None:
            self._leave()
        return self._page

    def _leave(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self._page.blocks)
        self._open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            if not self._current.is_hidden and (
                text := " ".join("".join(self._pieces).split())
            ):
                self._page.blocks.append(
                    Block(text, self._links, self._link_chars, self._current)
                )
            self._pieces, self._links, self._link_chars = [], 0, 0


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenise an element's naming attributes. Heading ids are ignored as they repeat the text."""
    name_attributes = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    names = " ".join(attributes.get(name, "") for name in name_attributes).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    name_words = set().union(
        *(words for words in word_sets if words.isdisjoint(_QUALIFIERS))
    )
    return (
        name_words - {"header"}
        if tag in HEADING_TAGS or tag in ("th", "thead")
        else name_words
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _is_skipped(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element is hidden or an advert."""
    if tag in _BLOCK_TAGS or tag in ("html", "body"):
        return False
    words = _extract_name_words(tag, attributes) if "class" in attributes else set()
    return _is_hidden(attributes) or not words.isdisjoint(_ADVERT_WORDS)
