"""Score a page's containers to locate its article, and extract the selected container's text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from learnflow.llm.html_tree import HEADING_TAGS, Element, parse_page
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Fraction of a container's text weight that propagates to its parent.
_SCORE_PROPAGATION_FACTOR = 0.6
_ARTICLE_BONUS = 2.0
_HEADLINE_BONUS = 3.0
_NAME_BONUS = 1.3
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Generic layout classes shared by unrelated parts of a page.
_LAYOUT_WORDS = frozenset(
    "block box card col column container panel row wrap wrapper".split()
)
# Boilerplate keywords that some site builders also put on the wrapper around a whole page.
_WRAPPER_WORDS = frozenset("sidebar widget".split())
# Keep such wrappers if that multiplies the retained text by more than this factor, since the text
# outside them is then negligible.
_WRAPPER_GAIN = 5
# Headings of comment and related-content sections, in English, German, Spanish and French.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|kommentare?|comentarios?|commentaires?|replies"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_MENU_LINKS = 3
# Maximum non-link characters, such as separators, per link in a menu.
_MENU_FILLER_CHARS = 5
_PATH_STEPS = 6


class ScoredPage:
    """A parsed page with boilerplate excluded and its non-empty containers ranked by score."""

    def __init__(self, html: str) -> None:
        self._elements, self._blocks = parse_page(html)
        self._dropped = self._furniture(self._wrappers())
        self._ranked = self._containers_by_score()
        if not self._shows_article():
            fallback_dropped = self._furniture(self._frames())
            if self._chars_outside(
                fallback_dropped
            ) > _WRAPPER_GAIN * self._chars_outside(self._dropped):
                self._dropped = fallback_dropped
                self._ranked = self._containers_by_score()

    def best_path(self) -> str | None:
        """Return the normalised path of the best container, or None if the page has no article."""
        return _path(self._ranked[0]) if self._ranked else None

    def text(self, article_paths: Sequence[str]) -> str:
        """Return the text of the best container matching ``article_paths``, else the best overall.

        An article split across sibling containers with identical classes is merged.
        """
        if not self._ranked:
            return ""
        matches = (
            element
            for element in self._ranked
            if article_paths and _path(element) in article_paths
        )
        selected = next(matches, self._ranked[0])
        parts = [selected]
        if selected.classes and selected.words.isdisjoint(_LAYOUT_WORDS):
            sibling_key = selected.parent, selected.classes
            parts = [
                element
                for element in self._elements
                if (element.parent, element.classes) == sibling_key
            ]
        blocks = (
            block for part in parts for block in self._blocks[part.first : part.end]
        )
        return "\n".join(
            block.text for block in blocks if block.element not in self._dropped
        )

    def _shows_article(self) -> bool:
        """Return whether the best container has an article hint or contains a heading."""
        if not self._ranked:
            return False
        best = self._ranked[0]
        content_elements = {
            block.element for block in self._blocks[best.first : best.end]
        } - self._dropped
        return _has_article_hint(best) or any(
            element.tag in HEADING_TAGS for element in content_elements
        )

    def _chars_outside(self, dropped: set[Element]) -> int:
        content_blocks = (
            block for block in self._blocks if block.element not in dropped
        )
        return sum(
            max(0, len(block.text) - block.link_chars) for block in content_blocks
        )

    def _announced(self) -> set[Element]:
        """Find boilerplate headings such as "3 comments", or the sections that start with them."""
        sections = set()
        for index, (text, _, _, element) in enumerate(self._blocks):
            if element.tag in HEADING_TAGS and element.tag != "h1":
                if _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                    sections.add(
                        element.parent if element.parent.first == index else element
                    )
        return sections

    def _furniture(self, wrappers: set[Element]) -> set[Element]:
        """Find boilerplate: flagged elements, menus, nested articles and their descendants."""
        dropped = set()
        in_article = set()
        headers = set()
        articles = set()
        boilerplate_sections = self._announced()
        count_links = self._sums(block.links for block in self._blocks)
        count_non_link_chars = self._sums(
            len(block.text) - block.link_chars for block in self._blocks
        )
        for element in self._elements[1:]:
            is_menu = count_links(element) >= max(
                _MENU_LINKS, count_non_link_chars(element) / _MENU_FILLER_CHARS
            )
            is_comment = element in boilerplate_sections or (
                element.tag == "article" and element.parent in articles
            )
            is_boilerplate = (
                element.is_furniture or is_menu or is_comment
            ) and element not in wrappers
            if element.tag == "article" or element.parent in articles:
                articles.add(element)
            if element.parent in headers and element.tag in HEADING_TAGS:
                continue
            if element.parent in dropped or is_boilerplate:
                dropped.add(element)
            # Unlike a site header, an article header contains a headline that should be kept.
            is_header = element.tag == "header" or "header" in element.words
            if (
                element.parent in (in_article if is_header else headers)
                and is_header == is_boilerplate
            ):
                headers.add(element)
            if element not in dropped and (
                element.parent in in_article or _has_article_hint(element)
            ):
                in_article.add(element)
        return dropped

    def _sums(self, block_values: Iterable[int]) -> Callable[[Element], int]:
        """Return a function that sums the values of an element's blocks in constant time."""
        prefix_sums = list(accumulate(block_values, initial=0))
        return lambda element: prefix_sums[element.end] - prefix_sums[element.first]

    def _wrappers(self) -> set[Element]:
        """Find the elements enclosing the main content, which are exempt from boilerplate rules."""
        wrappers: set[Element] = set()
        count_chars = self._sums(len(block.text) for block in self._blocks)
        half_page_chars = count_chars(self._elements[0]) / 2
        for element in self._elements:
            parent = element.parent
            is_headline = element.tag == "h1" and (
                parent.tag == "article"
                or count_chars(parent) - count_chars(element) > half_page_chars
            )
            if element.tag == "main" or (is_headline and parent.is_container):
                while element is not None and element not in wrappers:
                    wrappers.add(element)
                    element = element.parent
        return wrappers

    def _frames(self) -> set[Element]:
        """Find forms and widgets that may wrap an article, as a fallback when none is detected."""
        candidates: set[Element | None] = set()
        for element in reversed(self._elements):
            if element in candidates or (
                _has_article_hint(element) and not element.is_furniture
            ):
                candidates |= {element, element.parent}
        return {
            element for element in candidates if element and _may_be_wrapper(element)
        }

    def _containers_by_score(self) -> list[Element]:
        weights: dict[Element | None, float] = defaultdict(float)
        headline = None
        for text, _, link_chars, element in self._blocks:
            if element not in self._dropped:
                weights[element] += max(0, len(text) - link_chars)
                if headline is None and element.tag == "h1" and not link_chars:
                    headline = element
        subtree_chars = weights.copy()
        for node in reversed(self._elements):
            weights[node.parent] += weights[node] * (
                _SCORE_PROPAGATION_FACTOR if node.is_container else 1
            )
            subtree_chars[node.parent] += subtree_chars[node]
        while headline is not None and not headline.is_container:
            headline = headline.parent

        def score(container: Element) -> float:
            bonus = _HEADLINE_BONUS if container is headline and container.parent else 1
            if container.tag == "article":
                return subtree_chars[container] * bonus * _ARTICLE_BONUS
            return (
                weights[container]
                * bonus
                * (_NAME_BONUS if _has_article_hint(container) else 1)
            )

        containers = (
            node for node in self._elements if node.is_container and weights[node]
        )
        return sorted(containers, key=score, reverse=True)


def _has_article_hint(element: Element) -> bool:
    return element.tag in ("article", "main") or not element.words.isdisjoint(
        _ARTICLE_WORDS
    )


def _may_be_wrapper(element: Element) -> bool:
    if element.tag == "div":
        return len(element.words) > 1 and not element.words.isdisjoint(_WRAPPER_WORDS)
    return element.tag == "form" or not element.is_furniture


def _path(element: Element) -> str:
    """Build a top-down path of tags and classes, masking numbers that vary between pages."""
    steps = []
    while element is not None and len(steps) < _PATH_STEPS:
        names = sorted(
            {re.sub(r"\d+", "*", name) for name in element.classes or [element.id]}
        )
        steps.append(".".join([element.tag, *filter(None, names)]))
        element = element.parent
    return ">".join(reversed(steps))
