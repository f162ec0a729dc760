"""Select the text slots that make up a page's article, using statistics from the site's wrapper.

A wrapper separates slots from the template, but does not identify the main content. The article is
the container whose own paragraphs hold the most varying, non-link text across the site. Constant
text, link lists and elements labelled as boilerplate are excluded from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from wardline.llm.html_parts import PROSE_TAGS, TEXT, Part, text_hash
from wardline.llm.wrappers import align_parts, is_repeating_group

# A container must appear on at least this many pages for its constant text to count as template text.
MIN_PAGES = 4
MAX_LINK_DENSITY = 0.7
# The top-scoring container's parent is included if its own paragraphs exceed this fraction of that container's text.
SURROUNDING_SHARE = 0.2

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, words in class/id/role names, and prefixes or suffixes of those words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads alert complementary consent contentinfo hidden modal replies reply share sharing social".split()
)
BOILERPLATE_AFFIXES = tuple(
    "advert banner breadcrumb comment comments cookie footer header masthead menu nav newsletter notice pagination "
    "popup promo related sidebar sponsor subscribe".split()
)
# A name containing one of these describes a layout or a topic, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset(
    "category commentary has no overflow tag with without".split()
)


class Match:
    """A page part paired with its counterpart in the wrapper, or with itself if it has none."""

    def __init__(
        self, part: Part, site_part: Part, parent: Match | None = None
    ) -> None:
        self.part = part
        self.site = site_part
        self.outer = parent
        self.tag = part.tag
        self.is_box = not (
            self.tag == TEXT or self.tag in PROSE_TAGS or is_repeating_group(part)
        )
        self.box = site_part if self.is_box else parent.box
        pairs = align_parts(part.parts, site_part.parts) if part.parts else ()
        self.inner = [
            Match(child, site_child or child, self)
            for child, site_child in pairs
            if child
        ]
        self.has_headline = self.tag == "h1" or any(
            match.has_headline for match in self.inner
        )
        # An element enclosing explicitly marked content is page layout, not boilerplate, regardless of its label.
        is_main_content = self.tag == "main" or (
            self.tag == "article" and self.has_headline
        )
        self.frames = is_main_content or (
            self.tag != "aside" and any(match.frames for match in self.inner)
        )
        is_reply = self.tag == "article" and bool(_find_ancestor(parent, "article"))
        self.furniture = (
            not self.frames
            and not is_repeating_group(part)
            and (is_reply or _is_boilerplate(part.label))
        )

    def content(self, into_boxes: bool = True) -> Iterator[Match]:
        """Yield descendants, skipping boilerplate subtrees."""
        stack = self.inner[::-1]
        while stack:
            match = stack.pop()
            if not match.furniture and (into_boxes or not match.is_box):
                yield match
                stack += match.inner[::-1]

    def slots(self, into_boxes: bool = True) -> list[Match]:
        """Return the text slots in the content, excluding link lists."""
        text_slots = (match for match in self.content(into_boxes) if match.tag == TEXT)
        return [
            slot
            for slot in text_slots
            if slot.outer.tag in HEADINGS or not slot.is_mostly_links()
        ]

    def is_mostly_links(self) -> bool:
        """Return whether this slot's site-wide link density exceeds ``MAX_LINK_DENSITY``."""
        return self.site.linked > MAX_LINK_DENSITY * self.site.characters

    def constants(self, min_pages: int = MIN_PAGES) -> dict[int, int]:
        """Return the nearest container's template constants, provided it appears on at least ``min_pages`` pages."""
        return self.box.constants if self.box.pages >= min_pages else {}

    def varying_texts(self, min_pages: int = MIN_PAGES) -> list[tuple[int, str]]:
        """Return this slot's (position, text) pairs, excluding template text."""
        constants = self.constants(min_pages)
        return [
            block
            for block in self.part.texts
            if not constants or text_hash(block[1]) not in constants
        ]


class ContentScore(NamedTuple):
    """A container's score: semantic tag count (``marked``), then varying and total non-link characters per page."""

    marked: int
    varying: float
    prose: float


class Site:
    """A site wrapper with a content score for each container and the region that holds the article on most pages."""

    def __init__(self, wrapper: Part) -> None:
        self.wrapper = wrapper
        candidates = _find_candidate_boxes(wrapper, wrapper)
        self._merits = {id(node.site): _merit(node) for node in candidates}
        # Containers with text alongside the article region on any page must not be a fallback when it is missing.
        self._beside: set[int] = set()
        if eligible := [
            node
            for node in candidates
            if self._merit(node).varying > 0 or self._merit(node).marked
        ]:
            best = max(
                eligible,
                key=lambda node: (
                    self._merit(node).marked,
                    self._merit(node).varying * node.site.pages,
                ),
            )
            region = self._widened(best)
            other_pages = wrapper.pages - region.site.pages
            cooccurring = [
                node
                for node in candidates
                if any(
                    slot.site.pages > other_pages
                    for slot in node.slots(into_boxes=False)
                )
            ]
            in_region = {region, *region.content()}.intersection(eligible)
            self._beside = {
                id(node.site) for node in cooccurring if node not in in_region
            }

    def main_text(self, page: Part, page_wrapper: Part | None = None) -> str:
        """Return the article's text blocks in page order, one per line.

        If ``page_wrapper`` is given, the site wrapper is only used to exclude containers alongside the usual article.
        """
        candidates = _find_candidate_boxes(page, self.wrapper)
        excluded_ids = {
            id(node.part) for node in candidates if id(node.site) in self._beside
        }
        if page_wrapper:
            candidates = _find_candidate_boxes(page, page_wrapper)
        candidates = [node for node in candidates if id(node.part) not in excluded_ids]
        if not candidates:
            return ""
        best = max(candidates, key=self._merit)
        article = self._widened(best)
        slots = article.slots()
        if not any(slot.outer.tag == "h1" for slot in slots):
            slots += _find_headline(article)
        # A mostly constant article indicates duplicate pages rather than template text.
        is_duplicate = 2 * self._merit(best).varying < self._merit(best).prose
        unfiltered = set(slots) if is_duplicate else _find_article_specific_slots(best)
        blocks = (
            block
            for slot in slots
            for block in (
                slot.part.texts if slot in unfiltered else slot.varying_texts()
            )
        )
        return "\n".join(text for _, text in sorted(blocks))

    def _merit(self, container: Match) -> ContentScore:
        return self._merits.get(id(container.site)) or _merit(container)

    def _widened(self, node: Match) -> Match:
        """Expand a container to its enclosing ``article``, or else to cover its repetitions, sections and lead-in."""
        if article := _find_ancestor(node, "article"):
            return article
        threshold = SURROUNDING_SHARE * self._merit(node).prose
        while node.outer:
            is_fragment = node.site.repeated or node.tag in (
                "section",
                "table",
                "tbody",
            )
            if (
                node.is_box
                and node.outer.is_box
                and not is_fragment
                and self._merit(node.outer).varying <= threshold
            ):
                break
            node = node.outer
        return node


def count_prose_chars(page: Part) -> None:
    """Set each container's ``characters`` to the number of non-link characters in its own paragraphs."""
    stack = [Match(page, page)]
    while stack:
        match = stack.pop()
        if match.is_box:
            match.part.characters = _get_prose_length(match)
        stack += match.inner


def _get_prose_length(node: Match) -> int:
    """Return the non-link character count. A page-level wrapper stores the site-wide total on the container."""
    return node.site.characters or sum(
        slot.site.characters - slot.site.linked for slot in node.slots(into_boxes=False)
    )


def _find_article_specific_slots(container: Match) -> set[Match]:
    """Return slots of nested containers whose surrounding text never varies, so are constant only across duplicates."""
    slots = {
        slot
        for slot in container.slots()
        if slot.box is not container.site and slot.box.surroundings
    }
    return (
        slots
        if slots
        and any(slot.varying_texts() for slot in container.slots(into_boxes=False))
        else set()
    )


def _find_candidate_boxes(page: Part, wrapper: Part) -> list[Match]:
    """Return non-boilerplate containers with text. An element wrapping the whole page, e.g. a form, is just layout."""
    root = match = Match(page, wrapper)
    while len(match.inner) == 1:
        match = match.inner[0]
        match.furniture &= not any(
            child.is_box and not child.furniture for child in match.inner
        )
    return [
        node
        for node in (root, *root.content())
        if node.is_box and node.slots(into_boxes=False)
    ]


def _merit(container: Match) -> ContentScore:
    """Score a container. Repeated elements, like teasers and comments, are down-weighted and their tags ignored."""
    ancestors = (_find_ancestor(container, tag) for tag in ("main", "article"))
    semantic_tag_count = sum(
        bool(node) and node.site.occurrences < 1.5 * node.site.pages
        for node in ancestors
    )
    avg_chars = _get_prose_length(container) / container.site.pages
    penalty = math.sqrt(container.site.occurrences / container.site.pages)
    return ContentScore(
        semantic_tag_count,
        (avg_chars - sum(container.constants().values())) / penalty,
        avg_chars / penalty,
    )


def _find_headline(article: Match) -> list[Match]:
    """Return the slots of the nearest ``h1`` that varies between pages, searching headers and enclosing elements."""
    scope = article
    while scope:
        headers = [
            match
            for match in scope.inner
            if match.furniture and "header" in match.part.label and scope.outer
        ]
        slots = [
            slot
            for node in (scope, *headers)
            for slot in node.slots()
            if slot.outer.tag == "h1"
        ]
        if headline_slots := [
            slot
            for slot in slots
            if slot.varying_texts(min_pages=2) and not slot.is_mostly_links()
        ]:
            return headline_slots
        scope = scope.outer
    return []


def _find_ancestor(match: Match | None, tag: str) -> Match | None:
    while match and match.tag != tag:
        match = match.outer
    return match


@lru_cache(maxsize=4096)
def _is_boilerplate(label: str) -> bool:
    tag, *names = label.split()
    if tag in HEADINGS:
        return "hidden" in names
    words = [
        word
        for name in names
        if MODIFIER_WORDS.isdisjoint(name.split("-"))
        for word in name.split("-")
    ]
    return tag in BOILERPLATE_TAGS or any(
        word in BOILERPLATE_WORDS
        or word.startswith(BOILERPLATE_AFFIXES)
        or word.endswith(BOILERPLATE_AFFIXES)
        for word in words
    )
