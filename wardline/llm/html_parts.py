"""Parse an HTML page into a tree of parts representing its block elements and text.

Inline tags are stripped and their text is kept. Scripts, styles, comments and hidden inline elements
are skipped, and unclosed tags are closed where a browser would close them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"
# Block tags nested deeper than this still separate text blocks, but add no tree level.
MAX_DEPTH = 48

# Block-level elements, void elements that break a block, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
# The remaining void elements, which never have an end tag.
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Elements that belong to the prose of their parent. All others are *containers*.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z!?/]))
    | <!--.*?(?:-->|\Z)
    | <(?P<unseen>{NON_RENDERED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(slots=True)
class Part:
    """A term of a union-free regular expression: a text slot, an element or a group of ``parts``.

    An element's ``label`` is its tag followed by its class, id and role names. ``pages`` counts the
    pages containing the part, and ``occurrences`` its total appearances on them. ``characters`` and
    ``linked`` count a slot's total and link characters. ``constants`` maps hash to length for each
    text that a container has on all its pages. In a single-page expression, a slot also stores
    ``texts`` as (position, text) pairs.

    ``surroundings`` is a hash of the texts in a container's ancestors, or ``None`` if they differ
    between its pages. ``pruned`` indicates that parts have been dropped from a wrapper.
    """

    label: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    characters: int = 0
    linked: int = 0
    surroundings: int | None = 0
    pruned: bool = False
    constants: dict[int, int] = field(default_factory=dict)
    texts: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The tag name from the element's label."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Part]:
        """Yield this part and all its descendants."""
        stack = [self]
        while stack:
            part = stack.pop()
            yield part
            stack += part.parts


def parse_page(html: str) -> Part:
    """Parse HTML into a tree of the elements that contain text, without collapsing repeated elements."""
    builder = _TreeBuilder()
    for text, _, slash, tag, attributes in _TOKEN.findall(html):
        if text:
            builder.add_text(text)
        elif slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Part("html")]
        self.tags = ["html"]
        self.boxes = self.open.copy()
        self.pieces: list[str] = []
        self.in_link = False
        # Stack holding the tag of the open hidden inline element, plus one entry per nested element with that tag.
        self.hidden: list[str] = []
        self.linked = self.blocks = 0

    def add_text(self, text: str) -> None:
        if self.hidden:
            return
        self.pieces.append(_decode_entities(text))
        if self.in_link:
            self.linked += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.hidden.clear()
            if self.tags[-1] == "p" and tag not in ("button", "select"):
                self._close()
            if tag in IMPLIED_END_TAGS:
                closable, boundaries = IMPLIED_END_TAGS[tag]
                nearest = next(
                    (
                        name
                        for name in reversed(self.tags)
                        if name in closable or name in boundaries
                    ),
                    None,
                )
                if nearest in closable:
                    self.end(nearest)
            if len(self.open) < MAX_DEPTH:
                self.open.append(
                    Part(_build_label(tag, attributes) if attributes else tag)
                )
                self.tags.append(tag)
                self.boxes.append(
                    self.boxes[-1] if tag in PROSE_TAGS else self.open[-1]
                )
        elif self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
        elif tag in BREAK_TAGS:
            self._end_block()
        elif (
            attributes
            and tag not in VOID_TAGS
            and _is_hidden(_parse_attributes(attributes))
        ):
            self.hidden.append(tag)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.in_link = False
            self.hidden.clear()
            while tag in self.tags and self._close() != tag:
                pass
        elif self.hidden and tag == self.hidden[-1]:
            self.hidden.pop()
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Part:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        _set_context(self.open[0], 0)
        return self.open[0]

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            slot = Part(TEXT, characters=len(text), linked=min(self.linked, len(text)))
            self.boxes[-1].constants[text_hash(text)] = len(text)
            slot.texts.append((self.blocks, text))
            self.open[-1].parts.append(slot)
            self.blocks += 1
        self.pieces, self.linked = [], 0

    def _close(self) -> str:
        element = self.open.pop()
        self.boxes.pop()
        if element.parts:
            if element.label in ("div", "td"):
                # Distinguish unnamed containers by their first child.
                first_child = element.parts[0]
                element.label += " >" + (
                    "a"
                    if 2 * first_child.linked > first_child.characters
                    else first_child.tag
                )
            self.open[-1].parts.append(element)
        return self.tags.pop()


def text_hash(text: str) -> int:
    """Return the CRC32 hash used to recognize recurring text in a container."""
    return zlib.crc32(text.encode())


def _set_context(element: Part, context_hash: int) -> None:
    element.surroundings = context_hash
    context_hash += sum(element.constants)
    for part in element.parts:
        if part.parts:
            _set_context(part, context_hash)


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric references are replaced without being parsed."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Return attribute values keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_attr = (
        "hidden" in attrs or attrs.get("aria-hidden", "").lower() == "true"
    )
    return has_hidden_attr or bool(_DISPLAY_NONE.search(attrs.get("style", "")))


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, classes, id and role. Digits are stripped because they vary between pages."""
    attrs = _parse_attributes(attributes)
    raw_names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    names = {
        re.sub(r"(?<=[a-z])(?=[A-Z])|[\W\d_]+", "-", name).strip("-").lower()
        for name in raw_names.split()
    }
    if _is_hidden(attrs):
        names.add("hidden")
    return " ".join([tag, *sorted(names - {""})])
