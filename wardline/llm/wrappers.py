"""Infer a site's template as a union-free regular expression (Crescenzi, Mecca and Merialdo, 2001).

A *wrapper* is initialized from one page and aligned with each subsequent page. A sequence of parts
that occurs twice in a row becomes a repeating group, a part found on only one side becomes optional,
and text that differs changes from a constant to a slot. Two wrappers are aligned the same way as a
wrapper and a page, so partial wrappers can be inferred independently and then merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

from wardline.llm.html_parts import TEXT, Part, parse_page

# Groups of up to this many parts are recognized as repeated; longer ones become optional parts.
MAX_PERIOD = 4
# JSON path of the pruned flag in a serialized wrapper.
PRUNED_PATH = "$[9]"


def page_expression(html: str) -> Part:
    """Build the wrapper for a single page, retaining the page's text in its slots."""
    return _collapse_repeats(parse_page(html))


def generalize_wrapper(wrapper: Part, other: Part, same_page: bool = False) -> None:
    """Generalize ``wrapper`` in place to also match ``other``, which is consumed and must not be reused."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pruned |= other.pruned
    wrapper.occurrences += other.occurrences
    wrapper.characters += other.characters
    wrapper.linked += other.linked
    if same_page:
        wrapper.constants |= other.constants
        wrapper.texts += other.texts
    else:
        wrapper.constants = dict(wrapper.constants.items() & other.constants.items())
        wrapper.pages += other.pages
        if wrapper.surroundings != other.surroundings:
            wrapper.surroundings = None
    if wrapper.label == TEXT:
        return
    merged = []
    for left, right in align_parts(wrapper.parts, other.parts):
        if left and right:
            generalize_wrapper(left, right, same_page)
        else:
            (left or right).optional = True
        merged.append(left or right)
    wrapper.parts = merged


def align_parts(
    left: list[Part], right: list[Part]
) -> Iterator[tuple[Part | None, Part | None]]:
    """Align two sequences of parts by label, in order. Unmatched parts are paired with ``None``."""
    if _get_labels(left) == _get_labels(right):
        yield from zip(left, right, strict=True)
        return
    left, right = _wrap_matching_groups(left, right), _wrap_matching_groups(right, left)
    matcher = SequenceMatcher(None, _get_labels(left), _get_labels(right))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(
                left[left_start:left_end], right[right_start:right_end], strict=True
            )
        else:
            yield from ((part, None) for part in left[left_start:left_end])
            yield from ((None, part) for part in right[right_start:right_end])


def prune_wrapper(wrapper: Part, max_parts: int) -> None:
    """Limit a wrapper's size by dropping the parts that appear on the fewest pages.

    If any are dropped, the wrapper is marked as ``pruned``, since its counts no longer cover all its pages.
    Constants are not pruned: a container never has more of them than there are blocks on one page.
    """
    # A parent has at least as many pages as its children and sorts before them, so the retained parts form a tree.
    parts = sorted(wrapper.walk(), key=lambda part: -part.pages)
    wrapper.pruned |= len(parts) > max_parts
    retained_parts = parts[:max_parts]
    retained_ids = set(map(id, retained_parts))
    for part in retained_parts:
        part.parts = [child for child in part.parts if id(child) in retained_ids]
        part.texts = []


def to_json(wrapper: Part) -> str:
    """Serialize a wrapper to JSON, excluding page texts."""

    def serialize(part: Part) -> list:
        fields = [
            part.optional,
            part.repeated,
            part.pages,
            part.occurrences,
            part.characters,
            part.linked,
        ]
        fields += [part.surroundings, part.pruned]
        return [
            part.label,
            list(map(serialize, part.parts)),
            *fields,
            sorted(part.constants.items()),
        ]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Part:
    """Deserialize a wrapper written by ``to_json``."""

    def deserialize(values: list) -> Part:
        label, parts, *fields, constants = values
        return Part(
            label, list(map(deserialize, parts)), *fields, constants=dict(constants)
        )

    return deserialize(json.loads(text))


def as_expression(part: Part) -> str:
    """Format a wrapper in regular expression notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
    inner = "".join(map(as_expression, part.parts))
    term = (
        TEXT
        if part.label == TEXT
        else inner if is_repeating_group(part) else f"<{part.tag}>{inner}</{part.tag}>"
    )
    quantifier = (
        ("*" if part.optional else "+") if part.repeated else "?" * part.optional
    )
    return f"({term}){quantifier}" if quantifier else term


def is_repeating_group(part: Part) -> bool:
    """Return whether a part is a repeating group rather than an element or a slot."""
    return part.label[0] == "("


def _collapse_repeats(element: Part) -> Part:
    """Recursively collapse consecutive matching sequences of parts into one repeated part or group."""
    collapsed: list[Part] = []
    for part in element.parts:
        collapsed.append(_collapse_repeats(part) if part.parts else part)
        while len(collapsed) > 1 and _collapse_trailing_repeat(collapsed):
            pass
    element.parts = collapsed
    return element


def _collapse_trailing_repeat(parts: list[Part]) -> bool:
    previous = parts[-2]
    while is_repeating_group(previous) and previous.label != parts[-1].label:
        previous = previous.parts[-1]
    if previous.label == parts[-1].label:
        _repeat(previous, parts.pop())
        return True
    for period in range(2, min(MAX_PERIOD, len(parts) - 1) + 1):
        preceding = parts[-period - 1]
        suffix = parts[-period:]
        if preceding.label == suffix[-1].label and _get_labels(
            parts[-2 * period : -period]
        ) == _get_labels(suffix):
            preceding = _group(parts[-2 * period : -period])
            parts[-2 * period :] = [preceding]
        elif is_repeating_group(preceding) and _get_labels(
            preceding.parts
        ) == _get_labels(suffix):
            del parts[-period:]
        else:
            continue
        _repeat(preceding, _group(suffix))
        return True
    return False


def _repeat(part: Part, repetition: Part) -> None:
    generalize_wrapper(part, repetition, same_page=True)
    part.repeated = True


def _wrap_matching_groups(parts: list[Part], model: list[Part]) -> list[Part]:
    """Wrap each sequence that matches a repeating group in ``model`` as a single occurrence of that group."""
    for group_labels in [
        _get_labels(group.parts)
        for group in model
        if is_repeating_group(group) and group.parts
    ]:
        regrouped: list[Part] = []
        for part in parts:
            regrouped.append(part)
            if _get_labels(regrouped[-len(group_labels) :]) == group_labels:
                regrouped[-len(group_labels) :] = [
                    _group(regrouped[-len(group_labels) :])
                ]
        parts = regrouped
    return parts


def _group(parts: list[Part]) -> Part:
    pages = max(part.pages for part in parts)
    occurrences = min(part.occurrences for part in parts)
    return Part(
        f"({'|'.join(_get_labels(parts))})",
        parts,
        pages=pages,
        occurrences=max(pages, occurrences),
    )


def _get_labels(parts: Sequence[Part]) -> list[str]:
    return [part.label for part in parts]
