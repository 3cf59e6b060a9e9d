"""Detect boilerplate lines around a web page's article, regardless of how much text they contain.

Comments and notices are prose, so the text-to-tag ratio cannot distinguish them from an article.
They are detected from the page's markup hints or, where there are none, from their structure.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from playtrail.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Element, Line
from playtrail.llm.text import lengths_to_offsets

_WRAPPER_TAGS = frozenset({"div", "section"})
_POST_TAGS = frozenset("article div li section".split())
_BYLINE_TAGS = frozenset("b cite em i small span strong".split())
_SENTENCE_ENDS = tuple(".!?。！？")
_MAX_LABEL_CHARS = 60
_MAX_CALL_TO_ACTION_LINES = 2

_Span = tuple[int, int]


def detect_boilerplate_lines(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines in menus, adverts, notices or comments. ``char_counts`` holds each line's length."""
    ancestors = _find_title_and_main_ancestors(elements)
    candidates = [element for element in elements[1:] if element not in ancestors]
    is_boilerplate = _spans_to_mask(
        ((element.first, element.end) for element in candidates if element.is_frame),
        len(lines),
    )
    is_boilerplate |= _spans_to_mask(
        _find_link_blocks(lines, candidates, char_counts), len(lines)
    )
    is_boilerplate |= _spans_to_mask(
        _find_post_threads(lines, candidates, np.where(is_boilerplate, 0, char_counts)),
        len(lines),
    )

    # A container with most of the remaining text wraps the article, despite any hints or controls.
    char_offsets = lengths_to_offsets(np.where(is_boilerplate, 0, char_counts))
    ambiguous = [element for element in ancestors if element.is_frame]
    ambiguous += [
        element for element in candidates if _is_call_to_action(lines, element)
    ]
    boilerplate_spans = (
        (element.first, element.end)
        for element in ambiguous
        if element.tag not in CONTAINER_TAGS
        or 2 * (char_offsets[element.end] - char_offsets[element.first])
        <= char_offsets[-1]
    )
    return is_boilerplate | _spans_to_mask(boilerplate_spans, len(lines))


def _find_title_and_main_ancestors(elements: list[Element]) -> set[Element]:
    """Return the title and ``main`` elements together with all their ancestors."""
    ancestors = set()
    for element in (node for node in elements if node.is_title or node.tag == "main"):
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _find_link_blocks(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> Iterator[_Span]:
    """Yield the span of each block with multiple links, at most a short label, and no sentences."""
    ends_sentence = np.array(
        [line.text.endswith(_SENTENCE_ENDS) for line in lines], bool
    )
    line_metrics = (
        [line.links for line in lines],
        char_counts,
        ends_sentence & (char_counts > 0),
    )
    prefix_sums = [lengths_to_offsets(metric).tolist() for metric in line_metrics]
    for block in (element for element in elements if element.tag in _WRAPPER_TAGS):
        num_links, unlinked_chars, num_sentences = (
            sums[block.end] - sums[block.first] for sums in prefix_sums
        )
        if num_links > 1 and unlinked_chars <= _MAX_LABEL_CHARS and not num_sentences:
            yield block.first, block.end


def _find_post_threads(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> Iterator[_Span]:
    """Yield the span of each thread of bylined posts or linked teasers after the article.

    Spans include the thread's heading. A thread is treated as main content if more text follows it
    within its parent, or if none precedes it.
    """
    threads = defaultdict(list)
    for element in elements:
        if element.tag in _POST_TAGS and element.size > 1 and _is_post(lines, element):
            threads[element.parent, element.tag, *element.classes.split()[:1]].append(
                element
            )
    is_heading = np.array([line.element.tag in HEADING_TAGS for line in lines], bool)
    prose_offsets = lengths_to_offsets(np.where(is_heading, 0, char_counts))
    for (parent, *_), posts in threads.items():
        start = posts[0].first
        thread_chars = sum(
            prose_offsets[post.end] - prose_offsets[post.first] for post in posts
        )
        other_chars = prose_offsets[parent.end] - prose_offsets[start] - thread_chars
        if len(posts) > 1 and other_chars <= _MAX_LABEL_CHARS < prose_offsets[start]:
            yield start - int(is_heading[start - 1]), posts[-1].end


def _is_post(lines: list[Line], element: Element) -> bool:
    """Return whether an element starts with a linked heading, an author name or a date."""
    line = lines[element.first]
    if line.element.tag in HEADING_TAGS:
        return element.tag == "article" and line.link_chars >= len(line.text)
    if len(line.text) > _MAX_LABEL_CHARS or line.text.endswith(_SENTENCE_ENDS):
        return False
    # Article paragraphs and list items can also start with emphasis, so it is not a byline there.
    has_byline = line.element.tag not in ("p", "li") and not _BYLINE_TAGS.isdisjoint(
        line.inline_tags
    )
    return has_byline or line.links > 0 or "time" in line.inline_tags


def _is_call_to_action(lines: list[Line], element: Element) -> bool:
    """Return whether an element is a small block with a button or input, excluding code blocks."""
    is_small_block = (
        element.tag in _WRAPPER_TAGS and element.size <= _MAX_CALL_TO_ACTION_LINES
    )
    if not (is_small_block and element.has_control):
        return False
    return all(line.element.tag != "pre" for line in lines[element.first : element.end])


def _spans_to_mask(spans: Iterable[_Span], num_lines: int) -> np.ndarray:
    depth_changes = np.zeros(num_lines + 1, np.int64)
    for start, end in spans:
        depth_changes[start] += 1
        depth_changes[end] -= 1
    return np.cumsum(depth_changes[:-1]) > 0
