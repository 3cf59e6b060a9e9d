"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Per-line
text-to-tag ratios are smoothed across the page, then clustered to find the threshold above which a
line is content. This implementation adds two extensions. First, links and anything whose markup or
structure indicates a menu, ad or comment count as markup rather than text. Second, the selection
expands from dense lines to their container, so an article keeps its short lines and headings.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playtrail.llm.frames import text_or_empty
from playtrail.llm.html_frames import detect_boilerplate_lines
from playtrail.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_html_lines,
)
from playtrail.llm.workers import prepare_workers

SMOOTHING_LINES = 1.0

_SMALL_CONTAINER_RATIO = 0.2
# Allow for a byline and a date between the title and the first heading.
_MAX_TITLE_DISTANCE = 3
_MAX_TAGLINE_CHARS = 120


def extract_text(pages: DataFrame, smoothing: float = SMOOTHING_LINES) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and navigation-only pages yield an empty string.
    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Each page is processed
    independently, without a shuffle, using memory proportional to its size.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    prepare_workers(pages.sparkSession)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode(errors="replace") for html in html_batch)
        return pa.array(
            [extract_main_text(html, smoothing) for html in decoded], pa.string()
        )

    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(text_or_empty("html").cast("binary"))
    )


def extract_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text from a single HTML page."""
    lines, elements = parse_html_lines(html)
    non_link_chars = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines], np.int64
    )
    is_boilerplate = detect_boilerplate_lines(lines, elements, non_link_chars)
    text_chars = np.where(is_boilerplate, 0, non_link_chars)
    if not text_chars.any():
        return ""

    ratios = np.log1p(text_chars / np.array([max(line.tags, 1) for line in lines]))
    smoothed = _smooth(ratios, smoothing) * (text_chars > 0)
    dense_chars = np.where(
        smoothed >= _compute_kmeans_threshold(smoothed), text_chars, 0
    )
    is_content = (
        _detect_content_regions(lines, elements, dense_chars, text_chars > 0)
        & ~is_boilerplate
    )
    is_content &= ~_detect_link_lists(lines, non_link_chars, is_content)
    return "\n".join(lines[idx].text for idx in np.flatnonzero(is_content))


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _compute_kmeans_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the markup centroid fixed at 0."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _detect_content_regions(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    has_text: np.ndarray,
) -> np.ndarray:
    """Flag lines in the container with the most dense text and in structurally similar ones.

    Containers that are marked as main content or contain the title take priority. A title that
    precedes the selected containers is also included, unless they start with their own heading
    more than ``_MAX_TITLE_DISTANCE`` lines after it.
    """
    containers = _assign_containers(elements)
    scores: Counter[Element] = Counter()
    for idx in np.flatnonzero(dense_chars):
        scores[containers[lines[idx].element]] += dense_chars[idx]
    title_indices = [
        i for i, line in enumerate(lines) if line.element.is_title and has_text[i]
    ]
    title_scores = _score_title_containers(
        title_indices, lines, containers, dense_chars
    )
    scores |= title_scores
    best_container = max(
        scores, key=lambda elem: (elem.is_main + (elem in title_scores), scores[elem])
    )

    in_region = np.zeros(len(lines), bool)
    for region in (
        container
        for container in scores
        if _have_similar_structure(container, best_container)
    ):
        in_region[region.first : region.end] = True
    if best_container.parent is None:
        # The article has no dedicated container, so use the page minus its low-scoring containers.
        in_region &= [
            scores[containers[line.element]]
            > _SMALL_CONTAINER_RATIO * scores[best_container]
            for line in lines
        ]
    start = in_region.argmax()
    preceding_titles = [title_idx for title_idx in title_indices if title_idx < start]
    if preceding_titles and not in_region[title_indices].any():
        has_heading = lines[start].element.tag in HEADING_TAGS
        in_region[preceding_titles[-1]] = (
            not has_heading or start - preceding_titles[-1] <= _MAX_TITLE_DISTANCE
        )
    return in_region


def _score_title_containers(
    title_indices: list[int],
    lines: list[Line],
    containers: dict[Element, Element],
    dense_chars: np.ndarray,
) -> Counter[Element]:
    """Score each title's container by the dense text from the title to the next menu or title.

    A title in the root container is assigned to the next line's container. If the first title is
    followed only by a tagline and a menu, it is treated as the site name and skipped.
    """
    in_menu = _mask_consecutive(
        np.array([2 * line.link_chars > len(line.text) for line in lines])
    )
    scores: Counter[Element] = Counter()
    for title_idx, next_title_idx in pairwise([*title_indices, len(lines)]):
        candidates = (
            containers[line.element] for line in lines[title_idx : title_idx + 2]
        )
        if container := next((elem for elem in candidates if elem.parent), None):
            section = slice(title_idx, min(next_title_idx, container.end))
            is_before_menu = np.cumsum(in_menu[section]) == 0
            is_masthead = (
                not is_before_menu.all()
                and dense_chars[section].sum() <= _MAX_TAGLINE_CHARS
            )
            if not is_masthead or title_idx > title_indices[0]:
                scores[container] += dense_chars[section][is_before_menu].sum()
    return scores


def _assign_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its enclosing article, or the nearest multi-line or main container."""
    root, *descendants = elements
    containers = {root: root}
    for element in descendants:
        parent_container = containers[element.parent]
        is_multiline_container = element.tag in CONTAINER_TAGS and element.size > 1
        starts_container = parent_container.tag != "article" and (
            is_multiline_container or element.is_main
        )
        containers[element] = element if starts_container else parent_container
    return containers


def _have_similar_structure(left: Element, right: Element) -> bool:
    """Return whether two containers are the same element or share a path of tags and classes.

    A shared path only counts for ``section`` elements and elements that have a class.
    """
    is_distinctive = left.tag == "section" or bool(left.classes)
    return left is right or (is_distinctive and left.nesting == right.nesting)


def _detect_link_lists(
    lines: list[Line], non_link_chars: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Flag menus and banners within the content.

    A menu is a run of link-heavy lines, or one such line with more than two links. A banner is a
    single-line ``div`` that is link-heavy or contains a linked image.
    """
    is_link_heavy = is_content & (
        2 * non_link_chars < [line.link_chars for line in lines]
    )
    is_single_line_div = np.array(
        [line.element.tag == "div" and line.element.size == 1 for line in lines]
    )
    has_linked_image = [
        line.links > line.link_chars and "img" in line.inline_tags for line in lines
    ]
    is_menu = _mask_consecutive(is_link_heavy) | is_link_heavy & [
        line.links > 2 for line in lines
    ]
    return is_menu | is_single_line_div & (is_link_heavy | has_linked_image)


def _mask_consecutive(mask: np.ndarray) -> np.ndarray:
    """Keep only the True values that are adjacent to another True value."""
    return mask & (np.convolve(mask, [1, 0, 1])[1:-1] > 0)
