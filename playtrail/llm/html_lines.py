"""Parse a web page into text lines using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, which delimit lines of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain a whole article.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not visible page text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Prefixes of modifier classes that describe an element's content or layout, e.g. ``has-comments``.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Class/id words that associate an element with the article, e.g. ``entry-header``.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Truncate long numeric character references, since int() rejects strings with thousands of digits.
# Eight digits already exceed the highest Unicode code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``is_frame`` flags boilerplate, and ``is_unseen`` an element whose text is skipped. ``is_main``
    means its tag or role declares it the main content. ``is_title`` means it is an ``h1`` or a
    heading that matches the page title. ``has_control`` means it directly contains a form, button
    or input. ``nesting`` is an ID shared by elements with the same path of tags and classes.
    """

    tag: str
    classes: str
    parent: Element | None
    is_frame: bool
    is_unseen: bool
    first: int
    end: int = 0
    nesting: int = 0
    is_main: bool = False
    is_title: bool = False
    has_control: bool = False

    @property
    def size(self) -> int:
        return self.end - self.first


@dataclass(slots=True)
class Line:
    """The text of one block, with its link count and link text length.

    ``tags`` counts the start tags since the previous line. ``inline_tags`` lists the inline
    elements that start within this line.
    """

    text: str
    links: int
    link_chars: int
    tags: int
    inline_tags: tuple[str, ...]
    element: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and elements in document order. Malformed HTML is tolerated."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    """Parser that tracks only block and hidden elements, so unclosed inline tags are harmless."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("body", "", None, False, False, 0)]
        self._open = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._nestings: dict[tuple[int, str, str], int] = {}
        self._page_name = ""
        self._parts: list[str] = []
        self._inline_tags: set[str] = set()
        self._links = self._link_chars = self._tags = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_element()
        elif tag == "br":
            self._line_break()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
            self._links += self._in_link
        else:
            self._inline_tags.add(tag)
        self._open.has_control |= tag in ("button", "form", "input")
        self._tags += 1
        if tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close_element()

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title" and not self._page_name:
            self._page_name = " ".join(data.split())
        if self._open.is_unseen:
            return
        self._parts.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._in_link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Skip unterminated markup, which the base class parses as text in quadratic time."""
        while not self.cdata_elem and _MARKUP_START_PATTERN.match(self.rawdata):
            unparsed, self.rawdata = self.rawdata, ""
            if not unparsed.startswith("<!--"):
                self.feed(unparsed.partition(">")[2])
        super().close()
        self._end_line()
        while self._open:
            self._close_element()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in BLOCK_TAGS
        is_boilerplate = self._marks_frame(tag, attributes)
        skip_text = (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        if is_block or skip_text or self._open_tags[tag]:
            skip_text = skip_text or self._open.is_unseen
            classes = attributes.get("class", "")
            path_key = self._open.nesting, tag, classes
            self._open = Element(
                tag, classes, self._open, is_boilerplate, skip_text, len(self.lines)
            )
            self._open.nesting = self._nestings.setdefault(
                path_key, len(self._nestings) + 1
            )
            self._open.is_main = bool(
                {tag, attributes.get("role")} & {"article", "main"}
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def _marks_frame(self, tag: str, attributes: dict[str, str]) -> bool:
        words = _extract_class_and_id_words(tag, attributes) if attributes else set()
        markers = (
            _BOILERPLATE_TAGS & {tag}
            | _BOILERPLATE_WORDS & words
            | _BOILERPLATE_ROLES & {attributes.get("role")}
        )
        # Exempt article headers, which hold the title, and syntax highlighting inside <pre>.
        if (
            self._open_tags["article"]
            or self._open_tags["main"]
            or words & _ARTICLE_WORDS
        ):
            markers -= {"header"}
        return bool(markers) and not self._open_tags["pre"]

    def _close_element(self) -> None:
        self._open.end = len(self.lines)
        self._open_tags[self._open.tag] -= 1
        self._open = self._open.parent

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._parts.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            markup_stats = (
                self._links,
                self._link_chars,
                self._tags,
                tuple(self._inline_tags),
            )
            self.lines.append(Line(text, *markup_stats, self._open))
            self._open.is_title |= self._is_title(text)
            self._tags = 0
        self._parts, self._inline_tags, self._links, self._link_chars = [], set(), 0, 0

    def _is_title(self, text: str) -> bool:
        tag, page_title = self._open.tag, self._page_name
        return tag == "h1" or (
            tag in HEADING_TAGS
            and 3 * len(text) > len(page_title)
            and text in page_title
        )


def _extract_class_and_id_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize an element's classes and id into lowercase words, skipping modifier names.

    Links are ignored because their names describe the target. Heading ids are ignored because they
    are generated from the heading text.
    """
    if tag == "a":
        return set()
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    words = set()
    for name in [*attributes.get("class", "").split(), element_id]:
        tokens = [token.lower() for token in _IDENTIFIER_WORD_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(tokens[:1]):
            words.update(tokens)
    return words


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
