"""Parse HTML into text lines with markup metadata, using the standard library's parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body br center details dialog div dl fieldset figure footer form "
    "header hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords that commonly indicate boilerplate.
BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|foot(er)?"
    r"|gdpr|masthead|menu|modal|nav(bar|igation)?|newsletter|notice|pagination|popup|promo[a-z]*"
    r"|related|replies|shar(e|ing)|side(bar)?|signup|social|sponsor[a-z]*|subscribe|toolbar|topbar"
    r"|widget)(?![a-z])"
)
ARTICLE_NAMES = re.compile(r"(?<![a-z])(article|entry|post|story)(?![a-z])")
HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")

# Classes such as "has-sidebar" or "tag-cookies" describe the page, not their element.
_MODIFIERS = re.compile(r"(?<![a-z])(has|with|without|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS - {"br"},
}
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")
# The parser fails on character references that exceed Python's int conversion digit limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#([0-9]{10,})")
_FEED_CHARS = 2**20


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or an inline element whose text is hidden or marked as boilerplate."""

    tag: str
    classes: str
    parent: Element | None
    is_unseen: bool = False
    looks_like_chrome: bool = False
    is_header: bool = False
    is_article: bool = False

    @property
    def kind(self) -> tuple[Element | None, str, str]:
        """The grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


@dataclass(slots=True)
class Line:
    """Text between block boundaries, with counts of tags since the previous line and within it."""

    text: str
    link_chars: int
    tags: int
    inline_tags: int
    element: Element

    @property
    def prose_chars(self) -> int:
        return len(self.text) - self.link_chars


class Page:
    """A parsed page: its non-empty lines, and its elements with parents before children."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines = lines
        self.elements = elements
        self.line_counts = self.line_totals(1 for _ in lines)

    def totals(
        self, values: Iterable[tuple[Element, float]], decay: float = 1
    ) -> dict[Element, float]:
        """Sum values over each element's subtree, multiplying by ``decay`` at each level up."""
        totals = dict.fromkeys(self.elements, 0)
        for element, value in values:
            totals[element] += value
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element] * decay
        return totals

    def line_totals(self, values: Iterable[float]) -> dict[Element, float]:
        return self.totals(zip((line.element for line in self.lines), values))

    def with_descendants(self, roots: Iterable[Element]) -> set[Element]:
        result = set(roots)
        for element in self.elements if result else ():
            if element.parent in result:
                result.add(element)
        return result

    def container_of(self, element: Element) -> Element:
        """Return the nearest container (self or ancestor) that is an article or is multi-line."""
        while (
            element.parent
            and element.tag != "article"
            and self.line_counts[element] < 2
        ):
            element = element.parent
        return element.parent if element.tag in PARAGRAPH_TAGS else element


def parse_page(html: str) -> Page:
    """Parse HTML in chunks. A truncated tag at the end of the input is dropped."""
    html = _OVERSIZED_CHAR_REFERENCE.sub(
        lambda match: f"&#{match[1].lstrip('0')[:9] or 0}", html
    )
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    if not _UNFINISHED_TAG.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return Page(parser.lines, parser.elements)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._inline_tags = 0
        self._link_in: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while tag in _CLOSED_BY.get(self._current.tag, ()):
                self._close()
            if not self._current.is_unseen:
                self.end_line()
        self._tags += 1
        self._inline_tags += tag not in BLOCK_TAGS
        if tag in VOID_TAGS:
            return
        element = self._describe(tag, dict(attrs))
        if tag == "a":
            self._link_in = self._current if "href" in dict(attrs) else None
        if tag in BLOCK_TAGS or element.is_unseen or self._open[tag]:
            self._current = element
            self._open[tag] += 1
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._link_in = None
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self.end_line()
        if self._open[tag] and tag not in ("body", "html"):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_in else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(text, link_chars, self._tags, self._inline_tags, self._current)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0

    def _close(self) -> str:
        element = self._current
        if element.tag in BLOCK_TAGS and not element.is_unseen:
            self.end_line()
        if self._link_in is element:
            self._link_in = None
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> Element:
        classes = attributes.get("class") or ""
        element = Element(
            tag, classes, self._current, self._current.is_unseen or tag in NON_TEXT_TAGS
        )
        element.is_header = tag == "header"
        element.is_article = tag in ("article", "main")
        element.looks_like_chrome = tag in BOILERPLATE_TAGS
        if attributes and tag not in ("body", "html"):
            # Ignore ids on headings and inline anchors: they are text slugs and may contain any word.
            element_id = (
                ""
                if tag in HEADING_TAGS or tag not in BLOCK_TAGS
                else attributes.get("id") or ""
            )
            names = re.sub(
                "(?<=[a-z])(?=[A-Z])", "-", f"{classes} {element_id}"
            ).lower()
            names = _MODIFIERS.sub("", names)
            element.is_article |= bool(ARTICLE_NAMES.search(names))
            element.is_header |= bool(HEADER_NAMES.search(names))
            element.looks_like_chrome |= bool(
                element.is_header
                or attributes.get("role") in BOILERPLATE_ROLES
                or BOILERPLATE_NAMES.search(names)
            )
            element.is_unseen |= bool(
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or _HIDDEN_STYLE.search(attributes.get("style") or "")
                or (element.looks_like_chrome and tag not in BLOCK_TAGS)
            )
        return element
