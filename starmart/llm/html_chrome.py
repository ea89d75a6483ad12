"""Detect HTML boilerplate (non-article content) from a page's markup and structure."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from starmart.llm.html_lines import HEADING_TAGS, PARAGRAPH_TAGS, Element, Line, Page

# Fraction of link text above which lines are treated as links rather than prose.
LINK_DENSITY_THRESHOLD = 0.66
# Maximum length of a signature line (a commenter's name and date).
SIGNATURE_CHARS = 48
# Common comment section headings in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"[\d ]*((readers?'? |user )?comments?|(leser)?kommentare?|commentaires?|comentarios?)[\d\W]*"
    r"|\d+ (repl(y|ies)|responses?|thoughts?)\b.*|leave a (comment|reply)\W*",
    re.IGNORECASE,
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that are marked as boilerplate or belong to comment threads.

    Boilerplate markers are ignored on page wrappers and on headings in an article's header.
    """
    elements = page.elements
    char_counts = page.line_totals(len(line.text) for line in page.lines)
    main_counts = page.totals(
        (element, 1) for element in elements if element.tag == "main"
    )
    h1_counts = page.totals((element, 1) for element in elements if element.tag == "h1")

    def is_wrapper(element: Element) -> bool:
        text_ratio = char_counts[element] / max(char_counts[elements[0]], 1)
        has_headline = h1_counts[element] and not element.is_header
        is_page_form = element.tag == "form" and text_ratio > 0.9
        return bool(
            main_counts[element] or (has_headline and text_ratio > 0.5) or is_page_form
        )

    flagged = {e for e in elements if e.looks_like_chrome and not is_wrapper(e)}
    article_elements = page.with_descendants(
        element for element in elements if element.is_article
    )
    headers = {element for element in flagged & article_elements if element.is_header}
    headings = page.with_descendants(
        element for element in elements if element.tag in HEADING_TAGS
    )
    comments = {
        e
        for e in _find_comment_threads(page, char_counts) | _find_comment_sections(page)
        if not h1_counts[e]
    }
    boilerplate = page.with_descendants(flagged - headers | comments)
    return boilerplate | (page.with_descendants(headers) - headings)


def find_link_lists(page: Page, region: set[Element]) -> set[Element]:
    """Return the containers in ``region`` whose text is mostly links, with their descendants."""
    region_lines = (line for line in page.lines if line.element in region)
    excess_chars = page.totals(
        (line.element, _excess_link_chars(line)) for line in region_lines
    )
    return page.with_descendants(
        element
        for element in region
        if excess_chars[element] > 0
        and element.parent in region
        and element.tag not in PARAGRAPH_TAGS
    )


def is_mostly_links(line: Line) -> bool:
    return _excess_link_chars(line) > 0


def _excess_link_chars(line: Line) -> float:
    return line.link_chars - LINK_DENSITY_THRESHOLD * len(line.text)


def _find_comment_sections(page: Page) -> set[Element]:
    """Return comment section headings and their following siblings, up to the next heading.

    A heading directly followed by a sibling paragraph is treated as article text about comments.
    """
    section_elements = {
        line.element
        for line, next_line in pairwise(page.lines)
        if line.element.tag in HEADING_TAGS - {"h1"}
        and COMMENT_HEADING_PATTERN.fullmatch(line.text)
        and not (
            next_line.element.tag == "p"
            and next_line.element.parent is line.element.parent
        )
    }
    active_parents = set()
    for element in page.elements if section_elements else ():
        if element.tag in HEADING_TAGS:
            (
                active_parents.add
                if element in section_elements
                else active_parents.discard
            )(element.parent)
        elif element.parent in active_parents:
            section_elements.add(element)
    return section_elements


def _first_line_by_element(lines: Iterable[Line]) -> dict[Element, Line]:
    """Map each element that contains text to the first of ``lines`` in its subtree."""
    first_lines: dict[Element, Line] = {}
    for line in lines:
        element = line.element
        while element and element not in first_lines:
            first_lines[element], element = line, element.parent
    return first_lines


def _find_comment_threads(
    page: Page, char_counts: dict[Element, float]
) -> set[Element]:
    """Find repeated siblings whose text starts with a signature or ends with a short link.

    If they make up nearly all of their parent, treat the rest as a caption and return the parent.
    """
    first_lines = _first_line_by_element(page.lines)
    last_lines = _first_line_by_element(reversed(page.lines))
    siblings = defaultdict(list)
    for element in first_lines:
        if element.tag in ("div", "li", "article"):
            siblings[element.kind].append(element)

    def is_short(line: Line) -> bool:
        return (
            len(line.text) <= SIGNATURE_CHARS and line.element.tag not in HEADING_TAGS
        )

    def looks_like_comment(entry: Element) -> bool:
        first_line = first_lines[entry]
        last_line = last_lines[entry]
        # A name and date have their own markup, unlike a short opening paragraph.
        has_markup = (
            first_line.element.tag != "p"
            or first_line.element.classes
            or first_line.inline_tags
        )
        has_block = (
            first_line.element is not entry and has_markup and is_short(first_line)
        )
        # List items in an article can also start with a bold term or end with a link.
        has_inline = first_line.inline_tags and is_short(first_line)
        has_link = last_line.link_chars and is_short(last_line)
        has_signature = has_block or (entry.tag != "li" and (has_inline or has_link))
        return bool(has_signature and page.line_counts[entry] > 1)

    thread_elements = set()
    for (parent, *_), entries in siblings.items():
        if len(entries) > 1 and all(map(looks_like_comment, entries)):
            fills_parent = (
                char_counts[parent] - sum(map(char_counts.get, entries))
                <= SIGNATURE_CHARS
            )
            thread_elements.update([parent] if fills_parent else entries)
    return thread_elements
