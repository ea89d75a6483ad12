"""Main content extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

The text-to-tag ratio of each line is smoothed with a Gaussian kernel, then thresholded into dense
and sparse clusters. The dense lines locate the article: its container is the element that most
tightly encloses the bulk of them. Extracting that whole region preserves headings, short paragraphs
and lists, which the ratio alone cannot distinguish from navigation menus.
"""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import map_texts
from starmart.llm.documents import sanitize_text
from starmart.llm.html_chrome import find_boilerplate, is_mostly_links, find_link_lists
from starmart.llm.html_lines import PARAGRAPH_TAGS, Element, Page, parse_page

ROOT_TAGS = "", "html", "body"

# Decay factor applied to a dense line's weight for each DOM level above its container.
WEIGHT_PER_LEVEL = 0.5
# Score multiplier for an element that contains the headline or is an <article>.
HEADLINE_BONUS = 3
# The article body is expected to start within this many lines of its headline.
HEADLINE_LOOKAHEAD = 5
# Minimum share of the dense text for elements of one kind to be treated as the article body.
DOMINANT_SHARE = 0.85
# Characters per tag at which a line counts as prose regardless of its neighbours.
SATURATION_RATIO = 20


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 1.5
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, produce an empty string.
    Malformed HTML is parsed on a best-effort basis, and long pages are not truncated. Ties between
    regions go to the first. All rows, including duplicates, and all other columns are preserved.
    ``sigma`` is the smoothing width in lines.
    """

    def extract(batch: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [extract_article_text(html, sigma) for html in batch.to_pylist()]
        }

    return pages.withColumn(
        "text", map_texts(sanitize_text(html_column), extract, "text string")["text"]
    )


def extract_article_text(html: str, sigma: float = 1.5) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    boilerplate = find_boilerplate(page)
    prose_chars = np.array(
        [line.prose_chars * (line.element not in boilerplate) for line in page.lines]
    )
    if not prose_chars.any():
        return ""
    ratios = prose_chars / np.maximum([line.tags for line in page.lines], 1)
    # Use a log scale so that one huge paragraph does not make all the others look sparse.
    density = gaussian_smooth(np.log1p(ratios), sigma)
    threshold = min(cluster_threshold(density), density[prose_chars > 0].max())
    weights = prose_chars * (density >= threshold)
    # Recover isolated high-ratio paragraphs that smoothing suppresses next to a table or link list.
    boosted_weights = np.maximum(weights, prose_chars * (ratios >= SATURATION_RATIO))

    headline = _find_headline(page, boilerplate, boosted_weights)
    weights = np.where(
        _flag_article_paragraphs(page, headline, weights), boosted_weights, weights
    )
    container = _find_best_container(page, headline, weights)
    region = _find_article_region(page, container, headline, weights) - boilerplate
    region -= find_link_lists(page, region)
    lines = page.lines
    if container.tag != "article":
        lines = lines[_find_dense_range(page, region, headline, weights)]
    return "\n".join(line.text for line in lines if line.element in region)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalising at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means threshold, fixing the lower centroid at 0 to keep all-prose pages intact."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _find_headline(
    page: Page, boilerplate: set[Element], weights: np.ndarray
) -> Element | None:
    """Find the <h1> with the most dense text right after it. Site titles precede a menu instead."""
    h1_indices = [i for i, line in enumerate(page.lines) if line.element.tag == "h1"]
    scores = {
        page.lines[start]
        .element: weights[start : min(start + HEADLINE_LOOKAHEAD + 1, end)]
        .sum()
        for start, end in zip(h1_indices, [*h1_indices[1:], len(weights)])
    }
    candidates = (h1 for h1, score in scores.items() if score and h1 not in boilerplate)
    return max(candidates, key=scores.get, default=None)


def _flag_article_paragraphs(
    page: Page, headline: Element | None, weights: np.ndarray
) -> list[bool]:
    """Flag nested <p> lines of the same kind as a dense line or the line after the headline."""
    elements = [line.element for line in page.lines]
    lead_elements = (
        element for previous, element in pairwise(elements) if previous is headline
    )
    kinds = {element.kind for element in (*lead_elements, *compress(elements, weights))}
    return [
        e.tag == "p" and e.parent.tag not in ROOT_TAGS and e.kind in kinds
        for e in elements
    ]


def _find_best_container(
    page: Page, headline: Element | None, weights: np.ndarray
) -> Element:
    """Return the tightest container of the dense lines, or its enclosing <article> if it has one."""
    container_weights = zip(
        (page.container_of(line.element) for line in page.lines), weights.tolist()
    )
    scores = page.totals(container_weights, WEIGHT_PER_LEVEL)
    headline_weight = sum(
        w for line, w in zip(page.lines, weights) if line.element is headline
    )
    headline_ancestor = headline
    while headline_ancestor and scores[headline_ancestor] <= headline_weight:
        headline_ancestor = headline_ancestor.parent

    def score_element(element: Element) -> float:
        is_root = element.tag in ROOT_TAGS
        has_bonus = element.tag == "article" or (
            element is headline_ancestor and not is_root
        )
        return scores[element] * (HEADLINE_BONUS if has_bonus else 1)

    best = article = max(page.elements, key=score_element)
    while article and article.tag != "article":
        article = article.parent
    return article or best


def _find_article_region(
    page: Page, container: Element, headline: Element | None, weights: np.ndarray
) -> set[Element]:
    """Return the elements in the container or a split article's sections, plus a nearby headline."""
    subtree_weights = page.line_totals(weights.tolist())

    def find_matching_sections(section: Element) -> set[Element]:
        if not section.classes and section.tag != "section":
            return {section}
        return {element for element in page.elements if element.kind == section.kind}

    sections = find_matching_sections(container)
    children = [element for element in page.elements if element.parent is container]
    best_child = max(children, key=subtree_weights.__getitem__, default=None)
    if len(sections) == 1 and best_child and best_child.tag not in PARAGRAPH_TAGS:
        nested = find_matching_sections(best_child)
        if (
            len(nested) > 1
            and sum(map(subtree_weights.get, nested))
            >= DOMINANT_SHARE * subtree_weights[container]
        ):
            sections = nested | {child for child in children if child.tag != "div"}
    enclosing_elements = (
        container,
        container.parent,
        container.parent and container.parent.parent,
    )
    if headline and page.container_of(headline) in enclosing_elements:
        sections.add(headline)
    return page.with_descendants(sections)


def _find_dense_range(
    page: Page, region: set[Element], headline: Element | None, weights: np.ndarray
) -> slice:
    """Return the slice spanning a region's dense lines, extended over adjacent non-link text.

    If the article consists mostly of paragraphs, leading and trailing bare <div> text is excluded.
    """
    lines = page.lines
    is_content = np.array(
        [line.element in region and not is_mostly_links(line) for line in lines]
    )
    is_non_div_content = is_content & [line.element.tag != "div" for line in lines]
    if weights @ is_non_div_content >= DOMINANT_SHARE * (weights @ is_content):
        is_content = is_non_div_content
    dense_indices = np.flatnonzero(weights * is_content)
    if not len(dense_indices):
        return slice(None)
    first, last = dense_indices[0], dense_indices[-1]
    while first and is_content[first - 1] and lines[first].element is not headline:
        first -= 1
    while last + 1 < len(is_content) and is_content[last + 1]:
        last += 1
    headline_indices = (i for i, line in enumerate(lines) if line.element is headline)
    return slice(min(first, next(headline_indices, first)), last + 1)
