"""Tests for HTML article extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, strategies

from starmart.llm.html_text import extract_main_text, extract_article_text
from starmart.llm.queries import page_articles
from tests.llm.corpora import generate_text, read_stored_rows, with_conflicting_columns
from tests.support import to_multiset, create_df

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
THIRD = generate_text(3, 90)
INTRO_HTML = f"<p>{FIRST}</p>"
REMAINING_HTML = (
    f"<h2>Next</h2><p>{SECOND}<ul><li>one<li>two</ul><p>{THIRD}</p><p>End.</p>"
)
BODY_HTML = INTRO_HTML + REMAINING_HTML
BLOCKS = ["Title", FIRST, "Next", SECOND, "one", "two", THIRD, "End."]
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 4)}</a></li>' for n in range(8)
)
MENU_HTML = f"<ul>{LINKS_HTML}</ul>"
COMMENTS_HTML = "".join(
    f'<div><div><a href="/u">user</a> <span>May {n}</span></div><p>{generate_text(n, 45)}</p>'
    '<div><a href="#">Reply</a></div></div>'
    for n in range(10, 16)
)

LAYOUTS = {
    "semantic": f"""<head><title>No</title><style>p{{}}</style><script>"</p>"</script></head>
        <header><h1>Site</h1><p>{generate_text(5, 30)}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{BODY_HTML}
        <aside>{generate_text(6, 80)}</aside><form><label>Name</label><input></form>
        <section id="comments"><article>{generate_text(7, 900)}</article></section></article></main>
        <footer>{generate_text(8, 200)}</footer>""",
    "named divisions": f"""<body class="with-sidebar"><div class="cookieBar">{generate_text(5, 60)}</div>
        <div class="layout has-sidebar"><div class="post"><h1>Title</h1>
        <div class="ad-slot">{generate_text(6, 30)}</div>{BODY_HTML}<div style="display: none">No</div></div>
        <div id="sidebar"><p>{generate_text(7, 150)}</p></div></div>""",
    "nameless divisions": f"""<div>{MENU_HTML}</div><div>{generate_text(5, 20)} <a href="/">OK</a></div>
        <div><div><h1>Title</h1>{BODY_HTML}<div><h3>More</h3>{MENU_HTML}</div></div>
        <div><h3>About</h3><p>{generate_text(6, 30)}</p></div><div>{COMMENTS_HTML}</div></div><div>(c)</div>""",
    "headline apart": f"<div>{MENU_HTML}</div><div><h1>Title</h1><div>{BODY_HTML}</div></div>",
    "comments beside the body": f"""<div><div><h1>Site</h1></div>{MENU_HTML}<div><h1>Title</h1>
        <div>{BODY_HTML}</div><div><h3>Thoughts</h3>{COMMENTS_HTML * 5}</div></div>
        <div><p>{generate_text(5, 50)}</p><p>{generate_text(6, 50)}</p></div></div>""",
    "named header": f"""<div class="wrap no-ads"><div class="post-header"><h1>Title</h1>
        <p>By someone</p></div><div class="text">{BODY_HTML}</div></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}<tr><td>{generate_text(5, 12)}</table>",
    "page in a form": f"<form><nav>{LINKS_HTML}</nav><div><h1>Title</h1>{BODY_HTML}</div></form>",
    "split by an advert": f"""<div><h1>Title</h1><div class="part">{INTRO_HTML}</div>
        <div class="x9">{generate_text(5, 9)}</div><div class="part">{REMAINING_HTML}</div></div>""",
    "divisions for paragraphs": f"""{MENU_HTML}<div><div>{"</div><div>".join(BLOCKS)}</div></div>
        <div>{generate_text(5, 30)}</div>""",
    "line breaks for paragraphs": f"""{MENU_HTML}<div>{"<br><br>".join(BLOCKS)}</div>
        <div>{generate_text(5, 30)}</div>""",
    "no containers": f"""<body><p><a href="/">Home</a> | <a href="/a">About us</a></p>{MENU_HTML}
        <h1>Title</h1>{BODY_HTML}{MENU_HTML}<p><b>(c)</b> <i>us</i></p>""",
    "notices all around": f"<div>{generate_text(5, 12)}</div><h1>Title</h1>{BODY_HTML}<div>{generate_text(6, 12)}</div>",
    "cut off": f"<nav><ul>{LINKS_HTML}</ul></nav><article><h1>Title</h1>{BODY_HTML}<div cla",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "box", ['<div class="related">{}</div>', "<div><h3>More</h3>{}</div>"]
)
def test_link_boxes_do_not_drop_first_or_last_paragraph(box):
    middle_paragraphs = [generate_text(n, 100) for n in range(12)]
    links_html = box.format(MENU_HTML)
    body = f"<p>{SECOND}</p>{links_html}<p>{'<p>'.join(middle_paragraphs)}</p>{links_html}<p>{FIRST}</p>"
    page = f"{MENU_HTML}<div><h1>Title</h1><div>{body}</div></div>{MENU_HTML}"
    assert extract_article_text(page) == "\n".join(
        ["Title", SECOND, *middle_paragraphs, FIRST]
    )


@pytest.mark.parametrize(
    "caption, comment, count",
    [
        ("Thoughts", "<b>user</b> wrote:<p>{}</p>", 3),
        ("Thoughts", '<h4>user</h4><p>{}</p><a href="#">Reply</a>', 3),
        ("Thoughts", '<p>{}</p><small><a href="/u">user</a> May 3</small>', 30),
        ("1 Comment", "<p>{}</p>", 1),
        ("Kommentare (30)", "<p>{}</p>", 30),
    ],
)
def test_removes_comments_detected_by_byline_or_heading(caption, comment, count):
    comments_html = "".join(
        f"<div>{comment.format(generate_text(n, 60))}</div>" for n in range(count)
    )
    page = f"{MENU_HTML}<div><h1>Title</h1>{BODY_HTML}<div><h3>{caption}</h3>{comments_html}</div></div>"
    assert extract_article_text(page) == "\n".join(BLOCKS)


def test_preserves_term_list_and_article_section_titled_comments():
    terms_html = (
        f"<ul><li><b>one</b><p>{SECOND}</p></li><li><b>two</b><p>{THIRD}</p></li></ul>"
    )
    page = f"{MENU_HTML}<div><h1>Title</h1>{INTRO_HTML}<h2>Comments</h2>{INTRO_HTML}{terms_html}</div>"
    expected = ["Title", FIRST, "Comments", FIRST, "one", SECOND, "two", THIRD]
    assert extract_article_text(page) == "\n".join(expected)


def test_handles_inline_markup_entities_and_whitespace():
    page = '<p> caf&eacute;\n <b>&amp;amp;</b>&#x1F600; x<!-- no -->y <a href="/">a &lt; b</a><br>z'
    assert extract_article_text(page) == "café &amp;😀 xy a < b\nz"


@given(
    strategies.lists(
        strategies.sampled_from(
            "<p> </p> <div> </div> <h1> <a href> </a> <li> <![x <!-- <script> &#x; < > text "
            "<span hidden> </span> <article> <header> </body> <td>".split()
        )
    ).map(" ".join)
)
def test_arbitrary_markup_produces_trimmed_nonempty_lines(page):
    text = extract_article_text(page)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extract_main_text_handles_edge_cases(spark):
    large_page = "<div>" * 5_000 + f"<p>{FIRST}</p>" * 5_000
    cases = {
        None: "",
        "": "",
        "<nav>Menu</nav>": "",
        "plain": "plain",
        "&#" + "9" * 5_000: "�",
    }
    cases[large_page] = "\n".join([FIRST] * 5_000)
    rows = [(page, "in the way") for page in [*cases, "plain"]]
    pages = with_conflicting_columns(create_df(spark, rows, "html string, text string"))
    assert to_multiset(extract_main_text(pages).select("text")) == to_multiset(
        (cases[page],) for page, _ in rows
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_report_returns_text_blocks_of_each_article(spark, medium_source):
    expected = []
    for page_id, url, page in read_stored_rows(
        medium_source, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_articles(spark, medium_source)) == to_multiset(expected)
