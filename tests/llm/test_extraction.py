"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import random_text, table, with_conflicting_columns
from townmark.llm import extraction, jobs
from townmark.llm.html_tree import PageParser

COLUMNS = "page_id long, url string, html string"
FILLER = random_text(200, 0)

CASES = {
    "furniture": (
        f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div class="cookieNotice">{FILLER}</div><aside><p>{FILLER}</aside>
        <main><article><header><h1>Title</h1><p>Share this</p></header>
        <div class="entry-content"><p>One.<div class="ad-slot">Buy</div><p>Two.
        <script>var end = "</p></article>";</script><!-- <p>old</p> -->
        <form><label>Mail</label><textarea><p>x</textarea></form><p hidden>Hidden</p>
        <p>Three<button>Like</button><span class=promo> now</span>.</div>
        <section id="comments"><article><p>{FILLER}</p></article></section></article></main>
        <footer>{FILLER}</footer>""",
        "Title\n\nOne.\n\nTwo.\n\nThree.",
    ),
    "no semantic tags": (
        """<div><a href=a>Home</a> <a href=b>About</a></div>
        <div><h2>Title</h2><p>A longer <a href=c>linked</a> paragraph.</p><ul><li>x<li>y</ul>
        <ul><li><a href=d>Next</a><li><a href=e>Previous</a></ul></div><div>(c) Us</div>""",
        "Title\n\nA longer linked paragraph.\n\nx\n\ny",
    ),
    "a title beside the text": (
        f"<h1>Site</h1><div><h1>Title</h1><div><div class=content><p>{FILLER}</div></div></div>",
        f"Title\n\n{FILLER}",
    ),
    "paragraphs as divs": (
        f"<div class=page-with-sidebar><div class=c7><div>{FILLER}</div><div>End.</div></div>Us",
        f"{FILLER}\n\nEnd.",
    ),
    "furniture named like content": (
        f"<div class=sidebar-content><p>{FILLER}</div>",
        "",
    ),
    "references and white space": (
        "<article><p> a\t&lt;b&gt;\n&amp;amp; &#x1F600;&eacute;<br>un<b>broken</b> 1 < 2 &am</p>",
        "a <b> &amp; 😀é unbroken 1 < 2 &am",
    ),
    "broken markup": (
        "<ARTICLE title='a>b'><p><b>One<P>Two</div></span></p>loose<hr>end<p>cut <a href=\"of",
        "One\n\nTwo\n\nloose\n\nend\n\ncut",
    ),
    "wrappers around the article": (
        "<form><div class='page has-sidebar'><div class=sidebar-layout><article><p>Text</article>",
        "Text",
    ),
    "repeats, tables and quotes": (
        "<article><p>So.<p>So.<table><tr><td>a<td>b<tr><td>c</table><blockquote>q</blockquote>",
        "So.\n\nSo.\n\na\n\nb\n\nc\n\nq",
    ),
    "nothing but furniture": (
        f"<nav>{FILLER}</nav><div class=ad><div>{FILLER}</div></div>",
        "",
    ),
    "plain text": ("just words", "just words"),
}


def extract_text(source: str) -> str:
    return extraction.extract_main_text(PageParser().read(source), [])[0]


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_single_page(case):
    source, expected = CASES[case]
    assert extract_text(source) == expected


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_text("<article>" + "<div>x" * 20_000) == "\n\n".join("x" * 20_000)
    assert extract_text("<p>a" + "<script " * 100_000) == "a"
    assert extract_text("<p>&#" + "9" * 5000 + ";") == "\ufffd"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" x&!", "<p>", "</p>", "<div", "</div>", "<li>", "<!--"]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = extract_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("large", [False, True])
def test_host_consensus_overrides_incorrect_content_path(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")

    def build_page(page_id: int, body: str, teaser: str) -> str:
        return f"<div class='t{page_id} text'><p>{body}</div><div class=extra><p>{teaser}</div>"

    long_teaser_page = build_page(7, "Short.", FILLER)
    rows = [
        (n, f"https://www.one.example/{n}", build_page(n, FILLER, "More."))
        for n in range(7)
    ]
    rows += [
        (7, "http://me@ONE.example:80?q", long_teaser_page),
        (8, "//two.example", long_teaser_page),
        (9, None, long_teaser_page),
    ]
    rows += [(10, "one.example/else", "<section><p>Another layout.</section>")]
    # An extra regular page keeps the teaser's two votes below the consensus threshold.
    rows += [(11, "one.example/empty", build_page(11, "", "More.")), rows[0]]
    articles_df = extraction.extract_articles(table(spark, COLUMNS, rows)).filter(
        "page_id > 5"
    )
    assert values(articles_df, "page_id", "text", "path") == [
        (6, FILLER, "body > div.t0.text"),
        (7, "Short.", "body > div.t0.text"),
        (8, FILLER, "body > div.extra"),
        (9, FILLER, "body > div.extra"),
        (10, "Another layout.", "body > section"),
        (11, "", None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, "a.example", None), (2, "", ""), *[(None, "a.example", "<p>Twice")] * 2]
    pages_df = with_conflicting_columns(
        table(spark, COLUMNS, rows), "host", "paths", "page", "article", "text"
    )
    assert values(extraction.extract_articles(pages_df), "page_id", "text", "host") == [
        (1, "", "clash"),
        (2, "", "clash"),
        *[(None, "Twice", "clash")] * 2,
    ]
    assert extraction.extract_articles(table(spark, COLUMNS, [])).collect() == []


def test_extracts_articles_from_sample_data(spark, sample_dir):
    def parse_article(source: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text_blocks = (
            html.unescape(block.replace("<b>", "").replace("<br>", " "))
            for block in blocks
        )
        return "\n\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )

    pages = values(jobs.read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert values(jobs.article_texts(spark, sample_dir).drop("path")) == expected
