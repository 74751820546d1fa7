"""Tests for main text extraction from synthetic web pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from earshot.llm import queries
from earshot.llm.main_text import (
    extract_main_text,
    compute_block_lengths,
    extract_page_text,
    find_dense_regions,
)
from tests.llm.corpus import read_table_rows, with_conflicting_columns, words
from tests.support import assert_rows, make_df

FIRST, SECOND, ASIDE = (" ".join(words(seed, 40)) for seed in range(3))
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(4, 30))
    + "</ul>"
)


def test_finds_dense_regions_from_block_lengths():
    block_lengths = compute_block_lengths([5, 0, 0, 10, 90, 0, 30, 0, 0, 8], window=2)
    assert block_lengths == [5, 0, 10, 100, 90, 30, 30, 0, 8, 8]
    assert list(find_dense_regions(block_lengths, surge=100)) == [(2, 7)]
    assert list(find_dense_regions(block_lengths, surge=8)) == [(2, 7), (8, 10)]


def test_extracts_article_by_text_density_without_semantic_markup():
    page = f"""<div><div>Site name</div></div><div>{LINKS}</div><div><div>Buy now</div></div>
        <div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p></div>
        <div><div>Posted on Monday</div>{LINKS}</div><div>All rights reserved</div>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


def test_extracts_article_split_by_link_list():
    assert (
        extract_page_text(
            f"<div><p>{FIRST}</p></div><div>{LINKS}</div><div><p>{SECOND}</p></div>"
        )
        == f"{FIRST}\n{SECOND}"
    )


def test_removes_boilerplate_elements_regardless_of_length():
    page = f"""<body class="sidebar"><header>{ASIDE}</header><div id="cookie-notice">{ASIDE}</div>
        <div class="page has-sidebar"><article><header><h1><a href=/a/>Title</a></h1></header><p>{FIRST}
        <div class='top ad'><div><div>{ASIDE}</div></div></div><p class=promo>{ASIDE}<p hidden>{ASIDE}
        <p><a href="/source">A source</a><p>Last words.{LINKS}<form><label>{ASIDE}</label></form>
        <section id="comments"><article><p>{ASIDE}</p></article></section></article>
        <aside>{ASIDE}</aside></div><footer>{ASIDE}</footer>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nA source\nLast words."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a &amp;lt; b\n\t&#x41;<B>c</B>d &euro;<BR>e</P>", "a &lt; b Acd €\ne"),
        (
            '<p title="1 > 0">x < y<!-- <p>no --><script>"</p>no"</script><style>p{}</style>!',
            "x < y!",
        ),
        ("</div></p>stray<svg/> end<a href='cut", "stray end"),
        ("<p>seen<script>never closed", "seen"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        (f"<nav>{ASIDE}</nav>{LINKS}", ""),
    ],
    ids=[
        "references",
        "not text",
        "stray tags",
        "open script",
        "long numbers",
        "no article",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "<script ", "</b>", '<p a="', "<b><p>x"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é</p>"),
        (3, "twice"),
        (3, "twice"),
        (4, f"<p>{FIRST}" * 5000),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows), "text", "n_chars"
    )
    expected_texts = ["", "", "é", "twice", "twice", "\n".join([FIRST] * 5000)]
    result_df = extract_main_text(pages).select("page_id", "text", "n_chars")
    assert_rows(
        result_df,
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_articles_matches_article_element_text(spark, data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table_rows(data / "sf0.1", "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_articles(spark, data / "sf0.1"), expected)
