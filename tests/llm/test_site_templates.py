"""Tests for main text extraction. All sites and pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from hirelake.llm import queries
from hirelake.llm.site_templates import (
    extract_main_text,
    main_text,
    detect_site_templates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def run_extraction(spark, rows):
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    return extract_main_text(pages, detect_site_templates(pages))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain  1 < 2 &amp;lt; &#x41;&nbsp;é", "plain 1 < 2 &lt; A é"),
        ("<P>one<b>word<br>two<p>three</i></p></div>four", "oneword two three four"),
        (
            '<title>t</title><script>var a="</p>";</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            "yes",
        ),
        (
            "<header>h</header><nav>n</nav><div>body <span class='ad'>x</span>text</div><footer>f",
            "body text",
        ),
        (
            "<div>out</div><article><header><h1>T</h1></header>a<aside>s</aside><form>f</form>b</article>",
            "T a b",
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><p>kept</p><div id="comments"><article>c</article>',
            "kept",
        ),
        (
            "<form><main><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></main></form>",
            "a b c d e",
        ),
        (
            "<ul><li><a href='/'>Home</a></ul><p>see <a href='/x'>this</a></p>",
            "see this",
        ),
        (
            "<div><a>Home</a> &middot; <a>About</a></div><p class='main-title'>A</p><p>* * *</p>",
            "A * * *",
        ),
        ("<article></article><nav>only a menu</nav>", ""),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 50_000, "deep", id="deeply nested"
        ),
    ],
)
def test_extracts_main_text_from_markup_alone(page, text):
    assert main_text(page) == text


def test_detects_templates_per_host_without_semantic_markup(spark):
    def make_page(page_id: int) -> str:
        shared_html = "<p>A sentence that some articles share.</p>" * (page_id % 2)
        body = f"<div><p>{prose(page_id, 30)}</p>{shared_html}<p>Thanks for reading!</p></div>"
        return f"<div id='x{page_id}'><p>Welcome to our site</p></div>{body}<div>Banner {page_id % 3}</div>"

    rows = [(i, f"https://User@Big.example:80/{i}", make_page(i)) for i in range(12)]
    rows += [
        (12, "http://big.example/12", make_page(12)),
        (20, "http://small.example/", make_page(20)),
    ]
    shared_text = " A sentence that some articles share."
    expected = [(i, prose(i, 30) + shared_text * (i % 2)) for i in range(13)]
    expected += [
        (20, f"Welcome to our site {prose(20, 30)} Thanks for reading! Banner 2")
    ]
    assert_rows(run_extraction(spark, rows), "page_id text", expected)


def test_preserves_text_of_duplicate_articles_and_edge_case_rows(spark):
    duplicates = [
        (i, f"http://a.example/?ref={i}", f"<nav>{i}</nav><p>same</p>")
        for i in range(20)
    ]
    edge_cases = [
        (None, None, "<p>no url</p>"),
        (30, "no host", None),
        (31, "//a.example", prose(1, 300_000)),
        duplicates[0],
    ]
    pages = run_extraction(spark, duplicates + edge_cases)
    expected = [(None, "no url"), (30, ""), (31, prose(1, 300_000)), (0, "same")]
    assert_rows(pages, "page_id text", [(i, "same") for i in range(20)] + expected)
    assert_conflicting_columns_preserved(records(pages))


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()


def test_query_extracts_article_text_from_each_page(spark, medium_tables):
    expected = []
    for page_id, url, page in collect_tuples(
        queries.read_table(spark, medium_tables, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, medium_tables), "*", expected)
