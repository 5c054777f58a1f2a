"""Test main-text extraction on synthetic pages with known article content."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabshare.llm import queries
from cabshare.llm.html_extraction import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import read_table
from tests.llm.corpus import index_by_id, generate_words, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST = "The first paragraph has a fair number of words."
SECOND = "So has the second one, too."
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
COMMENT_HTML = "<p>" + "a reader has much to say " * 20 + "</p>"


@pytest.fixture(scope="module")
def weights(spark, corpus_dir):
    return fit_token_weights(read_table(spark, corpus_dir, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_sum_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_query_extracts_article_text(spark, corpus_dir):
    result = index_by_id(queries.html_extraction(spark, corpus_dir), "page_id")
    for page in read_table(spark, corpus_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(result[page.page_id]) == (page.page_id, page.url, text, len(text))


def test_fitted_weights_generalize_to_unlabelled_pages(spark):
    rng = random.Random(12)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def make_boilerplate() -> str:
        links = "".join(f"<li><a href=x>{make_text(1, 5)}</a></li>" for _ in range(6))
        blocks = (make_text(2, 6), f"<ul>{links}</ul>", make_text(2, 6))
        return f"<div><div>{'</div><div>'.join(blocks)}</div></div>"

    articles = [
        [make_text(20, 60) for _ in range(rng.randint(1, 5))] for _ in range(200)
    ]
    html_pages = [
        f"{make_boilerplate()}<div><article><p>{'<p>'.join(article)}</article></div>{make_boilerplate()}"
        for article in articles
    ]
    labelled = [(0, "", page) for page in html_pages[:100]]
    fitted_weights = fit_token_weights(literal_table(spark, labelled, PAGES_SCHEMA))
    unlabelled = [re.sub("</?article>", "", page) for page in html_pages[100:]]
    assert [
        main_text(page, fitted_weights).split("\n") for page in unlabelled
    ] == articles[100:]


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site name</header><main>{BODY_HTML}</main><aside>{COMMENT_HTML}</aside>",
        f"<article>{BODY_HTML}<section id='comments'><article>{COMMENT_HTML}</article></section></article>",
        f"<article><p>{FIRST}<div class='ad-slot'>Buy</div><p>{SECOND}<form>Mail</form></article>",
        f"<div class='cookie-notice'>{COMMENT_HTML}</div><div class='post'>{BODY_HTML}</div><div>Us</div>",
        f"<div id='siteHeader'>Site name</div><div>{BODY_HTML}</div><div id='commentList'>{COMMENT_HTML}",
        f"<div class='layout-sidebar'><article>{BODY_HTML}</article></div>",
        f"<form><div>{BODY_HTML}</div><div class='footer'>{COMMENT_HTML}</div></form>",
        f"<table><tr><td><a href=x>Home</a><br><a href=x>News</a><td>{BODY_HTML}</table>",
        f"<nav>Home<main>{BODY_HTML}<p hidden>Unseen<script>'<p>code</p>'</script><style>p{{}}</style>",
        f"<main><article>{BODY_HTML}</article><div>{COMMENT_HTML}</div></main>",
        f"<div>Us</div><article class='post tag-cookies category-social-media'>{BODY_HTML}</article>",
        f"<div>Us</div><div class='page has-left-sidebar'><article>{BODY_HTML}</article></div>",
        f"<a href=x>Skip to text</a><div class='layout-sidebar'><article>{BODY_HTML}</article></div>",
        f"<a href=x>Skip to text</a><form><div class='post'>{BODY_HTML}</div></form>",
    ],
)
def test_removes_boilerplate(weights, page):
    for token_weights in (weights, TokenWeights({})):
        assert main_text(page, token_weights) == f"{FIRST}\n{SECOND}"


def test_handles_block_elements_entities_and_whitespace(weights):
    page = (
        "<article><header><h1>A</h1></header><div><p>\n Fish&nbsp;&amp;\tch<b>ip</b>s &#x1F600; "
        "&lt;p&gt;</div><ul><li><a href=x>one</a><li>two</ul><table><td>1<td>2</table>"
        "x<br>y</article>"
    )
    assert main_text(page, weights) == "A\nFish & chips 😀 <p>\none\ntwo\n1\n2\nx\ny"


# Fuzz the parser with synthetic, deliberately malformed markup.
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ x p a &# & ; = \" ' -- <? 9 script <p> ]".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments), TokenWeights({}))
    assert text == text.strip()


def test_edge_case_rows_and_empty_tables(spark, weights):
    large_page = (
        "<article>" + "<div><p>word &#" + "9" * 5_000 + ";" + "<div><p>word" * 30_000
    )
    rows = [
        (0, "u", None),
        (1, None, ""),
        (None, "u", BODY_HTML),
        (None, "u", BODY_HTML),
        (2, "u", large_page),
    ]
    pages = with_clashing_columns(literal_table(spark, rows, PAGES_SCHEMA))
    lengths = [
        row.n_chars
        for row in extract_main_text(pages, fit_token_weights(pages)).collect()
    ]
    assert lengths == [0, 0, 75, 75, 6 + 5 * 30_000]
    empty_df = literal_table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(empty_df, fit_token_weights(empty_df)).collect() == []
