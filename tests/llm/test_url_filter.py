"""Test URL filter rules and their propagation across URL aliases. All sites are fictitious."""

from itertools import pairwise

import pytest

from cabshare.llm import queries
from cabshare.llm.url_filter import filter_urls, extract_page_links
from cabshare.sources.storage import literal_table, materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import index_by_id, with_clashing_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://Shop.EXAMPLE.Net/en/A?x=/de/#y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net",
    "http://example.net:8080/x",
    "http://user@example.net./x",
    "http://example.com/de",
    "http://example.com/de/?u=http://example.org/fr/",
    "http://É.example.org/fr/\n",
    "http://internet/",
    "://net/",
    "http://" + "a." * 50_000 + "net/",
]


def pages(spark, rows: list[tuple], ids: list | None = None):
    rows_with_ids = [
        (i, *row) for i, row in zip(ids or range(len(rows)), rows, strict=True)
    ]
    return with_clashing_columns(
        literal_table(spark, rows_with_ids, "page_id bigint, url string, html string")
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><link href="{target}" rel="canonical"></head>'


@pytest.mark.parametrize("odd", [False, True])
def test_query_matches_reference_sql(spark, corpus_dir, tmp_path, odd):
    if odd:
        pages(spark, [(url, None) for url in EDGE_CASE_URLS]).write.parquet(
            f"{tmp_path}/pages.parquet"
        )
    data_dir = str(tmp_path) if odd else corpus_dir
    result = queries.url_filter(spark, data_dir).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict) AS rule_verdict",
    )
    assert_matches_sql(result, data_dir, queries.PAGE_RULES_SQL, tables=["pages"])


def test_block_rules_propagate_to_aliases_unless_one_is_allowed(
    spark, tiny_limits, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    cases = [
        (
            "http://a.test/1",
            make_canonical_link_html("http://bad.net/x"),
            "block",
            "net/",
        ),
        ("https://A.test:443/1#top", None, "block", "net/"),
        (
            "http://a.test/2",
            '<meta http-equiv="Refresh" content="0; URL=/1">',
            "block",
            "net/",
        ),
        (
            "http://a.test/3",
            "<p>" * 500_000 + make_canonical_link_html("2"),
            "block",
            "net/",
        ),
        ("http://hop.test/0", "", "block", "example.com/de/"),
        ("http://bad.net:8080/x", "", "block", "net/"),
        ("http://a.test/1?other", "", "allow", None),
        (
            "http://bad.net/y",
            make_canonical_link_html("http://example.net/en/y"),
            "block",
            None,
        ),
        (
            "http://example.net/en/y",
            make_canonical_link_html("http://b.test/"),
            "allow",
            None,
        ),
        ("http://b.test", "", "allow", "example.net/en/"),
        (None, make_canonical_link_html("http://bad.net/x"), "allow", None),
    ]
    hops = [(f"http://hop.test/{i}", f"http://hop.test/{i + 1}") for i in range(40)]
    hops += [
        ("http://hop.test/40", "http://example.com/de/z"),
        (None, "http://bad.net/"),
        hops[0],
    ]
    redirects_df = literal_table(spark, hops, "url string, target string")
    pages_df = pages(spark, [case[:2] for case in cases])
    result = index_by_id(
        filter_urls(pages_df, queries.url_rules(spark), redirects_df), "page_id"
    )
    verdicts = [(result[i].verdict, result[i].alias_rule) for i in range(len(cases))]
    assert verdicts == [case[2:] for case in cases]


def test_link_extraction_matches_browser_behavior(spark):
    targets_by_html = {
        "<LINK REL=canonical HREF=../up>": ["http://a.test/up"],
        make_canonical_link_html("//b.test/?a=1&amp;b=2&copy=3"): [
            "http://b.test/?a=1&b=2&copy=3"
        ],
        "<meta content=\"5;url='next'\" http-equiv=refresh>": [
            "http://a.test/dir/next"
        ],
        '<meta http-equiv="refresh" content="30">': [None],
        make_canonical_link_html("http://[broken"): [None],
        f"<!-- {make_canonical_link_html('/no')} --><script>'{make_canonical_link_html('/no')}'</script>": [],
        '<link rel="stylesheet" href="/style.css">': [],
    }
    rows = [(f"http://a.test/dir/{i}", html) for i, html in enumerate(targets_by_html)]
    links = extract_page_links(pages(spark, rows)).collect()
    actual = [[link.target for link in links if link.url == url] for url, _ in rows]
    assert actual == list(targets_by_html.values())


def test_handles_rule_ties_duplicates_and_empty_tables(spark):
    rules = [
        ("A.test", "/", "block"),
        ("a.test", "/", "allow"),
        (None, "/", "block"),
    ] * 2
    rules = literal_table(spark, rules, "host string, path string, verdict string")
    pages_df = pages(spark, [("http://a.test/", None)] * 3, [1, 1, None])
    assert [tuple(row)[3:5] for row in filter_urls(pages_df, rules).collect()] == [
        ("a.test/", "allow")
    ] * 3
    assert [row.verdict for row in filter_urls(pages_df, rules.limit(0)).collect()] == [
        "allow"
    ] * 3
    assert filter_urls(pages(spark, []), rules).collect() == []


def test_aliases_are_never_broadcast(spark, settings, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr("cabshare.llm.components.materialize", explain_and_materialize)
    settings(
        {
            "spark.cabshare.taskRows": 4,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
        }
    )
    urls = [f"http://site{i:02d}.test/" for i in range(12)]
    redirects_df = literal_table(
        spark, list(pairwise(urls)), "url string, target string"
    )
    rules = [("site00.test", "/", "block")]
    rules = literal_table(spark, rules, "host string, path string, verdict string")
    verdicts_df = filter_urls(
        pages(spark, [(url, None) for url in urls]), rules, redirects_df
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["block"] * len(urls)
    verdicts_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert all("suffix" in line for line in plan_lines if "BroadcastHashJoin" in line)
