"""Classify URLs with block and allow rules, and propagate blocks to their aliases."""

import html
import re
import string
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.components import component_roots
from cabshare.operators.skew import materialize_lookup, lookup
from cabshare.sources.storage import materialize, releases_intermediates

# Comments and scripts are consumed too, so that a tag inside them is not captured.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|((?:link(?=[^<>]*\srel\s*=\s*["']?canonical\b)"""
    r"""|meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b))\s[^<>]*)>)"""
)
_TARGET_URL_PATTERN = re.compile(
    r"""\s(?:href\s*=|content\s*=\s*["']?[\d.\s]+[;,]\s*(?:url\s*=)?)\s*["']?\s*([^\s"']+)""",
    re.I,
)


@releases_intermediates
def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a ``verdict``, 'allow' or 'block', to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins; ties resolve to 'allow'.

    URLs are aliases if they share an ``address``, or are connected by canonical links, refresh tags
    or the crawler's ``redirects`` (``url``, ``target``), including through uncrawled URLs. A rule
    matching the page itself always takes precedence. A page without one is blocked if a rule blocks
    one of its aliases and no rule explicitly allows one.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule`` (host and path
    concatenated), ``verdict``, the ``alias_rule`` used as a fallback, and the ``alias_group``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    The entire HTML is searched; null HTML has no links. Duplicate rows and null ids are processed
    like any other row. Rules and redirects containing a null are ignored.
    """
    rules = materialize_lookup(
        rules.select(_ascii_lower(F.col("host")).alias("suffix"), "path", "verdict")
        .withColumnRenamed("path", "prefix")
        .where("suffix != '' AND prefix IS NOT NULL AND verdict IN ('allow', 'block')")
    )
    url = F.col("url")
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    roots = component_roots(links.select(address(url), address(F.col("target"))))
    aliases = roots.select(F.explode(F.array("node", "root")))
    # Roots and rule matches grow with the page count, so use sort-merge joins, never broadcasts.
    roots = roots.toDF("address", "root").hint("merge")

    urls = pages.select(
        "page_id", *_parse_host_and_path(url), address(url).alias("address")
    )
    urls = materialize(urls, "urls")
    addresses = urls.select("address").union(aliases)
    addresses = (
        addresses.dropna()
        .distinct()
        .join(roots, "address", "left")
        .select(
            F.coalesce("root", "address").alias("alias_group"),
            *_parse_host_and_path(F.concat(F.lit("://"), "address")),
        )
        .withColumn("host", F.regexp_replace("host", r"\.?:\d+$", ""))
    )
    inherited = (
        _match_rules(addresses, rules)
        .groupBy("alias_group")
        .agg(F.expr("min(struct(verdict, -length(rule), rule)) AS inherited"))
        .hint("merge")
    )
    direct = (
        _match_rules(urls.select("host", "path"), rules)
        .groupBy("host", "path")
        .agg(F.expr("min(struct(-length(rule), verdict, rule)) AS own"))
        .hint("merge")
    )
    grouped = lookup(urls, roots, ["address"]).selectExpr(
        "*", "nvl(root, address) AS alias_group"
    )
    return lookup(
        lookup(grouped, direct, ["host", "path"]), inherited, ["alias_group"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "own.rule",
        "coalesce(own.verdict, inherited.verdict, 'allow') AS verdict",
        "if(own IS NULL, inherited.rule, NULL) AS alias_rule",
        "alias_group",
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` per canonical link and refresh tag in ``html``."""
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 1), "")
    page_tags = pages.where("url IS NOT NULL").select(
        "url", F.explode(tags).alias("tag")
    )
    return page_tags.mapInArrow(_resolve_tags, "url string, target string")


def address(url: Column) -> Column:
    """Normalise a URL by removing scheme, user, default port and fragment; null without a host."""
    host = F.regexp_replace(_parse_host_and_path(url)[0], r"^.*@|\.?(:(80|443)?)?$", "")
    path_and_query = F.regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1)
    return F.concat(F.nullif(host, F.lit("")), F.lit("/"), path_and_query)


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching ``rule``. Host names have at most 127 labels."""
    suffixes = (
        "transform(sequence(1, least(size(split(host, '[.]')), 127)),"
        " labels -> substring_index(host, '.', -labels))"
    )
    return (
        urls.selectExpr("*", f"explode({suffixes}) AS suffix")
        .join(rules, "suffix")
        .where("startswith(path, prefix)")
        .withColumn("rule", F.concat("suffix", "prefix"))
    )


def _resolve_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = list(
            map(_resolve_target, batch["url"].to_pylist(), batch["tag"].to_pylist())
        )
        yield pa.record_batch(
            {"url": batch["url"], "target": pa.array(targets, pa.string())}
        )


def _resolve_target(url: str, tag: str) -> str | None:
    """Resolve the tag's target against ``url``; None if it is missing or malformed."""
    match = _TARGET_URL_PATTERN.search(tag)
    if match is None:
        return None
    # As in browsers, '&copy=1' in an attribute is a query parameter, not a character reference.
    link = re.sub(r"&#?\w{1,31};", lambda entity: html.unescape(entity[0]), match[1])
    try:
        return urljoin(url, link)
    except ValueError:
        return None
