"""Queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.llm.decontamination import flag_contaminated
from cabshare.llm.domain_classifier import fit_domain_classifier
from cabshare.llm.html_extraction import extract_main_text, fit_token_weights
from cabshare.llm.language_id import fit_language_model, identify_languages
from cabshare.llm.line_dedup import remove_duplicate_lines
from cabshare.llm.mixing import mixing_rates
from cabshare.llm.near_dedup import near_duplicate_classes
from cabshare.llm.pii_surrogates import replace_personal_data
from cabshare.llm.quality import score_quality
from cabshare.llm.secret_scan import BASE_RULES, scan_secrets
from cabshare.llm.url_filter import filter_urls
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Target share of low-quality texts in the mix. The remainder is split equally across languages.
POOR_DOMAIN, POOR_SHARE = "poor", 0.04

SURROGATE_KEY_SETTING = "spark.cabshare.surrogateSecret"

# Public placeholder key for demos only. Do not use it to protect real data.
_EXAMPLE_KEY = "example-key"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    ``spans`` cover the full match; ``value_spans`` exclude the name the secret is assigned to.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
            ),
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(F.col("spans"), "value_start").alias("value_spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    return literal_table(spark, URL_RULES, "host string, path string, verdict string")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rules matching its URL or its aliases."""
    return filter_urls(read_table(spark, data_dir, "pages"), url_rules(spark))


PAGE_RULES_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict AS rule_verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus from each document."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents")).drop(
        "others"
    )


def balanced_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``mixing_rates`` with equal language weights and ``POOR_SHARE`` for low-quality texts.

    The domain classifier is trained on ``labels``, using ``lang`` as the domain of documents with
    good ``quality``.
    """
    domain = F.expr(
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{POOR_DOMAIN}' END AS domain"
    )
    quality_labels = labels.select("doc_id", "quality").distinct()
    domain_labels = (
        docs.select("doc_id", "lang")
        .join(quality_labels, "doc_id")
        .select("doc_id", domain)
    )
    classifier = fit_domain_classifier(docs, domain_labels)
    languages = set(classifier.domains) - {POOR_DOMAIN}
    weights = {lang: (1 - POOR_SHARE) / len(languages) for lang in languages}
    return mixing_rates(docs, classifier, weights | {POOR_DOMAIN: POOR_SHARE})


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a balanced mix."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return balanced_rates(docs, labels).drop("row_key")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality rule votes and ``kept`` flag."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        "votes",
    )


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM places),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(8) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, using the key from ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _EXAMPLE_KEY)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)
