"""Test fitted domain mixing rates against their targets and a reference solver."""

import random
from collections import Counter

import numpy as np
import pytest

from cabshare.llm import queries
from cabshare.llm.domain_classifier import fit_domain_classifier
from cabshare.llm.mixing import mixing_rates, resample
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import read_table
from tests.llm.corpus import (
    index_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)

LANGS = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 30
LABELS_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return monolingual documents followed by short documents that mix all three languages."""
    rng = random.Random(11)
    texts = [generate_words(rng, rng.randint(20, 120), lang) for lang in LANGS]
    texts += [
        sum((generate_words(rng, 4, lang) for lang in ("aa", "bb", "cc")), [])
        for _ in range(200)
    ]
    return documents(spark, [" ".join(text) for text in texts])


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        *list(enumerate(LANGS))[::2],
        (0, "aa"),
        (1, None),
        (None, "aa"),
        (10**6, "dd"),
    ]
    return fit_domain_classifier(docs, literal_table(spark, labels, LABELS_SCHEMA))


def get_token_shares_and_rates(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's share of all tokens, split by domain, and its sampling rate."""
    tokens = np.array([row.n_tokens * row.n_rows for row in rows])
    posteriors = np.array(
        [[p for _, p in sorted(row.posteriors.items())] for row in rows]
    )
    return posteriors.T * tokens / tokens.sum(), np.array([row.rate for row in rows])


def test_expected_token_shares_match_targets(docs, classifier):
    weights = {"aa": 1, "bb": 2, "cc": 2, "unknown": 9}
    rows = index_by_id(mixing_rates(docs, classifier, weights, size=0.5))
    token_shares, rates = get_token_shares_and_rates(list(rows.values()))
    assert token_shares @ rates == pytest.approx([0.1, 0.2, 0.2], abs=1e-4)
    assert rates.min() >= 0
    assert [rows[i].domain for i in range(1, len(LANGS), 2)] == LANGS[1::2]
    assert sum(max(row.posteriors.values()) < 0.9 for row in rows.values()) > 50
    copies = np.array([row.n_copies for row in rows.values()])
    assert (abs(copies - rates) < 1).all()
    assert token_shares @ copies == pytest.approx([0.1, 0.2, 0.2], abs=0.04)


def test_infeasible_targets_return_least_squares_fit(docs, classifier, caplog):
    rows = mixing_rates(docs, classifier, {"bb": 1, "cc": 9}, max_rate=3.0).collect()
    shares, rates = get_token_shares_and_rates(rows)
    targets = np.array([0, 0.1, 0.9])
    scale = shares.sum(axis=1)
    ref_rates = np.ones(len(rows))
    for _ in range(20_000):
        ref_rates = np.clip(
            ref_rates
            - (shares @ ref_rates - targets) / scale @ shares / shares.sum(axis=0),
            0,
            3,
        )
    error, min_error = (
        ((shares @ r - targets) ** 2 / scale).sum() for r in (rates, ref_rates)
    )
    assert error == pytest.approx(min_error, rel=1e-3)
    assert rates.min() == 0 and rates.max() == 3 and "cannot be met" in caplog.text


def test_query_balances_languages(spark, corpus_dir):
    rows = index_by_id(queries.source_mixing(spark, corpus_dir))
    token_shares, rates = get_token_shares_and_rates(list(rows.values()))
    assert token_shares @ rates == pytest.approx(
        [0.24, 0.24, 0.24, 0.24, 0.04], abs=1e-4
    )
    labels = (
        read_table(spark, corpus_dir, "documents").select("doc_id", "lang").collect()
    )
    assert (
        np.mean([rows[doc_id].domain in (lang, "poor") for doc_id, lang in labels])
        >= 0.98
    )


def test_handles_edge_case_rows(spark, classifier):
    texts = [
        None,
        "",
        "ka ki " * 200_000,
        "sch ge " * 50_000,
        "sch ge " * 50_000,
        "ло " * 200_000,
    ]
    edge_case_df = with_clashing_columns(documents(spark, texts, [0, 1, 2, 2, 2, None]))
    rates = mixing_rates(
        edge_case_df, classifier, {"aa": 1, "bb": 1, "cc": 1}, size=1.5
    )
    resampled_df = resample(edge_case_df, rates)
    assert sorted(resampled_df.columns) == sorted(edge_case_df.columns)
    assert Counter(
        map(tuple, resampled_df.select("doc_id", "domain", "copy_no").collect())
    ) == {
        (2, "aa", 1): 1,
        (2, "bb", 1): 2,
        (2, "bb", 2): 2,
        (None, "cc", 1): 1,
        (None, "cc", 2): 1,
    }


def test_handles_empty_tables_and_rejects_invalid_weights(spark, docs, classifier):
    assert mixing_rates(documents(spark, []), classifier, {"aa": 1}).collect() == []
    untrained_classifier = fit_domain_classifier(
        docs, literal_table(spark, [], LABELS_SCHEMA)
    )
    rates_df = (
        mixing_rates(docs, untrained_classifier, {"aa": 1})
        .select("domain", "rate")
        .distinct()
    )
    assert list(map(tuple, rates_df.collect())) == [(None, 1.0)]
    for weights in ({"aa": -1, "bb": 2}, {"unknown": 1}):
        with pytest.raises(ValueError, match="weight"):
            mixing_rates(docs, classifier, weights)
