"""Test the trigram-indexed secret scan against a full regex scan of every document."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabshare.llm import queries
from cabshare.llm.secret_scan import DEFAULT_RULES, SecretRule, scan_secrets
from cabshare.llm.trigram_index import (
    build_trigram_index,
    search_index,
    compile_trigram_query,
)
from cabshare.sources.tables import read_table
from tests.llm.corpus import index_by_id, documents, with_clashing_columns

# All credentials in this file are fake test values.
SECRET_SAMPLES = {
    "assign": 'API_Key\' : "abc/def+12=="',
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-made-up-token",
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "db://user:made-up@example.com",
}
NEAR_MISSES = [
    "token=short",
    "token=token = abcdefg",
    "to\N{KELVIN SIGN}en=abcdefg",
    "AKIA" + "X" * 15,
    "f" * 23,
]

regex_patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "é", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "{2}", "{0}", "{4}", "{1,3}"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=7,
)


def matches_query(query, text: str) -> bool:
    if query is None or isinstance(query, bytes):
        return query is None or query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def reference_secret_spans(text: str | None) -> list[str]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign_pattern, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    matches = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@settings(deadline=None, max_examples=400)
@given(regex_patterns, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    text = "".join(rng.choices(["a", "b", "B", "c", "é", "abc", "cab", " "], k=3000))
    query = compile_trigram_query(pattern)
    assert all(
        matches_query(query, match[0]) for match in re.finditer(pattern, text, re.ASCII)
    )


def test_only_rules_without_literals_require_full_scan():
    unindexed_kinds = [
        rule.kind
        for rule in DEFAULT_RULES
        if compile_trigram_query(rule.pattern) is None
    ]
    assert unindexed_kinds == ["hex"]
    assert compile_trigram_query("ab+cde|fgh.*").trigrams() == {b"cde", b"fgh"}
    assert (
        compile_trigram_query("abcd|ef") is None
        and compile_trigram_query("(?ui:kelvin)") is None
    )


def test_search_intersects_posting_lists(spark):
    texts = ["my TOKEN", "tok oke", "to", "ken", "ken oke tok", "secret", None]
    index = build_trigram_index(documents(spark, texts, [-1, 0, 1, 2, 63, 2**40, 5]))
    candidates_df = search_index(index, {7: compile_trigram_query("token|secret")})
    assert sorted(map(tuple, candidates_df.collect())) == [
        (-1, [7]),
        (63, [7]),
        (2**40, [7]),
    ]


@pytest.mark.parametrize("stored_index", [False, True])
def test_each_rule_detects_its_sample_secret(spark, tiny_limits, stored_index):
    docs = documents(
        spark, [f"é😀 {text} end" for text in [*SECRET_SAMPLES.values(), *NEAR_MISSES]]
    )
    result = index_by_id(
        scan_secrets(docs, index=build_trigram_index(docs) if stored_index else None)
    )
    kinds = [[span.kind for span in result[i].spans] for i in sorted(result)]
    assert kinds == [[kind] for kind in SECRET_SAMPLES] + [[]] * len(NEAR_MISSES)
    assert tuple(result[0].spans[0]) == ("assign", 3, 27, 15)


def test_query_matches_full_scan(spark, corpus_dir, tmp_path):
    rng = random.Random(7)
    fragments = [*SECRET_SAMPLES.values(), *NEAR_MISSES, "😀", "secret=", " ", "\n"]
    texts = [row.text for row in read_table(spark, corpus_dir, "documents").collect()]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(300)]
    texts += [None, "", "word " * 400_000 + "passwd=" + SECRET_SAMPLES["hex"]]
    with_clashing_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = index_by_id(queries.secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, expected_spans = result[doc_id], reference_secret_spans(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_handles_duplicate_and_null_ids(spark):
    secret = SECRET_SAMPLES["access"]
    docs = documents(
        spark, [secret, secret, "plain", secret, "plain"], [1, 1, 1, None, None]
    )
    span_counts = [(row.doc_id, len(row.spans)) for row in scan_secrets(docs).collect()]
    assert sorted(span_counts, key=repr) == [
        (1, 0),
        (1, 1),
        (1, 1),
        (None, 0),
        (None, 1),
    ]
    assert (
        scan_secrets(docs, [SecretRule("any", r"\w+")]).where("size(spans) = 1").count()
        == 5
    )
    assert scan_secrets(documents(spark, [])).collect() == []
