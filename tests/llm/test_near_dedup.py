"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cabshare.llm import queries
from cabshare.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cabshare.llm.words import split_words
from cabshare.sources.tables import read_table
from tests.llm.corpus import (
    index_by_id,
    documents,
    apply_random_edits,
    plain_words,
    generate_words,
    with_clashing_columns,
)
from tests.llm.test_text_kernels import reference_lcs_length


def brute_force_clusters(texts: list[str]) -> list[int]:
    tokenized = [plain_words(text) for text in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    shingle_counts = [Counter(doc_shingles) for doc_shingles in shingles]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_len = max(len(shingles[a]), len(shingles[b]))
        if (
            labels[a] == labels[b]
            or 5 * (shingle_counts[a] & shingle_counts[b]).total() < 4 * max_len
        ):
            continue
        if 5 * reference_lcs_length(shingles[a], shingles[b]) >= 4 * max_len:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_texts_with_duplicates_and_quotes() -> list[str]:
    rng = random.Random(2)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 100)
    texts = [generate_words(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [original] * 40 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(60)
    ]
    texts += [original[60:] + original[:60], original[:70], original * 2]
    quoting_texts = [
        generate_words(rng, n % 19) + passage + generate_words(rng, n % 23)
        for n in range(60)
    ]
    texts += quoting_texts + [
        apply_random_edits(rng, text, 3) for text in quoting_texts[:15]
    ]
    edit_chain = [generate_words(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    texts += edit_chain
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("split", [False, True])
def test_clusters_match_brute_force(spark, request, split):
    if split:
        request.getfixturevalue("tiny_limits")
    texts = make_texts_with_duplicates_and_quotes()
    expected = brute_force_clusters(texts)
    result = index_by_id(near_duplicate_classes(documents(spark, texts)))
    assert [tuple(result[i])[2:] for i in range(len(texts))] == [
        (label, expected.count(label), label == i) for i, label in enumerate(expected)
    ]


def test_query_matches_brute_force(spark, small_corpus_dir):
    docs = read_table(spark, small_corpus_dir, "documents").orderBy("doc_id").collect()
    result = index_by_id(queries.near_dedup(spark, small_corpus_dir))
    expected = brute_force_clusters([doc.text for doc in docs])
    assert [result[doc.doc_id].class_id for doc in docs] == [
        docs[i].doc_id for i in expected
    ]


def count_shared_buckets(a: list[str], b: list[str]) -> int:
    buckets_a, buckets_b = OrderMinHash().buckets(
        split_words(pa.array([" ".join(a), " ".join(b)]))
    )
    return int((buckets_a == buckets_b).sum())


def test_pairs_at_similarity_threshold_share_a_bucket():
    rng = random.Random(3)
    for _ in range(500):
        text = generate_words(rng, 204)
        edited = [word if i % 25 != 12 else "other" for i, word in enumerate(text)]
        assert count_shared_buckets(text, edited)


@pytest.mark.parametrize(("n_edits", "recall"), [(20, 1.0), (40, 0.9)])
def test_heavily_edited_copies_still_share_a_bucket(n_edits, recall):
    rng = random.Random(3)
    originals = [generate_words(rng, 200) for _ in range(400)]
    hits = [
        count_shared_buckets(text, apply_random_edits(rng, text, n_edits)) > 0
        for text in originals
    ]
    assert np.mean(hits) >= recall


def test_minhash_is_sensitive_to_order_and_repetition():
    rng = random.Random(4)
    blocks = [generate_words(rng, 200) for _ in range(10)]
    assert count_shared_buckets(sum(blocks, []), sum(blocks, [])) == 64
    assert count_shared_buckets(sum(blocks, []), sum(reversed(blocks), [])) < 16
    assert count_shared_buckets(blocks[0], blocks[0] * 5) < 16


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = generate_words(rng, 150_000)
    rows = [
        (None, "One two"),
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "one, two!"),
        (3, "one, two!"),
        (3, "same id"),
        (4, "???"),
        (5, "!!!"),
        (6, " ".join(long_text)),
        (7, " ".join(apply_random_edits(rng, long_text, 300))),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = with_clashing_columns(docs)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    row_counts = Counter((row.doc_id, row.text) for row in result.collect())
    assert row_counts == Counter(rows[i] for i in (1, 2, 4, 6, 7, 8, 9))


def test_handles_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
