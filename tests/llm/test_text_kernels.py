"""Test tokenization, alignment and connected components against reference implementations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabshare.kernels.graphs import component_labels
from cabshare.llm import alignment
from cabshare.llm.components import component_roots
from cabshare.llm.words import (
    label_occurrences,
    split_words,
    rebatch_by_text_size,
    hash_word_ngrams,
)
from cabshare.sources.storage import literal_table
from tests.llm.corpus import plain_words

sequences = st.lists(st.integers(0, 3), max_size=30)


def reference_lcs_length(a: list[int], b: list[int]) -> int:
    row, b = np.zeros(len(b) + 1, int), np.array(b)
    for element in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == element)))
    return int(row[-1])


def reference_local_alignment_score(a: list, b: list) -> int:
    best_score, prev_row = 0, [0] * (len(b) + 1)
    for word_a in a:
        row = [0]
        for j, word_b in enumerate(b):
            diagonal = prev_row[j] + (2 if word_a == word_b else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abÉéж1 _.\n —“。", max_size=60), min_size=1, max_size=6
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    texts += ["x" * 9, "x" * 32, "x" * 33, "x" * 40 + "y", "x" * 41]
    word_hashes = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [plain_words(text) for text in texts]
    assert word_hashes.sizes().tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), word_hashes.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(word_hashes.values.tolist()))


def test_cjk_characters_are_separate_tokens():
    assert split_words(pa.array(["天气好。abc天", "テスト"])).sizes().tolist() == [5, 3]


def test_ngrams_do_not_cross_document_boundaries():
    first, short, third = hash_word_ngrams(
        split_words(pa.array(["a b c a b c", "a b", "c a b"])), 3
    )
    assert (len(first), len(set(first)), len(short)) == (4, 3, 0)
    assert third.tolist() == [first[2]]
    assert label_occurrences(np.array([50, 9, 50, 50], np.uint64)).tolist() == [
        50,
        9,
        51,
        52,
    ]


def test_rebatching_preserves_all_rows():
    batch = pa.record_batch({"text": ["x" * 30, None, "", "y" * 4, "z" * 7]})
    chunks = list(rebatch_by_text_size([batch, batch[:0]], size=10))
    assert len(chunks) > 1 and pa.concat_batches(chunks) == batch


@settings(deadline=None, max_examples=400)
@given(sequences, sequences, st.integers(0, 30))
def test_banded_alignment_is_exact_within_band(a, b, band):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP_ROWS", 3)
        patch.setattr(alignment, "_NARROWEST_BAND", 1)
        exact = reference_lcs_length(a, b)
        banded = alignment.banded_matches(a, b, band)
        assert (
            banded == exact if max(len(a), len(b)) - exact <= band else banded <= exact
        )
        assert alignment.has_min_matches(a, b, exact) and not alignment.has_min_matches(
            a, b, exact + 1
        )


@settings(deadline=None, max_examples=300)
@given(sequences, sequences)
def test_smith_waterman_returns_best_score_and_span(a, b):
    result = alignment.smith_waterman(np.array(a), np.array(b))
    assert (
        result.score
        == reference_local_alignment_score(a, b)
        == reference_local_alignment_score(a, b[result.start : result.end])
    )


def test_connected_components_of_paths_stars_and_cliques(spark, settings, tiny_limits):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
    ]
    edges += [*product(range(300, 306), repeat=2), (310, 310)]
    edges_df = literal_table(spark, [*edges, (None, 5)], "a bigint, b bigint")
    labels = component_labels(311, *np.array(edges).T)
    expected = [
        (node, root) for node, root in enumerate(labels.tolist()) if node != root
    ]
    assert sorted(map(tuple, component_roots(edges_df).collect())) == expected
