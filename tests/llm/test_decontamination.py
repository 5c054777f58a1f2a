"""Test decontamination against brute-force alignment of every item with every full document."""

import random

import pyarrow as pa
import pytest

from cabshare.llm import queries
from cabshare.llm.alignment import smith_waterman
from cabshare.llm.decontamination import (
    ContaminationRule,
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from cabshare.llm.words import split_words
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import read_table
from tests.llm.corpus import (
    index_by_id,
    documents,
    apply_random_edits,
    plain_words,
    generate_words,
    with_clashing_columns,
)


def benchmark(spark, items: list[tuple]):
    return literal_table(spark, items, "item_id bigint, text string")


def brute_force_alignment_scores(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], int]:
    return {
        (doc_id, item_id): score
        for doc_id, text in enumerate(split_words(pa.array(texts)))
        for item_id, item in enumerate(split_words(pa.array(items)))
        if (score := smith_waterman(item, text).score)
        >= ContaminationRule().needed_score(len(item))
    }


@pytest.mark.parametrize("split", [False, True])
def test_matches_brute_force(spark, request, split):
    if split:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(8)
    common_prefix = "which of the following".split()
    items = [common_prefix + generate_words(rng, n) for n in (10, 20, 40, 60, 300)]
    every_fourth_replaced = [
        word if i % 4 else "other" for i, word in enumerate(items[2])
    ]
    snippets = (
        [items[0]] * 60
        + [common_prefix] * 60
        + [every_fourth_replaced, items[4][100:130]]
    )
    snippets += [
        apply_random_edits(rng, item, len(item) // 6)
        for item in items
        for _ in range(6)
    ]
    snippets += [items[1] + items[3], items[3][20:26], rng.sample(items[3], 64)]
    texts = [
        " ".join(
            generate_words(rng, rng.randint(0, 80)) + snippet + generate_words(rng, 30)
        )
        for snippet in snippets
    ]
    items = [" ".join(item) for item in items]

    expected = brute_force_alignment_scores(texts, items)
    matches = benchmark_matches(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    assert {
        (row.doc_id, row.item_id): row.score for row in matches.collect()
    } == expected
    assert {doc_id for doc_id, _ in expected} == {*range(60), *range(120, 153)}


def test_detects_partial_matches_regardless_of_frequency(spark):
    rng = random.Random(9)
    items = [generate_words(rng, 90) for _ in range(3)]
    edited_excerpt = [
        word if i % 4 else "other" for i, word in enumerate(items[1][20:56])
    ]
    texts = [
        generate_words(rng, 40) + items[0][30:45] + generate_words(rng, 40)
        for _ in range(50)
    ]
    texts += [generate_words(rng, 40) + edited_excerpt + generate_words(rng, 40)] * 50
    texts += [
        generate_words(rng, 40)
        + apply_random_edits(rng, items[2][10:40], 2)
        + generate_words(rng, 40)
        for _ in range(200)
    ]
    texts += [generate_words(rng, 100) for _ in range(50)]
    texts, items = (
        [" ".join(words) for words in word_lists] for word_lists in (texts, items)
    )

    expected = brute_force_alignment_scores(texts, items)
    assert {doc_id for doc_id, _ in expected} == set(range(300))
    matches = benchmark_matches(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    actual = {(row.doc_id, row.item_id): row.score for row in matches.collect()}
    assert len(actual) == len(expected) and actual == expected


def test_query_flags_documents_with_benchmark_overlap(spark, corpus_dir):
    def ngrams(text: str, n: int) -> set[tuple]:
        words = plain_words(text)
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    items = [row.text for row in read_table(spark, corpus_dir, "benchmark").collect()]
    long_ngrams, short_ngrams = (
        set().union(*(ngrams(item, n) for item in items)) for n in (13, 5)
    )
    result = index_by_id(queries.decontamination(spark, corpus_dir))
    assert any(row.contaminated for row in result.values())
    for doc in read_table(spark, corpus_dir, "documents").collect():
        long_overlap = ngrams(doc.text, 13) & long_ngrams
        short_overlap = ngrams(doc.text, 5) & short_ngrams
        assert (
            bool(long_overlap) <= result[doc.doc_id].contaminated <= bool(short_overlap)
        )


def test_edge_case_rows(spark):
    item = "one two three four five six seven eight nine ten"
    items = [(9, item), (9, item), (4, item), (5, None), (6, "ab"), (None, "x y z")]
    items = benchmark(spark, items)
    texts = [
        None,
        "",
        "ab",
        "pad " * 300_000 + item.upper(),
        item,
        item,
        "ok",
        "X, Y; Z",
        "ok",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, 4, None, None])
    )

    flagged = [
        tuple(row)
        for row in flag_contaminated(docs, items).collect()
        if row.contaminated
    ]
    assert sorted(flagged, key=repr) == [
        (3, True, 2, 4, 20, 1.0, 300_000, 300_010),
        (4, True, 2, 4, 20, 1.0, 0, 10),
        (4, True, 2, 4, 20, 1.0, 0, 10),
        (None, True, 1, None, 6, 1.0, 0, 3),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted((row.text for row in clean_df.collect()), key=repr) == [
        "",
        "ab",
        "ok",
        "ok",
        None,
    ]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, ["a b c"]), benchmark(spark, [])).count()
        == 1
    )
