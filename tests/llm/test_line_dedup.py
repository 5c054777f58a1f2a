"""Test line deduplication against a brute-force pairwise comparison of lines."""

import random
from fractions import Fraction

import pytest

from cabshare.llm import queries
from cabshare.llm.line_dedup import remove_duplicate_lines
from cabshare.llm.set_join import Jaccard, candidate_pairs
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


def reference_dedup_lines(texts: list[str], threshold: Fraction) -> list[str]:
    seen_by_size: dict[int, set[frozenset]] = {}
    numerator, denominator = threshold.as_integer_ratio()

    def is_new(line: str) -> bool:
        words = frozenset(plain_words(line))
        is_duplicate = any(
            (numerator + denominator) * len(words & seen_words)
            >= numerator * (len(words) + size)
            for size, word_sets in seen_by_size.items()
            if denominator * min(size, len(words)) >= numerator * max(size, len(words))
            for seen_words in word_sets
        )
        seen_by_size.setdefault(len(words), set()).add(words)
        return not words or not is_duplicate

    return ["\n".join(filter(is_new, text.split("\n"))) for text in texts]


def make_texts_with_near_duplicate_lines() -> list[str]:
    rng = random.Random(1)
    base_lines = [
        generate_words(rng, n) for n in (1, 2, 4, 5, 8, 9, 10, 14, 20, 30, 45, 300)
    ]

    def make_line() -> str:
        words = rng.choice(base_lines)
        return " ".join(
            apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 5))
        )

    return [
        "\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]


@pytest.mark.parametrize(
    ("threshold", "split"), [("4/5", False), ("4/5", True), ("1/2", True)]
)
def test_matches_brute_force(spark, request, threshold, split):
    if split:
        request.getfixturevalue("tiny_limits")
    texts = make_texts_with_near_duplicate_lines()
    threshold = Fraction(threshold)
    result = index_by_id(
        remove_duplicate_lines(documents(spark, texts), float(threshold))
    )
    assert [result[i].text for i in range(len(texts))] == reference_dedup_lines(
        texts, threshold
    )


def test_query_matches_brute_force(spark, small_corpus_dir):
    docs = read_table(spark, small_corpus_dir, "documents").orderBy("doc_id").collect()
    result = index_by_id(queries.line_dedup(spark, small_corpus_dir))
    expected = reference_dedup_lines([doc.text for doc in docs], Fraction(4, 5))
    assert [result[doc.doc_id].text for doc in docs] == expected


def test_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (None, "a b c d\nonly here"),
        (-5, "A, b; c d!\n\n---\n"),
        (1, None),
        (2, ""),
        (3, "---\na b c d e\nsaid twice"),
        (3, "---\na b c d e\nsaid twice"),
        (3, "same id"),
        (4, long_line),
        (5, f"{long_line} more\nend"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    result = remove_duplicate_lines(with_clashing_columns(docs)).collect()
    assert sorted((tuple(row)[:4] for row in result), key=repr) == sorted(
        [
            (None, "only here", 2, [0]),
            (-5, "A, b; c d!\n\n---\n", 4, []),
            (1, None, 0, []),
            (2, "", 1, []),
            (3, "---\nsaid twice", 3, [1]),
            (3, "same id", 1, []),
            (4, long_line, 1, []),
            (5, "end", 2, [0]),
        ],
        key=repr,
    )
    assert {row.others.row_key for row in result} == {"own"}


def test_empty_table_and_invalid_threshold(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        remove_duplicate_lines(documents(spark, []), 0)


def test_packed_entries_preserve_matches_across_partitions_and_buckets(
    spark, settings, monkeypatch
):
    monkeypatch.delattr("cabshare.llm.set_join.likeliest_partners")
    monkeypatch.delattr("cabshare.llm.line_dedup.likeliest_partners", raising=False)
    settings({"spark.cabshare.tileRows": 12, "spark.cabshare.taskRows": 300})
    texts = make_texts_with_near_duplicate_lines()
    result = index_by_id(remove_duplicate_lines(documents(spark, texts)))
    assert [result[i].text for i in range(len(texts))] == reference_dedup_lines(
        texts, Fraction(4, 5)
    )


def test_candidate_pairs_skips_resolved_later_entries(spark):
    rows = [(1, bytes([n]), 10, 12, bytes(16), n in (0, 2)) for n in range(50)]
    schema = (
        "key bigint, id binary, size int, reach bigint, signature binary, open boolean"
    )
    entries = literal_table(spark, rows, schema)
    all_open_entries = entries.drop("open").selectExpr("*", "true AS open")
    assert (
        candidate_pairs(all_open_entries, Jaccard(0.8), later_open=True, best=2).count()
        == 1 + 48 * 2
    )
    pairs = candidate_pairs(entries, Jaccard(0.8), later_open=True)
    assert sorted((row.later[0], row.earlier[0]) for row in pairs.collect()) == [
        (2, 0),
        (2, 1),
    ]
