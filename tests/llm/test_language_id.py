"""Test PPM code lengths against a byte-by-byte reference coder, and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabshare.llm import ppm, queries
from cabshare.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from cabshare.sources.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    index_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)

LANGS = list(SYLLABLES) * 5
TEXTS = [
    " ".join(generate_words(random.Random(i), 150, lang))
    for i, lang in enumerate(LANGS)
]


def iter_contexts(text: str, order: int):
    data = b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def probability(contexts: list[bytes], byte: int, excluded: set[int]) -> float:
        if not contexts:
            return 1 / (256 - len(excluded))
        counts = {
            symbol: n
            for symbol, n in context_counts[contexts[0]].items()
            if symbol not in excluded
        }
        total = sum(counts.values()) + len(counts)
        if byte in counts:
            return counts[byte] / total
        escape_prob = len(counts) / total if counts else 1
        return escape_prob * probability(contexts[1:], byte, excluded | set(counts))

    return sum(
        -math.log2(probability(*step, set())) for step in iter_contexts(text, order)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*TEXTS, None, "x"], langs=[*LANGS, "dd", None])
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    fitted_model = fit_language_model(documents(spark, TEXTS, langs=LANGS), order)
    monkeypatch.setattr(ppm, "_BLOCK_BYTES", 37)
    texts = ["", "k", "kaki nuta lichkeit лоре 😀 unseen\0", TEXTS[0], TEXTS[1][::-1]]
    expected = [
        [reference_code_length(TEXTS[i::3], text, order) for i in range(3)]
        for text in texts
    ]
    np.testing.assert_allclose(
        fitted_model.code_lengths(pa.array(texts)), expected, rtol=1e-12
    )


def test_pruned_tree_probabilities_sum_to_one(spark):
    fitted_model = fit_language_model(
        documents(spark, TEXTS, langs=LANGS), max_contexts=60
    )
    assert sum(len(tree.contexts) for tree in fitted_model.trees.values()) == 60
    for tree in fitted_model.trees.values():
        for context in (b"aka", b"sch", b"\xff\xff\xff", b"zzz"):
            bits = tree.code_lengths(int.from_bytes(context) * 256 + np.arange(256), 3)
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_query_is_accurate_without_label_leakage(spark, corpus_dir, tmp_path):
    docs = read_table(spark, corpus_dir, "documents")
    true_langs = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    result = index_by_id(queries.language_id(spark, str(tmp_path)))
    assert sorted(doc_id for doc_id in true_langs if result[doc_id].held_out) == sorted(
        held_out_ids
    )
    assert (
        np.mean(
            [result[doc_id].lang_pred == true_langs[doc_id] for doc_id in held_out_ids]
        )
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in result.values())


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 ... !",
        "天气很好",
        (TEXTS[2] + " ") * 3_000,
        TEXTS[1],
        TEXTS[1],
        TEXTS[0],
    ]
    docs = with_clashing_columns(documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None]))
    rows = identify_languages(docs, model).collect()
    assert [tuple(row)[1:] for row in rows[:3]] == [("und", 0.0, None)] * 3
    assert [row.lang_pred for row in rows[4:]] == ["cc", "bb", "bb", "aa"]
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.lang, row.score) for row in filtered_df.collect()] == [
        (4, "cc", "own"),
        (5, "bb", "own"),
        (5, "bb", "own"),
        (None, "aa", "own"),
    ]


def test_ties_and_empty_tables(spark, model):
    docs = documents(spark, ["same", "same"], langs=["zz", "yy"])
    assert tuple(identify_languages(docs, fit_language_model(docs)).first())[1:3] == (
        "yy",
        0.5,
    )
    untrained_model = fit_language_model(documents(spark, []))
    assert identify_languages(docs, untrained_model).first().lang_pred == "und"
    assert identify_languages(documents(spark, []), model).collect() == []
