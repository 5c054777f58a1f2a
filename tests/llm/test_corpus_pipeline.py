"""End-to-end tests for the five-stage corpus pipeline."""

import random

import pytest

import corpus_pipeline
from cabshare.sources.storage import literal_table, materialize
from tests.llm.corpus import documents, generate_words, with_clashing_columns

RNG = random.Random(13)
BENCHMARK_ITEM = " ".join(generate_words(RNG, 30))
LANGS = ["aa"] * 30 + ["bb"] * 10
CLEAN_TEXTS = [
    "\n".join(" ".join(generate_words(RNG, 40, lang)) for _ in range(3))
    for lang in LANGS
]


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark = literal_table(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    labels = literal_table(
        spark, [(i, 1) for i in range(40)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_each_stage_drops_expected_documents(spark, side_tables):
    new_line = " ".join(generate_words(RNG, 40))
    injected_texts = {
        40: None,
        41: "12345 !!!",
        42: CLEAN_TEXTS[0],
        43: CLEAN_TEXTS[1].split("\n")[0] + "\n" + new_line,
        44: CLEAN_TEXTS[2].replace("\n", " "),
        45: " ".join(generate_words(RNG, 60)) + " " + BENCHMARK_ITEM,
        None: " ".join(generate_words(RNG, 100)),
    }
    texts = [*CLEAN_TEXTS, CLEAN_TEXTS[3], *injected_texts.values()]
    ids = [*range(40), 3, *injected_texts]
    docs = with_clashing_columns(documents(spark, texts, ids, LANGS + [None] * 8))
    expected_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, side_tables), name)
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{40, 41}, {42}, {44}, {45}]
    assert docs.count() == 42
    deduped_row = docs.where("doc_id = 43").first()
    assert deduped_row[1:6] == (new_line, "aa", "web", len(new_line), "own")

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, side_tables).collect()
    token_langs = [row.lang for row in mixed_rows for _ in row.text.split()]
    assert token_langs.count("bb") / len(token_langs) == pytest.approx(0.5, abs=0.08)


def test_empty_corpus_returns_empty_result(spark, side_tables):
    documents(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).collect() == []
