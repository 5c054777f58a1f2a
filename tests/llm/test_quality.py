"""Test text statistics, the label model and quality predictions.

They are checked against reference SQL, known accuracies and ground-truth labels, respectively.
"""

import random

import numpy as np
import pytest

from cabshare.llm import queries
from cabshare.llm.label_model import fit_label_model
from cabshare.llm.quality import score_quality, compute_text_stats
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, with_clashing_columns


def test_text_counts_match_reference_sql(spark, small_corpus_dir, tmp_path):
    rng = random.Random(9)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "\n",
        "\t\x0b\x0c\r",
        "😀\xa0#<",
        "a b a b a b a b ",
    ]
    texts = [
        row.text for row in read_table(spark, small_corpus_dir, "documents").collect()
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " \n ", "x " * 8, "x " * 9]
    texts.append(" ".join(f"w{i % 70_000}" for i in range(100_000)))
    with_clashing_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.quality_rules(spark, str(tmp_path))
    counts_df = result.drop("kept", "p_good", "votes")
    assert_matches_sql(
        counts_df, str(tmp_path), queries.TEXT_COUNTS_SQL, tables=["documents"]
    )
    assert result.where("kept AND base_failed OR NOT p_good BETWEEN 0 AND 1").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(10)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    coverage = np.array([0.3, 0.8, 1, 1, 0.5])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < coverage
    votes_df = literal_table(
        spark, [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_predictions_match_held_out_labels(spark, corpus_dir):
    scored_df = queries.quality_rules(spark, corpus_dir).where("NOT base_failed")
    rows = scored_df.join(read_table(spark, corpus_dir, "labels"), "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05


def test_single_failed_rule_is_outvoted(spark, small_corpus_dir):
    text = "The cab is late and it rains in the town.\n" * 2 + "Yes.\n" * 9
    text += " ".join(
        f"It is stop number{i} of the line, with room to spare{i}." for i in range(9)
    )
    docs = read_table(spark, small_corpus_dir, "documents").union(
        documents(spark, [text], [-1])
    )
    row = score_quality(docs).where("doc_id = -1").first()
    assert -1 in row.votes and row.p_good > 0.5


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["too short"] * 3, [1, 1, None])
    assert [row.kept for row in score_quality(docs).collect()] == [False] * 3
    assert score_quality(documents(spark, [])).collect() == []


def test_text_stats_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    compute_text_stats(read_table(spark, corpus_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
