"""End-to-end tests for the training jobs."""

import logging
from types import SimpleNamespace

import pytest
from cabshare.models.training_data import training_rows
from cabshare.operators.pairs import pairs_same_hour
from cabshare.plans import training
from cabshare.plans.training import VARIANTS
from cabshare.sources.tables import taxi_trips
from tests.brute_force import all_pairs, select
from tests.made_up import make_trip

TRAINING_FILTER = "usable AND isfinite(pickup_distance)"

THREE_TRIPS = [
    make_trip(1, "08:00:00"),
    make_trip(2, "08:10:00"),
    make_trip(3, "08:20:00", lat=40.9),
]
TRIPS_WITH_NULL_FEATURE = [*THREE_TRIPS, make_trip(4, "08:30:00", passenger_count=None)]


def assert_scores_match(score_rows, expected_pdf):
    assert {row.label: row.scored_pairs for row in score_rows} == expected_pdf[
        "label"
    ].value_counts().to_dict()
    n_misclassified = sum(
        abs(row.label * row.scored_pairs - row.predicted_shareable)
        for row in score_rows
    )
    assert n_misclassified <= 0.001 * len(expected_pdf)


def test_sampled_training_uses_first_trips_of_each_requested_file(
    spark, data_dir, tmp_path
):
    trips_df = taxi_trips(spark, data_dir)
    result = training.train_on_sampled_months(
        trips_df, str(tmp_path), 2010, [1, 2], rows=90
    )
    expected_pdf = select(
        data_dir,
        """SELECT trip_id FROM taxi_trips
        WHERE file_name IN ('trips_2010-01.parquet', 'trips_2010-02.parquet')
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY trip_id) <= 90 ORDER BY 1""",
    )
    written_ids = sorted(
        row.trip_id for row in spark.read.parquet(str(tmp_path)).collect()
    )
    assert written_ids == expected_pdf["trip_id"].tolist() and result.input_rows == len(
        written_ids
    )
    sample_filter = f"[trip_id_a, trip_id_b] <@ {written_ids}"
    assert_scores_match(
        result.scores, all_pairs(data_dir, f"{TRAINING_FILTER} AND {sample_filter}")
    )


def test_benchmark_excludes_warmup_and_compares_only_equivalent_jobs(
    spark, monkeypatch
):
    durations = []

    def fake_train_on_path(spark, path, variant):
        durations.append(
            (2 if "pickup_zone" in variant.keys else 10) + (0 if durations else 100)
        )
        summary = SimpleNamespace(training_rows=0, shareable_pairs=0)
        return SimpleNamespace(model=SimpleNamespace(summary=summary))

    monkeypatch.setattr(training, "train_on_path", fake_train_on_path)
    monkeypatch.setattr(
        training, "time", SimpleNamespace(perf_counter=lambda: sum(durations))
    )
    for row in training.time_variants(spark, "unused", repeats=1).collect():
        assert (
            row.speedup == 1
            and row.compared_with.split("_")[0] == row.job.split("_")[0]
        )
