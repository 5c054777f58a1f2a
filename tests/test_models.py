"""Tests comparing the leak-free classifiers with a reference fit on all pairs."""

import datetime

import numpy as np
import pandas as pd
import pytest
from cabshare.models.fitting import fit_pair_model
from cabshare.models.pair_model import PairModel
from cabshare.models.recommend import recommend_partners
from cabshare.models.score_ranges import summarise_ranges
from cabshare.models.training_data import LEAK_FREE_FEATURES as FEATURES
from cabshare.models.training_data import (
    ALL_FEATURES,
    reusable_training_rows,
    training_rows,
)
from cabshare.operators.pairs import pairs_same_hour
from cabshare.operators.trips import timed_trips
from cabshare.sources.tables import taxi_trips
from tests.brute_force import (
    all_pairs,
    auc,
    design_matrix,
    log_loss,
    fit_logistic_regression,
    select,
)
from tests.made_up import make_trip, make_trips_df

PAIR_ID_COLUMNS = ["trip_id_a", "trip_id_b"]
FIRST_TEST_DAY = datetime.date(2010, 10, 1)


@pytest.fixture
def usable(data_dir) -> pd.DataFrame:
    return all_pairs(data_dir, "usable")


@pytest.fixture
def city_rows(spark, city_dir):
    return training_rows(pairs_same_hour(timed_trips(taxi_trips(spark, city_dir))))


def split(pairs: pd.DataFrame) -> dict[str, pd.DataFrame]:
    is_test = pairs["pickup_date"] >= FIRST_TEST_DAY
    return {"train": pairs[~is_test], "test": pairs[is_test]}


def test_fit_on_materialized_pairs_agrees_with_reference(city_rows, city_dir):
    terms = fit_pair_model(city_rows, FEATURES).terms
    expected_coefficients = fit_logistic_regression(
        all_pairs(city_dir, "usable"), FEATURES
    )
    assert list(terms.values()) == pytest.approx(expected_coefficients, abs=1e-6)


def test_every_pair_contributes_to_five_feature_model(spark, busy_city_dir):
    pairs = all_pairs(busy_city_dir, "usable AND isfinite(pickup_distance)")
    boundary_pairs = pairs.loc[
        (pairs["pickup_distance"] - 0.02).abs().nsmallest(3).index
    ]
    with reusable_training_rows(
        timed_trips(taxi_trips(spark, busy_city_dir))
    ) as training_df:
        model = fit_pair_model(training_df)
        for a, b in boundary_pairs[PAIR_ID_COLUMNS].values:
            leave_one_out_model = fit_pair_model(
                training_df.where(f"trip_id_a != {a} OR trip_id_b != {b}")
            )
            assert leave_one_out_model.terms != pytest.approx(model.terms, rel=1e-5)
    margin = design_matrix(pairs, ALL_FEATURES) @ list(model.terms.values())
    loss = (np.logaddexp(0, margin) - pairs["label"] * margin).mean()
    assert model.summary.log_loss == pytest.approx(loss, rel=1e-6)
    assert 2 <= model.summary.passes <= 4


def test_extreme_outliers_do_not_add_passes_to_five_feature_fit(spark, busy_city_dir):
    # Synthetic meter fault: a ten-million-mile trip that appears in just one pair per label.
    outlier_trips = [
        make_trip(-1, "2015-01-01 08:00:00", trip_distance=1e7),
        make_trip(-2, "2015-01-01 08:10:00"),
        make_trip(-3, "2015-01-01 08:10:00", lat=41.0),
    ]
    trips_df = timed_trips(
        taxi_trips(spark, busy_city_dir).union(make_trips_df(spark, outlier_trips))
    )
    with reusable_training_rows(trips_df) as training_df:
        assert fit_pair_model(training_df).summary.passes <= 4


def test_fit_handles_constant_and_duplicate_features(city_rows, city_dir):
    training_df = city_rows.selectExpr("*", "0.1D AS constant", "trip_a AS again")
    terms = fit_pair_model(training_df, ["constant", "trip_a", "again"]).terms
    intercept, slope = fit_logistic_regression(
        all_pairs(city_dir, "isfinite(trip_a)"), ["trip_a"]
    )
    assert terms["constant"] == 0
    assert terms["intercept"] == pytest.approx(intercept)
    assert terms["trip_a"] + terms["again"] == pytest.approx(slope)


def test_model_save_load_round_trip_is_exact(spark, tmp_path):
    model = PairModel(["x", "y"], [0.1 + 0.2, -1e-300, 12345.678])
    model.save(str(tmp_path / "model"))
    assert PairModel.load(str(tmp_path / "model")).terms == model.terms


def test_recommendations_break_score_ties_by_lowest_id(spark):
    trips = [make_trip(n, f"08:{n * 7 % 3:02d}:{n * 11 % 10:02d}") for n in range(10)]
    constant_model = PairModel(FEATURES, [0.0] * 5)
    recommendations = recommend_partners(
        timed_trips(make_trips_df(spark, trips)), constant_model
    ).collect()
    for trip_id in range(10):
        partners = [
            row.partner_id for row in sorted(recommendations) if row.trip_id == trip_id
        ]
        assert partners == [n for n in range(4) if n != trip_id][:3]


@pytest.mark.parametrize("cuts", [[], [0.0], [-9.0, -0.5, -0.45, 0.1, 0.3, 9.0]])
def test_auc_and_log_loss_do_not_depend_on_score_range_boundaries(spark, cuts):
    rng = np.random.default_rng(0)
    margin = rng.normal(size=3_000).round(1)
    label = (rng.random(len(margin)) < 1 / (1 + np.exp(-margin))).astype(np.int64)
    scores = pd.DataFrame(
        {"part": "all", "margin": margin, "pairs": 1, "shareable": label}
    )
    ranges = summarise_ranges(
        spark.createDataFrame(scores).repartition(3), np.array(cuts)
    )
    ranges = ranges.toPandas().sort_values("score_range")
    positives, negatives = ranges["yes"], ranges["no"]
    assert len(ranges) <= len(cuts) + 1
    assert (positives.sum(), negatives.sum()) == (label.sum(), len(label) - label.sum())

    probability = 1 / (1 + np.exp(-margin))
    u_statistic = (ranges["wins"] + positives * (negatives.cumsum() - negatives)).sum()
    assert u_statistic / positives.sum() / negatives.sum() == pytest.approx(
        auc(scores["shareable"], probability), rel=1e-12
    )
    assert ranges["loss"].sum() / len(label) == pytest.approx(
        log_loss(scores["shareable"], probability)
    )
