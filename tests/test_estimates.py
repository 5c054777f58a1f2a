"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from cabshare.analytics import estimates
from cabshare.operators.trips import timed_trips
from cabshare.queries import estimates as queries
from cabshare.sources.tables import taxi_trips
from tests.brute_force import all_pairs, select
from tests.made_up import make_trip, make_trips_df, write_tables

MONTH_EXPR = "strftime(pickup_date, '%Y-%m')"


@pytest.fixture(scope="module")
def rush_hour_dir(tmp_path_factory) -> str:
    """Write one hour with a million pairs, far above any sample size, plus a low-volume month."""
    rng = np.random.default_rng(3)
    trips = [
        make_trip(
            n,
            f"08:{n // 25:02d}:{n % 25:02d}",
            *rng.normal([-73.98, 40.75], 0.002 + n / 50_000),
        )
        for n in range(1500)
    ]
    trips += [
        make_trip(2000 + n, f"2010-02-01 10:0{n}:00", -73.98 + n / 70) for n in range(5)
    ]
    return write_tables(tmp_path_factory.mktemp("rush"), taxi_trips=trips)


parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["city", "odd-split", "rush_hour", "empty"], indirect=True
)


def assert_is_quantile(value: float, quantile: float, values: np.ndarray) -> None:
    assert value in values
    assert (values < value).mean() <= quantile + 0.01
    assert (values <= value).mean() >= quantile - 0.01


@parametrize_datasets
def test_shareable_pairs(spark, data_dir):
    monthly_query = (
        f"SELECT {MONTH_EXPR}, count(*), avg(label) FROM pairs GROUP BY 1 ORDER BY 1"
    )
    exact = select(data_dir, monthly_query)
    result = sorted(queries.approx_shareable_pairs(spark, data_dir).collect())
    for row, (month, n_candidates, shareable_rate) in zip(
        result, exact.values, strict=True
    ):
        assert row[:2] == (month, n_candidates)
        assert row.shareable_estimate / n_candidates == pytest.approx(
            shareable_rate, abs=0.02
        )


def test_estimates_do_not_depend_on_partitioning(spark, rush_hour_dir):
    trips_df = timed_trips(taxi_trips(spark, rush_hour_dir))
    baseline = sorted(estimates.shareable_pairs_by_month(trips_df).collect())
    assert (
        sorted(estimates.shareable_pairs_by_month(trips_df.repartition(5)).collect())
        == baseline
    )


@parametrize_datasets
def test_pickup_distance_quantiles(spark, data_dir):
    distances = all_pairs(data_dir, "isfinite(pickup_distance)")[
        "pickup_distance"
    ].to_numpy()
    result = queries.approx_pickup_distance_quantiles(spark, data_dir).collect()
    assert len(result) == (6 if len(distances) else 0)
    for row in result:
        assert row.n_pairs == len(distances)
        assert_is_quantile(row.pickup_distance, row.quantile, distances)


def test_distances_that_overflow_are_not_counted(spark):
    trips = [
        make_trip(n, f"08:0{n}:00", lon)
        for n, lon in enumerate([-74.0, 1e200, 1e200, -73.0])
    ]
    result = estimates.pickup_distance_quantiles(
        timed_trips(make_trips_df(spark, trips))
    )
    assert {row.n_pairs for row in result.collect()} == {2}


@parametrize_datasets
def test_trip_distance_quantiles(spark, data_dir):
    trips = select(data_dir, "FROM trips WHERE isfinite(trip_distance)")
    result = queries.approx_trip_distance_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * trips["pickup_hour"].nunique()
    for row in result:
        distances = trips[trips["pickup_hour"] == row.pickup_hour][
            "trip_distance"
        ].to_numpy()
        assert row.n_trips == len(distances)
        assert_is_quantile(row.trip_distance, row.quantile, distances)


@parametrize_datasets
def test_distinct_pairing_keys(spark, data_dir):
    exact = select(
        data_dir,
        f"""SELECT coalesce({MONTH_EXPR}, 'all'), count(*), count(DISTINCT pickup_zone),
            count(DISTINCT (pickup_date, pickup_hour, pickup_zone))
        FROM trips WHERE pickup_zone IS NOT NULL GROUP BY ROLLUP ({MONTH_EXPR}) ORDER BY 1""",
    )
    result = sorted(queries.approx_distinct_pairing_keys(spark, data_dir).collect())
    for row, expected in zip(result, exact.itertuples(index=False), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@parametrize_datasets
def test_heavy_hitter_zones(spark, data_dir):
    counts = select(data_dir, "FROM clean")["pickup_zone"].value_counts()
    total = counts.sum()
    result = queries.approx_heavy_zones(spark, data_dir).collect()
    reported_zones = {row.pickup_zone for row in result}
    assert set(counts.index[counts >= 0.01 * total]) <= reported_zones
    assert reported_zones <= set(counts.index[counts >= 0.005 * total])
    for row in result:
        assert row.total_trips == total
        assert abs(row.trips_estimate - counts[row.pickup_zone]) <= 0.005 * total


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(200_000, numPartitions=6).selectExpr(
        "if(id % 100 = 0, 0.005D, id / 100 + 1) AS pickup_longitude",
        "0.005D AS pickup_latitude",
    )
    (row,) = estimates.heavy_hitter_zones(trips_df).collect()
    assert row.pickup_zone == "0_0" and abs(row.trips_estimate - 2000) <= 250
