"""Tests comparing matchings, pools, connected components and meeting points with brute force."""

import numpy as np
import pytest

from cabshare.models.meeting_points import choose_meeting_points
from cabshare.operators import maximum_matching as skeletons
from cabshare.operators.components import connected_components
from cabshare.operators.greedy_matching import greedy_matching
from cabshare.operators.maximum_matching import maximum_matching
from cabshare.operators.pools import seat_limited_pools
from cabshare.operators.trips import timed_trips
from cabshare.queries import matching
from cabshare.sources.tables import taxi_trips
from tests import brute_force
from tests.made_up import make_trip, make_trips_df

PAIR_ID_COLUMNS = ["trip_id_a", "trip_id_b"]


def to_tuples(pdf, columns) -> list[tuple]:
    return list(pdf[columns].itertuples(index=False, name=None))


def test_greedy_matching_agrees_with_brute_force(spark, data_dir):
    shareable = brute_force.all_pairs(data_dir, "label = 1")
    result = matching.greedy_ride_matching(spark, data_dir).toPandas()
    expected = brute_force.greedy_matches(
        to_tuples(shareable, ["pickup_distance", *PAIR_ID_COLUMNS])
    )
    assert sorted(to_tuples(result, PAIR_ID_COLUMNS)) == sorted(expected)
    assert len(result.merge(shareable, on=list(result.columns))) == len(result)


@pytest.mark.parametrize("task_rows", [50_000, 2_999])
def test_greedy_matching_handles_long_chain_of_ties_in_busy_hour(
    spark, settings, task_rows
):
    settings({"spark.cabshare.quietTrips": 10, "spark.cabshare.taskRows": task_rows})
    chain = [
        make_trip(n, f"08:{n // 60:02d}:{n % 60:02d}", -74 + n / 2**16)
        for n in range(3000)
    ]
    matches = (
        greedy_matching(timed_trips(make_trips_df(spark, chain)))
        .select(*PAIR_ID_COLUMNS)
        .collect()
    )
    assert sorted(matches) == [(n, n + 1) for n in range(0, 3000, 2)]


def assert_maximum_matchings(result_df, data_dir):
    hour_keys = ["pickup_date", "pickup_hour"]
    trip_counts = brute_force.select(data_dir, "FROM trips").groupby(hour_keys).size()
    matching_sizes = {
        key: brute_force.maximum_matching_size(to_tuples(pairs, PAIR_ID_COLUMNS))
        for key, pairs in brute_force.all_pairs(data_dir, "label = 1").groupby(
            hour_keys
        )
    }
    expected = [
        (*key, n, matching_sizes.get(key, 0), n - matching_sizes.get(key, 0))
        for key, n in trip_counts.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_maximum_matching_agrees_with_brute_force(spark, data_dir):
    assert_maximum_matchings(matching.maximum_ride_matching(spark, data_dir), data_dir)


def test_maximum_matching_expands_undersized_skeleton(spark, odd_dir, tiny_limits):
    trips_df = timed_trips(taxi_trips(spark, odd_dir))
    assert_maximum_matchings(maximum_matching(trips_df, skeleton_per_cell=1), odd_dir)


def make_dense_hour_df(spark, n_trips: int, seconds_expr: str):
    """Generate trips uniformly over a 0.1-degree square; ``seconds_expr`` may use position columns u and v."""
    return timed_trips(
        spark.range(n_trips)
        .selectExpr("id AS trip_id", "rand(1) AS u", "rand(2) AS v")
        .selectExpr(
            "trip_id",
            f"string(TIMESTAMP_NTZ '2010-01-05 08:00:00' + make_dt_interval(0, 0, 0, {seconds_expr}))"
            " AS pickup_datetime",
            "'' AS dropoff_datetime",
            "1D AS trip_distance",
            "u / 10 - 74 AS pickup_longitude",
            "v / 10 + 40.7 AS pickup_latitude",
        )
    )


def test_max_task_size_stays_bounded_with_tied_pickup_times(spark, monkeypatch):
    original_solve_groups = skeletons.solve_groups
    group_sizes = []

    def solve_groups_spy(df, keys, *args):
        group_sizes[-1] += [row["count"] for row in df.groupBy(*keys).count().collect()]
        return original_solve_groups(df, keys, *args)

    monkeypatch.setattr(skeletons, "solve_groups", solve_groups_spy)
    for n_trips in (20_000, 200_000):
        group_sizes.append([])
        trips_df = make_dense_hour_df(
            spark, n_trips, "if(trip_id % 5 < 3, 1800, trip_id % 1800)"
        )
        # Every match needs a trip outside the tied pickup time, so matching all of those is optimal.
        assert maximum_matching(trips_df).first().shared_rides == n_trips * 2 // 5
    assert max(group_sizes[1]) < 1.25 * max(group_sizes[0]) < 6_000


def test_maximum_matching_is_exact_when_time_ties_vary_by_location(spark, settings):
    trips_df = make_dense_hour_df(
        spark, 3_001, "if(trip_id % 4 = 0, trip_id, if(u + v < 0.8, 1, 2))"
    )
    single_task_result = maximum_matching(trips_df).collect()
    settings({"spark.cabshare.quietTrips": 1_000})
    assert maximum_matching(trips_df).collect() == single_task_result


@pytest.mark.parametrize(
    ("data_dir", "queue"),
    [("city", 4000), ("odd", 4000), ("odd-split", 25)],
    indirect=["data_dir"],
)
def test_pools_are_valid_and_maximal(spark, data_dir, queue):
    eligible_trips = brute_force.select(
        data_dir, "FROM trips WHERE passenger_count BETWEEN 1 AND 4"
    )
    party_sizes = dict(to_tuples(eligible_trips, ["trip_id", "passenger_count"]))
    result = seat_limited_pools(
        timed_trips(taxi_trips(spark, data_dir)), queue=queue
    ).toPandas()
    assert sorted(to_tuples(result, ["trip_id", "passenger_count"])) == sorted(
        party_sizes.items()
    )
    pool_totals = result.groupby("pool_id")["passenger_count"].transform("sum")
    assert result["pool_passengers"].equals(pool_totals)
    edges = to_tuples(brute_force.all_pairs(data_dir, "label = 1"), PAIR_ID_COLUMNS)
    brute_force.assert_maximal_pools(
        dict(to_tuples(result, ["trip_id", "pool_id"])), party_sizes, edges
    )


@pytest.mark.parametrize("queue", [4000, 60])
def test_pools_do_not_depend_on_limits_or_partitioning(
    spark, odd_dir, request, settings, queue
):
    trips_df = timed_trips(taxi_trips(spark, odd_dir))
    baseline = sorted(seat_limited_pools(trips_df, queue=queue).collect())
    request.getfixturevalue("tiny_limits")
    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"})
    assert sorted(seat_limited_pools(trips_df, queue=queue).collect()) == baseline


@pytest.mark.parametrize("data_dir", ["city", "odd"], indirect=True)
def test_daily_savings_agree_with_brute_force_greedy_matches(spark, data_dir):
    trips = brute_force.select(data_dir, "FROM trips").set_index("trip_id")
    amounts = trips[["trip_distance", "fare_amount"]].astype(float)
    amounts = amounts.where(np.isfinite(amounts) & (amounts > 0), 0.0)
    shareable = to_tuples(
        brute_force.all_pairs(data_dir, "label = 1"),
        ["pickup_distance", *PAIR_ID_COLUMNS],
    )
    expected = {
        day: np.r_[len(rows), 0, rows.sum(), 0, 0]
        for day, rows in amounts.groupby(trips["pickup_date"])
    }
    for a, b in brute_force.greedy_matches(shareable):
        expected[trips["pickup_date"][a]] += np.r_[
            0, 1, 0, 0, amounts.loc[[a, b]].min()
        ]
    result = {
        row[0]: row[1:]
        for row in matching.sharing_savings_by_day(spark, data_dir).collect()
    }
    assert result == {
        day: pytest.approx(tuple(metrics)) for day, metrics in expected.items()
    }


def test_connected_components_merges_long_chains_across_tasks(spark, tiny_limits):
    edges_df = (
        spark.range(200)
        .where("id != 99")
        .selectExpr("0 AS key", "id AS src", "id + 1 AS dst")
    )
    result = connected_components(edges_df, ["key"]).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in result.groupby("component")["node"]
    )
    assert components == [list(range(100)), list(range(100, 201))]


@pytest.mark.parametrize(
    "query",
    [
        matching.greedy_ride_matching,
        matching.maximum_ride_matching,
        matching.seat_limited_pools,
        matching.meeting_points,
        matching.sharing_savings_by_day,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_meeting_points_are_centroids_with_cost_near_kmeans_baseline(spark, data_dir):
    pickups = brute_force.select(
        data_dir,
        """SELECT pickup_longitude AS x, pickup_latitude AS y FROM clean
        WHERE x BETWEEN -74.3 AND -73.6 AND y BETWEEN 40.4 AND 41.1""",
    ).to_numpy()

    def assign_clusters(centroids):
        squared_distances = ((pickups[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances.argmin(axis=1), squared_distances.min(axis=1)

    def compute_centroids(labels):
        return np.array(
            [pickups[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )

    result = matching.meeting_points(spark, data_dir).toPandas()
    points = result[["longitude", "latitude"]].to_numpy()
    labels, cost = assign_clusters(points)
    assert result["point_id"].tolist() == list(range(20))
    assert points.tolist() == sorted(points.tolist())
    assert result["n_trips"].tolist() == np.bincount(labels).tolist()
    assert result["cost"].tolist() == pytest.approx(np.bincount(labels, cost))
    assert set(result["total_trips"]) == {len(pickups)}
    assert np.abs(compute_centroids(labels) - points).max() < 0.002

    for seed in range(5):
        baseline_centroids = np.random.default_rng(seed).choice(
            pickups, 20, replace=False
        )
        for _ in range(30):
            baseline_centroids = compute_centroids(
                assign_clusters(baseline_centroids)[0]
            )
        assert cost.sum() < 1.1 * assign_clusters(baseline_centroids)[1].sum()


def test_one_meeting_point_per_location_when_fewer_locations_than_clusters(spark):
    longitudes = [-73.9800002, -73.9800001, -73.9]
    out_of_bounds_trip = make_trip(30, "08:00:00", 0.0)
    trips = [
        out_of_bounds_trip,
        *(make_trip(n, "08:00:00", longitudes[n % 3]) for n in range(30)),
    ]
    points = choose_meeting_points(make_trips_df(spark, trips)).collect()
    assert [(p.longitude, p.n_trips, p.cost) for p in points] == [
        (x, 10, 0.0) for x in longitudes
    ]


def test_meeting_points_separate_tight_clusters_with_many_locations(spark):
    # Twenty squares of 15,000 locations each, all within one cell of the initial aggregation grid.
    side = 2e-5
    trips_df = spark.range(300_000).selectExpr(
        f"-73.9803 + id % 5 * 1e-4 + rand(1) * {side} AS pickup_longitude",
        f"40.7505 + id DIV 5 % 4 * 1e-4 + rand(2) * {side} AS pickup_latitude",
    )
    cost = sum(point.cost for point in choose_meeting_points(trips_df).collect())
    assert cost == pytest.approx(300_000 * side**2 / 6, rel=0.02)
