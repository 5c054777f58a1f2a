"""The greedy matching of a busy hour costs as much per trip as that of a quiet one.

All trips are made up.
"""

import math
import tracemalloc
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabshare.analytics.savings import savings_by_day
from cabshare.kernels import graphs, points
from cabshare.kernels.points import Points
from cabshare.operators.greedy_matching import greedy_matching
from cabshare.operators.trips import timed_trips
from tests import brute_force
from tests.busy_hours import make_busy_trips_df, get_physical_plan
from tests.made_up import make_trip, make_trips_df
from tests.test_kernels import RADIUS, brute_force_edges, point_sets, thorough_settings


def city(size: int) -> Points:
    rng = np.random.default_rng(1)
    x, y = rng.normal([[-73.98], [40.75]], 0.02, (2, size))
    return Points(np.arange(size), x, y, rng.integers(0, 3600, size))


def assert_matches_brute_force_greedy(trips: Points):
    edges = [
        (trips.take(a).distance_to(trips.take(b)), a, b)
        for a, b in brute_force_edges(trips)
    ]
    matches = zip(*graphs.match_closest_first(trips, RADIUS), strict=True)
    assert sorted(matches) == sorted(brute_force.greedy_matches(edges))


@thorough_settings
@given(point_sets(), st.sampled_from([0, 1, 4]), st.sampled_from([0, 10_000]))
def test_spots_cells_and_chains_equal_the_plain_loop(trips, per_trip, few):
    with patch.multiple(
        graphs, _FEW_TRIPS=0, _COMPARISONS_PER_TRIP=per_trip, _FEW_COMPARISONS=few
    ):
        assert_matches_brute_force_greedy(trips)


@pytest.mark.parametrize(
    "values", [(0.0, -0.0, 0.01), (0.0, 1e-170), (1e12, -1e12, 1e12 + 0.01)]
)
def test_odd_coordinates(values):
    x, y = np.random.default_rng(2).choice(values, (2, 300))
    trips = city(300)._replace(x=x, y=y)
    assert_matches_brute_force_greedy(trips)
    assert np.size(graphs.match_closest_first(trips, 0.0)) == 0


@pytest.mark.parametrize("size", [1_000, 5_000])
@pytest.mark.parametrize("share_on_one_spot", [0, 0.2])
def test_few_distances_are_measured_per_trip(monkeypatch, size, share_on_one_spot):
    trips = city(size)
    length = points.length
    measured = []
    on_spot = slice(int(size * share_on_one_spot))
    trips.x[on_spot], trips.y[on_spot] = -73.98, 40.75

    def counted(dx, dy):
        measured.append(dx.size)
        return length(dx, dy)

    monkeypatch.setattr(points, "length", counted)
    graphs.match_closest_first(trips, RADIUS)
    assert sum(measured) < 40 * size


def test_the_pairs_between_two_resent_records_are_not_listed():
    record = np.arange(3_000) % 2
    copies = Points(
        np.arange(3_000), -73.98 + record / 100, np.full(3_000, 40.75), record
    )
    tracemalloc.start()
    a, b = graphs.match_closest_first(copies, RADIUS)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (a.tolist(), b.tolist()) == (
        list(range(0, 3_000, 2)),
        list(range(1, 3_000, 2)),
    )
    assert peak < 1_000 * copies.size


def test_an_hour_that_fits_a_task_is_shuffled_once(spark, capsys):
    matches = greedy_matching(make_busy_trips_df(spark, n_trips=5_000, n_hours=1))
    assert get_physical_plan(matches, capsys).count("Exchange") == 1
    assert matches.inputFiles() == []


def test_savings_with_missing_values_and_a_repeated_id(spark):
    queue = [
        make_trip(n, f"08:{n // 60:02d}:{n % 60:02d}", fare_amount=2.0)
        for n in range(200)
    ]
    alone = [
        make_trip(300, "08:00:00", lon=math.nan),
        make_trip(301, "08:00:00", lon=None),
        make_trip(302, None),
    ]
    repeated = [make_trip(400, "08:00:00", lat=10.0)] * 2 + [
        make_trip(401, "08:01:00", lat=10.0)
    ]
    trips = timed_trips(make_trips_df(spark, queue + alone + repeated))
    matches = greedy_matching(trips)
    expected = [(n, n + 1) for n in (*range(0, 200, 2), 400)]
    assert sorted(matches.select("trip_id_a", "trip_id_b").collect()) == expected
    # Three records under the two ids of one match are not a ride for two.
    (day,) = savings_by_day(trips, matches).collect()
    assert day == (date(2010, 1, 5), 204, 100, 204.0, 400.0, 100.0, 200.0)
