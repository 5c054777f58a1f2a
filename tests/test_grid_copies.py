"""Tests that multi-dimensional searches replicate each trip to only a few grid cells. Trips are synthetic."""

import random
from unittest.mock import Mock

import pytest

from cabshare.operators import joins, pairs
from cabshare.operators.trips import timed_trips
from tests.made_up import make_trip, make_trips_df

N_TRIPS = 600


@pytest.fixture
def copies_per_trip(spark, settings, monkeypatch):
    """Return a helper that measures a search's replication factor and checks the grid leaves results unchanged."""
    rng = random.Random(7)
    rows = [
        make_trip(
            trip_id,
            f"08:{trip_id // 60:02d}:{trip_id % 60:02d}",
            lon=rng.gauss(-73.98, 0.03),
            lat=rng.gauss(40.75, 0.03),
            dropoff_longitude=rng.gauss(-73.98, 0.03),
            dropoff_latitude=rng.gauss(40.75, 0.03),
            passenger_count=1,
        )
        for trip_id in range(N_TRIPS)
    ]
    trips_df = timed_trips(make_trips_df(spark, rows))

    def measure_replication_factor(search) -> float:
        expected = sorted(search(trips_df).collect())
        settings({"spark.cabshare.tileRows": 100})
        join_spy = Mock(wraps=joins.ordered_join)
        monkeypatch.setattr(joins, "ordered_join", join_spy)
        assert expected and sorted(search(trips_df).collect()) == expected
        return join_spy.call_args.args[0].count() / N_TRIPS

    return measure_replication_factor


def test_pairs_within_meters_has_bounded_replication(copies_per_trip):
    assert copies_per_trip(pairs.pairs_within_meters) < 4


def test_pairs_same_route_has_bounded_replication(copies_per_trip):
    assert copies_per_trip(pairs.pairs_same_route) < 6
