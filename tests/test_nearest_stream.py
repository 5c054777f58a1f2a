"""Tests that the nearest-partner stream reads and shuffles each trip once per batch (synthetic data)."""

import math

import pytest

from cabshare.operators import partners
from cabshare.queries.sharing import NEAREST_PARTNERS_SQL
from tests.busy_hours import make_busy_trips_df, get_physical_plan
from tests.made_up import make_trip


def test_single_tile_hour_is_shuffled_once(spark, capsys):
    trips_df = make_busy_trips_df(spark, n_trips=5_000, n_hours=1)
    new_df = trips_df.where("trip_id >= 2000")
    known_df = trips_df.where("trip_id < 2000")
    assert (
        get_physical_plan(
            partners.nearest_partners(new_df, k=1, known=known_df), capsys
        ).count("Exchange")
        == 1
    )
