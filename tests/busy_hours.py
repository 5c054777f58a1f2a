"""Synthetic trips concentrated in a few busy hours, and a helper for inspecting query plans."""

import math
import random

from pyspark.sql import DataFrame, SparkSession

from cabshare.operators.trips import timed_trips
from tests.made_up import make_trip, make_trips_df


def make_busy_trips(
    n_trips: int = 600, n_hours: int = 3, faults: bool = True
) -> list[dict]:
    """Generate trips with low-cardinality features and many tied timestamps.

    If ``faults`` is true, some values are replaced with invalid ones.
    """
    rng = random.Random(3)

    def maybe_corrupt(value, *invalid_values):
        return rng.choice(invalid_values) if faults and rng.random() < 0.03 else value

    return [
        make_trip(
            trip_id,
            f"{trip_id % n_hours:02d}:{rng.randrange(60):02d}:{rng.randrange(2):02d}",
            lon=maybe_corrupt(rng.gauss(-73.98, 0.02), math.nan, math.inf, 0.0),
            lat=rng.gauss(40.75, 0.02),
            passenger_count=maybe_corrupt(rng.randint(1, 2), None),
            trip_distance=maybe_corrupt(rng.choice([0.5, 2.0, 9.5]), None, math.nan),
        )
        for trip_id in range(n_trips)
    ]


def make_busy_trips_df(spark: SparkSession, **options) -> DataFrame:
    """Build a DataFrame from ``make_busy_trips`` and apply ``timed_trips`` to it."""
    return timed_trips(make_trips_df(spark, make_busy_trips(**options)))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as printed by ``explain()``, with the final operator first."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
