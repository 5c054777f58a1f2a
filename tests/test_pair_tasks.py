"""Tests that pair joins balance tasks by output pair count rather than input size (synthetic data)."""

import pytest
from pyspark.sql import functions as F

from cabshare.operators.locations import pairs_adjacent_locations
from cabshare.operators.pairs import pairs_same_hour, pairs_within_radius
from cabshare.sources.storage import materialize

HOURS, TRIPS_PER_HOUR = 24, 1_000


def make_uniform_day_df(spark):
    """Build a day of trips, one second apart within each hour, where each hour fits in one tile."""
    return spark.range(HOURS * TRIPS_PER_HOUR).selectExpr(
        "id AS trip_id",
        f"make_timestamp_ntz(2024, 1, 5, id DIV {TRIPS_PER_HOUR}, 0, 0)"
        f" + make_dt_interval(0, 0, 0, id % {TRIPS_PER_HOUR}) AS time",
    )


def assert_pairs_complete_and_balanced(pairs_df):
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == HOURS * TRIPS_PER_HOUR * (TRIPS_PER_HOUR - 1) // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_medium_sized_location_groups_are_balanced_across_tasks(spark):
    trips_df = make_uniform_day_df(spark).selectExpr(
        "trip_id",
        "time tpep_pickup_datetime",
        "time tpep_dropoff_datetime",
        "1L pulocationid",
    )
    zones_df = spark.sql(
        "SELECT 1L location_id, array(array(struct(0D lon, 0D lat))) rings"
    )
    # Materialize the trips so the location is a regular join key that Spark cannot constant-fold.
    assert_pairs_complete_and_balanced(
        pairs_adjacent_locations(materialize(trips_df, "trips"), zones_df)
    )


@pytest.mark.parametrize("pair", [pairs_same_hour, pairs_within_radius])
def test_medium_sized_hour_groups_are_balanced_across_tasks(spark, pair):
    trips_df = make_uniform_day_df(spark).selectExpr(
        "trip_id",
        "string(time) AS pickup_datetime",
        "date(time) AS pickup_date",
        "hour(time) AS pickup_hour",
        "-73.98D AS pickup_longitude",
        "40.75D AS pickup_latitude",
    )
    assert_pairs_complete_and_balanced(pair(trips_df))
