"""Tests for how many trips a leak-free model fit holds in memory at once."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from cabshare.operators.grouped import solve_small_hour_groups
from cabshare.operators.pairs import pairs_same_hour
from tests.busy_hours import make_busy_trips_df


def test_hour_groups_of_busy_day_are_spread_across_partitions(spark):
    trips_df = make_busy_trips_df(spark, n_trips=2_400, n_hours=24, faults=False)
    group_sizes_df = solve_small_hour_groups(
        trips_df, lambda group: ([0], [group.size]), "n bigint"
    )
    trips_per_partition = [
        row[1]
        for row in group_sizes_df.groupBy(F.spark_partition_id()).sum("n").collect()
    ]
    assert sum(trips_per_partition) == 2_400
    assert len(trips_per_partition) >= min(spark.sparkContext.defaultParallelism, 2)
