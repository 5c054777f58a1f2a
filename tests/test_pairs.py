"""Tests for the pairing rules (using hand-written trips) and their query plans."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.operators import pairs
from cabshare.operators.skew import materialize_lookup_or_none, lookup, with_row_index
from cabshare.operators.trips import repartition_by_keys, timed_trips
from cabshare.queries import sharing
from tests.made_up import make_trip, make_trips_df

BOUNDARY_TRIPS = [
    make_trip(1, "08:00:00", -73.989, 40.751),
    make_trip(2, "08:10:00", -73.981, 40.759),
    make_trip(3, "08:10:00", -73.981, 40.761),
    make_trip(4, "08:59:59", -73.785, 40.645),
    make_trip(5, "09:00:00", -73.785, 40.645),
    make_trip(6, "2010-01-06 08:05:00", -73.989, 40.751),
    make_trip(7, "10:00:00", -74.0),
    make_trip(8, "10:01:00", -74.005),
    make_trip(9, "10:02:00", -73.995),
    make_trip(10, "11:00:00", -0.009, -0.009),
    make_trip(11, "11:30:00", 0.009, 0.009),
    make_trip(12, None),
    make_trip(13, "08:01:00", dropoff_datetime=None),
    make_trip(14, "08:02:00", lat=None),
]


def ids(df: DataFrame) -> list[tuple[int, int]]:
    return sorted(map(tuple, df.select("trip_id_a", "trip_id_b").collect()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_single_hour_df(spark, n_trips: int, second: str = "id % 3600") -> DataFrame:
    """Build ``n_trips`` synthetic trips in a single hour, all within about a hundred metres."""
    raw_df = spark.range(n_trips).selectExpr(
        "id AS trip_id",
        f"format_string('2010-01-05 08:%02d:%02d', ({second}) DIV 60, ({second}) % 60)"
        " AS pickup_datetime",
        "'2010-01-05 10:00:00' AS dropoff_datetime",
        "-73.985D + id % 97 * 1e-5 AS pickup_longitude",
        "40.755D + id % 89 * 1e-5 AS pickup_latitude",
        "1D AS trip_distance",
    )
    return timed_trips(raw_df)


def test_pairs_require_same_clock_hour_and_distinct_timestamps(spark):
    actual = ids(
        pairs.pairs_same_hour(timed_trips(make_trips_df(spark, BOUNDARY_TRIPS)))
    )
    assert actual == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 4),
        (3, 4),
        (7, 8),
        (7, 9),
        (8, 9),
        (10, 11),
    ]


def test_zone_join_misses_pairs_found_by_radius_join(spark):
    trips_df = make_trips_df(spark, BOUNDARY_TRIPS)
    shareable_df = pairs.pairs_within_radius(timed_trips(trips_df))
    assert ids(shareable_df) == [(1, 2), (1, 3), (7, 8), (7, 9), (8, 9)]
    assert ids(pairs.pairs_same_zone(timed_trips(trips_df, "floor"))) == [
        (1, 2),
        (7, 9),
    ]
    assert ids(pairs.pairs_same_zone(timed_trips(trips_df, "trunc"))) == [
        (1, 2),
        (7, 8),
        (10, 11),
    ]


def test_radius_boundary_uses_double_precision(spark):
    trips = [
        make_trip(i, f"08:0{i}:00", lat=lat)
        for i, lat in enumerate([40.70, 40.72, 40.75, 40.77])
    ]
    assert ids(pairs.pairs_within_radius(timed_trips(make_trips_df(spark, trips)))) == [
        (0, 1)
    ]


def test_skewed_hour_pairs_are_balanced_across_tasks(spark, settings):
    settings({"spark.cabshare.tileRows": 200, "spark.sql.adaptive.enabled": "false"})
    counts_df = (
        pairs.pairs_same_hour(make_single_hour_df(spark, 3000))
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_duplicate_timestamps_do_not_cause_join_explosion(spark):
    trips_df = make_single_hour_df(spark, 300_003, second="if(id < 3, id, 1800)")
    assert pairs.pairs_same_hour(trips_df).count() == 3 * 300_000 + 3


def test_row_index_is_exact_for_group_spanning_many_slices(spark, tiny_limits):
    df = spark.range(1000).selectExpr("int(id % 10 = 0) AS key", "id * id AS trip_id")
    indexed_rows = with_row_index(df, ["key"]).orderBy("key", "trip_id").collect()
    assert [row.position for row in indexed_rows] == [*range(900), *range(100)]


def test_lookup_is_broadcast_only_within_row_limit(spark, settings):
    settings(
        {"spark.cabshare.broadcastRows": 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert materialize_lookup_or_none(spark.range(0)) is None
    assert "Broadcast" in get_query_plan(
        spark.range(100).join(materialize_lookup_or_none(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(100).join(materialize_lookup_or_none(spark.range(11)), "id")
    )


def test_lookup_supports_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df)


def test_repartition_by_keys_splits_only_skewed_keys(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    for row_limit, expected_partitions in ((50_000, 1), (100, 8)):
        settings({"spark.cabshare.taskRows": row_limit})
        partitions_df = (
            repartition_by_keys(make_single_hour_df(spark, 8000))
            .select(F.spark_partition_id())
            .distinct()
        )
        assert partitions_df.count() == expected_partitions


@pytest.mark.parametrize(
    "query",
    [
        sharing.radius_sweep,
        sharing.heaviest_pairing_keys,
    ],
)
def test_plans_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, city_dir, query
):
    plan = get_query_plan(query(spark, city_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)
    assert re.search(r"PushedFilters: \[.*IsNotNull\(pickup_latitude\)", plan)
    assert not re.search("ReadSchema: .*(fare_amount|passenger_count)", plan)
