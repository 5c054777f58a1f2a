"""Compare packed pairs with the row-per-pair join output, using synthetic trips."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, PAIR_ID_COLUMNS
from cabshare.operators.packed_pairs import pack_pairs_within_radius, unpack_pairs
from cabshare.operators.pairs import pairs_within_radius
from cabshare.plans.pair_store import PairStore, pair_counts_by_hour
from tests.busy_hours import make_busy_trips_df, make_busy_trips
from tests.made_up import make_trip, make_trips_df


def get_unpacked_pairs(trips_df):
    copies_expr = "copies_a * copies_b AS copies"
    return pairs_within_radius(trips_df).selectExpr(
        *HOUR_KEYS, *PAIR_ID_COLUMNS, "pickup_distance", copies_expr
    )


def assert_same_pairs(actual, expected):
    sort_keys = [(name, "ascending") for name in PAIR_ID_COLUMNS]
    assert actual.dtypes == expected.dtypes
    actual, expected = (df.toArrow().sort_by(sort_keys) for df in (actual, expected))
    assert len(expected) and actual.columns == expected.columns


def assert_pair_counts_unchanged(store):
    counts = pair_counts_by_hour(
        get_unpacked_pairs(store.trips()), store.pairs(packed=True)
    ).collect()
    assert len(counts) == 3 and all(
        row.pairs_before == row.pairs_after for row in counts
    )


@pytest.mark.parametrize(
    ("n_trips", "n_hours", "lane_rows"),
    [(600, 3, 50_000), (600, 2, 70), (2_700, 1, 50_000)],
)
def test_pack_unpack_round_trip_matches_pair_join(
    spark, settings, n_trips, n_hours, lane_rows
):
    settings(
        {"spark.cabshare.tileRows": lane_rows, "spark.cabshare.taskRows": lane_rows}
    )
    copies_col = F.expr("if(trip_id % 10 = 0, 2 + trip_id % 3, 1)")
    trips_df = make_busy_trips_df(spark, n_trips=n_trips, n_hours=n_hours).withColumn(
        "copies", copies_col
    )
    assert_same_pairs(
        unpack_pairs(pack_pairs_within_radius(trips_df)), get_unpacked_pairs(trips_df)
    )


def test_packed_pairs_use_double_precision_at_radius_boundary(spark, tmp_path):
    latitudes = [40.70, 40.72, 40.75, 40.77, 1e308, 1e308, -1e308]
    rows = [make_trip(i, f"08:0{i}:00", lat=lat) for i, lat in enumerate(latitudes)]
    store = PairStore(spark, str(tmp_path))
    store.update(make_trips_df(spark, rows))
    assert sorted(pair.pickup_distance for pair in store.pairs().collect()) == [
        0,
        40.72 - 40.70,
    ]


def test_busy_hour_is_stored_in_under_one_byte_per_pair(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.update(make_trips_df(spark, make_busy_trips(2_000, n_hours=1)))
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "pairs").rglob("*.parquet")
    )
    assert stored_bytes < store.pairs().count()


def test_packed_and_unpacked_pair_counts_match(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.update(
        make_trips_df(
            spark, make_busy_trips() + make_busy_trips(50) + make_busy_trips(10)
        )
    )
    assert_pair_counts_unchanged(store)


def test_packed_rows_per_row_group_are_bounded(spark, tmp_path):
    days = [
        f"2010-{month:02d}-{day:02d}" for month in range(1, 7) for day in range(1, 29)
    ]
    times = [
        f"{day} {hour:02d}:0{minute}:00"
        for day in days
        for hour in range(24)
        for minute in (0, 1)
    ]
    store = PairStore(spark, str(tmp_path))
    store.update(
        make_trips_df(
            spark, [make_trip(*id_and_time) for id_and_time in enumerate(times)]
        )
    )
    footers = map(pq.read_metadata, (tmp_path / "pairs").rglob("*.parquet"))
    row_counts = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_counts) == len(times) // 2 and max(row_counts) <= 128


def test_store_is_compatible_with_row_per_pair_format(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.update(make_trips_df(spark, make_busy_trips(60)))
    get_unpacked_pairs(store.trips()).write.mode("overwrite").parquet(
        str(tmp_path / "pairs" / "version=0")
    )
    late_trip = make_trip(
        99, "01:30:30", -73.98, 40.75, file_name="trips_2010-09.parquet"
    )
    store.update(make_trips_df(spark, [late_trip]), delivery_no=1)
    assert_same_pairs(store.pairs(), get_unpacked_pairs(store.trips()))
    assert_pair_counts_unchanged(store)
