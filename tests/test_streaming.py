"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cabshare.operators.trips import FEATURE_COLUMNS
from cabshare.queries.sharing import NEAREST_PARTNERS_SQL
from cabshare.queries.trips import TRIP_FEATURES_SQL
from cabshare.sources.versions import ChangeLog
from cabshare.streaming import closing
from cabshare.streaming.closing import ClosingHoursStream
from cabshare.streaming.features import FeatureStream
from cabshare.streaming.zones import BurstStream, FirstComeStream, ZoneHourDemandStream
from tests.brute_force import select
from tests.comparison import assert_matches_sql
from tests.made_up import SCHEMAS, make_edge_case_trips, make_trip, write_trips


@pytest.fixture
def run(spark, tmp_path: Path):
    """Return a runner that writes each batch of trips to a file and runs a new job instance after each."""

    def run_batches(job_factory, batches: list[list[dict]]):
        for batch_id, trips in enumerate(batches):
            write_trips(tmp_path / "inbox" / f"{batch_id}.parquet", trips)
            job = job_factory(spark, str(tmp_path / "job"))
            job.catch_up(str(tmp_path / "inbox"))
        return job.result()

    return run_batches


@pytest.fixture
def odd_deliveries() -> list[list[dict]]:
    """Return the edge-case trips batched in ID order (unrelated to event time), with one empty batch."""
    trips = sorted(make_edge_case_trips(), key=lambda row: row["trip_id"])
    return [trips[:300], [], trips[300:301], trips[301:]]


def test_feature_stream_matches_batch_sql(run, odd_dir, odd_deliveries):
    result_df = run(FeatureStream, odd_deliveries).select("trip_id", *FEATURE_COLUMNS)
    assert_matches_sql(result_df, odd_dir, TRIP_FEATURES_SQL)


def test_hourly_windows_are_finalized_once_and_evicted_from_state(
    spark, tmp_path, monkeypatch
):
    schema = SCHEMAS["taxi_trips"].append(pa.field("arrived_at", pa.timestamp("us")))
    input_dir = tmp_path / "inbox"
    job = ClosingHoursStream(spark, str(tmp_path / "job"))
    input_dir.mkdir()

    def run_batch(*records: tuple[int, str | None, str | None]) -> list[tuple]:
        rows = [
            make_trip(
                trip_id,
                pickup,
                arrived_at=arrival and datetime.fromisoformat(f"2010-01-05 {arrival}"),
            )
            for trip_id, pickup, arrival in records
        ]
        if rows:
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                input_dir / f"{records[0][0]}.parquet",
            )
        job.catch_up(str(input_dir))
        return sorted(row[1:] for row in job.closed_hours().collect())

    future_record = (3, "2036-02-07 06:00:00", "09:00:00")
    assert (
        run_batch((1, "08:10:00", "08:30:00"), (2, "08:20:00", None), future_record)
        == []
    )
    assert run_batch((4, "08:50:00", "10:59:59"), (5, "10:00:00", "10:59:59")) == []
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(
            closing, "_hour_results", Mock(side_effect=OSError("made-up outage"))
        )
        run_batch((6, None, "11:00:00"))
    assert run_batch() == [(8, 2, 1)]
    assert run_batch((7, "08:30:00", "11:00:00"), (8, "08:40:00", "09:00:00")) == [
        (8, 2, 1)
    ]
    state_df = spark.read.parquet(
        *map(str, (tmp_path / "job" / "open").glob("*/trips"))
    )
    assert {row.trip_id for row in state_df.collect()} == {5}
    job.finish()
    assert sorted(row[1:] for row in job.result().collect()) == [
        (6, 0, 0, 1, 0),
        (8, 2, 2, 1, 1),
        (10, 1, 0, 0, 0),
    ]


def test_match_stream_pairs_trips_in_fifo_order(
    run, odd_dir, odd_deliveries, tiny_limits
):
    queues = defaultdict(list)
    zoned_pdf = select(
        odd_dir, "FROM trips WHERE pickup_zone IS NOT NULL ORDER BY trip_id"
    )
    for row in zoned_pdf.itertuples():
        queues[row.pickup_date, row.pickup_hour, row.pickup_zone].append(row.trip_id)
    expected = [
        (*match, *key)
        for key, ids in queues.items()
        for match in zip_longest(ids[::2], ids[1::2])
    ]
    assert sorted(map(tuple, run(FirstComeStream, odd_deliveries).collect())) == sorted(
        expected
    )


def test_burst_stream_matches_batch_sessionization(run, odd_dir, odd_deliveries):
    expected = []
    for zone, trips_pdf in select(odd_dir, "FROM trips ORDER BY pickup_ts").groupby(
        "pickup_zone"
    ):
        times = trips_pdf["pickup_ts"]
        for _, burst in times.groupby((times.diff() > timedelta(seconds=300)).cumsum()):
            if len(burst) > 1:
                expected.append((zone, burst.min(), burst.max(), len(burst)))
    assert sorted(map(tuple, run(BurstStream, odd_deliveries).collect())) == expected


def test_late_trip_merges_two_bursts_across_midnight(run):
    first_batch = [
        make_trip(1, "23:53:00"),
        make_trip(2, "23:53:00"),
        make_trip(3, "2010-01-06 00:03:00"),
    ]
    out_of_range_trips = [
        make_trip(4, "2010-01-06 00:08:00.001"),
        make_trip(5, "23:58:00", lat=40.9),
    ]
    (burst,) = run(
        BurstStream, [first_batch, out_of_range_trips, [make_trip(6, "23:58:00")]]
    ).collect()
    assert burst[1:] == (datetime(2010, 1, 5, 23, 53), datetime(2010, 1, 6, 0, 3), 4)


def test_future_dated_record_does_not_cause_late_data_drops(run):
    batches = [
        [
            make_trip(1, "08:30:00"),
            make_trip(2, "2036-02-07 06:00:00", passenger_count=None),
        ],
        [make_trip(3, "08:10:00", passenger_count=2)],
    ]
    current_row, future_row = sorted(run(ZoneHourDemandStream, batches).collect())
    assert current_row[3:] == (
        2,
        3,
        datetime(2010, 1, 5, 8, 10),
        datetime(2010, 1, 5, 8, 30),
    )
    assert (future_row.n_trips, future_row.passengers) == (1, 0)


@pytest.mark.parametrize(
    ("new_job", "column", "expected"),
    [
        (FirstComeStream, "trip_id", [1, 3]),
        (BurstStream, "n_trips", [3]),
        (ZoneHourDemandStream, "n_trips", [3]),
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch, new_job, column, expected
):
    input_dir = tmp_path / "inbox"
    job = new_job(spark, str(tmp_path / "job"))
    original_write = ChangeLog.write

    def write_and_fail(log, rows, version):
        original_write(log, rows, version)
        raise OSError("made-up outage")

    for trip_id in (1, 2, 3):
        write_trips(
            input_dir / f"{trip_id}.parquet", [make_trip(trip_id, f"08:0{trip_id}:00")]
        )
        if trip_id == 2:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="made-up outage"
            ):
                patch.setattr(ChangeLog, "write", write_and_fail)
                job.catch_up(str(input_dir))
        job.catch_up(str(input_dir))
    assert sorted(row[column] for row in job.result().collect()) == expected
