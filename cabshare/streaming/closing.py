"""A stream that finalizes each hourly window at a deadline, so it can run with bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, INPUT_COLUMNS, REQUIRED_TYPES, TRIP_SCHEMA
from cabshare.functions.times import (
    MICROS_PER_SECOND,
    time_bucket_start,
    wall_clock_micros,
)
from cabshare.operators.grouped import POINT_COLUMNS
from cabshare.operators.partners import partial_partner_counts
from cabshare.operators.trips import timed_trips
from cabshare.sources.storage import escape_glob, literal_table
from cabshare.sources.versions import ChangeLog
from cabshare.streaming.base import BatchwiseStream

_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
_MIN_TIMESTAMP_MICROS = -(2**62)

_HOUR_SCHEMA = "pickup_date date, pickup_hour int"
_RESULT_SCHEMA = f"{_HOUR_SCHEMA}, on_time_trips bigint, shareable_pairs bigint"
_OPEN_TRIPS_SCHEMA = (
    f"{_HOUR_SCHEMA}, trip_id bigint, pickup_longitude double, pickup_latitude double, "
    "pickup_datetime string, deadline bigint"
)
_QUARANTINE_SCHEMA = (
    f"{_HOUR_SCHEMA}, reason string, arrived_at timestamp_ntz, trip_id bigint, "
    + ", ".join(f"{name} {dtype}" for name, dtype in REQUIRED_TYPES.items())
)


class ClosingHoursStream(BatchwiseStream):
    """Emits each hour's trip and shareable pair counts once, ``grace`` after the window ends.

    The job's clock is the maximum ``arrived_at`` seen so far, so an incorrect meter date cannot
    close a window. A trip is quarantined as 'untimed' if ``arrived_at`` is null or precedes its
    pickup, and as 'late' if it misses the deadline or its window is already closed.

    State holds only the trips in open windows and alternates between two directories. Each batch
    reads the one written by the previous batch and overwrites the other, so it can be replayed.
    """

    schema = f"{TRIP_SCHEMA}, arrived_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(hours=2)
    ):
        super().__init__(spark, folder)
        self._grace = grace // timedelta(microseconds=1)
        self._hours = ChangeLog(spark, f"{folder}/hours", _RESULT_SCHEMA)
        self._last_hours = ChangeLog(spark, f"{folder}/last-hours", _RESULT_SCHEMA)
        self._quarantine = ChangeLog(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self._last_hours.has_version(0):
            raise RuntimeError(f"the stream in {self.folder} has been finished")
        return stream_df.select("trip_id", *INPUT_COLUMNS, "arrived_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_df, max_arrival = self._state_after(batch_id - 1)
        hour_start = time_bucket_start(wall_clock_micros("pickup_ts"), _MICROS_PER_HOUR)
        trips = (
            timed_trips(batch_df)
            .withColumn("deadline", hour_start + _MICROS_PER_HOUR + self._grace)
            .withColumn("reason", _quarantine_reason(max_arrival))
        )
        self._quarantine.write(trips.where("reason IS NOT NULL"), batch_id)

        pending_df = pending_df.union(
            trips.where("reason IS NULL").select(pending_df.columns)
        )
        max_arrival_expr = F.greatest(
            F.max(wall_clock_micros("arrived_at")), F.lit(max_arrival)
        )
        (max_arrival,) = batch_df.agg(max_arrival_expr).first()
        open_df = pending_df.where(F.col("deadline") > max_arrival).hint("rebalance")
        clock_df = literal_table(self.spark, [(max_arrival,)], "clock bigint")
        for name, state_df in (("trips", open_df), ("clock", clock_df)):
            state_df.write.mode("overwrite").parquet(self._state_path(batch_id, name))
        self._hours.write(
            _hour_results(pending_df.where(F.col("deadline") <= max_arrival)), batch_id
        )

    def finish(self) -> None:
        """Close the remaining open windows. Call this after the last record has been processed."""
        pending_df, _ = self._state_after(self._hours.next_version() - 1)
        self._last_hours.write(_hour_results(pending_df), 0)

    def closed_hours(self) -> DataFrame:
        """Return ``on_time_trips`` and ``shareable_pairs`` per closed hour with on-time trips."""
        return self._hours.read().union(self._last_hours.read())

    def quarantine(self) -> DataFrame:
        """Return the trips excluded from all hourly windows, with the ``reason``."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return the counts emitted and quarantined so far, per hour."""
        combined_df = self.closed_hours().unionByName(
            self.quarantine(), allowMissingColumns=True
        )
        return combined_df.groupBy(*HOUR_KEYS).agg(
            F.expr("zeroifnull(sum(on_time_trips)) AS on_time_trips"),
            F.expr("count_if(reason = 'late') AS late_trips"),
            F.expr("count_if(reason = 'untimed') AS untimed_trips"),
            F.expr("zeroifnull(sum(shareable_pairs)) AS shareable_pairs"),
        )

    def _state_after(self, batch_id: int) -> tuple[DataFrame, int]:
        """Load the trips in open windows and the maximum arrival time as of ``batch_id``."""
        if batch_id < 0:
            return (
                literal_table(self.spark, [], _OPEN_TRIPS_SCHEMA),
                _MIN_TIMESTAMP_MICROS,
            )
        trips, clock_df = (
            self.spark.read.schema(schema).parquet(
                escape_glob(self._state_path(batch_id, name))
            )
            for name, schema in (
                ("trips", _OPEN_TRIPS_SCHEMA),
                ("clock", "clock bigint"),
            )
        )
        return trips, clock_df.first()[0]

    def _state_path(self, batch_id: int, name: str) -> str:
        return f"{self.folder}/open/{batch_id % 2}/{name}"


def _quarantine_reason(max_arrival: int) -> Column:
    arrival_micros = wall_clock_micros("arrived_at")
    has_invalid_arrival = F.expr("arrived_at IS NULL OR arrived_at < pickup_ts")
    is_late = F.greatest(arrival_micros, F.lit(max_arrival)) >= F.col("deadline")
    return F.when(has_invalid_arrival, "untimed").when(is_late, "late")


def _hour_results(trips: DataFrame) -> DataFrame:
    trips = trips.select(*HOUR_KEYS, *POINT_COLUMNS)
    pair_counts_df = partial_partner_counts(trips, later_only=True).selectExpr(
        *HOUR_KEYS, "0 AS trips", "partners"
    )
    return (
        pair_counts_df.union(trips.selectExpr(*HOUR_KEYS, "1", "0"))
        .groupBy(*HOUR_KEYS)
        .agg(
            F.sum("trips").alias("on_time_trips"),
            F.sum("partners").alias("shareable_pairs"),
        )
    )
