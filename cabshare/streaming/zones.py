"""Streaming jobs for per-zone demand, burst detection and trip matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabshare.columns import ZONE_HOUR_KEYS
from cabshare.functions.numeric import sum_or_zero
from cabshare.functions.times import (
    MICROS_PER_SECOND,
    time_bucket_start,
    wall_clock_micros,
)
from cabshare.operators.skew import lookup, with_row_index
from cabshare.operators.trips import zoned_trips
from cabshare.sources.versions import ChangeLog, pickup_months
from cabshare.streaming.base import BatchwiseStream, TripStream

_ZONE_HOUR_SCHEMA = "pickup_date date, pickup_hour int, pickup_zone string"
_ZONE_DAY_KEYS = ["pickup_zone", "pickup_date"]
_SESSION_COLUMNS = ("first_pickup", "last_pickup", "n_trips")
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates tens of megabytes of local disk, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class ZoneHourDemandStream(TripStream):
    """Maintain running trip and passenger totals per wall-clock hour and zone.

    State grows with the number of zone-hours rather than trips, but is never evicted, so it is kept
    off-heap in the RocksDB state store. ``state_partitions`` is fixed when the query first starts
    and defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.settings |= _ROCKSDB_STATE_SETTINGS
        if state_partitions:
            self.settings["spark.sql.shuffle.partitions"] = state_partitions
        schema = (
            f"{_ZONE_HOUR_SCHEMA}, n_trips bigint, passengers bigint, "
            "first_pickup timestamp_ntz, last_pickup timestamp_ntz"
        )
        self._demand = ChangeLog(spark, f"{folder}/demand", schema, keys=ZONE_HOUR_KEYS)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        totals = (
            zoned_trips(arrivals)
            .groupBy(*ZONE_HOUR_KEYS)
            .agg(
                F.count("*").alias("n_trips"),
                sum_or_zero("passenger_count").alias("passengers"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("pickup_ts").alias("last_pickup"),
            )
        )
        return totals.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._demand.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._demand.has_version(batch_id):
            # A replayed micro-batch must still execute, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._demand.write(batch_df, batch_id)


class BurstStream(BatchwiseStream):
    """Sessionize pickups per zone, with at most ``gap_seconds`` between consecutive pickups.

    Sessions are stored per zone and day. Single-trip sessions are included, since a late-arriving
    trip may merge any two sessions. The number of sessions per day is small and bounded regardless
    of trip volume. Sessions that span midnight are merged at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 300):
        super().__init__(spark, folder)
        self._gap = gap_seconds * MICROS_PER_SECOND
        schema = (
            "pickup_zone string, pickup_date date, runs array<struct<"
            "first_pickup: timestamp_ntz, last_pickup: timestamp_ntz, n_trips: bigint>>"
        )
        self._runs = ChangeLog(
            spark, f"{folder}/runs", schema, keys=_ZONE_DAY_KEYS, monthly=True
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return zoned_trips(arrivals).select(*_ZONE_DAY_KEYS, "pickup_ts")

    def process(self, trips: DataFrame, batch_id: int) -> None:
        # Trips in the same gap-sized time bucket always belong to the same session.
        time_bucket = time_bucket_start(wall_clock_micros("pickup_ts"), self._gap)
        new_sessions = (
            trips.groupBy(*_ZONE_DAY_KEYS, time_bucket.alias("slot"))
            .agg(F.min("pickup_ts"), F.max("pickup_ts"), F.count("*"))
            .drop("slot")
            .toDF(*_ZONE_DAY_KEYS, *_SESSION_COLUMNS)
        )
        existing_sessions = (
            self._runs.read(batch_id, pickup_months(trips))
            .join(new_sessions, _ZONE_DAY_KEYS, "left_semi")
            .select(*_ZONE_DAY_KEYS, F.inline("runs"))
        )
        sessions = self._join_runs(
            new_sessions.union(existing_sessions), _ZONE_DAY_KEYS
        )
        daily_sessions = sessions.groupBy(*_ZONE_DAY_KEYS).agg(
            F.collect_list(F.struct(*_SESSION_COLUMNS)).alias("runs")
        )
        self._runs.write(daily_sessions, batch_id)

    def result(self) -> DataFrame:
        """Return bursts (sessions of two or more trips), including those still open."""
        sessions = self._runs.read().select("pickup_zone", F.inline("runs"))
        return self._join_runs(sessions, ["pickup_zone"]).where("n_trips > 1")

    def _join_runs(self, sessions: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_pickup")
        previous_end = F.max("last_pickup").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = wall_clock_micros("first_pickup") - wall_clock_micros(previous_end)
        return (
            sessions.withColumn("opens", gap_micros > self._gap)
            .withColumn("run", F.count_if("opens").over(window))
            .groupBy(*keys, "run")
            .agg(F.min("first_pickup"), F.max("last_pickup"), F.sum("n_trips"))
            .drop("run")
            .toDF(*keys, *_SESSION_COLUMNS)
        )


class FirstComeStream(BatchwiseStream):
    """Match each trip with the waiting trip in its zone and hour, or queue it if there is none.

    Within a micro-batch, trips are processed in ascending ``trip_id`` order. Matches are final.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"trip_id bigint, partner_id bigint, {_ZONE_HOUR_SCHEMA}"
        self._matches = ChangeLog(
            spark, f"{folder}/matches", schema, ["trip_id"], monthly=True
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return zoned_trips(arrivals).select(*ZONE_HOUR_KEYS, "trip_id")

    def process(self, trips: DataFrame, batch_id: int) -> None:
        waiting_trips = (
            self._matches.read(batch_id, pickup_months(trips))
            .where("partner_id IS NULL")
            .selectExpr(*ZONE_HOUR_KEYS, "trip_id AS waiting_id")
        )
        queue = lookup(
            with_row_index(trips, ZONE_HOUR_KEYS), waiting_trips, ZONE_HOUR_KEYS
        ).selectExpr("*", "position + int(waiting_id IS NOT NULL) AS place")
        matches = queue.groupBy(*ZONE_HOUR_KEYS, F.expr("place DIV 2")).agg(
            F.expr(
                "coalesce(max(if(place % 2 = 0, trip_id, NULL)), max(waiting_id)) AS trip_id"
            ),
            F.expr("max(if(place % 2 = 1, trip_id, NULL)) AS partner_id"),
        )
        self._matches.write(matches, batch_id)

    def result(self) -> DataFrame:
        """Return one row per trip that was queued; ``partner_id`` is null until it is matched."""
        return self._matches.read()
