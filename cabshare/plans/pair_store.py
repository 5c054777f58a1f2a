"""A table of shareable pairs that is updated incrementally as monthly files are redelivered."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS
from cabshare.operators.packed_pairs import (
    PACK_SCHEMA,
    pack_pairs_within_radius,
    packed_pair_count,
    unpack_pairs,
)
from cabshare.operators.skew import materialize_lookup_or_none, materialize_lookup
from cabshare.operators.trips import timed_trips
from cabshare.sources.versions import ChangeLog, pickup_months

log = logging.getLogger(__name__)

_HOUR_SCHEMA = "pickup_date date, pickup_hour int"
_RECORD_COLUMNS = (
    "file_name",
    "pickup_datetime",
    "dropoff_datetime",
    *POSITION_COLUMNS,
)
_RECORD_SCHEMA = (
    f"trip_id bigint, {_HOUR_SCHEMA}, file_name string, pickup_datetime string, "
    "dropoff_datetime string, pickup_longitude double, pickup_latitude double, copies bigint"
)
_PAIR_SCHEMA = f"{_HOUR_SCHEMA}, trip_id_a bigint, trip_id_b bigint, pickup_distance double, copies bigint"
_CHANGE_SCHEMA = f"file_name string, delivery_no bigint, {_HOUR_SCHEMA}"

# Keep row groups small: a pack takes up to 640 KB once decoded, and a reader decodes at most one
# row group at a time.
_PACK_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "128",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


class PairStore:
    """Versioned storage for trips and their shareable pairs, tracked by file and hour.

    Delivered rows have no primary key, so identical trips are deduplicated into one record with a
    ``copies`` count and a content hash as ``trip_id``. A pair's ``copies`` is the product of its
    trips' counts. Pairs are written in packed form (see ``operators.packed_pairs``); pairs stored
    one per row remain readable.

    An update recomputes pairs only for the hours in which a delivered file differs from the stored
    one. The change log is written last and acts as the commit, so an interrupted update has no
    effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = ChangeLog(spark, f"{path}/trips", _RECORD_SCHEMA, monthly=True)
        self._packs = ChangeLog(
            spark, f"{path}/pairs", PACK_SCHEMA, options=_PACK_WRITE_OPTIONS
        )
        self._pair_rows = ChangeLog(spark, f"{path}/pairs", _PAIR_SCHEMA)
        self._changes = ChangeLog(spark, f"{path}/changes", _CHANGE_SCHEMA)

    def trips(self) -> DataFrame:
        """Return the current trips."""
        return self._current(["file_name"], self._records.history())[0]

    def pairs(self, packed: bool = False) -> DataFrame:
        """Return the current pairs, one per row or, if ``packed``, in their stored form.

        The result is a snapshot that later updates do not affect.
        """
        packs = self._packs.history().where("links IS NOT NULL")
        pair_rows = self._pair_rows.history().where("trip_id_a IS NOT NULL")
        packs, pair_rows = self._current(list(HOUR_KEYS), packs, pair_rows)
        if packed:
            return packs.unionByName(pair_rows, allowMissingColumns=True)
        return unpack_pairs(packs).unionByName(pair_rows)

    def apply_deliveries(self, deliveries: DataFrame) -> None:
        """Call ``update`` for each delivery in ascending ``delivery_no`` order."""
        for (delivery_no,) in sorted(
            deliveries.select("delivery_no").distinct().collect()
        ):
            self.update(
                deliveries.where(F.col("delivery_no") == delivery_no), delivery_no
            )

    def update(self, rows: DataFrame, delivery_no: int | None = None) -> None:
        """Upsert the complete files in ``rows``, keyed by file name.

        Files already stored from this or a later delivery are skipped. Without a ``delivery_no``,
        the rows are treated as older than every delivery.
        """
        newer_files = materialize_lookup_or_none(self._newer_files(rows, delivery_no))
        if newer_files is None:
            log.info("delivery %s brings nothing new", delivery_no)
            return
        version = self._records.next_version()
        incoming = _deduplicate_records(
            rows.join(newer_files, "file_name", "left_semi")
        )
        self._records.write(incoming, version)
        incoming = self._records.history().where(f"version = {version}").drop("version")

        replaced = self.trips().join(newer_files, "file_name", "left_semi")
        changed_hours = materialize_lookup(
            incoming.unionByName(replaced.withColumn("copies", -F.col("copies")))
            .groupBy(*HOUR_KEYS, *_RECORD_COLUMNS)
            .agg(F.sum("copies").alias("gain"))
            .where("gain != 0")
            .select("file_name", *HOUR_KEYS)
            .distinct()
        )
        history = self._records.history(months=pickup_months(changed_hours))
        [existing] = self._current(["file_name"], history)
        trips = existing.join(newer_files, "file_name", "left_anti").unionByName(
            incoming
        )
        packs = pack_pairs_within_radius(
            trips.join(changed_hours, list(HOUR_KEYS), "left_semi")
        )
        self._packs.write(packs, version)
        self._changes.write(
            newer_files.join(changed_hours, "file_name", "left"), version
        )
        log.info("delivery %s is stored as version %d", delivery_no, version)

    def _newer_files(self, rows: DataFrame, delivery_no: int | None) -> DataFrame:
        latest_deliveries = (
            self._changes.history()
            .groupBy("file_name")
            .agg(F.struct(F.max("delivery_no").alias("delivery_no")).alias("held"))
        )
        return (
            rows.select(
                "file_name", F.lit(delivery_no).cast("bigint").alias("delivery_no")
            )
            .distinct()
            .join(latest_deliveries, "file_name", "left")
            .where("held IS NULL OR held < struct(delivery_no)")
            .drop("held")
        )

    def _current(self, keys: list[str], *histories: DataFrame) -> list[DataFrame]:
        latest_versions = (
            self._changes.history()
            .groupBy(*keys)
            .agg(F.max("version").alias("version"))
        )
        latest_versions, join_keys = materialize_lookup(latest_versions), [
            *keys,
            "version",
        ]
        return [
            df.join(latest_versions, join_keys, "left_semi").drop("version")
            for df in histories
        ]


def pair_counts_by_hour(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count ``pairs_before`` and ``pairs_after`` per hour from two ``PairStore.pairs`` snapshots."""
    return (
        before.select(
            *HOUR_KEYS, _row_pair_count(before).alias("before"), F.lit(0).alias("after")
        )
        .union(after.select(*HOUR_KEYS, F.lit(0), _row_pair_count(after)))
        .groupBy(*HOUR_KEYS)
        .agg(F.sum("before").alias("pairs_before"), F.sum("after").alias("pairs_after"))
    )


def _row_pair_count(pairs: DataFrame) -> Column:
    if "links" not in pairs.columns:
        return F.col("copies")
    return F.col("copies") * F.coalesce(packed_pair_count(), F.lit(1))


def _deduplicate_records(rows: DataFrame) -> DataFrame:
    records = (
        timed_trips(rows)
        .groupBy(*HOUR_KEYS, *_RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    return records.withColumn("trip_id", F.xxhash64(*_RECORD_COLUMNS))
