"""Daily pickup totals per zone, upserted incrementally from monthly files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.functions.numeric import sum_or_zero
from cabshare.functions.times import month_label
from cabshare.operators.trips import zoned_trips
from cabshare.sources.storage import literal_table, materialize
from cabshare.sources.versions import ChangeLog

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["pickup_date", "pickup_zone"]
_SCHEMA = (
    "pickup_date date, pickup_zone string, n_trips bigint, passengers bigint, n_files bigint, "
    "last_file string, merged_file string"
)


class ZoneDemandTable:
    """Versioned table of daily pickup totals per zone, with idempotent per-file upserts.

    Each merged file commits one version containing the upserted rows and a marker row with the
    file name. Both are committed atomically, so a failure cannot double-count a file. The marker
    has a null date and so its own partition, which lets ``merged_files`` skip the totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ChangeLog(spark, path, _SCHEMA, keys=_KEY_COLUMNS, monthly=True)

    def read(self) -> DataFrame:
        """Return the current totals, one row per date and zone."""
        return self._table.read().where("pickup_date IS NOT NULL").drop("merged_file")

    def merged_files(self) -> list[str]:
        """Return the sorted names of the files already merged."""
        file_names = (
            self._table.history().where("pickup_month IS NULL").select("merged_file")
        )
        return sorted(name for (name,) in file_names.collect())

    def merge(self, trips: DataFrame) -> list[str]:
        """Upsert totals from the unmerged files in ``trips`` in name order and return their names.

        The trips are scanned once for all files. Late-arriving rows update their own pickup date.
        """
        new_trips = zoned_trips(
            trips.where(~F.col("file_name").isin(self.merged_files()))
        )
        totals = new_trips.groupBy("file_name", *_KEY_COLUMNS).agg(
            F.count("*").alias("new_trips"),
            sum_or_zero("passenger_count").alias("new_riders"),
        )
        deltas = materialize(totals.sortWithinPartitions("file_name"), "additions")
        months_df = deltas.groupBy("file_name").agg(
            F.collect_set(month_label("pickup_date"))
        )
        file_months = sorted(months_df.collect())
        for name, affected_months in file_months:
            self._merge_file(
                name, deltas.where(F.col("file_name") == name), affected_months
            )
            log.info("merged %s", name)
        return [name for name, _ in file_months]

    def _merge_file(self, file_name: str, deltas: DataFrame, months: list[str]) -> None:
        merged = deltas.join(
            self._table.read(months=months), _KEY_COLUMNS, "left"
        ).selectExpr(
            *_KEY_COLUMNS,
            "zeroifnull(n_trips) + new_trips AS n_trips",
            "zeroifnull(passengers) + new_riders AS passengers",
            "zeroifnull(n_files) + 1 AS n_files",
            "greatest(last_file, file_name) AS last_file",
        )
        file_marker = literal_table(
            deltas.sparkSession, [(file_name,)], "merged_file string"
        )
        merged = merged.unionByName(file_marker, allowMissingColumns=True)
        self._table.write(merged, self._table.next_version())
