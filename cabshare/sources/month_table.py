"""The trip table, partitioned by the month of each row's source file."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import FILE_MONTH_COLUMNS, TRIP_SCHEMA
from cabshare.functions.times import FILE_PREFIX, file_month_columns, parse_file_month
from cabshare.sources.storage import escape_glob, literal_table
from cabshare.sources.versions import ChangeLog

log = logging.getLogger(__name__)

_ROW_SCHEMA = f"{TRIP_SCHEMA}, delivery_no bigint"
_MONTH_SCHEMA = "file_year int, file_month int"

Month = tuple[int, int]


class LoadReport(NamedTuple):
    """The (year, month) pairs a run ``loaded`` and ``skipped``, and the ``ignored`` file names."""

    loaded: list[Month]
    skipped: list[Month]
    ignored: list[str]


class MonthTable:
    """Stores trips under ``<path>/trips`` and a commit log of loads under ``<path>/loads``.

    A month is committed only after all its rows are written, and only committed months are read or
    skipped. The next load therefore never mistakes an interrupted load for a complete one.

    Input rows must have ``file_name`` and the source columns; ``trip_id`` and ``delivery_no`` are
    optional. The month is parsed from the file name only, ``prefix`` + 'YYYY-MM.parquet'. Files
    with other names are logged and ignored. No data cleaning is applied.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = FILE_PREFIX):
        self._spark = spark
        self._prefix = prefix
        self._trips_path = f"{path}/trips"
        self._loads = ChangeLog(spark, f"{path}/loads", _MONTH_SCHEMA)

    def months(self) -> dict[Month, int]:
        """Map each committed month to the one-based number of the run that last loaded it."""
        runs_df = (
            self._loads.history().groupBy(*FILE_MONTH_COLUMNS).agg(F.max("version") + 1)
        )
        return {(year, month): run for year, month, run in runs_df.collect()}

    def read(self) -> DataFrame:
        """Read the committed months, adding ``loaded_by_run``."""
        months = [(*month, run) for month, run in self.months().items()]
        runs_df = literal_table(
            self._spark, months, f"{_MONTH_SCHEMA}, loaded_by_run int"
        )
        schema = f"{_ROW_SCHEMA}, {_MONTH_SCHEMA}"
        if months:
            trips_df = self._spark.read.schema(schema).parquet(
                escape_glob(self._trips_path)
            )
        else:
            trips_df = literal_table(self._spark, [], schema)
        return trips_df.join(runs_df, list(FILE_MONTH_COLUMNS))

    def add_new_months(
        self, df: DataFrame, empty_files: Sequence[str] = ()
    ) -> LoadReport:
        """Load the months not yet in the table, keeping the earliest delivery of each.

        ``empty_files`` lists additional input files that have no rows.
        """
        return self._load(
            df, empty_files, F.min("delivery_no"), skip=set(self.months())
        )

    def replace_months(
        self, df: DataFrame, empty_files: Sequence[str] = ()
    ) -> LoadReport:
        """Overwrite every month in the input, keeping the latest delivery of each."""
        return self._load(df, empty_files, F.max("delivery_no"), skip=set())

    def write_unrecorded(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df`` without committing the load."""
        (
            self._conformed(df)
            .withColumns(file_month_columns(prefix=self._prefix))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*FILE_MONTH_COLUMNS)
            .parquet(self._trips_path)
        )

    def _load(
        self,
        df: DataFrame,
        empty_files: Sequence[str],
        delivery_agg: Column,
        skip: set[Month],
    ) -> LoadReport:
        df = self._conformed(df)
        non_empty_files = dict(df.groupBy("file_name").agg(delivery_agg).collect())
        files = dict.fromkeys(empty_files) | non_empty_files
        months = {name: parse_file_month(name or "", self._prefix) for name in files}
        by_month = {
            month: (name, files[name]) for name, month in months.items() if month
        }
        ignored = sorted(str(name) for name, month in months.items() if not month)
        for name in ignored:
            log.warning(
                "%s is ignored: it is not named %sYYYY-MM.parquet", name, self._prefix
            )
        report = LoadReport(
            sorted(by_month.keys() - skip), sorted(by_month.keys() & skip), ignored
        )
        if report.loaded:
            deliveries = [by_month[month] for month in report.loaded]
            deliveries_df = literal_table(
                self._spark, deliveries, "file_name string, winner bigint"
            )
            selected_df = df.where(
                F.col("file_name").isin([name for name, _ in deliveries])
            )
            self.write_unrecorded(
                selected_df.join(deliveries_df, "file_name").where(
                    "delivery_no <=> winner"
                )
            )
        for year, month in report.loaded:
            # Dynamic partition overwrite skips empty months, which would leave stale rows.
            if by_month[year, month][0] not in non_empty_files:
                partition_path = (
                    f"{self._trips_path}/file_year={year}/file_month={month}"
                )
                df.limit(0).write.mode("overwrite").parquet(partition_path)
        version = self._loads.next_version()
        # Commit the run that creates the table even if it loaded no months.
        if report.loaded or version == 0:
            self._loads.write(
                literal_table(self._spark, report.loaded, _MONTH_SCHEMA), version
            )
        log.info("loaded months: %s; skipped months: %s", report.loaded, report.skipped)
        return report

    def _conformed(self, df: DataFrame) -> DataFrame:
        target_df = literal_table(self._spark, [], _ROW_SCHEMA)
        missing = {"trip_id", "delivery_no"} - set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if c in missing else c} AS {dtype}) AS {c}"
                for c, dtype in target_df.dtypes
            )
        )
