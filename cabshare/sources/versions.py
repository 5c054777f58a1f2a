"""Fully overwritten tables, and versioned tables that add a numbered directory per write.

A version is committed once Spark writes its ``_SUCCESS`` marker. Readers therefore never see a
partial write, a failed job leaves the table unchanged, and writing a version is idempotent.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabshare.functions.times import month_label
from cabshare.sources.storage import (
    find_files,
    list_files_recursive,
    escape_glob,
    literal_table,
)

# Column and value of the single top-level partition that holds a published table.
_COPY, _CURRENT = "copy", "current"

# Writer options for tables with one row per trip pair. Values repeat across the partners of
# consecutive trips, usually too far apart for Snappy or the default 20,000-row page to compress.
PAIR_TABLE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "131072"}


def list_committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the table's committed version numbers in ascending order."""
    markers = find_files(spark, path, "version=[0-9]*/_SUCCESS")
    return sorted(
        int(re.search(r"version=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
    )


def next_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed version plus one, or 0 for a new table."""
    return max(list_committed_versions(spark, path), default=-1) + 1


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table with ``df`` and return the data read back from storage.

    Spark swaps in the new partitions only after all are written, so a failed run keeps the previous
    data and a plain Parquet read of ``path`` returns a single copy. Nothing else under that path is
    modified. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = published_folder(path)
    old_files = set(list_files_recursive(spark, folder))
    writer = df.withColumn(_COPY, F.lit(_CURRENT)).write.partitionBy(
        _COPY, *partition_by
    )
    writer = writer.options(**(options or {}))
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
    files = {
        file
        for file in list_files_recursive(spark, folder)
        if file.endswith(".parquet")
    }
    stale_partitions = (
        {file.rpartition("/")[0] for file in files & old_files} if files else {""}
    )
    for partition in stale_partitions - ({""} if partition_by else set()):
        _version_writer(df.drop(*partition_by).limit(0)).parquet(
            f"{folder}/{partition}"
        )
    if not files:
        return literal_table(spark, [], df.schema.toDDL())
    return spark.read.schema(df.schema).parquet(escape_glob(folder)).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the most recently published data."""
    return spark.read.parquet(escape_glob(published_folder(path)))


def published_folder(path: str) -> str:
    """Return the directory that holds a published table's data files."""
    return f"{path}/{_COPY}={_CURRENT}"


def pickup_months(df: DataFrame) -> list[str]:
    """Return the distinct pickup months. Their low cardinality makes them safe to collect."""
    return [
        month for (month,) in df.select(month_label("pickup_date")).distinct().collect()
    ]


class ChangeLog:
    """A versioned table that a job appends to or upserts into, one version at a time.

    With ``keys``, each version's rows supersede earlier rows with the same key, so an upsert writes
    only the changed rows. With ``monthly``, versions are partitioned by the month of
    ``pickup_date``, so a job reads only the history of the months it is processing.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        monthly: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._snapshots = f"{path}-snapshots"
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, version bigint" + (
            ", pickup_month string" * monthly
        )
        self._keys = keys
        self._monthly = monthly
        self._options = options or {}

    def next_version(self) -> int:
        return next_version(self._spark, self._path)

    def has_version(self, version: int) -> bool:
        return bool(find_files(self._spark, _folder(self._path, version), "_SUCCESS"))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless an earlier attempt already committed it."""
        if not self.has_version(version):
            self._store(df, _folder(self._path, version))

    def compact(self) -> None:
        """Write the current state as a snapshot that later reads start from.

        Nothing is deleted, but ``read`` no longer opens the versions that the snapshot covers.
        """
        latest_version = self.next_version() - 1
        if latest_version > max(
            list_committed_versions(self._spark, self._snapshots), default=0
        ):
            self._store(self.read(), _folder(self._snapshots, latest_version))

    def _store(self, df: DataFrame, folder: str) -> None:
        df = df.select(*self._columns)
        if not self._monthly:
            _version_writer(df).options(**self._options).parquet(folder)
            return
        df = df.withColumn("pickup_month", month_label("pickup_date"))
        df = df.hint("rebalance", F.col("pickup_month"))
        sorted_df = df.sortWithinPartitions("pickup_month", "pickup_date")
        writer = _version_writer(sorted_df).options(**self._options)
        writer.partitionBy("pickup_month").parquet(folder)

    def history(
        self, before: int | None = None, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all written rows with their ``version``, optionally filtered by version or month."""
        return self._scan(self._path, self._versions(self._path, before), months)

    def read(
        self,
        before: int | None = None,
        months: Sequence[str] | None = None,
        filter_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` a given version.

        If given, ``filter_df`` is applied as a left semi join before deduplicating by version.
        If the table has keys, the columns of ``filter_df`` must be a subset of them.
        """
        snapshot_version = max(self._versions(self._snapshots, before), default=-1)
        newer_versions = [
            v for v in self._versions(self._path, before) if v > snapshot_version
        ]
        df = self._scan(self._path, newer_versions, months)
        if snapshot_version >= 0:
            df = df.unionByName(self._scan(self._snapshots, [snapshot_version], months))
        if filter_df is not None:
            df = df.join(filter_df, filter_df.columns, "left_semi")
        if self._keys:
            dedup_window = Window.partitionBy(*self._keys).orderBy(F.desc("version"))
            df = df.withColumn("age", F.row_number().over(dedup_window)).where(
                "age = 1"
            )
        return df.select(*self._columns)

    def _versions(self, path: str, before: int | None) -> list[int]:
        return [
            v
            for v in list_committed_versions(self._spark, path)
            if before is None or v < before
        ]

    def _scan(
        self, path: str, versions: list[int], months: Sequence[str] | None
    ) -> DataFrame:
        if not versions:
            return literal_table(self._spark, [], self._stored_schema)
        reader = self._spark.read.schema(self._stored_schema).option("basePath", path)
        df = reader.parquet(
            *(escape_glob(_folder(path, version)) for version in versions)
        )
        return (
            df if months is None else df.where(F.col("pickup_month").isin(list(months)))
        )


def _folder(path: str, version: int) -> str:
    return f"{path}/version={version}"


def _version_writer(df: DataFrame) -> DataFrameWriter:
    # This can only overwrite partial output from a failed attempt at the same version.
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
