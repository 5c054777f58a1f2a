"""Staging jobs that copy monthly files and the taxi zone lookup to cluster storage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.functions.times import FILE_PREFIX, parse_file_month
from cabshare.sources.folder import SOURCE_FILE, DatasetFolder, list_dataset_paths
from cabshare.sources.per_file import (
    read_parts,
    write_copies,
    write_reports,
    write_samples,
)
from cabshare.sources.storage import literal_table
from cabshare.sources.versions import ChangeLog, publish, read_published

log = logging.getLogger(__name__)

_PROCESSED_FILES_SCHEMA = "file_name string, edition string"


def prepare_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    year: int,
    months: Sequence[int],
    zones: DataFrame,
    sample_rows: int = 20_000,
    prefix: str = FILE_PREFIX,
) -> list[str]:
    """Publish the subfolders ``full``, ``reports``, ``sample`` and ``taxi_zones`` to ``target``.

    Missing or invalid months are reported and skipped. A month that was already processed is copied
    again only if its source file has changed. Returns the names of the copied files. Both ``full``
    and ``sample`` are dataset folders, so any job that reads a folder accepts them.
    """
    folder = DatasetFolder.of_months(spark, source, year, months, prefix)
    copied_files = _publish_files(folder, target)
    write_samples(folder, f"{target}/sample", sample_rows)
    publish(zones, f"{target}/taxi_zones")
    return copied_files


def publish_monthly_files(
    spark: SparkSession, source: str, target: str, prefix: str = FILE_PREFIX
) -> DatasetFolder:
    """Publish every valid monthly file, regardless of schema, to ``full`` and ``reports``.

    Skipped files are reported with the reason. Returns the published folder.
    """
    _publish_files(
        DatasetFolder(spark, source, list_monthly_files(spark, source, prefix)[0]),
        target,
    )
    return DatasetFolder(spark, f"{target}/full")


def list_monthly_files(
    spark: SparkSession, folder: str, prefix: str
) -> tuple[list[str], list[str]]:
    """Return the paths that match the monthly naming pattern, and the others, which are logged."""
    paths = list_dataset_paths(spark, folder)
    ignored_paths = [path for path in paths if not parse_file_month(path, prefix)]
    for path in ignored_paths:
        log.warning("%s is left out: it is not named %sYYYY-MM.parquet", path, prefix)
    return [path for path in paths if parse_file_month(path, prefix)], ignored_paths


def _publish_files(folder: DatasetFolder, target: str) -> list[str]:
    spark = folder.spark
    processed_log = _processed_files_log(spark, target)
    processed_versions = dict(processed_log.read().collect())
    pending = [
        file
        for file in folder.valid_files
        if processed_versions.get(file.file_name) != file.edition
    ]
    for file in folder.valid_files:
        log.info(
            "%s: %s",
            file.file_name,
            "taking it" if file in pending else "already taken",
        )
    if pending:
        write_copies(folder, pending, f"{target}/full")
        entries = literal_table(
            spark, [(f.file_name, f.edition) for f in pending], _PROCESSED_FILES_SCHEMA
        )
        processed_log.write(entries, processed_log.next_version())
    write_reports(folder, f"{target}/reports")
    return [file.file_name for file in pending]


def summarise_published_dataset(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count and id range of ``prepare_dataset`` output per ``area`` and ``name``."""
    summary = read_published(spark, f"{target}/taxi_zones").selectExpr(
        "'map' AS area",
        "'taxi_zones' AS name",
        "count(*) AS n_rows",
        "bigint(NULL) AS min_trip_id",
        "bigint(NULL) AS max_trip_id",
    )
    file_names = (
        _processed_files_log(spark, target)
        .read()
        .selectExpr(f"file_name AS {SOURCE_FILE}")
    )
    for area in ("full", "sample"):
        file_stats = (
            read_parts(spark, f"{target}/{area}", "trip_id bigint")
            .groupBy(SOURCE_FILE)
            .agg(F.count("*"), F.min("trip_id"), F.max("trip_id"))
            .toDF(SOURCE_FILE, "n_rows", "min_trip_id", "max_trip_id")
        )
        area_summary = file_names.join(file_stats, SOURCE_FILE, "left")
        summary = summary.union(
            area_summary.fillna(0, ["n_rows"]).select(F.lit(area), "*")
        )
    return summary


def _processed_files_log(spark: SparkSession, target: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{target}/taken", _PROCESSED_FILES_SCHEMA, keys=["file_name"]
    )
