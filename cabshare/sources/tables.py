"""Readers for trip tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips in the coordinate-based schema, keeping all stored rows and columns."""
    return scan_trips(spark, table_path(data_dir, "taxi_trips"))


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory of trips, adding a ``trip_id`` column if it is missing."""
    trips_df = spark.read.parquet(path)
    if "trip_id" in (name.lower() for name in trips_df.columns):
        return trips_df
    return trips_df.select(stored_row_id().alias("trip_id"), "*")


def stored_row_id(
    file_col: str = "_metadata.file_path", row_col: str = "_metadata.row_index"
) -> Column:
    """Build a surrogate key from a row's file and row index.

    The key is stable across retries and differs between copies of a row. It adds the row index to
    a 63-bit hash of the file path, so it preserves row order within a file.
    """
    return F.shiftright(F.xxhash64(file_col), 1) + F.col(row_col)
