"""Size thresholds that control partitioning and join strategy.

They affect query plans and run times, never results. Each is a Spark config property, so it can be
tuned per job with ``--conf``.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer setting read from the Spark session config."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Rows per side in one tile of a pair join; larger groups are split into multiple tiles.
TILE_ROWS = PositiveIntSetting("spark.cabshare.tileRows", 2_000)

# Pair aggregates use a join only if the group size, averaged over trips, is at most this value.
PAIR_ENUMERATION_MAX_TRIPS = PositiveIntSetting("spark.cabshare.listedTrips", 24)

# Hours with at most this many trips are small groups, whose trips are compared directly.
SMALL_GROUP_MAX_TRIPS = PositiveIntSetting("spark.cabshare.quietTrips", 4_000)

# Rows per group that a single task sorts or indexes; larger groups are split into slices.
TASK_ROWS = PositiveIntSetting("spark.cabshare.taskRows", 50_000)

# A table is broadcast only after it has been materialized and found to be within both limits.
BROADCAST_ROWS = PositiveIntSetting("spark.cabshare.broadcastRows", 200_000)
BROADCAST_BYTES = PositiveIntSetting("spark.cabshare.broadcastBytes", 8_000_000)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the previous ones on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
