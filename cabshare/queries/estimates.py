"""Fast approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cabshare.analytics import estimates
from cabshare.operators.trips import clean_trips, timed_trips, zoned_trips
from cabshare.sources.tables import taxi_trips


def approx_shareable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shareable pairs per month by sampling, to within 2% of the candidate pair count."""
    return estimates.shareable_pairs_by_month(timed_trips(taxi_trips(spark, data_dir)))


def approx_pickup_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pickup distance quantiles (1% rank error) to evaluate the sharing radius."""
    return estimates.pickup_distance_quantiles(timed_trips(taxi_trips(spark, data_dir)))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip distance quantiles per hour of day (1% rank error) to evaluate bucket edges."""
    return estimates.trip_distance_quantiles(timed_trips(taxi_trips(spark, data_dir)))


def approx_distinct_pairing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zone and zone-hour counts per month and overall, to within 5%."""
    return estimates.approx_distinct_join_keys(zoned_trips(taxi_trips(spark, data_dir)))


def approx_heavy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter zones, which have at least 1% of all trips and skew the pair join."""
    return estimates.heavy_hitter_zones(clean_trips(taxi_trips(spark, data_dir)))
