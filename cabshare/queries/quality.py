"""Data quality checks on raw trips."""

from pyspark.sql import DataFrame, SparkSession

from cabshare.analytics import arrivals, quality
from cabshare.operators.trips import timed_trips
from cabshare.plans import exports
from cabshare.queries.sql_parts import (
    IS_CLEAN,
    MONTHLY_FILE_PATTERN,
    SOURCE_COLUMNS_SQL,
    PAIRS_CTE,
    parse_timestamp_sql,
)
from cabshare.sources.storage import new_scratch_path
from cabshare.sources.tables import read_table, taxi_trips

QUALITY_BY_FILE_SQL = f"""
SELECT file_name, count(*) AS n_rows,
    count(*) FILTER (pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS null_time,
    count(*) FILTER (pickup_longitude IS NULL OR pickup_latitude IS NULL) AS null_position,
    count(*) FILTER (clean) AS clean_trips,
    count(*) FILTER (clean AND pickup_month IS NULL) AS unreadable_pickup,
    count(*) FILTER (clean AND pickup_longitude = 0 AND pickup_latitude = 0) AS zero_position,
    count(*) FILTER (clean AND (isfinite(passenger_count) AND isfinite(trip_distance)) IS NOT TRUE)
        AS bad_feature,
    count(*) FILTER (clean AND pickup_month < named_month) AS earlier_month,
    count(*) FILTER (clean AND pickup_month > named_month) AS later_month
FROM (
    SELECT *, {IS_CLEAN} AS clean, strftime({parse_timestamp_sql("pickup_datetime")}, '%Y-%m') AS pickup_month,
        CASE WHEN regexp_full_match(file_name, {MONTHLY_FILE_PATTERN}) THEN file_name[7:13] END named_month
    FROM taxi_trips
) GROUP BY 1
"""


def trip_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning and the remaining quality issues per monthly file."""
    return quality.quality_by_file(taxi_trips(spark, data_dir))


QUARANTINE_SQL = f"""
SELECT trip_id, reason IS NULL AS accepted, reason
FROM (
    SELECT trip_id, {parse_timestamp_sql("pickup_datetime")} AS began, {parse_timestamp_sql("dropoff_datetime")} AS ended,
        CASE WHEN NOT {IS_CLEAN} THEN 'missing_field'
            WHEN began IS NULL OR ended IS NULL THEN 'bad_time'
            WHEN ended < began THEN 'time_order'
            WHEN pickup_latitude NOT BETWEEN -90 AND 90 OR pickup_longitude NOT BETWEEN -180 AND 180
                OR pickup_latitude = 0 AND pickup_longitude = 0 THEN 'bad_position'
            WHEN (isfinite(trip_distance) AND trip_distance >= 0) IS NOT TRUE THEN 'bad_distance'
            WHEN coalesce(passenger_count, 0) < 1 THEN 'bad_passengers' END AS reason
    FROM taxi_trips
)
"""


def quarantine_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw trips into accepted and quarantined, so invalid rows cannot create false pairs."""
    output_path = new_scratch_path(spark, "quarantine")
    validated_trips = exports.quarantine_implausible(
        taxi_trips(spark, data_dir), output_path
    )
    return validated_trips.select("trip_id", "accepted", "reason")


REPEATED_TRIPS_SQL = f"""
SELECT min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id, count(*) AS copies,
    count(DISTINCT file_name) AS n_files, pickup_datetime
FROM taxi_trips GROUP BY {SOURCE_COLUMNS_SQL} HAVING count(*) > 1
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records, which inflate pair counts."""
    return quality.find_duplicate_trips(taxi_trips(spark, data_dir))


SAMPLE_BIAS_SQL = f"""{PAIRS_CTE}, head AS (
    SELECT trip_id FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY trip_id) <= 100
)
SELECT *, all_trips / sum(all_trips) OVER () AS all_share,
    sample_trips / nullif(sum(sample_trips) OVER (), 0) AS sample_share
FROM (
    SELECT pickup_hour, count(*) AS all_trips, count(head.trip_id) AS sample_trips
    FROM trips LEFT JOIN head ON trips.trip_id = head.trip_id GROUP BY 1
)
"""


def sample_bias_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hour-of-day distribution of each file's first 100 rows with the full dataset."""
    return quality.head_sample_bias(taxi_trips(spark, data_dir))


DELAY_BANDS_SQL = f"""{PAIRS_CTE}, bands(delay_band, most) AS (
    VALUES ('unknown', NULL), ('negative', NULL), ('15m', 900), ('1h', 3600), ('2h', 7200),
        ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000), ('90d', 7776000),
        ('longer', 1e18)
), delays AS (
    SELECT trip_id, (epoch_us(arrived_at) - epoch_us(pickup_ts)) / 1e6 AS delay,
        CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative'
            ELSE (SELECT arg_min(b.delay_band, most) FROM bands b WHERE delay <= most) END AS band
    FROM trips LEFT JOIN trip_arrivals USING (trip_id)
)
SELECT delay_band, count(trip_id) AS n_trips, max(delay) AS max_delay_seconds,
    (SELECT avg((d.delay <= most)::INT) FROM delays d WHERE d.delay >= 0) AS covered_share
FROM bands LEFT JOIN delays ON band = delay_band GROUP BY delay_band, most
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of delays from pickup to record arrival, to tune streaming watermarks."""
    trips = timed_trips(taxi_trips(spark, data_dir))
    return arrivals.arrival_delay_histogram(
        trips, read_table(spark, data_dir, "trip_arrivals")
    )
