"""Queries for cleaning, feature engineering and other per-trip transformations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.analytics import quality
from cabshare.functions.geo import planar_distance, planar_distance_or_default
from cabshare.operators import locations, trips
from cabshare.plans.pair_inputs import PairInputTable
from cabshare.queries.sql_parts import (
    INPUT_COLUMNS_SQL,
    IS_CLEAN,
    PAIRS_CTE,
    cell,
    distance,
    parse_timestamp_sql,
)
from cabshare.sources.storage import new_scratch_path
from cabshare.sources.tables import read_table, taxi_trips
from cabshare.sources.versions import publish

log = logging.getLogger(__name__)

RAW_TRIPS_SQL = "FROM taxi_trips"


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with all columns."""
    return taxi_trips(spark, data_dir)


PROJECTED_TRIPS_SQL = f"SELECT trip_id, {INPUT_COLUMNS_SQL} FROM taxi_trips"


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip ID and the six input columns from the raw trips."""
    return trips.project_trips(taxi_trips(spark, data_dir))


CLEAN_TRIPS_SQL = f"{PROJECTED_TRIPS_SQL} WHERE {IS_CLEAN}"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected trips with non-null pickup and dropoff times and pickup coordinates."""
    cleaned = trips.clean_trips(project_trips(spark, data_dir))
    log.info("clean trips: %d", cleaned.count())
    return cleaned


CLEAN_TRIP_COUNT_SQL = (
    f"SELECT count(*) AS clean_trips FROM taxi_trips WHERE {IS_CLEAN}"
)


def count_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that remain after cleaning."""
    return trips.clean_trips(taxi_trips(spark, data_dir)).agg(
        F.count("*").alias("clean_trips")
    )


TRIP_FEATURES_SQL = f"""{PAIRS_CTE}
SELECT trip_id, pickup_ts, pickup_date, pickup_hour, {cell("pickup_longitude")} AS pickup_grid_x,
    {cell("pickup_latitude")} AS pickup_grid_y, pickup_zone, distance_bucket
FROM clean
"""


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time, grid cell and distance bucket features for each clean trip."""
    features = trips.trip_features(trips.clean_trips(taxi_trips(spark, data_dir)))
    return features.select("trip_id", *trips.FEATURE_COLUMNS)


FEATURE_PREVIEW_SQL = f"{TRIP_FEATURES_SQL} ORDER BY trip_id LIMIT 5"


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the features of the first five clean trips in arrival (``trip_id``) order."""
    return trips.preview(trip_features(spark, data_dir), order_by=["trip_id"])


ROUNDING_CROSSWALK_SQL = f"""{PAIRS_CTE}
SELECT trunc_zone, pickup_zone AS floor_zone, count(*) AS n_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY trunc_zone) AS share_of_trunc_zone
FROM clean WHERE trunc_zone IS NOT NULL AND pickup_zone IS NOT NULL
GROUP BY 1, 2
"""


def grid_rounding_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map truncated zones to floor zones, to convert results between the two rounding modes."""
    return quality.rounding_crosswalk(taxi_trips(spark, data_dir))


PAIR_INPUTS_SQL = (
    f"{PAIRS_CTE} SELECT trip_id, {', '.join(trips.PAIR_INPUT_COLUMNS)} FROM clean"
)


def store_pair_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the narrow feature table by date, hour and zone for reuse across pairing runs."""
    table = PairInputTable(spark, new_scratch_path(spark, "inputs"))
    table.store(taxi_trips(spark, data_dir))
    return table.read()


TRIP_SPAN_SQL = f"""
SELECT trip_id, {distance("pickup", "dropoff")} AS span, coalesce(span, 9999) AS span_or_default
FROM taxi_trips
"""


def trip_span_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's straight-line distance in degrees, plus a copy with nulls as 9999."""
    coord_cols = (
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
    )
    return taxi_trips(spark, data_dir).select(
        "trip_id",
        planar_distance(*coord_cols).alias("span"),
        planar_distance_or_default(*coord_cols).alias("span_or_default"),
    )


UNIFIED_TRIPS_SQL = f"""
WITH centres AS (
    SELECT location_id AS pulocationid,
        (min(p.lon) FILTER (isfinite(p.lon)) + max(p.lon) FILTER (isfinite(p.lon))) / 2 AS lon,
        (min(p.lat) FILTER (isfinite(p.lat)) + max(p.lat) FILTER (isfinite(p.lat))) / 2 AS lat
    FROM (SELECT location_id, unnest(flatten(rings)) AS p FROM taxi_zones) GROUP BY 1
)
SELECT 'coordinates' AS layout, trip_id, {parse_timestamp_sql("pickup_datetime")} AS pickup_ts,
    {parse_timestamp_sql("dropoff_datetime")} AS dropoff_ts, pickup_longitude, pickup_latitude, trip_distance,
    passenger_count::DOUBLE AS passenger_count
FROM taxi_trips
UNION ALL
SELECT 'locations', trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, lon, lat, trip_distance,
    passenger_count
FROM location_trips LEFT JOIN centres USING (pulocationid)
"""


def unify_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the older and newer trip schemas and write them as one table for pairing."""
    unified = locations.unify_layouts(
        taxi_trips(spark, data_dir),
        read_table(spark, data_dir, "location_trips"),
        read_table(spark, data_dir, "taxi_zones"),
    )
    return publish(unified, new_scratch_path(spark, "unified"), partition_by=["layout"])


PICKUP_LOCATIONS_SQL = f"""{PAIRS_CTE}, shapes AS MATERIALIZED (
    SELECT row_number() OVER () AS shape, location_id, rings FROM taxi_zones
    WHERE len([p FOR p IN flatten(rings) IF (isfinite(p.lon) AND isfinite(p.lat)) IS NOT TRUE]) = 0
), edges AS (
    SELECT shape, location_id, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
    FROM (SELECT shape, location_id, unnest(rings) AS ring FROM shapes)
), inside AS (
    SELECT trip_id, location_id
    FROM clean JOIN edges
        ON pickup_latitude >= least(p.lat, q.lat) AND pickup_latitude < greatest(p.lat, q.lat)
    WHERE pickup_longitude < p.lon + (pickup_latitude - p.lat) / (q.lat - p.lat) * (q.lon - p.lon)
    GROUP BY trip_id, location_id, shape HAVING count(*) % 2 = 1
)
SELECT trip_id, location_id, n_locations, borough
FROM (
    SELECT trip_id, min(location_id) AS location_id, count(DISTINCT location_id)::INT AS n_locations
    FROM clean LEFT JOIN inside USING (trip_id) GROUP BY 1
) LEFT JOIN (SELECT location_id, min(borough) AS borough FROM taxi_zones GROUP BY 1)
    USING (location_id)
"""


def assign_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a location ID to each clean pickup, to compare older trips with the newer schema."""
    cleaned = trips.clean_trips(taxi_trips(spark, data_dir))
    with_locations = locations.assign_locations(
        cleaned, read_table(spark, data_dir, "taxi_zones")
    )
    return with_locations.select("trip_id", "location_id", "n_locations", "borough")
