"""Shared SQL fragments for the DuckDB reference queries."""

from cabshare.columns import INPUT_COLUMNS, SOURCE_COLUMNS

INPUT_COLUMNS_SQL = ", ".join(INPUT_COLUMNS)
SOURCE_COLUMNS_SQL = ", ".join(SOURCE_COLUMNS)

IS_CLEAN = """(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL)"""

MONTHLY_FILE_PATTERN = r"'trips_\d{4}-(0[1-9]|1[0-2])\.parquet'"
FILE_MONTH_SQL = """try_cast(file_name[7:10] AS INT) AS file_year,
    try_cast(file_name[12:13] AS INT) AS file_month"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses ``column`` as an ISO timestamp, yielding NULL if it is invalid."""
    pattern = r"\s*\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\s*"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS TIMESTAMP), NULL)"


def cell(coordinate: str, rounding: str = "floor", scale: int | str = 100) -> str:
    """Return SQL for the grid cell index of a coordinate."""
    return f"try_cast({rounding}({coordinate} * {scale}) AS INT)"


def zone(
    prefix: str = "pickup", rounding: str = "floor", scale: int | str = 100
) -> str:
    """Return SQL for the zone ID of the coordinate columns that start with ``prefix``."""
    x, y = (
        cell(f"{prefix}_{axis}", rounding, scale) for axis in ("longitude", "latitude")
    )
    return f"({x} || '_' || {y})"


def distance(prefix_a: str, prefix_b: str) -> str:
    """Return SQL for the Euclidean distance in degrees between two points, by column prefix."""
    dlat, dlon = (
        f"({prefix_a}_{axis} - {prefix_b}_{axis})" for axis in ("latitude", "longitude")
    )
    return f"sqrt({dlat} * {dlat} + {dlon} * {dlon})"


DISTANCE_BUCKET_SQL = """CASE WHEN trip_distance IS NULL THEN 'unknown' WHEN trip_distance < 2 THEN 'short'
    WHEN trip_distance < 8 THEN 'medium' ELSE 'long' END"""

# clean: cleaned trips with features. trips: clean trips with a valid pickup timestamp. pairs: all
# same-hour pairs, with the two trips as structs a and b. links: shareable pairs in both directions.
PAIRS_CTE = f"""
WITH RECURSIVE clean AS (
    SELECT *, {parse_timestamp_sql("pickup_datetime")} AS pickup_ts, pickup_ts::DATE AS pickup_date,
        hour(pickup_ts)::INT AS pickup_hour, {zone()} AS pickup_zone,
        {zone(rounding="trunc")} AS trunc_zone, {DISTANCE_BUCKET_SQL} AS distance_bucket
    FROM taxi_trips WHERE {IS_CLEAN}
), trips AS (
    FROM clean WHERE pickup_ts IS NOT NULL
), pairs AS (
    SELECT a, b, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, pickup_date, pickup_hour,
        a.passenger_count AS passenger_a, b.passenger_count AS passenger_b,
        a.trip_distance AS trip_a, b.trip_distance AS trip_b,
        {distance("a.pickup", "b.pickup")} AS pickup_distance,
        (pickup_distance < 2e-2)::INT AS label,
        coalesce(isfinite(passenger_a) AND isfinite(passenger_b)
            AND isfinite(trip_a) AND isfinite(trip_b), false) AS usable
    FROM trips a JOIN trips b USING (pickup_date, pickup_hour)
    WHERE a.pickup_datetime < b.pickup_datetime
), links AS (
    SELECT trip_id_a AS trip_id, trip_id_b AS partner_id, pickup_distance FROM pairs WHERE label = 1
    UNION ALL
    SELECT trip_id_b, trip_id_a, pickup_distance FROM pairs WHERE label = 1
)"""
