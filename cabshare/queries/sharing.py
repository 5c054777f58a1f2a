"""Queries for trip shareability by join key, radius, location and time."""

from pyspark.sql import DataFrame, SparkSession

from cabshare.analytics import demand, shareability
from cabshare.operators import partners, timeline
from cabshare.operators.trips import timed_trips, zoned_trips
from cabshare.queries.sql_parts import PAIRS_CTE, zone
from cabshare.sources.tables import taxi_trips

PAIRING_VARIANTS_SQL = f"""{PAIRS_CTE}, kept AS (
    SELECT 'hour' AS variant, count(*) AS candidate_pairs,
        count(*) FILTER (label = 1) AS shareable_pairs
    FROM pairs
    UNION ALL SELECT 'zone_floor', count(*), count(*) FILTER (label = 1)
    FROM pairs WHERE a.pickup_zone = b.pickup_zone
    UNION ALL SELECT 'zone_trunc', count(*), count(*) FILTER (label = 1)
    FROM pairs WHERE a.trunc_zone = b.trunc_zone
)
SELECT *, max(shareable_pairs) OVER () - shareable_pairs AS lost_pairs,
    shareable_pairs / nullif(max(shareable_pairs) OVER (), 0) AS recall
FROM kept
"""


def compare_pairing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three pairing variants, including the shareable pairs that zone joins miss."""
    return shareability.compare_pairing_variants(
        timed_trips(taxi_trips(spark, data_dir))
    )


NEAREST_PARTNERS_SQL = f"""{PAIRS_CTE}
SELECT trip_id,
    row_number() OVER (PARTITION BY trip_id ORDER BY pickup_distance, partner_id)::INT partner_rank,
    partner_id, pickup_distance, count(*) OVER (PARTITION BY trip_id) AS n_partners
FROM links QUALIFY partner_rank <= 3
"""


def nearest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's three closest shareable partners."""
    nearest = partners.nearest_partners(timed_trips(taxi_trips(spark, data_dir)))
    return nearest.select(
        "trip_id", "partner_rank", "partner_id", "pickup_distance", "n_partners"
    )


WAIT_FOR_NEXT_SQL = f"""{PAIRS_CTE}
SELECT a.trip_id, a.pickup_zone, b.trip_id AS next_trip_id,
    (epoch_us(b.pickup_ts) - epoch_us(a.pickup_ts)) / 1e6 AS wait_seconds
FROM trips a
    ASOF LEFT JOIN (SELECT pickup_zone, pickup_ts, min(trip_id) trip_id FROM trips GROUP BY 1, 2) b
    ON a.pickup_zone = b.pickup_zone AND a.pickup_ts < b.pickup_ts
WHERE a.pickup_zone IS NOT NULL
"""


def wait_for_next_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's wait time until the next pickup in the same zone."""
    return timeline.wait_for_next_pickup(zoned_trips(taxi_trips(spark, data_dir)))


RADIUS_SWEEP_SQL = f"""{PAIRS_CTE}
SELECT radius, count(trip_id) // 2 AS shareable_pairs,
    count(DISTINCT trip_id) AS trips_with_partner,
    shareable_pairs / (SELECT nullif(count(*), 0) FROM pairs) AS pair_share,
    trips_with_partner / (SELECT nullif(count(*), 0) FROM trips) AS trip_share
FROM (SELECT unnest([25e-4, 5e-3, 1e-2, 2e-2, 4e-2]) AS radius)
    LEFT JOIN (SELECT unnest([trip_id_a, trip_id_b]) AS trip_id, pickup_distance FROM pairs)
    ON pickup_distance < radius
GROUP BY 1
"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shareable pairs and trips with a partner per radius, to tune the label threshold."""
    return shareability.radius_sweep(timed_trips(taxi_trips(spark, data_dir)))


GRID_SCALE_SWEEP_SQL = f"""{PAIRS_CTE}
SELECT grid_scale, count(label) AS kept_pairs, count(*) FILTER (label = 1) AS shareable_pairs,
    shareable_pairs / nullif(kept_pairs, 0) AS shareable_share,
    shareable_pairs / (SELECT nullif(sum(label), 0) FROM pairs) AS recall
FROM (SELECT unnest([25, 50, 100, 200]) AS grid_scale) LEFT JOIN pairs
    ON {zone("a.pickup", scale="grid_scale")} = {zone("b.pickup", scale="grid_scale")}
GROUP BY 1
"""


def grid_scale_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate pair counts and recall across grid cell sizes, to tune the zone key."""
    return shareability.grid_scale_sweep(timed_trips(taxi_trips(spark, data_dir)))


LABEL_BALANCE_SQL = f"""{PAIRS_CTE}, days AS (
    SELECT pickup_date, n_trips, count(label) AS candidate_pairs,
        count(*) FILTER (label = 1) AS shareable_pairs
    FROM (SELECT pickup_date, count(*) AS n_trips FROM trips GROUP BY 1)
        LEFT JOIN pairs USING (pickup_date)
    GROUP BY 1, 2
)
SELECT *, shareable_pairs / nullif(candidate_pairs, 0) AS shareable_share,
    sum(shareable_pairs) OVER week / nullif(sum(candidate_pairs) OVER week, 0) AS week_share
FROM days WINDOW week AS (ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def label_balance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day label balance of candidate pairs, to detect drift."""
    return shareability.label_balance_by_day(timed_trips(taxi_trips(spark, data_dir)))


BUCKET_SHAREABILITY_SQL = f"""{PAIRS_CTE}
SELECT a.distance_bucket AS bucket_a, b.distance_bucket AS bucket_b, count(*) AS candidate_pairs,
    count(*) FILTER (label = 1) AS shareable_pairs, avg(label) AS shareable_share
FROM pairs GROUP BY 1, 2
"""


def shareability_by_distance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of shareable pairs for each combination of distance buckets."""
    return shareability.shareability_by_distance_bucket(
        timed_trips(taxi_trips(spark, data_dir))
    )


ZONE_HOUR_SHAREABILITY_SQL = f"""{PAIRS_CTE}, served AS (
    SELECT trip_id, coalesce(pickup_zone, 'none') AS place, pickup_hour AS clock,
        count(partner_id) AS n
    FROM trips LEFT JOIN links USING (trip_id) GROUP BY ALL
)
SELECT coalesce(place, 'all') AS pickup_zone, coalesce(clock, -1) AS pickup_hour,
    count(*) AS n_trips, count(*) FILTER (n > 0) AS trips_with_partner, avg(n) AS mean_partners
FROM served GROUP BY CUBE (place, clock) HAVING count(*) > 0
"""


def shareability_by_zone_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partner counts by pickup zone and hour of day, with subtotals."""
    return shareability.shareability_by_zone_and_hour(
        timed_trips(taxi_trips(spark, data_dir))
    )


HEAVIEST_KEYS_SQL = f"""{PAIRS_CTE}, heavy AS (
    SELECT pickup_date, pickup_hour, a.pickup_zone, count(*) AS n_pairs
    FROM pairs WHERE a.pickup_zone = b.pickup_zone GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY n_pairs DESC, pickup_date, pickup_hour, pickup_zone)::INT key_rank,
    pickup_date, pickup_hour, pickup_zone, n_trips, n_pairs,
    n_pairs / sum(n_pairs) OVER () AS pair_share
FROM heavy NATURAL JOIN (
    SELECT pickup_date, pickup_hour, pickup_zone, count(*) AS n_trips FROM trips GROUP BY ALL
) QUALIFY key_rank <= 100
"""


def heaviest_pairing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (date, hour, zone) join keys by pair count."""
    return demand.top_skewed_join_keys(zoned_trips(taxi_trips(spark, data_dir)))


TOP_CORRIDORS_SQL = f"""{PAIRS_CTE}, corridors AS (
    SELECT pickup_hour, pickup_zone, {zone("dropoff")} AS dropoff_zone, count(*) AS n_trips,
        coalesce(sum(passenger_count), 0)::BIGINT AS passengers
    FROM trips WHERE pickup_zone != dropoff_zone GROUP BY ALL
)
SELECT pickup_hour, row_number() OVER busiest::INT AS corridor_rank, * EXCLUDE (pickup_hour)
FROM corridors
WINDOW busiest AS (PARTITION BY pickup_hour ORDER BY n_trips DESC, pickup_zone, dropoff_zone)
QUALIFY corridor_rank <= 10
"""


def top_corridors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest zone-to-zone routes per hour of day, as candidates for pooling."""
    return demand.top_corridors_by_hour(zoned_trips(taxi_trips(spark, data_dir)))
