"""Queries for trip grouping, matching and pooling, pickup hotspots and meeting points."""

from pyspark.sql import DataFrame, SparkSession

from cabshare.analytics import demand, savings
from cabshare.models.meeting_points import choose_meeting_points
from cabshare.operators import components, pools
from cabshare.operators.greedy_matching import greedy_matching
from cabshare.operators.maximum_matching import maximum_matching
from cabshare.operators.trips import clean_trips, timed_trips
from cabshare.queries.sql_parts import PAIRS_CTE, cell
from cabshare.sources.tables import taxi_trips

SHARE_GROUPS_SQL = f"""{PAIRS_CTE}, reachable(trip_id, origin) AS (
    SELECT trip_id, trip_id FROM trips
    UNION
    SELECT partner_id, origin FROM reachable JOIN links USING (trip_id) WHERE origin < partner_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT trip_id, min(origin) AS group_id FROM reachable GROUP BY 1)
"""


def share_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips into the connected components of the shareable-pair graph."""
    return components.share_groups(timed_trips(taxi_trips(spark, data_dir)))


def greedy_ride_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match each trip with at most one partner, closest pairs first."""
    return greedy_matching(timed_trips(taxi_trips(spark, data_dir)))


def sharing_savings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the miles and fares that greedy matching would save per day."""
    trips = timed_trips(taxi_trips(spark, data_dir))
    return savings.savings_by_day(trips, greedy_matching(trips))


def maximum_ride_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of rides that pairwise sharing could save per clock hour."""
    return maximum_matching(timed_trips(taxi_trips(spark, data_dir)))


def seat_limited_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool mutually shareable trips into four-seat cabs."""
    return pools.seat_limited_pools(timed_trips(taxi_trips(spark, data_dir)))


HOTSPOTS_SQL = f"""{PAIRS_CTE}, dense AS (
    SELECT {cell("pickup_longitude", scale=500)} AS cell_x,
        {cell("pickup_latitude", scale=500)} AS cell_y, count(*) AS n_trips
    FROM clean
    WHERE abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
        AND (pickup_longitude != 0 OR pickup_latitude != 0)
    GROUP BY 1, 2 QUALIFY n_trips >= 3 AND n_trips * 1000 >= sum(n_trips) OVER ()
), reachable(cell_x, cell_y, x, y, n) AS (
    SELECT cell_x, cell_y, cell_x, cell_y, n_trips FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y, d.n_trips
    FROM reachable r JOIN dense d ON abs(r.x - d.cell_x) <= 1 AND abs(r.y - d.cell_y) <= 1
)
SELECT cell_x, cell_y, n_trips, min([x, y])[1] AS hotspot_x, min([x, y])[2] AS hotspot_y,
    sum(n)::BIGINT AS hotspot_trips
FROM dense JOIN reachable USING (cell_x, cell_y) GROUP BY 1, 2, 3
"""


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-density pickup cells into candidate sites for shared-ride stands."""
    return demand.pickup_hotspots(clean_trips(taxi_trips(spark, data_dir)))


def meeting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 meeting points that minimize the distance to pickup locations."""
    return choose_meeting_points(clean_trips(taxi_trips(spark, data_dir)))
