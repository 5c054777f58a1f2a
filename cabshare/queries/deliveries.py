"""Incremental table updates for new and redelivered monthly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare import columns
from cabshare.analytics import quality
from cabshare.plans.pair_store import PairStore, pair_counts_by_hour
from cabshare.plans.zone_demand import ZoneDemandTable
from cabshare.queries.sql_parts import (
    FILE_MONTH_SQL,
    INPUT_COLUMNS_SQL,
    MONTHLY_FILE_PATTERN,
    SOURCE_COLUMNS_SQL,
    PAIRS_CTE,
)
from cabshare.sources.month_table import MonthTable
from cabshare.sources.storage import new_scratch_path
from cabshare.sources.tables import read_table, taxi_trips

_STORED_COLUMNS = (*columns.FILE_MONTH_COLUMNS, "delivery_no", *columns.INPUT_COLUMNS)

_ALL_VERSIONS_SQL = f"""(
    SELECT NULL::BIGINT AS delivery_no, file_name, {SOURCE_COLUMNS_SQL} FROM taxi_trips
    UNION ALL SELECT delivery_no, file_name, {SOURCE_COLUMNS_SQL} FROM trip_deliveries
)"""
_IS_FIRST_VERSION = (
    "rank() OVER (PARTITION BY file_name ORDER BY delivery_no NULLS FIRST) = 1"
)
_IS_LAST_VERSION = (
    "rank() OVER (PARTITION BY file_name ORDER BY delivery_no DESC NULLS LAST) = 1"
)

FIRST_MONTH_VERSIONS_SQL = f"""
SELECT {FILE_MONTH_SQL}, delivery_no, {INPUT_COLUMNS_SQL} FROM {_ALL_VERSIONS_SQL}
WHERE regexp_full_match(file_name, {MONTHLY_FILE_PATTERN}) QUALIFY {_IS_FIRST_VERSION}
"""


def ingest_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered months, skipping existing ones, and return the trip table."""
    table = _load_month_table(spark, data_dir)
    table.add_new_months(read_table(spark, data_dir, "trip_deliveries"))
    return table.read().select(*_STORED_COLUMNS)


LAST_MONTH_VERSIONS_SQL = f"""
SELECT {FILE_MONTH_SQL}, delivery_no, {INPUT_COLUMNS_SQL} FROM {_ALL_VERSIONS_SQL}
WHERE regexp_full_match(file_name, {MONTHLY_FILE_PATTERN}) QUALIFY {_IS_LAST_VERSION}
"""


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the delivered months and return the trip table."""
    table = _load_month_table(spark, data_dir)
    table.replace_months(read_table(spark, data_dir, "trip_deliveries"))
    return table.read().select(*_STORED_COLUMNS)


DELIVERY_CHANGES_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_name ORDER BY delivery_no NULLS FIRST) AS step
    FROM {_ALL_VERSIONS_SQL}
), before AS (
    SELECT file_name, step + 1 AS step, {SOURCE_COLUMNS_SQL} FROM numbered
), kept AS (
    FROM before INTERSECT ALL SELECT file_name, step, {SOURCE_COLUMNS_SQL} FROM numbered
)
SELECT delivery_no, file_name, coalesce(n_before, 0) AS rows_before, rows_after,
    coalesce(n_kept, 0) AS unchanged, rows_after - unchanged AS added,
    rows_before - unchanged AS removed
FROM (SELECT delivery_no, file_name, step, count(*) AS rows_after FROM numbered GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT file_name, step, count(*) AS n_before FROM before GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT file_name, step, count(*) AS n_kept FROM kept GROUP BY ALL)
WHERE delivery_no IS NOT NULL
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each delivered file against its previous version."""
    deliveries = read_table(spark, data_dir, "trip_deliveries")
    return quality.diff_deliveries(taxi_trips(spark, data_dir), deliveries)


_SHAREABLE_BY_HOUR_SQL = f"""{PAIRS_CTE}
SELECT pickup_date, pickup_hour, count(*) AS n FROM pairs WHERE label = 1 GROUP BY 1, 2
"""
PAIRS_BEFORE_AND_AFTER_SQL = f"""
WITH final AS (FROM {_ALL_VERSIONS_SQL} QUALIFY {_IS_LAST_VERSION})
SELECT pickup_date, pickup_hour, coalesce(was.n, 0) AS pairs_before, coalesce(now.n, 0) pairs_after
FROM ({_SHAREABLE_BY_HOUR_SQL}) was FULL JOIN (
    WITH taxi_trips AS (SELECT 0 AS trip_id, * FROM final) FROM ({_SHAREABLE_BY_HOUR_SQL})
) now USING (pickup_date, pickup_hour)
"""


def refresh_pairs_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored shareable pairs per hour before and after applying all deliveries."""
    store = PairStore(spark, new_scratch_path(spark, "pair-store"))
    store.update(taxi_trips(spark, data_dir))
    pairs_before = store.pairs(packed=True)
    store.apply_deliveries(read_table(spark, data_dir, "trip_deliveries"))
    return pair_counts_by_hour(pairs_before, store.pairs(packed=True))


ZONE_DEMAND_SQL = f"""{PAIRS_CTE}
SELECT pickup_date, pickup_zone, count(*) AS n_trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers, count(DISTINCT file_name) AS n_files,
    max(file_name) AS last_file
FROM trips WHERE pickup_zone IS NOT NULL GROUP BY 1, 2
"""


def upsert_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily pickups per zone file by file, then retry the last file, which is a no-op."""
    trips = taxi_trips(spark, data_dir)
    table = ZoneDemandTable(spark, new_scratch_path(spark, "zone-demand"))
    merged_files = table.merge(trips)
    table.merge(trips.where(F.col("file_name").isin(merged_files[-1:])))
    return table.read()


def _load_month_table(spark: SparkSession, data_dir: str) -> MonthTable:
    table = MonthTable(spark, new_scratch_path(spark, "trip-table"))
    table.add_new_months(taxi_trips(spark, data_dir))
    return table
