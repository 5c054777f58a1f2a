"""Data quality checks on raw trips and diffs between file deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import POSITION_COLUMNS, SOURCE_COLUMNS
from cabshare.functions.geo import is_null_island, is_valid_position, zone_from_position
from cabshare.functions.numeric import all_finite
from cabshare.functions.times import file_month_columns, parse_time
from cabshare.operators.skew import materialize_lookup, with_row_index
from cabshare.operators.trips import clean_trips, is_clean, timed_trips


def quality_by_file(trips: DataFrame) -> DataFrame:
    """Count, per file, the rows dropped by cleaning and the quality issues that remain."""
    year, month = file_month_columns().values()
    flagged = trips.withColumns(
        {"clean": is_clean(), "pickup_ts": parse_time("pickup_datetime")}
    ).withColumn("pickup_month", F.expr("year(pickup_ts) * 12 + month(pickup_ts)"))
    clean = F.col("clean")
    checks = {
        "n_rows": F.lit(True),
        "null_time": F.expr("pickup_datetime IS NULL OR dropoff_datetime IS NULL"),
        "null_position": F.expr("pickup_longitude IS NULL OR pickup_latitude IS NULL"),
        "clean_trips": clean,
        "unreadable_pickup": F.expr("clean AND pickup_ts IS NULL"),
        "zero_position": clean & is_null_island(*POSITION_COLUMNS),
        "bad_feature": clean & ~all_finite("passenger_count", "trip_distance"),
    }
    return (
        flagged.groupBy("file_name", "pickup_month")
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
        .withColumn("months_ahead", F.col("pickup_month") - (year * 12 + month))
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in checks),
            F.expr("sum(if(months_ahead < 0, clean_trips, 0)) AS earlier_month"),
            F.expr("sum(if(months_ahead > 0, clean_trips, 0)) AS later_month"),
        )
    )


def invalid_reason() -> Column:
    """Return the first validation rule that a raw trip fails, or null if it is valid."""
    pickup = parse_time("pickup_datetime")
    dropoff = parse_time("dropoff_datetime")
    dropoff_before_pickup = dropoff < pickup
    return (
        F.when(~is_clean(), "missing_field")
        .when(dropoff_before_pickup.isNull(), "bad_time")
        .when(dropoff_before_pickup, "time_order")
        .when(
            ~is_valid_position(*POSITION_COLUMNS) | is_null_island(*POSITION_COLUMNS),
            "bad_position",
        )
        .when(
            ~all_finite("trip_distance") | (F.col("trip_distance") < 0), "bad_distance"
        )
        .when(
            F.expr("passenger_count IS NULL OR passenger_count < 1"), "bad_passengers"
        )
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find groups of duplicate records that match on all source columns.

    A row hash narrows the search to a few candidates, and only those are compared on every column.
    """
    hashed = trips.withColumn("fingerprint", F.xxhash64(*SOURCE_COLUMNS))
    duplicate_hashes = materialize_lookup(
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    return (
        hashed.join(duplicate_hashes, "fingerprint", "left_semi")
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min("trip_id").alias("first_trip_id"),
            F.max("trip_id").alias("last_trip_id"),
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("n_files"),
        )
        .where("copies > 1")
        .select("first_trip_id", "last_trip_id", "copies", "n_files", "pickup_datetime")
    )


def head_sample_bias(trips: DataFrame, n_rows: int = 100) -> DataFrame:
    """Compare the hour-of-day distribution of all trips with each file's first ``n_rows`` rows."""
    indexed = with_row_index(trips.select("file_name", "trip_id"), ["file_name"])
    sample_ids = materialize_lookup(
        indexed.where(f"position < {n_rows}").select("trip_id")
    )
    head_sample = trips.join(sample_ids, "trip_id", "left_semi")
    by_hour = (
        timed_trips(trips)
        .selectExpr("pickup_hour", "false AS sampled")
        .union(timed_trips(head_sample).selectExpr("pickup_hour", "true"))
        .groupBy("pickup_hour")
        .agg(
            F.expr("count_if(NOT sampled) AS all_trips"),
            F.expr("count_if(sampled) sample_trips"),
        )
    )

    def share_of_total(count_col: str) -> Column:
        return F.try_divide(count_col, by_hour.agg(F.sum(count_col)).scalar())

    shares = {
        "all_share": share_of_total("all_trips"),
        "sample_share": share_of_total("sample_trips"),
    }
    return by_hour.withColumns(shares)


def rounding_crosswalk(trips: DataFrame) -> DataFrame:
    """Return the distribution of each truncated zone's cleaned trips across floor zones."""
    zones = clean_trips(trips).select(
        zone_from_position(*POSITION_COLUMNS, "trunc").alias("trunc_zone"),
        zone_from_position(*POSITION_COLUMNS, "floor").alias("floor_zone"),
    )
    zone_total = F.sum("n_trips").over(Window.partitionBy("trunc_zone"))
    return (
        zones.groupBy("trunc_zone", "floor_zone")
        .agg(F.count("*").alias("n_trips"))
        .dropna()
        .withColumn("share_of_trunc_zone", F.col("n_trips") / zone_total)
    )


def diff_deliveries(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Diff each delivered file against its previous version, treating rows as a multiset."""
    version_keys = ["file_name", "delivery_no"]
    delivery_window = Window.partitionBy("file_name").orderBy("delivery_no")
    history = deliveries.select(*version_keys).distinct()
    history = history.withColumn(
        "previous_no", F.lag("delivery_no").over(delivery_window)
    )
    history = materialize_lookup(history)

    first_versions = trips.join(history.where("previous_no IS NULL"), "file_name")
    superseded = deliveries.withColumnRenamed("delivery_no", "previous_no").join(
        history, ["file_name", "previous_no"]
    )
    row_keys = [*version_keys, *SOURCE_COLUMNS]
    return (
        deliveries.selectExpr(*row_keys, "true AS delivered")
        .union(first_versions.selectExpr(*row_keys, "false"))
        .union(superseded.selectExpr(*row_keys, "false"))
        .groupBy(*row_keys)
        .agg(
            F.expr("count_if(NOT delivered) AS before"),
            F.expr("count_if(delivered) AS after"),
        )
        .groupBy("delivery_no", "file_name")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(F.least("before", "after")).alias("unchanged"),
        )
        .selectExpr(
            "*", "rows_after - unchanged AS added", "rows_before - unchanged AS removed"
        )
    )
