"""Generate trip pairs. Inputs are feature tables; see ``operators.trips``.

In a pair (a, b), both trips start in the same clock hour and a's ``pickup_datetime`` sorts strictly
before b's, so each pair appears once and trips with equal pickup times are never paired.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import (
    CAB_SEATS,
    HOUR_KEYS,
    PAIR_ID_COLUMNS,
    POSITION_COLUMNS,
    SHARING_RADIUS,
    ZONE_HOUR_KEYS,
)
from cabshare.functions.geo import (
    to_ecef,
    great_circle_meters,
    is_valid_position,
    planar_distance,
)
from cabshare.functions.numeric import all_finite
from cabshare.functions.times import (
    MICROS_PER_SECOND,
    time_bucket_start,
    wall_clock_micros,
)
from cabshare.operators.joins import Axis, proximity_join, ordered_join

_DROPOFF_COLUMNS = ("dropoff_longitude", "dropoff_latitude")


def distance_between(endpoint: str = "pickup") -> Column:
    """Return the distance in degrees between a pair's two pickups or two dropoffs."""
    return planar_distance(
        f"{endpoint}_latitude_a",
        f"{endpoint}_longitude_a",
        f"{endpoint}_latitude_b",
        f"{endpoint}_longitude_b",
    )


def pickup_axes(radius: float) -> list[Axis]:
    """Return the proximity join axes for pickups within ``radius``."""
    return [Axis(column, radius) for column in POSITION_COLUMNS]


def candidate_pairs(
    trips: DataFrame, keys: Sequence[str] = HOUR_KEYS, later: DataFrame | None = None
) -> DataFrame:
    """Return all pairs that match on ``keys``, with their ``pickup_distance``.

    If ``later`` is given, trip b is taken from it.
    """
    pairs = ordered_join(trips, trips if later is None else later, keys)
    return pairs.withColumn("pickup_distance", distance_between())


def pairs_same_hour(trips: DataFrame) -> DataFrame:
    """Return all pairs within each clock hour, regardless of distance."""
    return candidate_pairs(trips, HOUR_KEYS)


def pairs_same_zone(trips: DataFrame) -> DataFrame:
    """Return pairs within each clock hour and zone. Misses nearby trips across a cell boundary."""
    return candidate_pairs(trips, ZONE_HOUR_KEYS)


def label_pairs(pairs: DataFrame, radius: float = SHARING_RADIUS) -> DataFrame:
    """Add ``label``: 1 if the pickups are closer than ``radius``, otherwise 0 (including NaN)."""
    return pairs.withColumn("label", (F.col("pickup_distance") < radius).cast("int"))


def pairs_within_radius(
    trips: DataFrame, radius: float = SHARING_RADIUS, later: DataFrame | None = None
) -> DataFrame:
    """Return exactly the shareable pairs, without comparing distant trips in large hours.

    If ``later`` is given, trip b is taken from it.
    """
    has_position = all_finite(*POSITION_COLUMNS)
    earlier = trips.where(has_position)
    later = earlier if later is None else later.where(has_position)
    return _filter_within_radius(
        proximity_join(earlier, later, HOUR_KEYS, pickup_axes(radius)), radius
    )


def pairs_within_minutes(
    trips: DataFrame, minutes: int = 10, radius: float = SHARING_RADIUS
) -> DataFrame:
    """Return pairs of nearby pickups at most ``minutes`` apart, regardless of clock hour."""
    max_gap_micros = minutes * 60 * MICROS_PER_SECOND
    pickups = trips.where(all_finite(*POSITION_COLUMNS)).select(
        "trip_id",
        *HOUR_KEYS,
        *POSITION_COLUMNS,
        wall_clock_micros("pickup_ts").alias("micros"),
    )
    time_bucket = time_bucket_start("micros", max_gap_micros)
    earlier = pickups.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + max_gap_micros))
    )
    later = pickups.withColumn("slot", time_bucket)
    pairs = proximity_join(
        earlier, later, ["slot"], pickup_axes(radius), order="micros"
    )
    return _filter_within_radius(
        pairs.where(f"micros_b - micros_a <= {max_gap_micros}"), radius
    ).selectExpr(
        *PAIR_ID_COLUMNS,
        f"(micros_b - micros_a) / {MICROS_PER_SECOND} AS gap_seconds",
        "pickup_distance",
        "pickup_date_a = pickup_date_b AND pickup_hour_a = pickup_hour_b AS same_hour",
    )


def pairs_within_meters(trips: DataFrame, meters: float = 500.0) -> DataFrame:
    """Return same-hour pairs whose pickups are less than ``meters`` apart by great-circle distance."""
    ecef_columns = dict(zip("xyz", to_ecef(*POSITION_COLUMNS), strict=True))
    points = trips.where(is_valid_position(*POSITION_COLUMNS)).withColumns(ecef_columns)
    pairs = proximity_join(
        points, points, HOUR_KEYS, [Axis(name, meters) for name in ecef_columns]
    )
    chord = F.sqrt(
        F.expr(" + ".join(f"({n}_a - {n}_b) * ({n}_a - {n}_b)" for n in ecef_columns))
    )
    # The chord is never longer than the arc, so this cheap prefilter skips the arcsine for most pairs.
    return (
        pairs.where(chord < meters)
        .select(
            *PAIR_ID_COLUMNS, *HOUR_KEYS, great_circle_meters(chord).alias("meters")
        )
        .where(F.col("meters") < meters)
    )


def pairs_same_route(
    trips: DataFrame, radius: float = SHARING_RADIUS, seats: int = CAB_SEATS
) -> DataFrame:
    """Return shareable pairs with dropoffs within ``radius`` and passengers that fit in one cab."""
    endpoint_columns = (*POSITION_COLUMNS, *_DROPOFF_COLUMNS)
    eligible = trips.where(all_finite(*endpoint_columns)).where(
        f"passenger_count BETWEEN 1 AND {seats - 1}"
    )
    pairs = proximity_join(
        eligible,
        eligible,
        HOUR_KEYS,
        [Axis(column, radius) for column in endpoint_columns],
    )
    return (
        _filter_within_radius(pairs, radius)
        .select(
            *PAIR_ID_COLUMNS,
            "pickup_distance",
            distance_between("dropoff").alias("dropoff_distance"),
            F.expr("passenger_count_a + passenger_count_b AS passengers"),
        )
        .where((F.col("dropoff_distance") < radius) & (F.col("passengers") <= seats))
    )


def count_candidates(trips: DataFrame, keys: Sequence[str] = HOUR_KEYS) -> DataFrame:
    """Compute ``n_trips``, ``distinct_times`` and ``candidate_pairs`` per key without a join.

    Of the n * n ordered combinations in a group, those with equal pickup times are excluded, and
    half of the remainder have the earlier trip first.
    """
    return (
        trips.groupBy(*keys, "pickup_datetime")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_trips"),
            F.count("*").alias("distinct_times"),
            F.expr("sum(CAST(n AS DECIMAL(19)) * n) AS tied"),
        )
        .selectExpr(
            *keys,
            "n_trips",
            "distinct_times",
            "(CAST(n_trips AS DECIMAL(19)) * n_trips - tied) DIV 2 AS candidate_pairs",
        )
    )


def _filter_within_radius(pairs: DataFrame, radius: float) -> DataFrame:
    with_distance = pairs.withColumn("pickup_distance", distance_between())
    return with_distance.where(F.col("pickup_distance") < radius)
