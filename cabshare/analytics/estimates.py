"""Approximate metrics from sketches and pair samples, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, ZONE_HOUR_KEYS
from cabshare.functions.geo import zone_from_position
from cabshare.functions.numeric import all_finite, is_finite, sum_or_zero
from cabshare.functions.times import month_label
from cabshare.operators.pairs import candidate_pairs, count_candidates, label_pairs
from cabshare.operators.skew import materialize_lookup

PICKUP_QUANTILES = (0.05, 0.1, 0.25, 0.5, 0.75, 0.9)
TRIP_QUANTILES = (0.25, 0.5, 0.75, 0.95)

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Distances cannot overflow for coordinates below this magnitude.
_MAX_SAFE_COORDINATE = 1e150


def sampled_pairs(trips: DataFrame, num_buckets: Column) -> DataFrame:
    """Deterministically sample same-hour pairs, each with probability ``1 / num_buckets``.

    Trips are hashed by id into ``num_buckets`` buckets and paired within each bucket, so the join
    never generates the unsampled pairs.
    """
    bucket = F.pmod(F.xxhash64("trip_id", F.lit("hand")), num_buckets)
    return candidate_pairs(trips.withColumn("hand", bucket), [*HOUR_KEYS, "hand"])


def shareable_pairs_by_month(trips: DataFrame, sample_size: int = 50_000) -> DataFrame:
    """Return exact candidate and estimated shareable pair counts of ``timed_trips`` per month.

    The standard error is at most ``0.5 / sqrt(sample_size)`` of the candidate count. Months with
    few pairs are counted exactly.
    """
    month = month_label("pickup_date").alias("pickup_month")
    monthly_counts = (
        count_candidates(trips)
        .groupBy(month)
        .agg(F.sum("candidate_pairs").alias("candidate_pairs"))
        .where("candidate_pairs > 0")
    )
    monthly_counts = materialize_lookup(monthly_counts)
    num_buckets = F.expr(f"greatest(candidate_pairs DIV {sample_size}, 1)")
    sample = sampled_pairs(
        trips.select("*", month).join(monthly_counts, "pickup_month"), num_buckets
    )
    positive_rates = (
        label_pairs(sample).groupBy(month).agg(F.avg("label").alias("share"))
    )
    return positive_rates.join(monthly_counts, "pickup_month").selectExpr(
        "pickup_month",
        "candidate_pairs",
        "least(bigint(rint(share * candidate_pairs)), candidate_pairs) AS shareable_estimate",
    )


def pickup_distance_quantiles(
    trips: DataFrame,
    quantiles: Sequence[float] = PICKUP_QUANTILES,
    sample_size: int = 200_000,
) -> DataFrame:
    """Estimate quantiles of the finite pickup distances of same-hour pairs, with an exact count."""
    located_trips = trips.where(all_finite(*POSITION_COLUMNS))
    n_pairs = _count_finite_distances(located_trips)
    sample = sampled_pairs(located_trips, F.lit(max(1, n_pairs // sample_size)))
    finite_pairs = sample.where(is_finite("pickup_distance"))
    return _approx_quantiles(finite_pairs, [], "pickup_distance", quantiles).select(
        "quantile", "pickup_distance", F.lit(n_pairs).cast("bigint").alias("n_pairs")
    )


def trip_distance_quantiles(
    trips: DataFrame, quantiles: Sequence[float] = TRIP_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the finite trip distances per hour of day, with exact counts."""
    finite_trips = trips.where(is_finite("trip_distance"))
    return _approx_quantiles(
        finite_trips, ["pickup_hour"], "trip_distance", quantiles
    ).select("pickup_hour", "quantile", "trip_distance", F.col("n").alias("n_trips"))


def approx_distinct_join_keys(trips: DataFrame) -> DataFrame:
    """Estimate distinct zones and zone-hours of ``zoned_trips`` per month and overall ('all')."""
    sketch_keys = {
        "zones": F.col("pickup_zone"),
        "zone_hours": F.xxhash64(*ZONE_HOUR_KEYS),
    }
    monthly = trips.groupBy(month_label("pickup_date").alias("pickup_month")).agg(
        F.count("*").alias("n_trips"),
        *(
            F.hll_sketch_agg(key, _DISTINCT_PRECISION).alias(n)
            for n, key in sketch_keys.items()
        ),
    )
    overall = monthly.select(
        F.lit("all"), sum_or_zero("n_trips"), *map(F.hll_union_agg, sketch_keys)
    )
    return monthly.union(overall).withColumns(
        {n: F.hll_sketch_estimate(n) for n in sketch_keys}
    )


def heavy_hitter_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find zones with at least ``min_share`` of the cleaned ``trips`` via a frequent-items sketch.

    The sketch has a fixed size and an error below ``min_share / 8``, so a threshold of
    ``0.75 * min_share`` keeps every heavy hitter and no zone at or below ``min_share / 2``.
    """
    top_k = int(2 / min_share)
    max_tracked = int(32 / min_share)
    return (
        trips.select(zone_from_position(*POSITION_COLUMNS).alias("zone"))
        .dropna()
        .selectExpr(
            f"approx_top_k(zone, {top_k}, {max_tracked}) AS top",
            "count(*) AS total_trips",
        )
        .selectExpr("inline(top) AS (pickup_zone, trips_estimate)", "total_trips")
        .where(F.col("trips_estimate") >= F.col("total_trips") * (0.75 * min_share))
    )


def _count_finite_distances(trips: DataFrame) -> int:
    n_pairs = count_candidates(trips).agg(sum_or_zero("candidate_pairs")).first()[0]
    may_overflow = F.greatest(*map(F.abs, POSITION_COLUMNS)) > _MAX_SAFE_COORDINATE
    outliers = trips.where(may_overflow)
    if outliers.isEmpty():
        return n_pairs
    outlier_pairs = candidate_pairs(outliers, later=trips).unionByName(
        candidate_pairs(trips.where(~may_overflow), later=outliers)
    )
    return n_pairs - outlier_pairs.where(~is_finite("pickup_distance")).count()


def _approx_quantiles(
    df: DataFrame, group_by: list[str], value_col: str, quantiles: Sequence[float]
) -> DataFrame:
    probabilities = F.lit(list(quantiles))
    values = F.percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY)
    return (
        df.groupBy(*group_by)
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(probabilities, values).alias("found"),
        )
        .select(*group_by, "n", F.explode("found").alias("quantile", value_col))
    )
