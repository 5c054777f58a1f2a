"""Shareable pair counts for different join keys and radii.

Inputs are ``timed_trips``. Candidate pairs are counted from group sizes and shareable pairs by
``operators.partners``, so none of these reports materializes the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS
from cabshare.functions.geo import zone_from_position
from cabshare.functions.numeric import sum_or_zero
from cabshare.operators.pairs import count_candidates
from cabshare.operators.partners import (
    count_pairs_by_zoning,
    count_shareable_pairs,
    partial_partner_counts,
)
from cabshare.operators.timeline import counts_after

SWEEP_RADII = (0.0025, 0.005, 0.01, 0.02, 0.04)
SWEEP_SCALES = (25, 50, 100, 200)
DISTANCE_BUCKETS = ("short", "medium", "long", "unknown")

_TOTAL_COLUMNS = ("n_trips", "candidate_pairs", "shareable_pairs")


def pair_totals(
    trips: DataFrame, group_by: Sequence[str] = (), join_keys: Sequence[str] = HOUR_KEYS
) -> DataFrame:
    """Count trips, candidate pairs and shareable pairs for a self-join on ``join_keys``."""
    shareable = count_shareable_pairs(trips, group_by, join_keys)
    return _merge_totals(
        [count_candidates(trips, join_keys), shareable], group_by, _TOTAL_COLUMNS
    )


def label_counts(trips: DataFrame) -> DataFrame:
    """Count same-hour pairs per ``label``, omitting labels with no pairs."""
    unpivot_sql = "stack(2, 0, candidate_pairs - shareable_pairs, 1, shareable_pairs)"
    return (
        pair_totals(trips)
        .selectExpr(f"{unpivot_sql} AS (label, n_pairs)")
        .where("n_pairs > 0")
    )


def compare_pairing_variants(trips: DataFrame) -> DataFrame:
    """Compare pair counts and recall for the hour join key and the two zone join keys."""
    zones = {
        f"zone_{rounding}": zone_from_position(*POSITION_COLUMNS, rounding)
        for rounding in ("floor", "trunc")
    }
    return _totals_by_variant(trips, zones).selectExpr(
        "variant",
        "candidate_pairs",
        "shareable_pairs",
        "all_shareable - shareable_pairs AS lost_pairs",
        "try_divide(shareable_pairs, all_shareable) AS recall",
    )


def grid_scale_sweep(
    trips: DataFrame, scales: Sequence[int] = SWEEP_SCALES
) -> DataFrame:
    """Return pair counts and recall when pairing within grid cells at each of ``scales``."""
    zones = {
        str(scale): zone_from_position(*POSITION_COLUMNS, scale=scale)
        for scale in scales
    }
    return (
        _totals_by_variant(trips, zones)
        .where("variant != 'hour'")
        .selectExpr(
            "try_cast(variant AS INT) AS grid_scale",
            "candidate_pairs AS kept_pairs",
            "shareable_pairs",
            "try_divide(shareable_pairs, candidate_pairs) AS shareable_share",
            "try_divide(shareable_pairs, all_shareable) AS recall",
        )
    )


def radius_sweep(trips: DataFrame, radii: Sequence[float] = SWEEP_RADII) -> DataFrame:
    """Count shareable pairs and trips with a partner per radius, searching once at the largest."""
    radius_cols = {f"within_{index}": radius for index, radius in enumerate(radii)}
    per_trip = (
        partial_partner_counts(trips, radii=radii)
        .groupBy(*HOUR_KEYS, "trip_id")
        .agg(
            *(
                F.expr(f"sum(if(radius <= {r!r}D, partners, 0)) AS {n}")
                for n, r in radius_cols.items()
            )
        )
        .selectExpr("*", *(f"int({name} > 0) AS any_{name}" for name in radius_cols))
    )
    measures = [
        "n_trips",
        "candidate_pairs",
        *radius_cols,
        *(f"any_{name}" for name in radius_cols),
    ]
    stack_args = ", ".join(
        f"{r!r}D, {name} DIV 2, any_{name}" for name, r in radius_cols.items()
    )
    return (
        _merge_totals([count_candidates(trips), per_trip], (), measures)
        .selectExpr(
            "*",
            f"stack({len(radii)}, {stack_args}) AS (radius, shareable_pairs, trips_with_partner)",
        )
        .selectExpr(
            "radius",
            "shareable_pairs",
            "trips_with_partner",
            "try_divide(shareable_pairs, candidate_pairs) AS pair_share",
            "try_divide(trips_with_partner, n_trips) AS trip_share",
        )
    )


def label_balance_by_day(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the fraction of shareable pairs per day and over the trailing ``window_days`` days."""
    return (
        pair_totals(trips, ["pickup_date"])
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(F.date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            *(
                F.expr(f"max(if(age = 0, {name}, NULL)) AS {name}")
                for name in _TOTAL_COLUMNS
            ),
            F.try_divide(F.sum("shareable_pairs"), F.sum("candidate_pairs")).alias(
                "week_share"
            ),
        )
        .where("n_trips IS NOT NULL")
        .selectExpr(
            "pickup_date",
            *_TOTAL_COLUMNS,
            "try_divide(shareable_pairs, candidate_pairs) AS shareable_share",
            "week_share",
        )
    )


def shareability_by_distance_bucket(trips: DataFrame) -> DataFrame:
    """Count candidate and shareable pairs for each ordered combination of distance buckets."""
    bucket = F.col("distance_bucket")
    bucket_pairs = [(a, b) for a in DISTANCE_BUCKETS for b in DISTANCE_BUCKETS]
    stack_args = ", ".join(f"'{a}', '{b}', {a}_{b}" for a, b in bucket_pairs)
    candidates = (
        counts_after(trips, {name: bucket == name for name in DISTANCE_BUCKETS})
        .selectExpr(*(f"sum(`{a}` * later_{b}) AS {a}_{b}" for a, b in bucket_pairs))
        .selectExpr(
            f"stack({len(bucket_pairs)}, {stack_args}) AS (bucket_a, bucket_b, candidate_pairs)"
        )
    )
    shareable = partial_partner_counts(
        trips, later_only=True, carry=["distance_bucket"], by="distance_bucket"
    ).selectExpr(
        "distance_bucket AS bucket_a",
        "partner_class AS bucket_b",
        "partners AS shareable_pairs",
    )
    return (
        _merge_totals(
            [candidates, shareable], ["bucket_a", "bucket_b"], _TOTAL_COLUMNS[1:]
        )
        .where("candidate_pairs > 0")
        .selectExpr("*", "shareable_pairs / candidate_pairs AS shareable_share")
    )


def shareability_by_zone_and_hour(trips: DataFrame) -> DataFrame:
    """Count trips with a partner by zone and hour of day; totals use zone 'all' and hour -1."""
    trips = trips.fillna("none", ["pickup_zone"])
    dimensions = ["pickup_zone", "pickup_hour"]
    trips_with_partner = (
        partial_partner_counts(trips, carry=["pickup_zone"])
        .groupBy(*HOUR_KEYS, "trip_id", "pickup_zone")
        .agg(F.sum("partners").alias("partners"))
        .selectExpr(*dimensions, "partners", "1 AS served")
    )
    all_trips = trips.selectExpr(*dimensions, "1 AS trips")
    return (
        _merge_totals(
            [all_trips, trips_with_partner], dimensions, ["trips", "served", "partners"]
        )
        .cube(*dimensions)
        .agg(
            F.sum("trips").alias("n_trips"),
            F.sum("served").alias("trips_with_partner"),
            F.expr("sum(partners) / sum(trips) AS mean_partners"),
        )
        .fillna({"pickup_zone": "all", "pickup_hour": -1})
    )


def _totals_by_variant(trips: DataFrame, zones: dict[str, Column]) -> DataFrame:
    """Return pair totals for 'hour' and each named zone key, plus ``all_shareable``."""
    totals_sql = (
        "map_from_entries(collect_list((variant, (candidate_pairs, shareable_pairs))))"
    )
    return (
        count_pairs_by_zoning(trips, zones)
        .selectExpr(f"{totals_sql} AS found")
        .select(F.explode(F.lit(["hour", *zones])).alias("variant"), "found")
        .selectExpr(
            "variant",
            "zeroifnull(found[variant].candidate_pairs) AS candidate_pairs",
            "zeroifnull(found[variant].shareable_pairs) AS shareable_pairs",
            "zeroifnull(found['hour'].shareable_pairs) AS all_shareable",
        )
    )


def _merge_totals(
    dfs: list[DataFrame], group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Union two DataFrames and sum ``measures`` per group, treating missing measures as 0."""
    first, second = dfs
    combined = first.unionByName(second, allowMissingColumns=True)
    return combined.groupBy(*group_by).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
