"""Compute a maximum matching per hour: the most rides that can be saved by pairing trips.

A small hour is solved in one task. In a large hour, most trips are pre-matched in parallel and
excluded from the solver (the ``aside`` column), as are the surplus trips of a pickup time that
outnumbers all others. Only a sampled subgraph (skeleton) of each connected component goes to a
task, so task size scales with the component's area rather than its trip count.

Optimality is then verified on all trips with the Tutte-Berge formula: after removing the *barrier*
trips, the *exposed* trips form odd components that must each leave one trip unmatched. If an
excluded trip violates this certificate, a sample of such trips from its cell is added to the
subgraph and the component is solved again.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.functions.numeric import all_finite
from cabshare.kernels.blossom import MaximumMatching
from cabshare.kernels.points import Points
from cabshare.operators.components import CLIQUE_CELL, share_groups, with_clique_cell
from cabshare.operators.grouped import (
    POINT_COLUMNS,
    solve_groups,
    solve_small_hour_groups,
)
from cabshare.operators.partners import count_partners, nearest_partners
from cabshare.operators.skew import salt_from_id, lookup, split_by_size, with_salt
from cabshare.settings import SMALL_GROUP_MAX_TRIPS, TASK_ROWS
from cabshare.sources.storage import materialize, releases_intermediates

_GROUP_KEYS = (*HOUR_KEYS, "group_id")
_CELL_KEYS = (*_GROUP_KEYS, *CLIQUE_CELL)
_TRIP_COLUMNS = (*_CELL_KEYS, *POINT_COLUMNS)
_SAMPLE_GROWTH_FACTOR = 2


@releases_intermediates
def maximum_matching(
    trips: DataFrame, radius: float = SHARING_RADIUS, skeleton_per_cell: int = 12
) -> DataFrame:
    """Return ``n_trips``, ``shared_rides`` and ``cabs_needed`` for every hour that has trips."""

    def solve(points: Points):
        return [0], [MaximumMatching(points, radius).size]

    valid_trips = trips.where(all_finite(*POSITION_COLUMNS)).select(
        *HOUR_KEYS, *POINT_COLUMNS
    )
    small_groups, large_groups = split_by_size(
        valid_trips, HOUR_KEYS, SMALL_GROUP_MAX_TRIPS.of(trips)
    )
    ride_counts = [
        solve_small_hour_groups(small_groups, solve, "rides bigint", passes=HOUR_KEYS)
    ]
    if large_groups is not None:
        ride_counts += _match_on_subgraph(large_groups, radius, skeleton_per_cell)
    return (
        reduce(DataFrame.union, ride_counts)
        .selectExpr(*HOUR_KEYS, "0 AS trips", "rides")
        .union(trips.selectExpr(*HOUR_KEYS, "1", "0"))
        .groupBy(*HOUR_KEYS)
        .agg(F.sum("trips").alias("n_trips"), F.sum("rides").alias("shared_rides"))
        .selectExpr("*", "n_trips - shared_rides AS cabs_needed")
    )


def _match_on_subgraph(
    trips: DataFrame, radius: float, sample_size: int
) -> list[DataFrame]:
    """Return partial ``(hour, rides)`` counts that sum to each hour's maximum matching size."""
    grouped = trips.join(share_groups(trips, radius).where("group_size > 1"), "trip_id")
    prematched = _pair_across_cells(
        _pair_within_cells(with_clique_cell(grouped, radius)), radius
    )
    unsolved = materialize(prematched.selectExpr("*", "true AS aside"), "paired")
    sampled = _sample_per_cell(unsolved, sample_size)
    ride_counts = []
    while True:
        unsolved = unsolved.join(sampled, "couple", "left")
        unsolved = unsolved.withColumn(
            "aside", F.expr("aside AND called IS NULL")
        ).drop("called")
        decomposed = _with_matching_decomposition(
            materialize(unsolved, "skeletons"), radius
        )
        violations = materialize(_find_barrier_violations(decomposed, radius), "leaks")
        # By parity, the certificate still holds if only one odd component has violations.
        unverified = violations.groupBy(*_GROUP_KEYS).agg(
            F.expr("min(odd_group) < max(odd_group) AS leaky")
        )
        unverified = materialize(unverified.where("leaky").drop("leaky"), "unproven")
        verified_by_hour = decomposed.join(
            unverified, list(_GROUP_KEYS), "left_anti"
        ).groupBy(*HOUR_KEYS)
        ride_counts.append(
            materialize(
                verified_by_hour.agg(F.expr("count_if(matched) DIV 2 AS rides")),
                "rides",
            )
        )
        if unverified.isEmpty():
            return ride_counts

        decomposed = decomposed.join(unverified, list(_GROUP_KEYS), "left_semi")
        candidates = decomposed.where("aside AND NOT barrier")
        adjacent_ids = nearest_partners(
            candidates, 1, radius, count=False, among=violations
        ).select("trip_id")
        violating_trips = candidates.join(
            adjacent_ids.union(violations.select("trip_id")), "trip_id", "left_semi"
        )
        sampled = _sample_per_cell(
            materialize(violating_trips, "spoilers"), sample_size
        )
        unsolved = decomposed.select(*_TRIP_COLUMNS, "couple", "paired", "aside")
        sample_size *= _SAMPLE_GROWTH_FACTOR


def _pair_within_cells(trips: DataFrame) -> DataFrame:
    """Pair the earlier half of each clique cell's trips with the later half.

    ``couple`` is the lower trip ID of a pair, or the trip's own ID if it is not ``paired``.
    """
    trips = materialize(trips, "grouped")
    cell_sizes = trips.groupBy(*_CELL_KEYS).agg(F.count("*").alias("cell_size"))
    num_buckets = F.ceil(F.col("cell_size") / TASK_ROWS.of(trips))
    bucket_window = Window.partitionBy(*_CELL_KEYS, "lane")
    pair_window = Window.partitionBy(*_CELL_KEYS, "lane", "slot")
    pair_index = F.row_number().over(
        bucket_window.orderBy("pickup_datetime", "trip_id")
    ) % F.ceil(F.count("*").over(bucket_window) / 2)
    is_paired = F.min("pickup_datetime").over(pair_window) < F.max(
        "pickup_datetime"
    ).over(pair_window)
    pair_id = F.when(is_paired, F.min("trip_id").over(pair_window)).otherwise(
        F.col("trip_id")
    )
    return (
        lookup(trips, cell_sizes, _CELL_KEYS)
        .withColumn("lane", salt_from_id(num_buckets))
        .withColumn("slot", pair_index)
        .select(*_TRIP_COLUMNS, pair_id.alias("couple"), is_paired.alias("paired"))
    )


def _pair_across_cells(trips: DataFrame, radius: float) -> DataFrame:
    """Match the trips left unpaired within their cell, in salted buckets of bounded size."""

    def solve(points: Points):
        mates = MaximumMatching(points, radius).mates()
        indices = np.arange(points.size)
        return (
            indices,
            points.ids[np.where(mates < 0, indices, np.minimum(indices, mates))],
            mates >= 0,
        )

    trips = materialize(trips, "paired-in-cells")
    unpaired = with_salt(
        trips.where("NOT paired"), HOUR_KEYS, SMALL_GROUP_MAX_TRIPS.of(trips)
    )
    rematched = solve_groups(
        unpaired,
        [*HOUR_KEYS, "lane"],
        solve,
        "couple bigint, paired boolean",
        _TRIP_COLUMNS,
    )
    return trips.where("paired").union(rematched)


def _sample_per_cell(trips: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``couple`` IDs of about ``sample_size`` paired and as many unpaired trips per cell."""
    strata_keys = [*_CELL_KEYS, "paired"]
    sampled = lookup(trips, trips.groupBy(*strata_keys).count(), strata_keys)
    sampled = sampled.where(
        f"pmod(xxhash64(couple, {sample_size}), count) < {sample_size}"
    )
    return sampled.selectExpr("couple", "true AS called").distinct()


def _with_matching_decomposition(trips: DataFrame, radius: float) -> DataFrame:
    """Solve each subgraph and add ``matched``, ``barrier``, ``odd_group`` and ``group_partners``.

    An excluded (``aside``) trip is a singleton odd component if it is unpaired, or if a subgraph
    trip with the same cell and pickup time is one. Its mate then belongs to the barrier.
    """

    def solve(points: Points):
        matching = MaximumMatching(points, radius)
        barrier, exposed, base, partner_counts = matching.proof()
        indices = np.arange(points.size)
        return (
            indices,
            matching.mates() >= 0,
            barrier,
            exposed,
            points.ids[base],
            partner_counts,
        )

    result_schema = "matched boolean, barrier boolean, exposed boolean, base bigint, group_partners bigint"
    subgraph = solve_groups(
        trips.where("NOT aside"), _GROUP_KEYS, solve, result_schema, trips.columns
    )
    subgraph = materialize(subgraph, "solved")
    cell_time_keys = [*_CELL_KEYS, "pickup_datetime"]
    surplus_times = (
        subgraph.where("exposed AND group_partners = 0")
        .select(*cell_time_keys)
        .distinct()
    )
    surplus_times = surplus_times.selectExpr("*", "true AS in_surplus")
    can_be_exposed = F.expr("in_surplus IS NOT NULL OR NOT paired")
    exposed_id = F.min(F.when(can_be_exposed, F.col("trip_id"))).over(
        Window.partitionBy("couple")
    )
    excluded = (
        lookup(trips.where("aside"), surplus_times, cell_time_keys)
        .withColumn("base", exposed_id)
        .selectExpr(
            *trips.columns,
            "paired AS matched",
            "nvl(base != trip_id, false) AS barrier",
            "base <=> trip_id AS exposed",
            "base",
            "0L AS group_partners",
        )
    )
    decomposed = subgraph.union(excluded).selectExpr(
        "*", "if(exposed, base, NULL) AS odd_group"
    )
    return materialize(decomposed.drop("exposed", "base"), "roles")


def _find_barrier_violations(decomposed: DataFrame, radius: float) -> DataFrame:
    """Return exposed trips that have a partner outside both the barrier and their odd component."""
    non_barrier = decomposed.where("NOT barrier")
    with_counts = non_barrier.join(
        count_partners(non_barrier, radius), [*HOUR_KEYS, "trip_id"]
    )
    return with_counts.where("odd_group IS NOT NULL AND n_partners > group_partners")
