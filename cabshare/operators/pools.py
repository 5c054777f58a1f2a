"""Pool mutually shareable trips into cabs, so that no two pools could be merged.

A small hourly group is pooled in one task. A large one is pooled in bounded chunks, which fills
nearly all cabs; the cabs with free seats are then merged across chunks using joins.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import CAB_SEATS, HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.functions.geo import planar_distance
from cabshare.kernels.graphs import assign_cabs
from cabshare.kernels.points import Points
from cabshare.operators.grouped import (
    POINT_COLUMNS,
    solve_groups,
    solve_small_hour_groups,
)
from cabshare.operators.joins import Grid
from cabshare.operators.pairs import pairs_within_radius, pickup_axes
from cabshare.operators.skew import split_by_size, with_salt
from cabshare.sources.storage import materialize, releases_intermediates

_RIDER_COLUMNS = (*HOUR_KEYS, *POINT_COLUMNS, "passenger_count")
_RESULT_COLUMNS = ("trip_id", "passenger_count", "pool_id", "pool_passengers")


@releases_intermediates
def seat_limited_pools(
    trips: DataFrame,
    seats: int = CAB_SEATS,
    radius: float = SHARING_RADIUS,
    queue: int = 4_000,
) -> DataFrame:
    """Return the pool id (its lowest trip id) and passenger total for each trip that fits in a cab.

    Cabs are filled from chunks of at most about ``queue`` trips from the same hour. Many
    assignments are valid; the result depends only on the trips and these arguments, not on any
    session setting.
    """
    riders = trips.where(f"passenger_count BETWEEN 1 AND {seats}").select(
        *_RIDER_COLUMNS
    )
    small_groups, large_groups = split_by_size(riders, HOUR_KEYS, queue)

    def assign_pools(points: Points, passenger_counts: np.ndarray):
        cab = assign_cabs(points, passenger_counts, seats, radius)
        return (
            np.arange(points.size),
            points.ids[cab],
            np.bincount(cab, passenger_counts).astype(int)[cab],
        )

    added_schema = "pool_id bigint, pool_passengers bigint"
    inputs = ["passenger_count"]
    pools = solve_small_hour_groups(
        small_groups, assign_pools, added_schema, ["trip_id", *inputs], inputs
    )
    if large_groups is None:
        return pools
    grid = Grid(pickup_axes(radius), width=4)
    cell_keys = [*HOUR_KEYS, *grid.columns]
    salted = with_salt(grid.home(large_groups), cell_keys, queue)
    local_pools = solve_groups(
        salted, [*cell_keys, "lane"], assign_pools, added_schema, _RIDER_COLUMNS, inputs
    )
    return pools.union(
        _merge_open_pools(materialize(local_pools, "pools"), seats, radius)
    )


def _merge_open_pools(riders: DataFrame, seats: int, radius: float) -> DataFrame:
    edges = materialize(_find_mergeable_pools(riders, seats, radius), "pool-links")
    id_mappings = []
    while not edges.isEmpty():
        merges = materialize(
            _select_disjoint_merges(edges, seed=len(id_mappings)), "pool-merges"
        )
        id_mappings.append(
            merges.where("pool != merged.id").select("pool", "merged.id")
        )
        edges = materialize(_update_links(edges, merges, seats), "pool-links")
    if id_mappings:
        id_lookup = reduce(DataFrame.union, id_mappings).toDF("pool_id", "new_id")
        for _ in range(min(seats - 1, len(id_mappings))):
            riders = riders.join(id_lookup, "pool_id", "left").selectExpr(
                "trip_id", "passenger_count", "coalesce(new_id, pool_id) AS pool_id"
            )
    pool_passengers = F.sum("passenger_count").over(Window.partitionBy("pool_id"))
    return riders.withColumn("pool_passengers", pool_passengers).select(
        *_RESULT_COLUMNS
    )


def _find_mergeable_pools(riders: DataFrame, seats: int, radius: float) -> DataFrame:
    """Return edges ``(a, b)`` between mergeable pools; each endpoint is a struct ``(id, taken)``."""
    rider = F.struct(*POINT_COLUMNS)
    pools = materialize(
        riders.where(f"pool_passengers < {seats}")
        .groupBy(*HOUR_KEYS, "pool_id", F.col("pool_passengers").alias("taken"))
        .agg(F.min(rider).alias("first"), F.collect_list(rider).alias("riders"))
        .select(*HOUR_KEYS, "first.*", "taken", "riders"),
        "open-pools",
    )

    def can_share(left: Column, right: Column) -> Column:
        lon, lat = POSITION_COLUMNS
        within_radius = (
            planar_distance(left[lat], left[lon], right[lat], right[lon]) < radius
        )
        return within_radius & (left.pickup_datetime != right.pickup_datetime)

    # Two pools that are each more than half full never fit together, so they are not compared.
    small_pools = pools.where(f"2 * taken <= {seats}")
    large_pools = pools.where(f"2 * taken > {seats}")
    return (
        pairs_within_radius(small_pools, radius, later=pools)
        .unionByName(pairs_within_radius(large_pools, radius, later=small_pools))
        .where(f"taken_a + taken_b <= {seats}")
        .where(
            F.forall(
                "riders_a", lambda a: F.forall("riders_b", lambda b: can_share(a, b))
            )
        )
        .selectExpr(
            *(
                f"struct(trip_id_{side} AS id, taken_{side} AS taken) AS {side}"
                for side in "ab"
            )
        )
    )


def _select_disjoint_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(pool, merged)`` for the edges that have the lowest hash at both endpoints."""
    return (
        edges.selectExpr(
            "explode(array(a.id, b.id)) AS pool",
            f"struct(xxhash64(a, b, {seed}), a, b) AS link",
        )
        .groupBy("pool")
        .agg(F.min("link").alias("link"))
        .withColumn("votes", F.count("*").over(Window.partitionBy("link")))
        .where("votes = 2")
        .select("pool", "link.a", "link.b")
        .selectExpr(
            "pool",
            "struct(least(a.id, b.id) AS id, a.taken + b.taken AS taken) AS merged",
        )
    )


def _update_links(edges: DataFrame, merges: DataFrame, seats: int) -> DataFrame:
    """Apply ``merges``, keeping an edge if its pools still fit and all their parts were linked."""
    for side in "ab":
        edges = (
            edges.withColumn("pool", F.col(f"{side}.id"))
            .join(merges, "pool", "left")
            .withColumn(side, F.coalesce("merged", side))
            .withColumn(f"parts_{side}", F.expr("if(merged IS NULL, 1, 2)"))
            .drop("pool", "merged")
        )
    return (
        edges.where(f"a.id != b.id AND a.taken + b.taken <= {seats}")
        .selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "parts_a * parts_b AS needed"
        )
        .groupBy("a", "b", "needed")
        .count()
        .where("count = needed")
        .select("a", "b")
    )
