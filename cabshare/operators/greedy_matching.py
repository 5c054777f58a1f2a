"""Greedily match each trip with at most one partner, closest pairs first.

The result equals a sequential scan of all shareable pairs ordered by distance, ``trip_id_a`` and
``trip_id_b``. An hour that fits in one task is matched there. For a larger hour, distributed
iterations remove the pairs that the scan is guaranteed to accept until the remainder fits too.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.columns import (
    HOUR_KEYS,
    PAIR_ID_COLUMNS,
    POSITION_COLUMNS,
    SHARING_RADIUS,
)
from cabshare.functions.numeric import all_finite
from cabshare.kernels.graphs import (
    find_guaranteed_matches,
    match_closest_first,
    match_colocated,
)
from cabshare.kernels.points import Points
from cabshare.operators.grouped import (
    POINT_COLUMNS,
    solve_groups,
    solve_small_hour_groups,
)
from cabshare.operators.joins import Grid
from cabshare.operators.pairs import distance_between, pickup_axes
from cabshare.operators.partners import nearest_partners
from cabshare.operators.skew import lookup, split_by_size, with_row_index
from cabshare.settings import TASK_ROWS
from cabshare.sources.storage import materialize, releases_intermediates

# Number of closest pairs considered per position in each iteration; the rest are deferred.
_CANDIDATES_PER_POSITION = 4

_ENDPOINT_COLUMNS = ("trip_id", *POSITION_COLUMNS)
_POSITION_KEYS = (*HOUR_KEYS, *POSITION_COLUMNS)
_MATCH_COLUMNS = (*PAIR_ID_COLUMNS, *HOUR_KEYS, "pickup_distance")
_KERNEL_OUTPUT_SCHEMA = "trip_id_a bigint, trip_id_b bigint, pickup_distance double"


@releases_intermediates
def greedy_matching(trips: DataFrame, radius: float = SHARING_RADIUS) -> DataFrame:
    """Return the matched pairs with both trip ids, their hour and ``pickup_distance``."""

    def match_hour(points: Points):
        a, b = match_closest_first(points, radius)
        return (
            a,
            points.ids[a],
            points.ids[b],
            points.take(a).distance_to(points.take(b)),
        )

    unmatched = trips.where(all_finite(*POSITION_COLUMNS)).select(
        *HOUR_KEYS, *POINT_COLUMNS
    )
    match_dfs = []
    same_position_done = False
    while True:
        small, large = split_by_size(unmatched, HOUR_KEYS, TASK_ROWS.of(trips))
        match_dfs.append(
            solve_small_hour_groups(
                small, match_hour, _KERNEL_OUTPUT_SCHEMA, passes=HOUR_KEYS
            )
        )
        if large is None:
            return reduce(
                DataFrame.union, (df.select(*_MATCH_COLUMNS) for df in match_dfs)
            )
        if same_position_done:
            matches, large = _match_across_positions(large, radius)
        else:
            matches, same_position_done = _match_same_position(large)
        matches = materialize(matches, "matches")
        match_dfs.append(matches)
        matched_ids = matches.select(
            F.explode(F.array(*PAIR_ID_COLUMNS)).alias("trip_id")
        )
        unmatched = materialize(
            large.join(matched_ids, "trip_id", "left_anti"), "free-trips"
        )


def _match_same_position(trips: DataFrame) -> tuple[DataFrame, bool]:
    """Return matches at distance 0, and whether all such matches have been found."""
    time_counts = trips.groupBy(*_POSITION_KEYS).agg(
        F.count_distinct("pickup_datetime").alias("times")
    )
    matchable = materialize(
        lookup(trips, time_counts.where("times > 1"), _POSITION_KEYS, "inner"), "spots"
    )
    small, large = split_by_size(matchable, _POSITION_KEYS, TASK_ROWS.of(trips))
    batch = small.selectExpr("*", "false AS cut_off", "true AS unbroken")
    if large is not None:
        batch = batch.union(_next_batch_per_position(large).select(*batch.columns))

    def match_position(points: Points, is_cutoff: np.ndarray, in_prefix: np.ndarray):
        a, b = match_colocated(points.time, is_cutoff, in_prefix.sum()).T
        return a, points.ids[a], points.ids[b], np.zeros(len(a))

    flag_columns = ["cut_off", "unbroken"]
    return (
        solve_groups(
            batch,
            _POSITION_KEYS,
            match_position,
            _KERNEL_OUTPUT_SCHEMA,
            HOUR_KEYS,
            flag_columns,
        ),
        large is None,
    )


def _next_batch_per_position(trips: DataFrame) -> DataFrame:
    """Select the next batch at each oversized position: its lowest ids, overall and per time."""
    limit = TASK_ROWS.of(trips)
    time_keys = [*_POSITION_KEYS, "pickup_datetime"]
    ranked = with_row_index(trips, _POSITION_KEYS).withColumn(
        "unbroken", F.col("position") < limit
    )
    ranked = with_row_index(materialize(ranked.drop("position"), "ranked"), time_keys)
    ranked = materialize(
        ranked.selectExpr("*", f"unbroken OR position * times < {limit} AS shown"),
        "ranked",
    )
    first_omitted = (
        ranked.where("NOT shown")
        .groupBy(*time_keys)
        .agg(F.min("position").alias("omitted"))
    )
    return lookup(ranked.where("shown"), first_omitted, time_keys).selectExpr(
        "*", "position + 1 <=> omitted AS cut_off"
    )


def _match_across_positions(
    trips: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Return the matches confirmed in this iteration, and the trips that still have a candidate.

    At this stage all trips at a position have the same pickup time, so the position is represented
    by its lowest trip id (``head``).
    """
    positions = trips.groupBy(*_POSITION_KEYS, "pickup_datetime").agg(
        F.min("trip_id").alias("trip_id"), F.count("*").alias("copies")
    )
    candidates = materialize(
        _top_candidate_pairs(materialize(positions, "spots"), radius), "choices"
    )
    confirmed = _confirm_pairs(candidates).selectExpr(
        "explode(array(a, b)) AS head", "a", "b", "tied"
    )
    position_status = candidates.select(*_POSITION_KEYS, "head").join(
        confirmed, "head", "left"
    )
    matchable = materialize(
        lookup(trips, position_status, _POSITION_KEYS, "inner"), "hopeful"
    )

    # Without a distance tie, the two positions also match their remaining trips in rank order.
    eligible = matchable.where("NOT tied OR (tied AND trip_id = head)")
    matches = (
        with_row_index(eligible, ["head"])
        .groupBy(*HOUR_KEYS, "a", "b", "position")
        .agg(
            *(
                F.expr(f"max(if(head = {s}, {c}, NULL)) AS {c}_{s}")
                for s in "ab"
                for c in _ENDPOINT_COLUMNS
            )
        )
        .dropna(subset=list(PAIR_ID_COLUMNS))
        .select(
            *PAIR_ID_COLUMNS, *HOUR_KEYS, distance_between().alias("pickup_distance")
        )
    )
    return matches, matchable.select(*trips.columns)


def _top_candidate_pairs(positions: DataFrame, radius: float) -> DataFrame:
    """Return the sorted closest ``pairs`` and spatial ``block`` of each position with a partner."""
    grid = Grid(pickup_axes(radius), width=4)
    block_expr = f"struct({', '.join(grid.columns)}, position DIV {TASK_ROWS.of(positions)}) AS block"
    indexed = with_row_index(grid.home(positions), [*HOUR_KEYS, *grid.columns])
    pairs_as_a = nearest_partners(
        positions, _CANDIDATES_PER_POSITION, radius, "later", count=False
    ).selectExpr(
        "trip_id",
        "struct(pickup_distance AS distance, trip_id AS a, partner_id AS b) AS pair",
    )
    pairs_as_b = nearest_partners(
        positions, _CANDIDATES_PER_POSITION, radius, "earlier", count=False
    ).selectExpr(
        "trip_id",
        "struct(pickup_distance AS distance, partner_id AS a, trip_id AS b) AS pair",
    )
    return (
        pairs_as_a.union(pairs_as_b)
        .groupBy("trip_id")
        .agg(
            F.slice(
                F.sort_array(F.collect_list("pair")), 1, _CANDIDATES_PER_POSITION
            ).alias("pairs")
        )
        .join(indexed, "trip_id")
        .selectExpr(*_POSITION_KEYS, "trip_id AS head", "copies", "pairs", block_expr)
    )


def _confirm_pairs(candidates: DataFrame) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that can be confirmed from their own block alone.

    A pair is ``tied`` if the next candidate of either position may be equally close.
    """
    tied_expr = f"place = {_CANDIDATES_PER_POSITION - 1} OR pair.distance <=> get(pairs, place + 1).distance"
    pairs = (
        candidates.selectExpr("*", "posexplode(pairs) AS (place, pair)")
        .selectExpr(
            *HOUR_KEYS,
            "head",
            "copies",
            "block",
            "place",
            "pair.*",
            f"{tied_expr} AS tied",
        )
        .groupBy(*HOUR_KEYS, "distance", "a", "b")
        .agg(
            F.min("block").alias("block"),
            F.bool_or("tied").alias("tied"),
            *(F.expr(f"max(if(head = {s}, place, -1)) AS place_{s}") for s in "ab"),
            *(F.expr(f"bool_or(head = {s} AND copies = 1) AS alone_{s}") for s in "ab"),
        )
    )

    def confirm_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("distance", "a", "b")])
        endpoints, ranks, is_singleton = (
            np.column_stack([block[prefix + side].to_numpy() for side in "ab"])
            for prefix in ("", "place_", "alone_")
        )
        return block.filter(
            find_guaranteed_matches(endpoints, ranks, is_singleton)
        ).select(["a", "b", "tied"])

    return pairs.groupBy(*HOUR_KEYS, "block").applyInArrow(
        confirm_block, "a bigint, b bigint, tied boolean"
    )
