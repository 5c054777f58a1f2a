"""Count and rank each trip's sharing partners without enumerating the pairs of a large hour.

Two trips are partners if they match on the keys, differ in ``pickup_datetime`` and have pickups
closer than the radius. Group sizes are computed first. Small groups are processed whole; large
groups are split into tiles of bounded size, each searched by ``kernels.search``. Plain counts at a
single radius use ``kernels.strips`` for every group that can be sorted in one task. All strategies
are exact and return the same result.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.functions.numeric import all_finite
from cabshare.kernels.points import Points
from cabshare.kernels.search import count_within_radius, knn_within_radius
from cabshare.kernels.strips import count_neighbors, count_pairs
from cabshare.operators.grouped import (
    POINT_COLUMNS,
    TILE,
    Kernel,
    assign_tiles,
    solve_groups,
    solve_small_hour_groups,
)
from cabshare.operators.joins import Grid, add_column_suffix
from cabshare.operators.pairs import distance_between, pickup_axes
from cabshare.operators.pieces import (
    TileChunk,
    partition_into_tiles,
    group_sizes,
    has_few_pairs,
    map_chunks,
)
from cabshare.operators.skew import split_by_size
from cabshare.settings import SMALL_GROUP_MAX_TRIPS, TASK_ROWS

Side = Literal["any", "later", "earlier"]

# Comparison of a trip's pickup time with its partner's, for each side.
_TIME_COMPARATORS = {"any": np.not_equal, "later": np.less, "earlier": np.greater}


def partial_partner_counts(
    trips: DataFrame,
    keys: Sequence[str] = HOUR_KEYS,
    radii: Sequence[float] = (SHARING_RADIUS,),
    later_only: bool = False,
    carry: Sequence[str] = (),
    by: str | None = None,
) -> DataFrame:
    """Return partial partner counts for the caller to aggregate at any level.

    Each row counts the ``partners`` of ``trip_id`` that start after or before it (``is_later``)
    and for which ``radius`` is the smallest of ``radii`` that includes them. With ``later_only``,
    each pair is counted once. If ``by`` names a non-null column, ``partner_class`` holds those
    partners' value for it. ``keys`` and the trip's ``carry`` columns are passed through.
    """
    radii = sorted(radii)
    trip_columns = ["trip_id", *carry]
    with_class = trips.withColumn("class", F.col(by) if by else F.lit(0))
    valid_trips = _select_valid_positions(with_class, keys, [*carry, "class"]).dropna(
        subset=list(keys)
    )
    sizes = group_sizes(valid_trips, keys)
    use_strips = (
        by is None and len(radii) == 1 and not has_few_pairs(valid_trips, keys, sizes)
    )
    small_groups, large_groups = valid_trips, None
    if sizes.largest > (
        limit := (TASK_ROWS if use_strips else SMALL_GROUP_MAX_TRIPS).of(trips)
    ):
        small_groups, large_groups = split_by_size(valid_trips, keys, limit)
        sizes = group_sizes(small_groups, keys)

    if not use_strips and has_few_pairs(small_groups, keys, sizes):
        distance = F.col("distance")
        partial_counts = (
            add_column_suffix(small_groups, keys, "a")
            .hint("merge")
            .join(add_column_suffix(small_groups, keys, "b"), list(keys))
            .withColumn("distance", distance_between())
            .where(distance < radii[-1])
            .where(f"pickup_datetime_a {'<' if later_only else '!='} pickup_datetime_b")
            .select(
                *keys,
                *(F.expr(f"{name}_a AS {name}") for name in trip_columns),
                F.expr("class_b AS partner_class"),
                F.coalesce(
                    *(F.when(distance < radius, radius) for radius in radii)
                ).alias("radius"),
                F.expr("pickup_datetime_a < pickup_datetime_b AS is_later"),
                F.expr("1L AS partners"),
            )
        )
    else:
        result_exprs = [
            "class AS partner_class",
            "0D AS radius",
            "true AS is_later",
            "0L AS partners",
        ]
        # The block kernel counts each pair for both of its trips, so its groups must not be split.
        sizes = sizes if use_strips else sizes._replace(largest=0)
        count_fn = _count_partners_by_strip if use_strips else _count_partners_by_group
        partial_counts = map_chunks(
            partition_into_tiles(small_groups, keys, [*trip_columns, "class"], sizes),
            keys,
            partial(count_fn, [*keys, *trip_columns], radii, later_only),
            small_groups.selectExpr(*keys, *trip_columns, *result_exprs).schema,
        )
    if large_groups is None:
        return partial_counts

    def count_tile(
        probes: Points, candidates: Points, copies: np.ndarray, classes: np.ndarray
    ):
        class_values = np.unique(classes)
        cumulative_counts = [
            [
                count_within_radius(probes, candidates.take(mask), copies[mask], radius)
                for radius in radii
            ]
            for mask in (classes == value for value in class_values)
        ]
        shape = (len(class_values), len(radii), 2, probes.size)
        counts = np.diff(
            np.array(cumulative_counts, np.int64).reshape(shape), axis=1, prepend=0
        )
        class_idx, radius_idx, side_idx, probe_idx = nonzero = np.nonzero(
            counts[:, :, :1] if later_only else counts
        )
        return (
            probe_idx,
            class_values[class_idx],
            np.take(radii, radius_idx),
            side_idx == 0,
            counts[nonzero],
        )

    result_schema = partial_counts.drop(*keys, *trip_columns).schema.toDDL()
    tile_counts = _search_tiles(
        large_groups,
        large_groups,
        keys,
        radii[-1],
        count_tile,
        result_schema,
        [*keys, *trip_columns],
        ["class"],
    )
    return partial_counts.union(tile_counts)


def count_shareable_pairs(
    trips: DataFrame,
    group_by: Sequence[str],
    keys: Sequence[str] = HOUR_KEYS,
    radius: float = SHARING_RADIUS,
) -> DataFrame:
    """Count ``shareable_pairs`` per ``group_by``, which must be a subset of the join ``keys``."""
    partial_counts = partial_partner_counts(trips, keys, [radius], later_only=True)
    return partial_counts.groupBy(*group_by).agg(
        F.sum("partners").alias("shareable_pairs")
    )


def count_pairs_by_zoning(
    trips: DataFrame, zonings: Mapping[str, Column], radius: float = SHARING_RADIUS
) -> DataFrame:
    """Count ``candidate_pairs`` and ``shareable_pairs`` per ``variant``: 'hour' and each zoning.

    A zoning maps each position to a zone or null. Its pairs are a subset of the same-hour pairs,
    so a single shuffle by hour serves all variants.
    """
    zone_columns = {f"zone_{i}": zone for i, zone in enumerate(zonings.values())}
    counts = map_chunks(
        partition_into_tiles(
            trips.withColumns(zone_columns), HOUR_KEYS, list(zone_columns)
        ),
        HOUR_KEYS,
        partial(_count_in_zones, dict(zip(zonings, zone_columns, strict=True)), radius),
        "variant string, candidate_pairs bigint, shareable_pairs bigint",
    )
    return counts.groupBy("variant").sum().toDF(*counts.columns)


def count_partners(trips: DataFrame, radius: float = SHARING_RADIUS) -> DataFrame:
    """Return the hour, ``trip_id`` and ``n_partners`` of every trip that has a partner."""
    partial_counts = partial_partner_counts(trips, radii=[radius])
    return partial_counts.groupBy(*HOUR_KEYS, "trip_id").agg(
        F.sum("partners").alias("n_partners")
    )


def nearest_partners(
    trips: DataFrame,
    k: int = 3,
    radius: float = SHARING_RADIUS,
    side: Side = "any",
    count: bool = True,
    among: DataFrame | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each trip's ``k`` nearest partners on the given ``side`` of its pickup time.

    Ties are broken by the lower trip ID. The output has the hour, ``trip_id``, a 1-based
    ``partner_rank``, ``partner_id``, ``pickup_distance`` and, with ``count``, the total
    ``n_partners`` on both sides. If ``among`` is given, partners are taken from it.

    For incremental updates, ``known`` holds trips that have already been compared with each other.
    They are additional candidates for ``trips``, and get their own rows for any new partners found
    in ``trips``.
    """
    is_incremental = known is not None
    if is_incremental and among is not None:
        raise ValueError("give either among or known, not both")
    time_comparator = _TIME_COMPARATORS[side]

    def search(probes: Points, candidates: Points, copies: np.ndarray):
        probe_idx, rank_idx, *results = knn_within_radius(
            probes, candidates, radius, k, time_comparator
        )
        if count:
            results.append(
                count_within_radius(probes, candidates, copies, radius).sum(axis=0)[
                    probe_idx
                ]
            )
        return probe_idx, rank_idx + 1, *results

    def search_subset(points: Points, is_probe: np.ndarray, is_candidate: np.ndarray):
        probe_idx, *results = search(
            points.take(is_probe),
            points.take(is_candidate),
            np.ones(is_candidate.sum()),
        )
        return np.nonzero(is_probe)[0][probe_idx], *results

    def search_hour(points: Points, is_probe: np.ndarray, is_candidate: np.ndarray):
        results = search_subset(points, is_probe, is_candidate)
        if not is_incremental or is_probe.all():
            return results
        known_results = search_subset(points, ~is_probe, is_probe)
        return [
            np.concatenate(parts) for parts in zip(results, known_results, strict=True)
        ]

    trip_keys = [*HOUR_KEYS, "trip_id"]
    result_schema = "partner_rank int, partner_id bigint, pickup_distance double"
    result_schema += ", n_partners bigint" if count else ""
    role_columns = ["asks", "answers"]
    combined = trips.selectExpr(
        *HOUR_KEYS, *POINT_COLUMNS, "true AS asks", f"{among is None} AS answers"
    )
    if (other_trips := known if is_incremental else among) is not None:
        combined = combined.union(
            other_trips.selectExpr(*HOUR_KEYS, *POINT_COLUMNS, "false", "true")
        )
    # Hours and tiles use the same search, so an hour is only split if it exceeds the tile size.
    small_groups, large_groups = split_by_size(
        _select_valid_positions(combined, HOUR_KEYS, role_columns),
        HOUR_KEYS,
        TASK_ROWS.of(trips),
    )
    nearest = solve_small_hour_groups(
        small_groups, search_hour, result_schema, trip_keys, role_columns
    )
    if large_groups is None:
        return nearest

    probes, candidates = map(large_groups.where, role_columns)
    keys = HOUR_KEYS
    if is_incremental:
        # Known trips probe separate tiles in which only the new trips are candidates.
        probes, keys = large_groups, (*HOUR_KEYS, "asks")
        probe_flags = F.expr("if(asks, array(true, false), array(true))")
        candidates = candidates.withColumn("asks", F.explode(probe_flags))
    per_tile = _search_tiles(
        probes,
        candidates,
        keys,
        radius,
        search,
        result_schema,
        trip_keys,
        ids_per_site=k,
    )
    trip_window = Window.partitionBy(*trip_keys)
    if count:
        tile_total = F.expr("if(partner_rank = 1, n_partners, 0)")
        per_tile = per_tile.withColumn(
            "n_partners", F.sum(tile_total).over(trip_window)
        )
    rank = F.row_number().over(trip_window.orderBy("pickup_distance", "partner_id"))
    return nearest.union(
        per_tile.withColumn("partner_rank", rank).where(f"partner_rank <= {k}")
    )


def _count_partners_by_group(
    passes: Sequence[str],
    radii: Sequence[float],
    later_only: bool,
    pieces: Iterator[TileChunk],
) -> Iterator[Sequence]:
    """Yield ``partial_partner_counts`` columns, computing each distance once for both trips."""
    for chunk in pieces:
        trips = chunk.first
        classes = trips["class"].dictionary_encode(null_encoding="encode")
        class_values = classes.dictionary
        one_hot = (
            classes.indices.to_numpy()[:, None] == np.arange(len(class_values))
        ).astype("float32")
        cumulative_counts = np.zeros((len(radii), 2, len(trips), len(class_values)))
        for a, b, is_pair, distance in chunk.blocks():
            for (later, earlier), radius in zip(cumulative_counts, radii, strict=True):
                adjacency = (is_pair & (distance < radius)).astype("float32")
                later[a] += adjacency @ one_hot[b]
                if not later_only:
                    earlier[b] += adjacency.T @ one_hot[a]
        counts = np.diff(cumulative_counts.astype(np.int64), axis=0, prepend=0)
        radius_idx, side_idx, trip_idx, class_idx = nonzero = np.nonzero(counts)
        passthrough = trips.select(passes).take(trip_idx).columns
        yield [
            *passthrough,
            class_values.take(class_idx),
            np.array(radii, float)[radius_idx],
            side_idx == 0,
            counts[nonzero],
        ]


def _count_partners_by_strip(
    passes: Sequence[str],
    radii: Sequence[float],
    later_only: bool,
    pieces: Iterator[TileChunk],
) -> Iterator[Sequence]:
    """Yield ``partial_partner_counts`` columns for a single radius and class."""
    (radius,) = radii
    for chunk in pieces:
        counts = count_neighbors(chunk.crowd(), radius, later_only)
        side_idx, trip_idx = nonzero = np.nonzero(counts)
        passthrough = chunk.rows.select([*passes, "class"]).take(trip_idx).columns
        yield [
            *passthrough,
            np.full(len(trip_idx), radius, float),
            side_idx == 0,
            counts[nonzero],
        ]


def _count_in_zones(
    columns: Mapping[str, str], radius: float, pieces: Iterator[TileChunk]
) -> Iterator[Sequence]:
    for chunk in pieces:
        hourly_points = chunk.crowd()
        zoned_points = []
        for column in columns.values():
            zone_ids = (
                chunk.rows[column].dictionary_encode().indices.fill_null(-1).to_numpy()
            )
            _, group_ids = np.unique((chunk.tile << 32) + zone_ids, return_inverse=True)
            zoned_points.append(
                hourly_points.where(zone_ids >= 0)._replace(group=group_ids)
            )
        yield [
            ["hour", *columns],
            [(chunk.stop - chunk.start).sum(), *map(count_pairs, zoned_points)],
            [
                count_neighbors(points, radius, later_only=True).sum()
                for points in (hourly_points, *zoned_points)
            ],
        ]


def _select_valid_positions(
    trips: DataFrame, keys: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    columns = dict.fromkeys([*keys, *POINT_COLUMNS, *extra_columns])
    return trips.where(all_finite(*POSITION_COLUMNS)).select(*columns)


def _search_tiles(
    probes: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    radius: float,
    search: Kernel,
    result_schema: str,
    passes: Sequence[str],
    inputs: Sequence[str] = (),
    ids_per_site: int = 1,
) -> DataFrame:
    """Like ``solve_groups``, but call ``search(probes, candidates, copies, *inputs)`` on each tile.

    A probe is replicated to every grid cell within its radius; a partner is a candidate only in
    its own cell. Candidates that differ only by ID form a site and are deduplicated to the
    ``ids_per_site`` lowest IDs. The lowest ID holds the site's total count in ``copies``.
    """
    site_keys = [*keys, *POSITION_COLUMNS, "pickup_datetime", *inputs]
    candidates = partners.groupBy(*site_keys).agg(F.min("trip_id"), F.count("*"))
    candidates = candidates.toDF(*site_keys, "trip_id", "copies")
    if ids_per_site > 1:
        rank = F.row_number().over(Window.partitionBy(*site_keys).orderBy("trip_id"))
        duplicates = partners.withColumn("rank", rank).where(
            f"rank > 1 AND rank <= {ids_per_site}"
        )
        candidates = candidates.union(duplicates.selectExpr(*site_keys, "trip_id", "0"))

    grid = Grid(pickup_axes(radius), width=4)
    cell_keys = [*keys, *grid.columns]
    tiles = assign_tiles(grid.reached(probes), grid.home(candidates), cell_keys)

    def solve(points: Points, is_probe: np.ndarray, *values: np.ndarray):
        candidate_values = (column[~is_probe] for column in values)
        probe_idx, *columns = search(
            points.take(is_probe), points.take(~is_probe), *candidate_values
        )
        return np.nonzero(is_probe)[0][probe_idx], *columns

    return solve_groups(
        tiles,
        [*cell_keys, *TILE],
        solve,
        result_schema,
        passes,
        ["is_probe", "copies", *inputs],
    )
