"""Connected components of a generic graph, and of the graph of shareable trip pairs."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.functions.numeric import all_finite
from cabshare.kernels.graphs import component_labels, shareable_edges
from cabshare.kernels.points import Points
from cabshare.operators.grouped import POINT_COLUMNS, solve_small_hour_groups
from cabshare.operators.pairs import pairs_within_radius
from cabshare.operators.partners import partial_partner_counts
from cabshare.operators.skew import lookup, split_by_size
from cabshare.settings import SMALL_GROUP_MAX_TRIPS, TASK_ROWS
from cabshare.sources.storage import materialize, releases_intermediates

CLIQUE_CELL = ("clique_x", "clique_y")


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the bigint edges ``(src, dst)``.

    A component is labelled with one of its node ids and never spans two values of ``keys``. A key
    with few edges is solved in one task. Larger ones are first reduced by random-mate contraction:
    each node flips a coin, and every tails node merges into a heads neighbour, which removes a
    constant fraction of the nodes per iteration.
    """
    limit = TASK_ROWS.of(edges)
    relabelings = []
    for iteration in count():
        small, large = split_by_size(edges, keys, limit)
        labels = small.groupBy(*keys).applyInArrow(
            _label_nodes, "node bigint, component bigint"
        )
        if large is None:
            break
        adjacency = large.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        can_merge = ~_random_coin_flip("node", iteration) & _random_coin_flip(
            "other", iteration
        )
        merges = materialize(
            adjacency.groupBy("node").agg(
                F.coalesce(F.min(F.when(can_merge, F.col("other"))), "node").alias(
                    "component"
                )
            ),
            "merges",
        )
        relabelings.append(labels.union(merges))
        edges = materialize(
            large.join(merges.toDF("src", "x"), "src")
            .join(merges.toDF("dst", "y"), "dst")
            .where("x != y")
            .selectExpr(*keys, "least(x, y) AS src", "greatest(x, y) AS dst")
            .distinct(),
            "edges",
        )
    for relabeling in reversed(relabelings):
        composed = relabeling.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            composed.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return labels


def with_clique_cell(trips: DataFrame, radius: float) -> DataFrame:
    """Add ``CLIQUE_CELL``, a grid cell whose pickups are all within ``radius`` of each other."""
    cell_size = radius * 0.7

    def snap_to_grid(coordinate: str) -> Column:
        # Division loses precision for far out-of-range coordinates, so there only equal values
        # share a cell.
        value = F.col(coordinate)
        return F.when(
            F.abs(value) < cell_size * 2**40, F.floor(value / cell_size) * cell_size
        ).otherwise(value)

    return trips.withColumns(
        dict(zip(CLIQUE_CELL, map(snap_to_grid, POSITION_COLUMNS), strict=True))
    )


@releases_intermediates
def share_groups(trips: DataFrame, radius: float = SHARING_RADIUS) -> DataFrame:
    """Return each trip's ``trip_id``, ``group_id`` (its group's lowest id) and ``group_size``."""
    small, large = split_by_size(
        trips.select(*HOUR_KEYS, *POINT_COLUMNS),
        HOUR_KEYS,
        SMALL_GROUP_MAX_TRIPS.of(trips),
    )

    def label_groups(points: Points):
        labels = component_labels(points.size, *shareable_edges(points, radius))
        return np.arange(points.size), points.ids[labels], np.bincount(labels)[labels]

    groups = solve_small_hour_groups(
        small, label_groups, "group_id bigint, group_size bigint"
    )
    if large is None:
        return groups
    has_position = all_finite(*POSITION_COLUMNS)
    singletons = large.where(~has_position).selectExpr("trip_id", "trip_id", "1L")
    return groups.union(singletons).union(
        _find_dense_components(large.where(has_position), radius)
    )


def _find_dense_components(trips: DataFrame, radius: float) -> DataFrame:
    """Find components using clique cells as nodes instead of individual trips.

    A mixed cell, one with at least two distinct pickup times, is internally connected and becomes
    a single node. In any other ("loose") cell each position is a node, since its trips can only be
    connected through trips outside the cell.
    """
    gridded = with_clique_cell(trips, radius)
    cell_keys = [*HOUR_KEYS, *CLIQUE_CELL]
    position_keys = [*HOUR_KEYS, *POSITION_COLUMNS]
    mixed_cells = (
        gridded.groupBy(*cell_keys)
        .agg(
            F.min("trip_id").alias("node"),
            F.expr("min(pickup_datetime) < max(pickup_datetime) AS mixed"),
        )
        .where("mixed")
        .drop("mixed")
    )
    with_cell_node = materialize(lookup(gridded, mixed_cells, cell_keys), "placed")
    unassigned = with_cell_node.where("node IS NULL").drop("node")
    positions = unassigned.groupBy(*position_keys, "pickup_datetime").agg(
        F.min("trip_id").alias("trip_id")
    )
    positions = materialize(positions, "loose-sites")

    # Partners are counted per mixed cell; all other positions share an unused placeholder class.
    nodes = (
        with_cell_node.where("node IS NOT NULL")
        .selectExpr(*HOUR_KEYS, *POINT_COLUMNS, "node", "string(node) AS cell")
        .union(positions.selectExpr(*HOUR_KEYS, *POINT_COLUMNS, "trip_id", "'loose'"))
    )
    cell_edges = (
        partial_partner_counts(nodes, radii=[radius], carry=["node"], by="cell")
        .selectExpr(
            *HOUR_KEYS, "node AS src", "try_cast(partner_class AS BIGINT) AS dst"
        )
        .where("dst IS NOT NULL")
        .distinct()
    )
    position_edges = pairs_within_radius(positions, radius).select(
        *HOUR_KEYS, "trip_id_a", "trip_id_b"
    )
    components = connected_components(
        materialize(cell_edges.union(position_edges), "edges"), HOUR_KEYS
    )

    position_nodes = positions.selectExpr(*position_keys, "trip_id AS node")
    trip_nodes = with_cell_node.where("node IS NOT NULL").unionByName(
        lookup(unassigned, position_nodes, position_keys)
    )
    labelled = materialize(
        lookup(trip_nodes, components, ["node"]).selectExpr(
            "trip_id", "coalesce(component, trip_id) AS component"
        ),
        "labelled",
    )
    group_stats = labelled.groupBy("component").agg(
        F.min("trip_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled, group_stats, ["component"]).drop("component")


def _random_coin_flip(node_column: str, iteration: int) -> Column:
    return F.xxhash64(node_column, F.lit(iteration)) >= 0


def _label_nodes(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, index = np.unique(endpoints, return_inverse=True)
    labels = component_labels(len(nodes), *index.reshape(endpoints.shape))
    return pa.table({"node": nodes, "component": nodes[labels]})
