"""Choose meeting points by k-means clustering of pickup locations.

A single k-means run can converge far from the optimum, and many runs over all pickups are costly.
Restarts therefore run on a compact grid summary, which is rebuilt until its quantisation error is a
small fraction of the cost. The best result is then refined on all pickups.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabshare.columns import POSITION_COLUMNS
from cabshare.kernels.kmeans import fit_kmeans
from cabshare.operators.trips import cached
from cabshare.sources.storage import literal_table

_NUM_RESTARTS = 8
_COARSEST_SCALE = 256
_CELLS_PER_DISTANCE = 8
# The grid is fine enough once the within-cell sum of squares is at most this fraction of the cost.
_MAX_QUANTIZATION_COST_RATIO = 0.05
_CONVERGENCE_TOL_DEGREES = 1e-3

_SCHEMA = (
    "point_id int, longitude double, latitude double, n_trips bigint, cost double, "
    "total_trips bigint"
)


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float


SERVICE_AREA = BoundingBox(west=-74.3, east=-73.6, south=40.4, north=41.1)


def choose_meeting_points(
    trips: DataFrame, k: int = 20, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Return up to ``k`` points, west to east, with pickup counts and sums of squared distances."""
    pickups = trips.select(*POSITION_COLUMNS).toDF("x", "y")
    pickups = pickups.where(
        F.col("x").between(area.west, area.east)
        & F.col("y").between(area.south, area.north)
    )
    points, clusters = _choose_initial_centres(pickups, k, area), {}
    while points:
        points = sorted(points)
        clusters = {
            row.point_id: row for row in _aggregate_by_nearest_point(pickups, points)
        }
        if len(clusters) < len(points):
            farthest = max(cluster.farthest for cluster in clusters.values())
            if farthest.cost > 0:
                empty_cluster_id = min(set(range(len(points))) - set(clusters))
                points[empty_cluster_id] = (farthest.x, farthest.y)
            else:
                points = [points[point_id] for point_id in clusters]
            continue
        means = [
            (clusters[point_id].x, clusters[point_id].y)
            for point_id in range(len(points))
        ]
        if np.abs(np.subtract(means, points)).max() <= _CONVERGENCE_TOL_DEGREES:
            break
        points = means

    total = sum(cluster.n for cluster in clusters.values())
    rows = [
        (i, *point, clusters[i].n, clusters[i].cost, total)
        for i, point in enumerate(points)
    ]
    return literal_table(trips.sparkSession, rows, _SCHEMA)


def _choose_initial_centres(
    pickups: DataFrame, k: int, area: BoundingBox
) -> list[tuple[float, float]]:
    def run_kmeans(key: tuple, cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("x", "ascending"), ("y", "ascending")])
        positions = np.column_stack([cells["x"].to_numpy(), cells["y"].to_numpy()])
        centres, cost = fit_kmeans(
            positions, cells["n"].to_numpy(), k, seed=key[0].as_py()
        )
        return pa.table({"cost": [cost], "centres": [centres.tolist()]})

    cell_size = F.lit(
        max(area.east - area.west, area.north - area.south, 1.0) / _COARSEST_SCALE
    )
    while True:
        summary = (
            pickups.withColumn("side", cell_size)
            .groupBy("side", F.expr("x - pmod(x, side)"), F.expr("y - pmod(y, side)"))
            .agg(
                F.count("*").alias("n"),
                _clamped_mean("x"),
                _clamped_mean("y"),
                F.expr("count(*) * (var_pop(x) + var_pop(y)) AS hidden"),
            )
        )
        with cached(summary.select("x", "y", "n", "hidden")) as cells:
            n_pickups, within_cell_cost = cells.agg(F.sum("n"), F.sum("hidden")).first()
            if not n_pickups:
                return []
            restarts = (
                cells.selectExpr(
                    "x", "y", "n", f"explode(sequence(1, {_NUM_RESTARTS})) AS seed"
                )
                .groupBy("seed")
                .applyInArrow(run_kmeans, "cost double, centres array<array<double>>")
            )
            cost, centres = min(restarts.collect())
        if within_cell_cost <= _MAX_QUANTIZATION_COST_RATIO * cost:
            return [tuple(centre) for centre in centres]
        cell_size = _adaptive_cell_size(
            centres, math.sqrt((cost + within_cell_cost) / n_pickups)
        )


def _adaptive_cell_size(
    centres: Sequence[tuple[float, float]], rms_distance: float
) -> Column:
    """Return a cell size that doubles as the distance to the nearest centre doubles.

    The quantisation error is under 2% of these centres' cost, and the number of cells grows only
    logarithmically with the number of pickups (Har-Peled and Mazumdar, 2004).
    """
    distance = F.greatest(
        F.sqrt(F.array_min(_squared_distances(centres))), F.lit(rms_distance)
    )
    return F.pow(2, F.floor(F.log2(distance / _CELLS_PER_DISTANCE)))


def _squared_distances(points: Sequence[tuple[float, float]]) -> Column:
    exprs = (
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in points
    )
    return F.expr(f"array({', '.join(exprs)})")


def _aggregate_by_nearest_point(
    pickups: DataFrame, points: Sequence[tuple[float, float]]
) -> list[Row]:
    """Assign each pickup to its nearest point and return statistics for each non-empty cluster."""
    return (
        pickups.withColumn("squares", _squared_distances(points))
        .selectExpr("*", "array_min(squares) AS cost")
        .groupBy(F.expr("array_position(squares, cost) - 1 AS point_id"))
        .agg(
            F.count("*").alias("n"),
            _clamped_mean("x"),
            _clamped_mean("y"),
            F.sum("cost").alias("cost"),
            F.max(F.struct("cost", "x", "y")).alias("farthest"),
        )
        .collect()
    )


def _clamped_mean(axis: str) -> Column:
    # Clamp so that the mean of identical values is exact despite floating-point rounding.
    return F.expr(f"least(greatest(avg({axis}), min({axis})), max({axis})) AS {axis}")
