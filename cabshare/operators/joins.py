"""The ordered join and the proximity join, which generate all trip pairs.

Both match rows ``a`` of ``earlier`` with rows ``b`` of ``later`` that have equal keys and a
strictly greater ``order``. Both sides need a ``trip_id``. In the result the join keys keep their
names and all other columns are suffixed with ``_a`` or ``_b``.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.operators.skew import (
    materialize_lookup_or_none,
    salt_from_id,
    estimate_num_partitions,
    num_partitions_for_count,
    sampling_stride,
    sample_by_stride,
)
from cabshare.operators.trips import cached
from cabshare.settings import TILE_ROWS
from cabshare.sources.storage import materialize

_SALT_COLUMNS = ("lane_a", "lane_b")

# Tiles vary in cost, so each core gets several tasks, provided each has this many comparisons.
_TASKS_PER_CORE = 8
_COMPARISONS_PER_TASK = 4_000_000

# Cell indexes are clamped to this range, where their rounding error is far below the tolerance.
_MAX_CELL_INDEX = 2.0**26
_TOLERANCE = 1e-6


class Axis(NamedTuple):
    """A column whose values differ by at most ``reach`` within any qualifying pair."""

    column: str
    reach: float


class _TiledJoin(NamedTuple):
    """Both sides of a join, its join keys, and its number of tasks (None lets Spark choose)."""

    earlier: DataFrame
    later: DataFrame
    keys: Sequence[str]
    tasks: int | None

    def pairs(self, order: str) -> DataFrame:
        sides = self.earlier, self.later
        if self.tasks:
            sides = (side.repartition(self.tasks, *self.keys) for side in sides)
        return merge_join(*sides, self.keys, order).drop(*_SALT_COLUMNS)


class Grid:
    """A grid whose cell size along each axis is ``width`` times that axis's ``reach``."""

    def __init__(self, axes: Sequence[Axis], width: float):
        if any(axis.reach <= 0 for axis in axes):
            raise ValueError("the search distance must be positive")
        self._margin = 1 / width + _TOLERANCE
        self._positions = {
            f"cell_{index}": _clamp_to_cell_range(
                F.col(axis.column) / (axis.reach * width)
            )
            for index, axis in enumerate(axes)
        }
        self.columns = tuple(self._positions)

    def home(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Add the cell that contains each row. Rows that fail ``where`` are assigned to cell 0."""
        return rows.withColumns(
            {
                name: _cell_or_zero(where, F.floor(position))
                for name, position in self._positions.items()
            }
        )

    def reached(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Replicate each row to every cell within its search distance."""
        for name, position in self._positions.items():
            first_cell = _cell_or_zero(where, F.floor(position - self._margin))
            last_cell = _cell_or_zero(where, F.floor(position + self._margin))
            rows = rows.withColumn(name, F.explode(F.sequence(first_cell, last_cell)))
        return rows


def add_column_suffix(rows: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Append ``_<side>`` to the name of every non-key column."""
    return rows.toDF(
        *(name if name in keys else f"{name}_{side}" for name in rows.columns)
    )


def ordered_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    order: str = "pickup_datetime",
    either_way: Column | None = None,
) -> DataFrame:
    """Return every ordered pair within each group.

    Large groups are salted on both sides, and each pair of salt buckets (a tile) gets its own
    join key, which distributes the work of a skewed group across the cluster.

    Pairs that satisfy ``either_way`` may also take a from ``later`` and b from ``earlier``.
    Both sides must then have the same columns, and one shuffle serves both directions.
    """
    tiled_join = _build_tiled_join(earlier, later, keys, order)
    if either_way is None:
        return tiled_join.pairs(order)
    # Repartition before the two joins so each side is shuffled once and reused by both.
    left, right = (
        side.repartition(*tiled_join.keys)
        for side in (tiled_join.earlier, tiled_join.later)
    )
    forward = tiled_join._replace(earlier=left, later=right).pairs(order)
    backward = tiled_join._replace(earlier=right, later=left).pairs(order)
    return forward.unionByName(backward.where(either_way))


@contextmanager
def cached_self_join(
    rows: DataFrame, keys: Sequence[str], order: str = "pickup_datetime"
) -> Iterator[DataFrame]:
    """Yield the ``ordered_join`` of ``rows`` with itself, for multiple passes over the pairs.

    The join inputs are cached partitioned and sorted, so each pass recomputes the pairs in one
    stage. This is cheaper than caching the pairs, which far outnumber the input rows.
    """
    earlier, later, keys, _ = _build_tiled_join(rows, rows, keys, order)
    n_partitions = estimate_num_partitions(earlier)

    def cache_sorted(side: DataFrame):
        return cached(side.repartition(n_partitions, *keys).sortWithinPartitions(*keys))

    with ExitStack() as stack:
        left = stack.enter_context(cache_sorted(earlier))
        right = left if later is earlier else stack.enter_context(cache_sorted(later))
        yield merge_join(left, right, keys, order).drop(*_SALT_COLUMNS)


def proximity_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    axes: Sequence[Axis],
    order: str = "pickup_datetime",
) -> DataFrame:
    """Return distinct ordered candidate pairs, including all those within ``reach`` on every axis.

    The caller must apply its exact distance filter. Large groups only join trips in nearby grid
    cells; for small groups, comparing all trips is cheaper than replicating them to several cells.
    """
    sizes = _estimate_group_sizes(earlier, later, keys)
    large_groups, n_tasks = _plan_workload(
        sizes.selectExpr("*", "double(rows_a) * rows_b AS comparisons")
    )
    if large_groups is None:
        return _TiledJoin(earlier, later, keys, n_tasks).pairs(order)
    skewed_keys = materialize_lookup_or_none(
        large_groups.selectExpr(*keys, "true AS busy")
    )
    # A trip is replicated to (1 + 2 / width) ** len(axes) cells, so more axes need wider cells.
    grid = Grid(axes, width=2 if len(axes) <= 2 else 4)
    earlier = grid.reached(
        earlier.join(skewed_keys, list(keys), "left"), F.col("busy")
    ).drop("busy")
    later = grid.home(later.join(skewed_keys, list(keys), "left"), F.col("busy")).drop(
        "busy"
    )
    return ordered_join(earlier, later, (*keys, *grid.columns), order).drop(
        *grid.columns
    )


def merge_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    order: str = "pickup_datetime",
) -> DataFrame:
    """Return ordered pairs with an unsalted sort-merge join, for groups known to be small."""
    # The output is far larger than the input, so a broadcast join would leave all the work to the
    # few tasks that scan the files.
    return (
        add_column_suffix(earlier, keys, "a")
        .hint("merge")
        .join(add_column_suffix(later, keys, "b"), list(keys))
        .where(f"{order}_a < {order}_b")
    )


def _build_tiled_join(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], order: str
) -> _TiledJoin:
    large_groups, n_tasks = _plan_workload(_plan_tiles(earlier, later, keys, order))
    if large_groups is None:
        return _TiledJoin(earlier, later, keys, n_tasks)
    tile_plan = materialize_lookup_or_none(large_groups)
    return _TiledJoin(
        _salt_and_replicate(earlier, tile_plan, keys, order, "a", "b"),
        _salt_and_replicate(later, tile_plan, keys, order, "b", "a"),
        (*keys, *_SALT_COLUMNS),
        n_tasks,
    )


def _plan_workload(group_sizes: DataFrame) -> tuple[DataFrame | None, int | None]:
    """Return the groups larger than a tile (or None), and the task count for the whole join.

    ``group_sizes`` holds estimates of ``rows_a``, ``rows_b`` and the ``comparisons`` between them.
    Adaptive query execution coalesces partitions by join input size, which can put the pairs of
    many tiles in one task. The task count is therefore left to it only when comparisons are few.
    """
    limit = TILE_ROWS.of(group_sizes)
    group_sizes = materialize(group_sizes, "group-sizes")
    is_large = f"greatest(rows_a, rows_b) > {limit}"
    n_large, n_rows, n_comparisons = group_sizes.selectExpr(
        f"count_if({is_large})",
        "zeroifnull(sum(rows_a + rows_b))",
        "zeroifnull(sum(comparisons))",
    ).first()
    large_groups = (
        group_sizes.where(is_large).drop("rows_a", "rows_b", "comparisons")
        if n_large
        else None
    )
    if n_comparisons < 2 * _COMPARISONS_PER_TASK:
        return large_groups, None
    spark = group_sizes.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_compute_tasks = min(
        _TASKS_PER_CORE * n_cores, int(n_comparisons / _COMPARISONS_PER_TASK)
    )
    n_tiled_rows = n_rows + int(2 * n_comparisons / limit)
    return large_groups, max(
        n_compute_tasks, num_partitions_for_count(spark, n_tiled_rows)
    )


def _estimate_group_sizes(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate ``rows_a`` and ``rows_b`` per key. Errors can skew tasks but never drop pairs."""
    stride = sampling_stride(TILE_ROWS.of(earlier))

    def sample_with_weights(rows: DataFrame, weight_a: int, weight_b: int) -> DataFrame:
        return sample_by_stride(rows, stride).selectExpr(
            *keys, f"{weight_a} AS rows_a", f"{weight_b} AS rows_b"
        )

    if earlier is later:
        sampled = sample_with_weights(earlier, stride, stride)
    else:
        sampled = sample_with_weights(earlier, stride, 0).union(
            sample_with_weights(later, 0, stride)
        )
    return (
        sampled.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(F.sum("rows_a").alias("rows_a"), F.sum("rows_b").alias("rows_b"))
    )


def _plan_tiles(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return each group's estimated size and salt bucket counts.

    Rows with the same ``order`` never pair. A group's most frequent value, its hot value
    (``pile``), gets dedicated buckets that are not joined with each other, so a record duplicated
    a million times only costs as much as the pairs it actually produces.
    """
    limit = TILE_ROWS.of(earlier)
    hot_value_expr = (
        f"struct(double(rows_a) * rows_b, {order} AS value, rows_a, rows_b)"
    )

    def bucket_count_expr(rows: str, alias: str) -> str:
        return f"greatest(1, ceil(({rows}) / {limit})) AS {alias}"

    return (
        _estimate_group_sizes(earlier, later, (*keys, order))
        .groupBy(*keys)
        .agg(
            F.sum("rows_a").alias("rows_a"),
            F.sum("rows_b").alias("rows_b"),
            F.expr(f"max({hot_value_expr}) AS pile"),
        )
        .selectExpr(
            *keys,
            "rows_a",
            "rows_b",
            "double(rows_a) * rows_b - double(pile.rows_a) * pile.rows_b AS comparisons",
            "pile.value AS pile_value",
            *(
                bucket_count_expr(f"pile.rows_{side}", f"pile_lanes_{side}")
                for side in "ab"
            ),
            *(
                bucket_count_expr(f"rows_{side} - pile.rows_{side}", f"lanes_{side}")
                for side in "ab"
            ),
        )
    )


def _salt_and_replicate(
    rows: DataFrame,
    tile_plan: DataFrame,
    keys: Sequence[str],
    order: str,
    own_side: str,
    other_side: str,
) -> DataFrame:
    """Salt each row on its own side and replicate it to each opposite-side bucket it must join."""
    is_hot_value = F.expr(f"{order} = pile_value")
    n_own_buckets = F.expr(f"coalesce(lanes_{own_side}, 1)")
    salt = F.when(
        is_hot_value, n_own_buckets + salt_from_id(f"pile_lanes_{own_side}")
    ).otherwise(salt_from_id(n_own_buckets))
    n_replicas = F.when(is_hot_value, F.col(f"lanes_{other_side}")).otherwise(
        F.expr(f"coalesce(lanes_{other_side} + pile_lanes_{other_side}, 1)")
    )
    return rows.join(tile_plan, list(keys), "left").select(
        *rows.columns,
        salt.alias(f"lane_{own_side}"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(f"lane_{other_side}"),
    )


def _clamp_to_cell_range(position: Column) -> Column:
    return F.greatest(
        F.least(position, F.lit(_MAX_CELL_INDEX)), F.lit(-_MAX_CELL_INDEX)
    )


def _cell_or_zero(where: Column | None, cell: Column) -> Column:
    return cell if where is None else F.when(where, cell).otherwise(0)
