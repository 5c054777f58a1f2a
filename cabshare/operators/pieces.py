"""Partition and sort each group's trips so that tasks can process pairs in bounded chunks.

A join produces one row per pair. When only aggregates are needed, that row costs far more than the
arithmetic on it, so Spark shuffles and sorts the trips and each task compares them in blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabshare.columns import POSITION_COLUMNS
from cabshare.kernels.blocks import BLOCK_COLUMNS, DistanceBlock, iter_distance_blocks
from cabshare.kernels.leaves import runs
from cabshare.kernels.points import Points
from cabshare.kernels.strips import Crowd
from cabshare.operators.skew import (
    salt_from_id,
    find_skewed_keys,
    num_partitions_for_count,
)
from cabshare.settings import PAIR_ENUMERATION_MAX_TRIPS, TASK_ROWS, TILE_ROWS

# Limit each tile to 1 / _TILES_PER_CORE of one core's share of the pairs.
_TILES_PER_CORE = 16


class TileChunk(NamedTuple):
    """A batch of complete tiles. Each trip in ``first`` pairs with ``second[start:stop]``.

    ``rows`` holds the trips of both sides. ``tile`` is each row's tile number within the chunk,
    and ``moment`` is its dense rank by tile and pickup time.
    """

    first: pa.RecordBatch
    second: pa.RecordBatch
    start: np.ndarray
    stop: np.ndarray
    rows: pa.RecordBatch
    tile: np.ndarray
    moment: np.ndarray

    def values(self, *columns: str) -> tuple[np.ndarray, ...]:
        """Return ``first`` and ``second`` as matrices with one row per column; nulls become NaN."""
        return to_double_matrix(self.first, columns), to_double_matrix(
            self.second, columns
        )

    def blocks(self) -> Iterator[DistanceBlock]:
        return iter_distance_blocks(
            *self.values(*POSITION_COLUMNS), self.start, self.stop
        )

    def crowd(self) -> Crowd:
        """Prepare ``rows`` for a distance search: ``first`` as probes, ``second`` as members."""
        tile_start_rank = self.moment[np.flatnonzero(np.diff(self.tile, prepend=0))]
        coords = to_double_matrix(self.rows, POSITION_COLUMNS)
        side_indices = map(
            np.flatnonzero, to_double_matrix(self.rows, ("is_first", "is_second"))
        )
        search_input = Crowd(
            self.tile,
            self.moment - tile_start_rank[self.tile - 1],
            *coords,
            *side_indices,
        )
        return search_input.where(np.isfinite(coords).all(axis=0))

    def points(self) -> Points:
        """Return the pickup points of ``rows``, using row indices as ids."""
        indices = np.arange(len(self.rows))
        return Points(
            indices,
            *to_double_matrix(self.rows, POSITION_COLUMNS),
            self.moment.astype(np.int32),
        )

    def meetings(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the rows selected by ``mask`` for both sides of each tile.

        This is for callers that pair trips in both time orders, so mirrored tiles are skipped. If a
        salt bucket is paired with itself, both sides are the same array.
        """
        is_first, is_second, tile_id = to_double_matrix(
            self.rows, ("is_first", "is_second", "tile")
        )
        for indices in runs(np.flatnonzero(mask & (tile_id >= 0)), self.tile):
            left = indices[is_first[indices] > 0]
            right = indices[is_second[indices] > 0]
            if len(left) and len(right):
                yield left, left if len(left) == len(indices) else right


class GroupSizes(NamedTuple):
    """The total trip count, the largest group size and the trip-weighted mean group size."""

    total: int
    largest: int
    typical: float


def to_double_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert ``columns`` to a matrix of doubles with one row per column. Nulls become NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], float
    )


def group_sizes(trips: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group size statistics in one pass."""
    sizes = trips.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n"))
    stats = sizes.selectExpr(
        "sum(n)", "max(n)", "try_divide(sum(double(n) * n), sum(n))"
    )
    return GroupSizes(*(value or 0 for value in stats.first()))


def weighted_mean_group_size(trips: DataFrame, keys: Sequence[str]) -> float:
    """Return the mean group size, weighting each group by its trip count."""
    return group_sizes(trips, keys).typical


def has_few_pairs(
    trips: DataFrame, keys: Sequence[str], sizes: GroupSizes | None = None
) -> bool:
    """Return whether groups are small enough that a join is the cheapest way to aggregate pairs."""
    return (sizes or group_sizes(trips, keys)).typical <= PAIR_ENUMERATION_MAX_TRIPS.of(
        trips
    )


def partition_into_tiles(
    trips: DataFrame,
    keys: Sequence[str],
    input_columns: Sequence[str],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Repartition and sort the trips for ``map_chunks``, keeping ``input_columns``.

    Each group is one tile, unless it is too large for a task or would cause a straggler. In that
    case it is salted, and each ordered pair of salt buckets forms a tile. Two distinct buckets
    therefore share two tiles, of which the mirrored one has a negative id.
    """
    sizes = sizes or group_sizes(trips, keys)
    n_tiles = _TILES_PER_CORE * trips.sparkSession.sparkContext.defaultParallelism
    balanced_rows = math.ceil(math.sqrt(sizes.total * sizes.typical / n_tiles))
    max_rows = min(max(balanced_rows, TILE_ROWS.of(trips)), TASK_ROWS.of(trips))

    columns = list(
        dict.fromkeys([*keys, "pickup_datetime", *POSITION_COLUMNS, *input_columns])
    )
    trips = trips.select(*dict.fromkeys(["trip_id", *columns]))
    trips = trips.dropna(subset=[*keys, "pickup_datetime"])
    skewed_keys = (
        find_skewed_keys(trips, keys, max_rows) if sizes.largest > max_rows else None
    )
    if skewed_keys is None:
        tiles = trips.selectExpr(
            *columns, "0L AS tile", "true AS is_first", "true AS is_second"
        )
    else:
        n_salts = f"coalesce(ceil(key_rows / {max_rows}), 1)"
        other_salt = f"pmod(_lane + _turn, {n_salts})"
        salt_a = f"if(_turn < 0, {other_salt}, _lane)"
        salt_b = f"if(_turn < 0, _lane, {other_salt})"
        tiles = (
            trips.join(skewed_keys, list(keys), "left")
            .withColumn("_lane", salt_from_id(F.expr(n_salts)))
            .withColumn(
                "_turn", F.expr(f"explode(sequence(1 - {n_salts}, {n_salts} - 1))")
            )
            .selectExpr(
                *columns,
                f"({salt_a} * {n_salts} + {salt_b}) * if({salt_a} > {salt_b}, -1, 1) AS tile",
                "_turn >= 0 AS is_first",
                "_turn <= 0 AS is_second",
            )
        )
    partitioned = tiles.repartition(
        num_partitions_for_count(trips.sparkSession, sizes.total), *keys, "tile"
    )
    return partitioned.sortWithinPartitions(*keys, "tile", "pickup_datetime")


def map_chunks(
    tiled_trips: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[TileChunk]], Iterator[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks. It must yield column lists matching ``schema``."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore", invalid="ignore"):
            # With a larger buffer, NumPy copies a block's operands before it combines them.
            np.setbufsize(BLOCK_COLUMNS // 2)
            for columns in func(_iter_chunks(batches, [*keys, "tile"])):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return tiled_trips.mapInArrow(process_partition, schema)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[TileChunk]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(np.flatnonzero(_changes(rows, keys))[-1])
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield _build_chunk(rows[:last_tile_start], keys)
    if pending:
        yield _build_chunk(pending[0], keys)


def _build_chunk(rows: pa.RecordBatch, keys: Sequence[str]) -> TileChunk:
    is_new_tile = _changes(rows, keys)
    tile = np.cumsum(is_new_tile)
    time_rank = np.cumsum(is_new_tile | _changes(rows, ["pickup_datetime"]))
    is_first, is_second = (
        rows[flag].to_numpy(zero_copy_only=False) for flag in ("is_first", "is_second")
    )
    start, stop = (
        np.searchsorted(rank[is_second], rank[is_first], "right")
        for rank in (time_rank, tile)
    )
    return TileChunk(
        rows.filter(is_first),
        rows.filter(is_second),
        start,
        stop,
        rows,
        tile,
        time_rank,
    )


def _changes(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in ``columns``."""
    changed = np.arange(len(rows)) == 0
    for column in rows.select(columns).columns:
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return changed
