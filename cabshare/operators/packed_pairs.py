"""Bit-packed storage format for shareable pairs, using one bit per pair instead of one row.

A pack holds two lists of nearby trips from the same hour, ``one`` and ``other``, and their
adjacency matrix ``links``. Word ``w * size(other) + j`` of the matrix links trip ``j`` of ``other``
to trips ``64 * w`` through ``64 * w + 63`` of ``one``, least significant bit first. Each pair
appears in exactly one pack. Nearby trips are adjacent in the lists, so most words are all ones or
all zeros and compress well.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.functions.geo import planar_distance
from cabshare.functions.numeric import all_finite
from cabshare.kernels.leaves import LEAF_SIZE, iter_nearby_blocks, iter_tile_pairs
from cabshare.kernels.points import Points
from cabshare.operators.pieces import TileChunk, partition_into_tiles, map_chunks

_BATCH_VALUES = 1 << 18

_FIELD_TYPES = {"ids": "bigint", "x": "double", "y": "double", "time": "int"}
PACK_SCHEMA = (
    "pickup_date date, pickup_hour int, copies bigint, links array<bigint>, "
    + ", ".join(
        f"{side}_{name} array<{dtype}>"
        for side in ("one", "other")
        for name, dtype in _FIELD_TYPES.items()
    )
)


def pack_pairs_within_radius(
    trips: DataFrame, radius: float = SHARING_RADIUS
) -> DataFrame:
    """Return ``pairs_within_radius`` in packed form. Requires a unique ``trip_id`` and ``copies``.

    All pairs in a pack have the same ``copies``: the product of the two trips' ``copies``.
    """
    tiled = partition_into_tiles(
        trips.where(all_finite(*POSITION_COLUMNS)), HOUR_KEYS, ["trip_id", "copies"]
    )
    return map_chunks(tiled, HOUR_KEYS, partial(_pack_chunks, radius), PACK_SCHEMA)


def unpack_pairs(packs: DataFrame) -> DataFrame:
    """Return one row per pair with its hour, both trip IDs, ``pickup_distance`` and ``copies``."""
    # Explode one matrix row at a time so a pack's millions of pairs are never all in memory.
    row_width = F.size("other_time")
    row_starts = F.sequence(F.lit(1), F.size("links"), row_width)
    matrix_rows = F.transform(
        row_starts, lambda start: F.slice("links", start, row_width)
    )
    set_bits = (
        packs.select("*", F.posexplode(matrix_rows).alias("w", "line"))
        .select("*", F.posexplode("line").alias("j", "word"))
        .where("word != 0")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(LEAF_SIZE - 1))))
        .where("getbit(word, bit) = 1")
    )

    def left_field(name: str) -> Column:
        return F.expr(f"one_{name}[w * {LEAF_SIZE} + bit]")

    def right_field(name: str) -> Column:
        return F.expr(f"other_{name}[j]")

    left_is_earlier = left_field("time") < right_field("time")
    return set_bits.select(
        *HOUR_KEYS,
        F.when(left_is_earlier, left_field("ids"))
        .otherwise(right_field("ids"))
        .alias("trip_id_a"),
        F.when(left_is_earlier, right_field("ids"))
        .otherwise(left_field("ids"))
        .alias("trip_id_b"),
        planar_distance(
            left_field("y"), left_field("x"), right_field("y"), right_field("x")
        ).alias("pickup_distance"),
        "copies",
    )


def packed_pair_count() -> Column:
    """Return the number of pairs in a pack by counting the set bits in ``links``."""
    return F.expr("aggregate(links, 0L, (n, word) -> n + bit_count(word))")


def _pack_chunks(radius: float, pieces: Iterator[TileChunk]) -> Iterator[Sequence]:
    for chunk in pieces:
        batch, num_values = [], 0
        for pack in _packs(chunk, radius):
            batch.append(pack)
            num_values += sum(map(np.size, pack))
            if num_values > _BATCH_VALUES:
                yield _columns(chunk.rows, batch)
                batch, num_values = [], 0
        if batch:
            yield _columns(chunk.rows, batch)


def _packs(chunk: TileChunk, radius: float) -> Iterator[tuple]:
    """Yield each pack's values, with the row index of one of its trips in place of the hour keys."""
    copies = chunk.rows["copies"].to_numpy()
    points = chunk.points()._replace(ids=chunk.rows["trip_id"].to_numpy())
    for a, b in chunk.meetings(np.ones(points.size, bool)):
        for left, right in iter_tile_pairs(a, b, points, copies):
            bitmask = _adjacency_bitmask(left, right, points, radius)
            has_partner = bitmask.any(axis=0)
            if has_partner.any():
                point_fields = (*points.take(left), *points.take(right[has_partner]))
                yield left[0], copies[left[0]] * copies[right[0]], bitmask[
                    :, has_partner
                ].ravel(), *point_fields


def _adjacency_bitmask(
    left: np.ndarray, right: np.ndarray, points: Points, radius: float
) -> np.ndarray:
    bitmask = np.zeros(
        (-(-len(left) // LEAF_SIZE), len(right), LEAF_SIZE // 8), np.uint8
    )
    for leaf, nearby, is_pair, distance in iter_nearby_blocks(
        left, right, points, radius
    ):
        is_pair &= distance < radius
        packed_bytes = np.packbits(
            np.ascontiguousarray(is_pair.T), axis=1, bitorder="little"
        )
        bitmask[leaf.start // LEAF_SIZE, nearby, : packed_bytes.shape[1]] = packed_bytes
    return bitmask.view("<i8")[:, :, 0]


def _columns(rows: pa.RecordBatch, packs: list[tuple]) -> list[pa.Array]:
    row_indices, copies, *list_columns = zip(*packs, strict=True)
    columns = [
        *rows.select(HOUR_KEYS).take(np.array(row_indices)).columns,
        pa.array(copies, pa.int64()),
    ]
    for values in list_columns:
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(values)))
    return columns
