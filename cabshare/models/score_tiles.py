"""Count pairs by score, pre-aggregating equal scores across hours before they are shuffled.

A pair's score is the sum of a partial score from each trip, and the same passenger counts and trip
distances recur in every hour. Trips are therefore hashed into buckets (``lane``) by their features,
and one task processes a pair of buckets across many hours. Its counts go into a fixed-size
histogram, which is flushed early if it fills up.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS, SHARING_RADIUS
from cabshare.kernels.blocks import BLOCK_COLUMNS, BLOCK_ROWS, iter_distance_blocks
from cabshare.operators.pieces import (
    TileChunk,
    partition_into_tiles,
    map_chunks,
    weighted_mean_group_size,
)

# Target number of distinct partial scores per bucket, and the capacity of each histogram axis.
_LANE_SCORES = 2_600
_MAX_HISTOGRAM_SIDE = 3_500
_TILES_PER_CORE = 2

_PACKED_SCHEMA = "part string, lanes bigint, shard bigint, first binary, second binary"


def count_by_score(
    trips: DataFrame, histogram_side: int = _MAX_HISTOGRAM_SIDE
) -> DataFrame:
    """Return ``pairs`` and ``shareable`` counts by ``part`` and ``margin`` for all same-hour pairs.

    A pair takes its ``part`` from trip a, and its margin is a's ``first`` plus b's ``second``.
    """
    score_hash = F.xxhash64("first", "second")
    n_scores = trips.agg(F.approx_count_distinct(score_hash)).first()[0]
    # Trips are replicated per bucket, so cap the bucket count at the blocks an hour can fill.
    max_buckets = int(weighted_mean_group_size(trips, HOUR_KEYS)) // BLOCK_ROWS
    n_lanes = max(min(math.ceil(n_scores / _LANE_SCORES), max_buckets), 1)
    n_tiles = _TILES_PER_CORE * trips.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(n_tiles / n_lanes**2)

    bucket_columns = {
        "lane": F.pmod(score_hash, n_lanes),
        "shard": F.pmod(F.xxhash64("trip_id"), n_shards),
    }
    tiled = partition_into_tiles(
        trips.withColumns(bucket_columns),
        HOUR_KEYS,
        ["part", "first", "second", *bucket_columns],
    )
    tile_keys = ["part", "lanes", "shard"]
    return (
        map_chunks(tiled, HOUR_KEYS, partial(_pack_tiles, n_lanes), _PACKED_SCHEMA)
        .repartition(n_lanes**2 * n_shards, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            _make_score_counter(histogram_side),
            "part string, margin double, pairs bigint, shareable bigint",
        )
    )


def _pack_tiles(n_lanes: int, pieces: Iterator[TileChunk]) -> Iterator[Sequence]:
    """Yield one row per chunk, part and bucket pair, with the serialized trips of both buckets."""
    for chunk in pieces:
        first, second = chunk.values(*POSITION_COLUMNS, "first", "second", "lane")
        shard = chunk.first["shard"][0].as_py() if len(chunk.first) else 0
        indices_b = [np.flatnonzero(second[-1] == bucket) for bucket in range(n_lanes)]
        packed_b = [second[np.ix_([0, 1, 3], b)].tobytes() for b in indices_b]
        for part in chunk.first["part"].unique():
            in_part = pc.is_in(chunk.first["part"], pa.repeat(part, 1))
            bucket_a = np.where(in_part.to_numpy(zero_copy_only=False), first[-1], -1)
            indices_a = [
                np.flatnonzero(bucket_a == bucket) for bucket in range(n_lanes)
            ]
            for bucket_pair, (a, bucket_b) in enumerate(
                product(indices_a, range(n_lanes))
            ):
                start, stop = np.searchsorted(
                    indices_b[bucket_b], [chunk.start[a], chunk.stop[a]]
                )
                if (start < stop).any():
                    packed_a = np.vstack([first[:3, a], start, stop]).tobytes()
                    yield [
                        [part.as_py()],
                        [bucket_pair],
                        [shard],
                        [packed_a],
                        [packed_b[bucket_b]],
                    ]


def _make_score_counter(histogram_side: int):
    def count_scores(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        histogram = _ScoreHistogram(histogram_side)
        for batch in batches:
            for packed_a, packed_b in zip(batch["first"], batch["second"], strict=True):
                first = np.frombuffer(packed_a.as_py()).reshape(5, -1)
                second = np.frombuffer(packed_b.as_py()).reshape(3, -1)
                with np.errstate(over="ignore", invalid="ignore"):
                    for a, b, is_pair, distance in iter_distance_blocks(
                        first, second, *first[3:]
                    ):
                        if histogram.is_full():
                            yield from histogram.rows(key[0])
                            histogram = _ScoreHistogram(histogram_side)
                        histogram.add(
                            first[2, a],
                            second[2, b],
                            is_pair,
                            distance < SHARING_RADIUS,
                        )
        yield from histogram.rows(key[0])

    return count_scores


class _ScoreIndexer:
    """Assigns a stable index to each distinct score, appending new scores as they arrive."""

    def __init__(self):
        self.scores = self._sorted = np.empty(0)
        self._order = np.empty(0, np.int64)

    def of(self, scores: np.ndarray) -> np.ndarray:
        positions = self._sorted.searchsorted(scores)
        unseen = (
            scores[self._sorted.take(positions, mode="clip") != scores]
            if len(self.scores)
            else scores
        )
        if len(unseen):
            self.scores = np.concatenate([self.scores, np.unique(unseen)])
            self._order = self.scores.argsort()
            self._sorted = self.scores[self._order]
            positions = self._sorted.searchsorted(scores)
        return self._order[positions]


class _ScoreHistogram:
    """Pair counts indexed by trip a's partial score, trip b's partial score and label."""

    def __init__(self, side: int):
        self._side = side
        self._counts = np.zeros((side, side, 2), np.int64)
        self._a = _ScoreIndexer()
        self._b = _ScoreIndexer()

    def is_full(self) -> bool:
        required_side = max(
            len(self._a.scores) + BLOCK_ROWS, len(self._b.scores) + BLOCK_COLUMNS
        )
        return required_side > self._side

    def add(
        self,
        scores_a: np.ndarray,
        scores_b: np.ndarray,
        is_pair: np.ndarray,
        is_shareable: np.ndarray,
    ):
        bins = 2 * self._side * self._a.of(scores_a)[:, None] + 2 * self._b.of(scores_b)
        bins += is_shareable
        np.add.at(self._counts.ravel(), bins[is_pair], 1)

    def rows(self, part: pa.Scalar) -> Iterator[pa.RecordBatch]:
        scores_a = self._a.scores
        scores_b = self._b.scores
        for start in range(0, len(scores_a), BLOCK_ROWS):
            a = slice(start, min(start + BLOCK_ROWS, len(scores_a)))
            negatives, positives = np.moveaxis(self._counts[a, : len(scores_b)], 2, 0)
            pairs = negatives + positives
            bins = np.flatnonzero(pairs > 0)
            columns = [
                values.take(bins)
                for values in (scores_a[a, None] + scores_b, pairs, positives)
            ]
            yield pa.record_batch(
                [pa.repeat(part, len(bins)), *columns],
                ["part", "margin", "pairs", "shareable"],
            )
