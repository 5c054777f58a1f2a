"""Exact rank statistics over a large set of scores, using one shuffle and no materialized scores.

The scores are range-partitioned. Each task pre-aggregates equal scores and packs them into a few
arrays per range before the shuffle. Each range is then ranked independently and reduced to one row.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_COLUMNS = ("margin", "pairs", "shareable")
_PACKED_SCHEMA = (
    "part string, score_range bigint, "
    "margin array<double>, pairs array<bigint>, shareable array<bigint>"
)
_SUMMARY_SCHEMA = (
    "part string, score_range bigint, yes bigint, no bigint, wins double, loss double"
)

_BLOCK_ROWS = 1 << 20


class _Tally(NamedTuple):
    """Distinct margins in ascending order, with the total and shareable pair counts for each."""

    margin: np.ndarray
    pairs: np.ndarray
    shareable: np.ndarray

    @classmethod
    def of(cls, margin: np.ndarray, *counts: np.ndarray) -> "_Tally":
        order = np.argsort(margin)
        margin = margin[order]
        starts = np.flatnonzero(np.r_[True, margin[1:] != margin[:-1]])
        return cls(
            margin[starts], *(np.add.reduceat(count[order], starts) for count in counts)
        )


def summarise_ranges(scores: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Aggregate the output of ``pairs_by_margin`` to one row per ``part`` and ``score_range``.

    ``yes`` and ``no`` count the range's positive and negative pairs, and ``loss`` is their total
    log loss. ``wins`` is the Mann-Whitney U statistic within the range: how often a positive pair
    outscores a negative one, with ties counting half. Any ascending ``cuts`` give the same totals;
    they only control how the work is partitioned.
    """
    return (
        scores.select("part", *_COLUMNS)
        .mapInArrow(partial(_pack_by_range, cuts), _PACKED_SCHEMA)
        .groupBy("part", "score_range")
        .applyInArrow(_summarise_range, _SUMMARY_SCHEMA)
    )


def _pack_by_range(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        for part in table["part"].unique():
            rows = table.filter(pc.is_in(table["part"], pa.repeat(part, 1)))
            tally = _Tally.of(*(rows[name].to_numpy() for name in _COLUMNS))
            ranges, starts = np.unique(
                np.searchsorted(cuts, tally.margin), return_index=True
            )
            offsets = np.r_[starts, len(tally.margin)].astype(np.int32)
            arrays = (pa.ListArray.from_arrays(offsets, column) for column in tally)
            yield pa.record_batch(
                [pa.repeat(part, len(ranges)), ranges, *arrays],
                ["part", "score_range", *_COLUMNS],
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _summarise_range(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tally = _Tally(np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        batch_columns = (batch[name].flatten().to_numpy() for name in _COLUMNS)
        tally = _Tally.of(*map(np.concatenate, zip(tally, batch_columns, strict=True)))
    positives = tally.shareable
    negatives = tally.pairs - tally.shareable
    yield pa.record_batch(
        {
            "part": pa.repeat(key[0], 1),
            "score_range": pa.repeat(key[1], 1),
            "yes": [positives.sum()],
            "no": [negatives.sum()],
            "wins": [np.sum(positives * (np.cumsum(negatives) - negatives / 2))],
            "loss": [
                np.sum(
                    tally.pairs * np.logaddexp(0, tally.margin)
                    - positives * tally.margin
                )
            ],
        }
    )
