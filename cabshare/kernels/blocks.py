"""Process ordered pairs as matrix blocks, to aggregate without materialising a row per pair."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sized so that a block fits in the CPU cache and a count over its rows fits in one byte.
BLOCK_ROWS = 64
BLOCK_COLUMNS = 512


class DistanceBlock(NamedTuple):
    """The pair mask and distance matrix between the trip slices ``a`` and ``b``."""

    a: slice
    b: slice
    paired: np.ndarray
    distance: np.ndarray


def iter_distance_blocks(
    left: np.ndarray, right: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> Iterator[DistanceBlock]:
    """Yield blocks that pair each ``left`` point once with its range ``start:stop`` of ``right``.

    Both arrays hold a row of longitudes and a row of latitudes. Distances are bitwise identical to
    ``functions.geo.planar_distance``.
    """
    start = start.astype(np.int32)[:, None]
    stop = stop.astype(np.int32)[:, None]
    for row_start in range(0, len(start), BLOCK_ROWS):
        a = slice(row_start, row_start + BLOCK_ROWS)
        max_stop = int(stop[a].max())
        max_start = start[a].max()
        min_stop = stop[a].min()
        for col_start in range(int(start[a].min()), max_stop, BLOCK_COLUMNS):
            b = slice(col_start, min(col_start + BLOCK_COLUMNS, max_stop))
            dx = left[0, a, None] - right[0, b]
            dy = left[1, a, None] - right[1, b]
            dx *= dx
            dy *= dy
            dy += dx
            if max_start <= b.start and b.stop <= min_stop:
                paired = np.ones(dy.shape, bool)
            else:
                col_idx = np.arange(b.start, b.stop, dtype=np.int32)
                paired = (start[a] <= col_idx) & (col_idx < stop[a])
            yield DistanceBlock(a, b, paired, np.sqrt(dy, out=dy))


def moments(values: np.ndarray, weights: np.ndarray | None = None) -> tuple:
    """Return the count, mean, variance, min and max, with optional frequency ``weights``."""
    low, high = values.min(), values.max()
    n = len(values) if weights is None else int(weights.sum())
    # Clamp the mean to the value range so that equal values have an exact mean and zero variance.
    mean = min(
        max((values.sum() if weights is None else weights @ values) / n, low), high
    )
    centred = values - mean
    return (
        n,
        mean,
        centred @ (centred if weights is None else centred * weights) / n,
        low,
        high,
    )


def moments_in_place(values: np.ndarray, mask: np.ndarray) -> tuple:
    """Return ``moments`` of the elements selected by ``mask``. Overwrites ``values`` (no copy)."""
    values = values.ravel()
    excluded = np.flatnonzero(~mask)
    # Fill excluded elements with a selected value and shift by it, so they affect no range or sum.
    values[excluded] = shift = values[mask.argmax()]
    n = len(values) - len(excluded)
    low = values.min()
    high = values.max()
    values -= shift
    delta = values.sum() / n
    return (
        n,
        min(max(shift + delta, low), high),
        max(values @ values / n - delta**2, 0.0),
        low,
        high,
    )


def merge_moments(partials: list[tuple]) -> tuple:
    """Merge partial ``moments`` into the moments of the combined values."""
    counts, means, variances, lows, highs = map(np.array, zip(*partials, strict=True))
    n, mean, between_variance, *_ = moments(means, counts)
    return n, mean, between_variance + counts @ variances / n, lows.min(), highs.max()
