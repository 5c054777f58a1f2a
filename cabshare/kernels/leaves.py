"""Process pairs of nearby pickups as matrix blocks, one k-d tree leaf at a time."""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np

from cabshare.kernels.blocks import BLOCK_COLUMNS
from cabshare.kernels.points import Points, length

LEAF_SIZE = 64
_TILE_SIZE = 32 * LEAF_SIZE


def runs(trips: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Split ``trips`` into runs of consecutive equal values."""
    return np.split(trips, np.flatnonzero(np.diff(values[trips])) + 1)


def iter_tile_pairs(
    a: np.ndarray, b: np.ndarray, points: Points, category: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Split two trip lists into compact, bounded tiles per ``category`` and yield all tile pairs.

    The smaller tile comes first. If ``a is b``, each unordered pair is yielded once, including
    each tile paired with itself.
    """
    if a is b:
        tile_pairs = combinations_with_replacement(
            _split_into_tiles(a, points, category), 2
        )
    else:
        tile_pairs = product(
            _split_into_tiles(a, points, category),
            _split_into_tiles(b, points, category),
        )
    return (sorted(tile_pair, key=len) for tile_pair in tile_pairs)


def iter_nearby_blocks(
    left: np.ndarray, right: np.ndarray, points: Points, radius: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a leaf slice of ``left``, indexes into ``right``, their pair mask and their distances.

    Every pair closer than ``radius`` appears in one block, regardless of which trip is earlier.
    Distances are bitwise identical to ``functions.geo.planar_distance``.
    """
    left_points = points.take(left)
    right_points = points.take(right)
    for row_start in range(0, len(left), LEAF_SIZE):
        leaf = slice(row_start, row_start + LEAF_SIZE)
        _, x, y, time = left_points.take((leaf, None))
        # Rounding is monotonic, so the distance to the leaf's bounding box is a valid lower bound.
        box_x = right_points.x.clip(x.min(), x.max())
        box_y = right_points.y.clip(y.min(), y.max())
        candidates = np.flatnonzero(
            length(right_points.x - box_x, right_points.y - box_y) < radius
        )
        if left is right:
            candidates = candidates[candidates > row_start]
        for col_start in range(0, len(candidates), BLOCK_COLUMNS):
            cols = candidates[col_start : col_start + BLOCK_COLUMNS]
            paired = time != right_points.time[cols]
            if left is right and col_start == 0:
                paired[:, :LEAF_SIZE] &= (
                    row_start + np.arange(len(x))[:, None] < cols[:LEAF_SIZE]
                )
            dx = x - right_points.x[cols]
            dy = y - right_points.y[cols]
            dx *= dx
            dy *= dy
            dy += dx
            yield leaf, cols, paired, np.sqrt(dy, out=dy)


def _split_into_tiles(
    trips: np.ndarray, points: Points, category: np.ndarray
) -> Iterator[np.ndarray]:
    for group in runs(trips[np.argsort(category[trips], kind="stable")], category):
        ordered = _kd_tree_order(group, points)
        for start in range(0, len(ordered), _TILE_SIZE):
            yield ordered[start : start + _TILE_SIZE]


def _kd_tree_order(trips: np.ndarray, points: Points, by_x: bool = False) -> np.ndarray:
    """Sort trips in k-d tree order, splitting at powers of two so only the last leaf is partial."""
    if len(trips) <= LEAF_SIZE:
        return trips
    split = 1 << ((len(trips) - 1).bit_length() - 1)
    trips = trips[np.argpartition((points.x if by_x else points.y)[trips], split)]
    subtrees = trips[:split], trips[split:]
    return np.concatenate(
        [_kd_tree_order(subtree, points, not by_x) for subtree in subtrees]
    )
