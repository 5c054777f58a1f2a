"""Find nearby trip pairs within one task by comparing only neighbouring grid cells."""

import numpy as np

from cabshare.kernels.points import Points

# Cell indexes are clamped to this range to keep their rounding error below the width margin.
_CELL_RANGE = 1 << 30
_CELL_WIDTH_MARGIN = 1e-6
_MIN_CELL_WIDTH = 180 / _CELL_RANGE

# Cell ids are column-major, increasing from south to north within a column.
_COLUMN_STRIDE = 4 * _CELL_RANGE


class GridIndex:
    """A grid index over trips with finite coordinates, with cells at least ``radius`` wide.

    ``comparisons`` is the number of candidate pairs ``shareable_edges`` would hold in memory.
    """

    def __init__(self, points: Points, radius: float):
        self._points, self._reach = points, radius
        scaled = np.array([points.x, points.y]) / (
            max(radius, _MIN_CELL_WIDTH) * (1 + _CELL_WIDTH_MARGIN)
        )
        column, row = np.floor(scaled.clip(-_CELL_RANGE, _CELL_RANGE)).astype(np.int64)
        cell = column * _COLUMN_STRIDE + row
        self._order = np.argsort(cell)
        sorted_cells = cell[self._order]
        east = sorted_cells + _COLUMN_STRIDE
        # Compare each trip with the rest of its cell, the cell to the north and three to the east.
        start = np.concatenate(
            [np.arange(points.size) + 1, sorted_cells.searchsorted(east - 1)]
        )
        self._stop = sorted_cells.searchsorted(
            np.concatenate([sorted_cells, east]) + 1, "right"
        )
        self._sizes = self._stop - start
        self.comparisons = int(self._sizes.sum())

    def shareable_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (earlier, later) trip indexes of every shareable pair, sorted by both."""
        points, sizes = self._points, self._sizes
        sorted_idx = np.arange(self.comparisons) + (self._stop - sizes.cumsum()).repeat(
            sizes
        )
        left = np.tile(self._order, 2).repeat(sizes)
        right = self._order[sorted_idx]
        shareable = points.take(left).can_share(points.take(right), self._reach)
        left, right = left[shareable], right[shareable]
        a, b = np.where(
            points.time[left] < points.time[right], [left, right], [right, left]
        )
        edge_order = np.argsort(a * points.size + b)
        return a[edge_order], b[edge_order]
