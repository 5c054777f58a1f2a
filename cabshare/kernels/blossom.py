"""Edmonds' blossom algorithm on trips. Neighbours are computed on demand to keep memory linear."""

from collections import deque

import numpy as np

from cabshare.kernels.points import Points

_UNSEEN, _OUTER, _INNER = 0, 1, 2


class MaximumMatching:
    """A maximum-cardinality matching of the shareable pairs among ``points``."""

    def __init__(self, points: Points, radius: float):
        self._order = np.argsort(points.x)
        self._points = points = points.take(self._order)
        self._radius = radius
        self._first = np.searchsorted(points.x, points.x - 1.01 * radius, "left")
        self._last = np.searchsorted(points.x, points.x + 1.01 * radius, "right")
        self._mate = np.full(points.size, -1)
        self._parent = np.full(points.size, -1)
        self._label = np.full(points.size, _UNSEEN, np.int8)
        self._base = np.arange(points.size)
        self._open = np.ones(points.size, bool)

        for trip in range(points.size):
            if self._mate[trip] < 0:
                self._search_from(trip)

    @property
    def size(self) -> int:
        return np.count_nonzero(self._mate >= 0) // 2

    def mates(self) -> np.ndarray:
        """Return the index of each trip's mate, or -1 if it is unmatched."""
        return np.where(self._mate < 0, -1, self._order[self._mate])[
            np.argsort(self._order)
        ]

    def proof(self) -> tuple[np.ndarray, ...]:
        """Return the Tutte-Berge optimality certificate derived from the failed searches.

        Removing the barrier splits the outer vertices into odd-sized components. Returns, for each
        trip, whether it is in the barrier, whether it is an outer vertex, and if so the index of
        its component's representative and its degree within that component.
        """
        barrier = self._label == _INNER
        outer = self._label == _OUTER
        degree = np.zeros(len(outer), np.int64)
        for trip in np.nonzero(outer)[0]:
            degree[trip] = np.count_nonzero(~barrier[self._partners(trip)])
        inverse = np.argsort(self._order)
        return (
            barrier[inverse],
            outer[inverse],
            self._order[self._base][inverse],
            degree[inverse],
        )

    def _partners(self, trip: int) -> np.ndarray:
        candidates = self._points.take(slice(self._first[trip], self._last[trip]))
        shareable = candidates.can_share(self._points.take(trip), self._radius)
        return self._first[trip] + np.nonzero(shareable)[0]

    def _search_from(self, root: int) -> None:
        """Grow an alternating tree and augment. If no augmenting path exists, prune the tree."""
        label = self._label
        mate = self._mate
        base = self._base
        label[root] = _OUTER
        tree, queue, blossoms = [root], deque([root]), {}
        while queue:
            trip = queue.popleft()
            neighbors = self._partners(trip)
            neighbors = neighbors[self._open[neighbors]]
            unvisited = neighbors[label[neighbors] == _UNSEEN]
            if len(unmatched := unvisited[mate[unvisited] < 0]):
                self._flip_path(trip, unmatched[0])
                label[tree], base[tree] = _UNSEEN, tree
                return
            for neighbor in unvisited:
                if label[neighbor] == _UNSEEN:
                    self._parent[neighbor] = trip
                    label[neighbor], label[mate[neighbor]] = _INNER, _OUTER
                    tree += [neighbor, mate[neighbor]]
                    queue.append(mate[neighbor])
            outer = neighbors[label[neighbors] == _OUTER]
            for neighbor in outer[base[outer] != base[trip]]:
                if base[neighbor] != base[trip]:
                    self._shrink_cycle(trip, neighbor, queue, blossoms)
        self._open[tree] = False

    def _flip_path(self, trip: int, unmatched: int) -> None:
        while True:
            previous_mate = self._mate[trip]
            self._mate[trip], self._mate[unmatched] = unmatched, trip
            if previous_mate < 0:
                return
            trip = self._parent[previous_mate]
            unmatched = previous_mate

    def _shrink_cycle(self, u: int, v: int, queue: deque, blossoms: dict) -> None:
        """Contract the odd cycle closed by edge ``(u, v)`` into one blossom of outer vertices."""
        new_base = self._common_base(u, v)
        merged_bases = set()
        for trip, neighbor in ((u, v), (v, u)):
            while self._base[trip] != new_base:
                self._parent[trip] = neighbor
                neighbor = self._mate[trip]
                merged_bases.update((self._base[trip], self._base[neighbor]))
                if self._label[neighbor] == _INNER:
                    self._label[neighbor] = _OUTER
                    queue.append(neighbor)
                trip = self._parent[neighbor]
        contracted = [
            trip for base in merged_bases for trip in blossoms.pop(base, [base])
        ]
        self._base[contracted] = new_base
        blossoms.setdefault(new_base, [new_base]).extend(contracted)

    def _common_base(self, u: int, v: int) -> int:
        visited = set()
        while True:
            if u >= 0:
                u = self._base[u]
                if u in visited:
                    return u
                visited.add(u)
                u = self._parent[self._mate[u]] if self._mate[u] >= 0 else -1
            u, v = v, u
