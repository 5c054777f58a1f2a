"""Neighbour searches within one tile of a high-volume hour.

The tile's members are split recursively into bounding boxes, as in a k-d tree, and all probes
traverse the tree together. A box entirely outside the radius is pruned and one entirely inside is
counted in bulk, so individual trips are compared only near the boundary of a probe's circle.
"""

import numpy as np

from cabshare.kernels.points import Points, length

_LEAF_MEMBERS = 16
_LEAF_COMPARISONS = 1 << 15


def count_within_radius(
    probes: Points, members: Points, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Count the members closer than ``radius`` to each probe, as two rows: later, then earlier.

    ``weights`` gives the multiplicity of each member.
    """
    later, earlier = counts = np.zeros((2, probes.size))

    def visit(box: Points, box_weights: np.ndarray, active: np.ndarray) -> None:
        queries = probes.take(active)
        if _is_leaf(box, active):
            rows = box.as_rows()
            in_radius = queries.distance_to(rows) < radius
            later[active] += box_weights @ (in_radius & (queries.time < rows.time))
            earlier[active] += box_weights @ (in_radius & (queries.time > rows.time))
            return
        covered = _max_distance_to_box(queries, box) < radius
        times = queries.time[covered]
        cumsum = np.cumulative_sum(box_weights, include_initial=True)
        later[active[covered]] += (
            cumsum[-1] - cumsum[np.searchsorted(box.time, times, "right")]
        )
        earlier[active[covered]] += cumsum[np.searchsorted(box.time, times, "left")]
        overlapping = active[~covered & (_min_distance_to_box(queries, box) < radius)]
        if len(overlapping):
            low_mask = _median_split_mask(box)
            for mask in (low_mask, ~low_mask):
                visit(box.take(mask), box_weights[mask], overlapping)

    if members.size:
        by_time = np.argsort(members.time)
        visit(
            members.take(by_time),
            weights[by_time].astype(float),
            np.argsort(probes.time),
        )
    return counts.astype(np.int64)


def knn_within_radius(
    probes: Points, members: Points, radius: float, k: int, predicate: np.ufunc
) -> tuple[np.ndarray, ...]:
    """Find each probe's ``k`` nearest members closer than ``radius`` that satisfy ``predicate``.

    ``predicate`` compares a probe's time with a member's: ``np.not_equal``, ``less`` or
    ``greater``. Ties are broken by the lower id. Returns the probe index, zero-based rank, member
    id and distance of each neighbour found.
    """
    best_distance = np.full((probes.size, k), radius)
    best_id = np.full((probes.size, k), np.iinfo(np.int64).min)

    def visit(box: Points, active: np.ndarray) -> None:
        queries = probes.take(active)
        min_dist = _min_distance_to_box(queries, box)
        kth_dist = best_distance[active, -1]
        may_improve = (min_dist < kth_dist) | (
            (min_dist == kth_dist) & (box.ids[0] < best_id[active, -1])
        )
        may_improve &= predicate(queries.time, box.time.min()) | predicate(
            queries.time, box.time.max()
        )
        active = active[may_improve]
        queries = queries.take(may_improve)
        if not len(active):
            return
        if _is_leaf(box, active):
            rows = queries.as_rows()
            distance = np.where(
                predicate(rows.time, box.time), rows.distance_to(box), np.inf
            )
            closest = np.argsort(distance, axis=1, kind="stable")[:, :k]
            distance = np.hstack(
                [best_distance[active], np.take_along_axis(distance, closest, 1)]
            )
            ids = np.hstack([best_id[active], box.ids[closest]])
            top_k = np.lexsort((ids, distance))[:, :k]
            best_distance[active] = np.take_along_axis(distance, top_k, 1)
            best_id[active] = np.take_along_axis(ids, top_k, 1)
            return
        # Visit each probe's nearer child first, which usually allows the other to be pruned.
        low_mask = _median_split_mask(box)
        low = box.take(low_mask)
        high = box.take(~low_mask)
        low_first = _min_distance_to_box(queries, low) <= _min_distance_to_box(
            queries, high
        )
        visit(low, active[low_first])
        visit(high, active)
        visit(low, active[~low_first])

    if members.size:
        visit(members.take(np.argsort(members.ids)), np.arange(probes.size))
    found = best_distance < radius
    return *np.nonzero(found), best_id[found], best_distance[found]


def _is_leaf(box: Points, active: np.ndarray) -> bool:
    return box.size <= _LEAF_MEMBERS or box.size * len(active) <= _LEAF_COMPARISONS


def _median_split_mask(box: Points) -> np.ndarray:
    """Return a mask of the box's lower half along its longer axis, breaking ties by input order."""
    coords = box.x if np.ptp(box.x) >= np.ptp(box.y) else box.y
    low_mask = np.zeros(box.size, bool)
    low_mask[np.argsort(coords, kind="stable")[: box.size // 2]] = True
    return low_mask


def _min_distance_to_box(probes: Points, box: Points) -> np.ndarray:
    dx = probes.x - probes.x.clip(box.x.min(), box.x.max())
    dy = probes.y - probes.y.clip(box.y.min(), box.y.max())
    return length(dx, dy)


def _max_distance_to_box(probes: Points, box: Points) -> np.ndarray:
    dx = np.maximum(probes.x - box.x.min(), box.x.max() - probes.x)
    dy = np.maximum(probes.y - box.y.min(), box.y.max() - probes.y)
    return length(dx, dy)
