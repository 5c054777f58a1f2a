"""Connected components, matching and pooling within one task. Points must be sorted by trip id."""

from collections import Counter

import numpy as np

from cabshare.kernels.cells import GridIndex
from cabshare.kernels.points import Points

_BLOCK_SIZE = 256
_EDGE_BATCH_SIZE = 256

# Up to this many trips, a brute-force comparison is cheaper than building a grid index.
_FEW_TRIPS = 128

# Fractions of the radius used by successive steps of the expanding-radius search.
_SEARCH_RADIUS_FACTORS = 4.0 ** np.arange(-8, 1)

# Comparison budget for one search step: a per-trip limit or a fixed total, whichever is larger.
_COMPARISONS_PER_TRIP = 16
_FEW_COMPARISONS = 1 << 18

# Below this magnitude, the distance between two distinct coordinates can underflow to 0.
_UNDERFLOW_THRESHOLD = 1e-140


def shareable_edges(points: Points, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the (earlier, later) trip indexes of every shareable pair, sorted by both."""
    earlier, later = [], []
    for start in range(0, points.size, _BLOCK_SIZE):
        rows = points.take(slice(start, start + _BLOCK_SIZE)).as_rows()
        a, b = np.nonzero(
            (rows.distance_to(points) < radius) & (rows.time < points.time)
        )
        earlier.append(a + start)
        later.append(b)
    return np.concatenate(earlier), np.concatenate(later)


def component_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label ``size`` nodes with the lowest node in their component, given the edges ``(a, b)``."""
    label = np.arange(size)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := label[label], label):
            label = compressed
        a, b = label[a], label[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    return label


def match_closest_first(points: Points, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedily match trips, accepting pairs by distance, then ids, if both trips are unmatched.

    Memory scales with the number of trips, not the number of pairs.
    """
    if points.size <= _FEW_TRIPS:
        return tuple(_match_edges(points, *shareable_edges(points, radius)).T)
    colocated = _match_dense_positions(points, radius)
    unmatched = np.delete(np.arange(points.size), colocated)
    a, b = np.concatenate(
        [colocated, unmatched[_match_expanding_radius(points.take(unmatched), radius)]]
    ).T
    order = np.lexsort((a, points.take(a).distance_to(points.take(b))))
    return a[order], b[order]


def match_colocated(
    time: np.ndarray, truncated: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Apply ``match_closest_first`` to trips at one position, without materialising their pairs.

    In id order, each unmatched trip is matched to the lowest unmatched id with a later time. The
    input may be a subset of the position's trips: the first ``prefix_length`` have no gaps, and
    ``truncated`` marks trips followed by omitted trips with the same time. Matching stops once an
    omitted trip could affect the result. Returns rows of (earlier, later) indexes.
    """
    size = len(time)
    unmatched_time = np.pad(time, (0, -size % _BLOCK_SIZE), constant_values=-1)
    blocks = unmatched_time.reshape(-1, _BLOCK_SIZE)
    block_max = blocks.max(axis=1)
    safe_limit = size + 1
    matches = []
    for a in range(size):
        if unmatched_time[a] < 0:
            continue
        block = np.argmax(block_max > time[a])
        found = block_max[block] > time[a]
        b = block * _BLOCK_SIZE + np.argmax(blocks[block] > time[a]) if found else size
        if max(a, b) >= safe_limit:
            break
        if not found:
            continue
        matches.append((a, b))
        for trip in (a, b):
            unmatched_time[trip] = -1
            block_max[trip // _BLOCK_SIZE] = blocks[trip // _BLOCK_SIZE].max()
            if truncated[trip]:
                safe_limit = min(safe_limit, max(trip, prefix_length))
    return np.array(matches, np.int64).reshape(-1, 2)


def find_guaranteed_matches(
    edges: np.ndarray, ranks: np.ndarray, is_single: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted ``edges`` that ``match_closest_first`` is guaranteed to accept.

    Each argument has one row per edge and one column per endpoint. ``ranks`` counts the endpoint's
    better edges in the full graph, or is -1 if unknown. An endpoint with ``is_single`` false
    represents several trips and stays available after a match. An edge is guaranteed once all
    better edges of both its endpoints are known to be rejected.
    """
    matched, rejected = set(), Counter()
    accepted = np.zeros(len(edges), bool)
    for index, ((a, b), edge_ranks) in enumerate(
        zip(edges.tolist(), ranks.tolist(), strict=True)
    ):
        if a in matched or b in matched:
            rejected[a] += 1
            rejected[b] += 1
        elif edge_ranks == [rejected[a], rejected[b]]:
            accepted[index] = True
            matched.update(edges[index, is_single[index]].tolist())
    return accepted


def assign_cabs(
    points: Points, party_size: np.ndarray, seats: int, radius: float
) -> np.ndarray:
    """Pool trips into cabs and label each trip with the lowest trip index in its cab.

    Parties are assigned in descending order of size. Each cab repeatedly adds the largest party
    that fits and can share with all its riders until none is left, so no two cabs could be merged.
    """
    cab = np.arange(points.size)
    unassigned = np.ones(points.size, bool)
    for first in np.argsort(-party_size, kind="stable"):
        if not unassigned[first]:
            continue
        unassigned[first] = False
        riders = [first]
        free_seats = seats - party_size[first]
        candidates = np.nonzero(unassigned)[0]
        while len(candidates := candidates[party_size[candidates] <= free_seats]):
            shareable = points.take(candidates).can_share(
                points.take(riders[-1]), radius
            )
            if not len(candidates := candidates[shareable]):
                break
            rider = candidates[np.argmax(party_size[candidates])]
            unassigned[rider] = False
            riders.append(rider)
            free_seats -= party_size[rider]
        cab[riders] = min(riders)
    return cab


def _match_edges(points: Points, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Greedily match the edges ``(a, b)`` by distance. Returns rows of (earlier, later) indexes."""
    by_distance = np.argsort(points.take(a).distance_to(points.take(b)), kind="stable")
    unmatched = np.ones(points.size, bool)
    matches = []
    for start in range(0, len(by_distance), _EDGE_BATCH_SIZE):
        batch = by_distance[start : start + _EDGE_BATCH_SIZE]
        batch = batch[unmatched[a[batch]] & unmatched[b[batch]]]
        for earlier, later in zip(a[batch].tolist(), b[batch].tolist(), strict=True):
            if unmatched[earlier] and unmatched[later]:
                unmatched[earlier] = unmatched[later] = False
                matches.append((earlier, later))
    return np.array(matches, np.int64).reshape(-1, 2)


def _match_dense_positions(points: Points, radius: float) -> np.ndarray:
    """Return the zero-distance matches at positions with too many trips to enumerate all pairs."""
    accepted = [np.empty((0, 2), np.int64)]
    position = np.array([points.x, points.y])
    if not radius > 0 or np.any(
        (position != 0) & (abs(position) < _UNDERFLOW_THRESHOLD)
    ):
        return accepted[0]
    order = np.lexsort(position)
    starts = np.flatnonzero(
        np.diff(position[:, order], prepend=np.inf, append=np.inf).any(axis=0)
    )
    for dense_group in np.flatnonzero(np.diff(starts) > _COMPARISONS_PER_TRIP):
        trips = order[starts[dense_group] : starts[dense_group + 1]]
        matches = match_colocated(
            points.time[trips], np.zeros(len(trips), bool), len(trips)
        )
        accepted.append(trips[matches])
    return np.concatenate(accepted)


def _match_expanding_radius(points: Points, radius: float) -> np.ndarray:
    """Match within a small search radius, then retry the unmatched trips with increasing radii.

    Unmatched trips are at least the previous search radius apart, so each step finds only a few
    pairs per trip. The exception is a dense cluster with one pickup time, whose trips cannot match
    each other.
    """
    budget = _COMPARISONS_PER_TRIP * points.size
    first_step = len(_SEARCH_RADIUS_FACTORS) - 1
    while (
        first_step
        and GridIndex(points, radius * _SEARCH_RADIUS_FACTORS[first_step]).comparisons
        > budget
    ):
        first_step -= 1
    unmatched, accepted = np.arange(points.size), []
    for search_radius in radius * _SEARCH_RADIUS_FACTORS[first_step:]:
        remaining = points.take(unmatched)
        grid = GridIndex(remaining, search_radius)
        if grid.comparisons > max(budget, _FEW_COMPARISONS):
            accepted.append(unmatched[_match_nearest_neighbor_chain(remaining, radius)])
            break
        matches = _match_edges(remaining, *grid.shareable_edges())
        accepted.append(unmatched[matches])
        unmatched = np.delete(unmatched, matches)
    return np.concatenate(accepted)


def _match_nearest_neighbor_chain(points: Points, radius: float) -> np.ndarray:
    """Match mutual nearest neighbours by following neighbour chains, without enumerating pairs."""
    unmatched = np.ones(points.size, bool)

    def find_nearest_unmatched(trip: int) -> int | None:
        query = points.take(trip)
        distance = np.where(
            unmatched & (points.time != query.time), points.distance_to(query), np.inf
        )
        if not (min_distance := distance.min()) < radius:
            return None
        closest = np.flatnonzero(distance == min_distance)
        return closest[
            np.argmin(np.where(points.time[closest] < query.time, closest, trip))
        ]

    matches = []
    # Every pair has a trip outside the most frequent time, so chains only need to start from those.
    for start in np.flatnonzero(points.time != np.bincount(points.time).argmax()):
        chain = [start] if unmatched[start] else []
        while chain and (neighbor := find_nearest_unmatched(chain[-1])) is not None:
            if len(chain) > 1 and neighbor == chain[-2]:
                match = [chain.pop(), chain.pop()]
                unmatched[match] = False
                matches.append(sorted(match, key=points.time.item))
            else:
                chain.append(neighbor)
    return np.array(matches, np.int64).reshape(-1, 2)
