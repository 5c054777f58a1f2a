"""The in-task routines against brute force, on random points with many ties."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabshare.kernels import graphs, search
from cabshare.kernels.blossom import MaximumMatching
from cabshare.kernels.kmeans import fit_kmeans
from cabshare.kernels.newton import NewtonSolver, NotConvergedError
from cabshare.kernels.points import Points
from tests import brute_force

RADIUS = 0.02
RELATIONS = st.sampled_from([np.not_equal, np.less, np.greater])

thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@st.composite
def point_sets(draw, spans=(0.0, 0.01, 0.05, 0.1, 0.15, 0.2)) -> Points:
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    size = rng.integers(1, 120)
    steps = draw(st.sampled_from([3, 10, 10_000]))
    x, y = rng.integers(0, steps + 1, (2, size)) / steps * draw(st.sampled_from(spans))
    time = rng.integers(0, draw(st.sampled_from([1, 2, 3, 1000])), size)
    return Points(np.arange(size), x - 74, y + 40.7, time)


def brute_force_edges(points: Points) -> list[tuple[int, int]]:
    rows = points.as_rows()
    shareable = (rows.distance_to(points) < RADIUS) & (rows.time < points.time)
    return [tuple(edge) for edge in np.argwhere(shareable).tolist()]


def patch_small_leaf_limits():
    return patch.multiple(search, _LEAF_MEMBERS=2, _LEAF_COMPARISONS=4)


@thorough_settings
@given(point_sets())
def test_counts_equal_comparing_everything(points):
    copies = points.ids % 3
    a, b = np.array(brute_force_edges(points), int).reshape(-1, 2).T
    expected = [
        np.bincount(a, copies[b], points.size),
        np.bincount(b, copies[a], points.size),
    ]
    with patch_small_leaf_limits():
        assert np.array_equal(
            search.count_within_radius(points, points, copies, RADIUS), expected
        )


@thorough_settings
@given(point_sets(), RELATIONS, st.integers(1, 3))
def test_nearest_equal_sorting_everything(points, related, k):
    expected = []
    for probe in range(points.size):
        distance = points.distance_to(points.take(probe))
        found = np.nonzero(
            (distance < RADIUS) & related(points.time[probe], points.time)
        )[0]
        expected += [
            (probe, member) for member in sorted(found, key=distance.__getitem__)[:k]
        ]
    with patch_small_leaf_limits():
        probes, _, members, _ = search.knn_within_radius(
            points, points, RADIUS, k, related
        )
    assert list(zip(probes, members, strict=True)) == expected


@thorough_settings
@given(point_sets())
def test_components_equal_spreading_labels(points):
    expected = list(range(points.size))
    edges = brute_force_edges(points)
    while any(expected[a] != expected[b] for a, b in edges):
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    labels = graphs.component_labels(
        points.size, *graphs.shareable_edges(points, RADIUS)
    )
    assert labels.tolist() == expected


@thorough_settings
@given(point_sets())
def test_closest_first_equals_the_plain_loop(points):
    edges = [
        (points.take(a).distance_to(points.take(b)), a, b)
        for a, b in brute_force_edges(points)
    ]
    matches = zip(*graphs.match_closest_first(points, RADIUS), strict=True)
    assert set(matches) == brute_force.greedy_matches(edges)


@thorough_settings
@given(point_sets(), st.sampled_from([0.3, 0.8, 1.0]))
def test_matches_certain_from_some_pairs_are_true_matches(points, share_shown):
    edges = sorted(
        (points.take(a).distance_to(points.take(b)), a, b)
        for a, b in brute_force_edges(points)
    )
    ends = np.array([edge[1:] for edge in edges], int).reshape(-1, 2)
    places = np.zeros_like(ends)
    seen = np.zeros(points.size, int)
    for index, pair in enumerate(ends):
        places[index] = seen[pair]
        seen[pair] += 1
    shown = np.random.default_rng(0).random(len(ends)) < share_shown
    certain = graphs.find_guaranteed_matches(
        ends[shown], places[shown], np.ones_like(ends[shown], bool)
    )
    found = set(map(tuple, ends[shown][certain]))
    expected = brute_force.greedy_matches(edges)
    assert found == expected if share_shown == 1 else found <= expected


@thorough_settings
@given(point_sets(spans=[0.0]), st.integers(1, 130), st.integers(1, 3))
def test_a_spot_matched_piece_by_piece_equals_the_plain_loop(
    points, unbroken, per_time
):
    matches, free = set(), points
    while len(set(free.time)) > 1:
        shown = np.arange(free.size) < unbroken
        cut_off = np.zeros(free.size, bool)
        for time in set(free.time):
            queue = np.nonzero(free.time == time)[0]
            shown[queue[:per_time]] = True
            cut_off[queue[shown[queue]][-1]] = not shown[queue].all()
        found = free.ids[shown][
            graphs.match_colocated(free.time[shown], cut_off[shown], unbroken)
        ]
        matches |= set(map(tuple, found))
        free = free.take(~np.isin(free.ids, found))
    assert matches == brute_force.greedy_matches(
        [(0.0, *edge) for edge in brute_force_edges(points)]
    )


@settings(thorough_settings, max_examples=600)
@given(point_sets())
def test_maximum_matching_reaches_the_rank_bound(points):
    expected = brute_force.maximum_matching_size(brute_force_edges(points))
    assert MaximumMatching(points, RADIUS).size == expected


@settings(thorough_settings, max_examples=600)
@given(point_sets())
def test_the_proof_accounts_for_every_unmatched_trip(points):
    matching = MaximumMatching(points, RADIUS)
    edges = brute_force_edges(points)
    barrier, exposed, group, partners = matching.proof()
    remaining = np.array([edge for edge in edges if not barrier[list(edge)].any()], int)
    for a, b in remaining:
        assert exposed[a] == exposed[b] and (not exposed[a] or group[a] == group[b])
    assert (
        partners == np.bincount(remaining.ravel(), minlength=points.size) * exposed
    ).all()
    _, sizes = np.unique(group[exposed], return_counts=True)
    mates = matching.mates().tolist()
    assert (sizes % 2 == 1).all() and len(sizes) - barrier.sum() == mates.count(-1)
    assert sum(mates[a] == b and mates[b] == a for a, b in edges) == matching.size


@thorough_settings
@given(point_sets(), st.integers(0, 100))
def test_cabs_are_allowed_and_cannot_be_merged(points, seed):
    party = np.random.default_rng(seed).choice([1, 1, 1, 2, 3, 4], points.size)
    cabs = graphs.assign_cabs(points, party, 4, RADIUS)
    pool_of = dict(enumerate(cabs))
    party_of = dict(enumerate(party))
    brute_force.assert_maximal_pools(pool_of, party_of, brute_force_edges(points))


def test_kmeans_finds_well_separated_clusters_of_very_different_weight():
    rng = np.random.default_rng(1)
    truth = np.array([(x, y) for x in range(5) for y in range(4)], float)
    points = np.repeat(truth, 30, axis=0) + rng.normal(0, 0.002, (600, 2))
    centres, _ = fit_kmeans(points, np.repeat(rng.integers(1, 100, 20), 30), 20, seed=1)
    assert sorted(np.rint(centres).tolist()) == truth.tolist()


def test_descent_recovers_from_a_start_far_from_the_optimum():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(5000, 2))
    label = (rng.random(5000) < 1 / (1 + np.exp(1 - 2 * x[:, 0]))).astype(int)
    design = np.column_stack([np.ones(5000), x])
    fits = []
    for start in ([0.0, 0.0, 0.0], [50.0, -400.0, 90.0]):
        descent = NewtonSolver(label.mean(), ridge=np.zeros(2))
        descent.trial = np.array(start)
        while not descent.done:
            margin = design @ descent.trial
            chance = np.exp(-np.logaddexp(0, -margin))
            loss = (np.logaddexp(0, margin) - label * margin).mean()
            hessian = (design.T * chance * (1 - chance)) @ design
            descent.update(loss, (chance - label) @ design / 5000, hessian / 5000)
        fits.append(descent.point)
    assert fits[1] == pytest.approx(fits[0], abs=1e-8)
    assert fits[0] == pytest.approx([-1, 2, 0], abs=0.15)


def test_a_descent_that_cannot_converge_fails_instead_of_giving_a_model():
    descent = NewtonSolver(0.5, ridge=np.zeros(1))
    with pytest.raises(NotConvergedError):
        while not descent.done:
            descent.update(np.nan, np.zeros(2), np.eye(2))
