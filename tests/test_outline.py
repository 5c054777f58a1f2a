"""Compare model fits that prune distant pairs with fits over all pairs, using synthetic trips."""

import numpy as np
import pytest

from cabshare.kernels.leaves import iter_nearby_blocks, iter_tile_pairs
from cabshare.kernels.points import Points
from tests.made_up import make_trip


def assert_same_model(actual, expected):
    assert actual.terms == pytest.approx(expected.terms, rel=1e-7)
    assert vars(actual.summary) == pytest.approx(vars(expected.summary), rel=1e-7)


def make_trips_at_latitudes(*latitudes: float) -> list[dict]:
    times = [f"08:{i // 60:02d}:{i % 60:02d}" for i in range(600)]
    return [
        make_trip(i, time, lat=latitudes[i % len(latitudes)])
        for i, time in enumerate(times)
    ]


def test_leaf_pruning_finds_all_close_pairs_with_few_extra_distance_computations():
    indices = np.arange(10_000)
    x, y = np.random.default_rng(5).normal([[-73.98], [40.75]], 0.03, (2, len(indices)))
    points = Points(indices, x, y, indices)
    n_computed = 0
    n_close = 0
    for left, right in iter_tile_pairs(
        indices, indices, points, np.zeros(len(indices))
    ):
        for *_, pair_mask, distances in iter_nearby_blocks(left, right, points, 0.02):
            n_computed += distances.size
            n_close += np.count_nonzero(pair_mask & (distances < 0.02))
    assert n_close == sum(
        points.take(i).can_share(points.take(slice(i)), 0.02).sum() for i in indices
    )
    assert n_computed < 2 * n_close
