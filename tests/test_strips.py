"""Compare latitude-strip searches with brute-force pairwise distances, using synthetic coordinates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS
from cabshare.kernels import strips
from cabshare.kernels.points import length
from cabshare.models.fitting import loss_and_derivatives
from cabshare.models.training_data import training_rows
from cabshare.operators.pairs import pairs_same_hour
from cabshare.operators.pieces import partition_into_tiles
from tests.busy_hours import make_busy_trips_df

LAYOUTS = ["city", "lattice", "far out", "nobody"]


def make_crowd(layout: str, size: int = 2_000) -> strips.Crowd:
    rng = np.random.default_rng(5)
    x, y = rng.normal([[-73.98], [40.75]], 0.02, (2, size))
    if layout == "lattice":
        x, y = x.round(2), y.round(2)
    if layout == "far out":
        x, y = (
            coords + rng.choice([0, 1e9, -1e12, 2**26 * 0.02 - coords.mean()], size)
            for coords in (x, y)
        )
    indices = np.arange(0 if layout == "nobody" else size)
    return strips.Crowd(
        rng.integers(0, 2, size), rng.integers(0, 64, size), x, y, indices, indices
    )


def compute_pairwise_distances(points: strips.Crowd) -> np.ndarray:
    """Return the matrix of distances from each trip to later trips in its group, with NaN elsewhere."""
    pair_mask = (points.group[:, None] == points.group) & (
        points.time[:, None] < points.time
    )
    pair_mask &= np.isin(np.arange(len(points.x)), points.members)
    return np.where(
        pair_mask,
        length(points.x[:, None] - points.x, points.y[:, None] - points.y),
        np.nan,
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    ("inner", "outer"), [(0.019, 0.021), (0.0, 0.02), (0.0, np.inf)]
)
def test_annulus_search_yields_each_pair_exactly_once(layout, inner, outer):
    points = make_crowd(layout)
    expected_distances = compute_pairwise_distances(points)
    pair_counts = np.zeros(expected_distances.shape, int)
    for idx_a, idx_b, distances in strips.iter_annulus_pairs(points, inner, outer):
        np.add.at(pair_counts, (idx_a, idx_b), 1)
        assert np.array_equal(distances, expected_distances[idx_a, idx_b])
    assert np.array_equal(
        pair_counts, (inner <= expected_distances) & (expected_distances <= outer)
    )


def test_thin_annulus_prunes_most_distance_computations(monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        strips, "length", lambda dx, dy: batch_sizes.append(len(dx)) or length(dx, dy)
    )
    list(strips.iter_annulus_pairs(make_crowd("city", 20_000), 0.0199, 0.0201))
    assert 0 < sum(batch_sizes) < 0.05 * 10_000**2


def test_skewed_hour_is_balanced_across_tiles(spark, settings):
    settings({"spark.cabshare.tileRows": 50})
    tiles = partition_into_tiles(
        make_busy_trips_df(spark, n_hours=1), HOUR_KEYS, []
    ).groupBy("tile")
    pairs_per_tile = [
        row[1]
        for row in tiles.agg(F.count_if("is_first") * F.count_if("is_second")).collect()
    ]
    assert (
        sum(pairs_per_tile) == 600**2 and max(pairs_per_tile) < sum(pairs_per_tile) / 8
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pair_and_neighbor_counts_match_brute_force(layout):
    points = make_crowd(layout)
    distances = compute_pairwise_distances(points)
    is_close = distances < 0.02
    assert strips.count_pairs(points) == np.isfinite(distances).sum()
    assert np.array_equal(
        strips.count_neighbors(points, 0.02),
        [is_close.sum(axis=1), is_close.sum(axis=0)],
    )
