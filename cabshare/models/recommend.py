"""Recommend ride-sharing partners using the leak-free classifier."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS
from cabshare.kernels.additive import lowest_in_prefix
from cabshare.kernels.points import Points
from cabshare.models.pair_model import PairModel, sigmoid
from cabshare.models.training_data import LEAK_FREE_FEATURES, has_valid_features
from cabshare.operators.grouped import (
    POINT_COLUMNS,
    TILE,
    assign_tiles,
    solve_groups,
    solve_small_hour_groups,
)
from cabshare.operators.skew import split_by_size
from cabshare.settings import TASK_ROWS

_SCORE_COLUMNS = ("score_a", "score_b")
_RECOMMENDATION_SCHEMA = "partner_rank int, partner_id bigint, score double"


def recommend_partners(trips: DataFrame, model: PairModel, k: int = 3) -> DataFrame:
    """Return the top ``k`` same-hour partners by model score for each of the ``timed_trips``.

    A pair's score is the sum of one term for its earlier trip and one for its later trip. Later
    partners can therefore be ranked by their own term, independently of the probe trip, and
    likewise for earlier ones. Running top-k lists give the exact result without scoring any other
    pairs. Ties are broken by the lower id.
    """
    if tuple(model.getInputCols()) != LEAK_FREE_FEATURES:
        raise ValueError(
            f"the model must use exactly the features {LEAK_FREE_FEATURES}"
        )
    terms = model.terms
    passengers = F.col("passenger_count")
    miles = F.col("trip_distance")
    scored = trips.where(has_valid_features()).withColumns(
        {
            f"score_{side}": passengers * terms[f"passenger_{side}"]
            + miles * terms[f"trip_{side}"]
            for side in "ab"
        }
    )

    def solve_hour(points: Points, *scores: np.ndarray):
        all_indices = np.arange(points.size)
        return _top_k_partners(points, all_indices, all_indices, *scores, k)

    def solve_tile(points: Points, is_probe: np.ndarray, *scores: np.ndarray):
        return _top_k_partners(
            points, np.nonzero(is_probe)[0], np.nonzero(~is_probe)[0], *scores, k
        )

    small_groups, large_groups = split_by_size(scored, HOUR_KEYS, TASK_ROWS.of(trips))
    partners = solve_small_hour_groups(
        small_groups, solve_hour, _RECOMMENDATION_SCHEMA, inputs=_SCORE_COLUMNS
    )
    if large_groups is not None:
        tiles = assign_tiles(
            large_groups, _select_candidates(large_groups, k), HOUR_KEYS
        )
        inputs = ["is_probe", *_SCORE_COLUMNS]
        per_tile = solve_groups(
            tiles,
            [*HOUR_KEYS, *TILE],
            solve_tile,
            _RECOMMENDATION_SCHEMA,
            inputs=inputs,
        )
        rank_window = Window.partitionBy("trip_id").orderBy(
            F.desc("score"), "partner_id"
        )
        ranked = per_tile.withColumn("partner_rank", F.row_number().over(rank_window))
        partners = partners.union(ranked.where(f"partner_rank <= {k}"))
    probability = sigmoid(F.col("score") + terms["intercept"])
    return partners.withColumn("probability", probability).drop("score")


def _select_candidates(trips: DataFrame, k: int) -> DataFrame:
    """Select the possible partners: the top ``k`` trips per pickup time by either score."""
    window = Window.partitionBy(*HOUR_KEYS, "pickup_datetime")
    top_a, top_b = (
        trips.withColumn(
            "rank", F.row_number().over(window.orderBy(F.desc(score), "trip_id"))
        )
        .where(f"rank <= {k}")
        .select(*HOUR_KEYS, *POINT_COLUMNS, *_SCORE_COLUMNS)
        for score in _SCORE_COLUMNS
    )
    return top_a.union(top_b).distinct()


def _top_k_partners(
    points: Points,
    probes: np.ndarray,
    candidates: np.ndarray,
    score_a: np.ndarray,
    score_b: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return probe index, rank, id and score of each probe's top ``k`` earlier or later trips."""
    ids, scores = [], []
    for time, probe_score, partner_score in (
        (points.time, score_b, score_a),
        (-points.time, score_a, score_b),
    ):
        by_score = candidates[np.argsort(-partner_score[candidates], kind="stable")]
        time_order = np.argsort(time[by_score])
        prefix_lengths = np.searchsorted(time[by_score[time_order]], time[probes])
        ranks = lowest_in_prefix(time_order, prefix_lengths, k)
        ids.append(np.append(points.ids[by_score], 0)[ranks])
        scores.append(
            probe_score[probes, None]
            + np.append(partner_score[by_score], np.nan)[ranks]
        )
    ids, scores = np.hstack(ids), np.hstack(scores)
    top_k = np.lexsort((ids, -scores))[:, :k]
    ids = np.take_along_axis(ids, top_k, 1)
    scores = np.take_along_axis(scores, top_k, 1)
    probe_idx, rank_idx = valid_idx = np.nonzero(~np.isnan(scores))
    return probes[probe_idx], rank_idx + 1, ids[valid_idx], scores[valid_idx]
