"""Brute-force reference implementations used to verify the library's optimized algorithms."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd

from cabshare.queries.sql_parts import PAIRS_CTE
from tests.comparison import run_sql


def select(data_dir: str, statement: str) -> pd.DataFrame:
    """Run ``statement`` against the ``clean``, ``trips``, ``pairs`` and ``links`` CTEs."""
    return run_sql(data_dir, f"{PAIRS_CTE} {statement}").to_pandas()


def all_pairs(data_dir: str, condition: str = "true") -> pd.DataFrame:
    return select(data_dir, f"SELECT * EXCLUDE (a, b) FROM pairs WHERE {condition}")


def greedy_matches(edges: list[tuple[float, int, int]]) -> set[tuple[int, int]]:
    """Match ``(distance, a, b)`` edges in ascending order, skipping already matched nodes."""
    matched_nodes, matches = set(), set()
    for _, a, b in sorted(edges):
        if a not in matched_nodes and b not in matched_nodes:
            matched_nodes |= {a, b}
            matches.add((a, b))
    return matches


def maximum_matching_size(edges: list[tuple[int, int]]) -> int:
    """Compute the maximum matching size as half the rank of a randomized Tutte matrix."""
    if not edges:
        return 0
    nodes, endpoints = np.unique(edges, return_inverse=True)
    matrix = np.zeros((len(nodes), len(nodes)))
    matrix[tuple(endpoints.reshape(-1, 2).T)] = np.random.default_rng(0).normal(
        size=len(edges)
    )
    return np.linalg.matrix_rank(matrix - matrix.T) // 2


def assert_maximal_pools(
    pool_by_trip: dict, party_sizes: dict, edges: list[tuple[int, int]]
) -> None:
    """Assert that pools are feasible, keyed by their lowest trip id, and cannot be merged."""
    edge_set = {frozenset(edge) for edge in edges}
    pools = defaultdict(list)
    for trip, pool in pool_by_trip.items():
        pools[pool].append(trip)

    def is_feasible(trips: list) -> bool:
        within_capacity = sum(party_sizes[trip] for trip in trips) <= 4
        return within_capacity and all(
            frozenset(pair) in edge_set for pair in combinations(trips, 2)
        )

    for pool, trips in pools.items():
        assert pool == min(trips) and is_feasible(trips)
    for a, b in edges:
        if (
            a in pool_by_trip
            and b in pool_by_trip
            and pool_by_trip[a] != pool_by_trip[b]
        ):
            assert not is_feasible(pools[pool_by_trip[a]] + pools[pool_by_trip[b]])


def design_matrix(pairs: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(pairs)), pairs[list(features)].to_numpy(float)])


def fit_logistic_regression(
    pairs: pd.DataFrame, features, penalty=0.0, balanced=False
) -> np.ndarray:
    """Fit the intercept and coefficients with iteratively reweighted least squares (IRLS)."""
    x = design_matrix(pairs, features)
    y = pairs["label"].to_numpy()
    weight = 1 / np.bincount(y)[y] if balanced else np.full(len(y), 1 / len(y))
    ridge = np.diag(penalty * x.var(axis=0, ddof=1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + ridge @ beta)
    return beta


def predict_probabilities(
    pairs: pd.DataFrame, features, beta: np.ndarray
) -> np.ndarray:
    margin = (design_matrix(pairs, features) * beta).sum(axis=1)
    return 1 / (1 + np.exp(-margin))


def log_loss(label: pd.Series, probability) -> float:
    return float(-np.log(np.where(label == 1, probability, 1 - probability)).mean())


def auc(label: pd.Series, score) -> float:
    is_positive = np.asarray(label) == 1
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()[is_positive]
    return (ranks.mean() - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
