"""Fit a logistic regression on all pairs in a few aggregations, without materialising the pairs.

There are too many pairs to cache, and MLlib would scan them up to a hundred times. With only a
handful of features, one aggregation yields the gradient and Hessian, and Newton's method converges
in a few passes. Every statistic used by the fit is an aggregate over all pairs.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabshare.functions.numeric import all_finite
from cabshare.kernels.newton import NewtonSolver
from cabshare.models.pair_model import FitSummary, PairModel
from cabshare.models.pair_totals import OUTLINE_REACH, Pairs, UnlistedPairs
from cabshare.models.training_data import (
    ALL_FEATURES,
    INVALID_FEATURE_MESSAGE,
    OnInvalid,
    is_strict,
)

log = logging.getLogger(__name__)

# If one feature separates the labels, the initial margin at the class mean nearest the boundary.
_INITIAL_MARGIN = 400.0
# The margin of a model fitted on a single class; its probability is within 1e-13 of 0 or 1.
_SATURATION_MARGIN = 30.0

_STAT_AGGREGATES = {"low": "min", "mean": "avg", "high": "max"}


class NoTrainingPairsError(ValueError):
    """Raised when there are no pairs with valid features to fit a model on."""

    def __init__(self):
        super().__init__(
            "no pair can be fitted: there is none whose features are all valid"
        )


class InvalidFeatureError(ValueError):
    """Raised in strict mode when a feature is null or non-finite."""


class PairCounts(NamedTuple):
    """Counts of usable pairs by label, and of pairs skipped because of an invalid feature."""

    negatives: int
    positives: int
    skipped: int = 0

    @property
    def usable(self) -> int:
        return self.negatives + self.positives


def fit_pair_model(
    pairs: Pairs,
    features: Sequence[str] = ALL_FEATURES,
    on_invalid: OnInvalid = "skip",
    allow_empty: bool = False,
) -> PairModel:
    """Fit an unregularised model with intercept on a training DataFrame or ``UnlistedPairs``.

    With ``allow_empty``, an input with no usable pairs yields a model that always predicts 0.5.
    """
    stats = _compute_label_stats(pairs, features)
    counts = PairCounts(
        *(stats[label].n if label in stats else 0 for label in (0, 1, None))
    )
    if is_strict(on_invalid) and counts.skipped:
        raise InvalidFeatureError(
            f"{INVALID_FEATURE_MESSAGE} ({counts.skipped} pairs in all)"
        )
    if not counts.usable and not allow_empty:
        raise NoTrainingPairsError
    if not (counts.negatives and counts.positives):
        return build_fitted_model(features, counts, None)

    solver = NewtonSolver(
        counts.positives / counts.usable, ridge=np.zeros(len(features))
    )
    damping = np.diag(_choose_initial_weights(solver, stats[0], stats[1]))
    valid_pairs = (
        pairs
        if isinstance(pairs, UnlistedPairs)
        else pairs.where(all_finite(*features))
    )
    weight = 1 / counts.usable
    while not solver.done:
        loss, gradient, hessian = loss_and_derivatives(
            valid_pairs, features, solver, weight
        )
        solver.update(loss, gradient, hessian + hessian[0, 0] * damping, recentre=True)
    return build_fitted_model(features, counts, solver)


def build_fitted_model(
    features: Sequence[str], counts: PairCounts, solver: NewtonSolver | None
) -> PairModel:
    """Build the model from the solver's final weights, or a constant one if a class is missing."""
    if solver is not None:
        weights = solver.point
        loss = float(solver.loss)
        passes = solver.passes
    else:
        intercept = _SATURATION_MARGIN * np.sign(counts.positives - counts.negatives)
        weights = [intercept, *np.zeros(len(features))]
        loss = 0.0
        passes = 0
        if counts.usable:
            log.warning("only one class occurs; the model predicts it for every input")
        else:
            log.warning(
                "no pair can be fitted; the model answers one half for every input"
            )
    n_rows = counts.usable + counts.skipped
    summary = FitSummary(n_rows, counts.usable, counts.positives, loss, passes)
    return PairModel(features, weights, summary)


def _compute_label_stats(
    pairs: Pairs, features: Sequence[str]
) -> dict[int | None, Row]:
    """Compute ``n`` and each feature's ``low``, ``mean`` and ``high`` per label (None if skipped).

    A statistic may be a bound rather than an exact value, but only if the fit is unaffected.
    """
    if not isinstance(pairs, UnlistedPairs):
        agg_exprs = [
            F.expr(
                f"array({', '.join(f'{agg_func}(double({n}))' for n in features)}) AS {alias}"
            )
            for alias, agg_func in _STAT_AGGREGATES.items()
        ]
        label = F.when(all_finite(*features), F.col("label"))
        by_label = pairs.groupBy(label).agg(F.count("*").alias("n"), *agg_exprs)
        return {row[0]: row for row in by_label.collect()}

    if set(features) != set(ALL_FEATURES):
        raise ValueError(
            f"unlisted pairs are fitted on exactly the features {ALL_FEATURES}"
        )
    if (approx_moments := pairs.outline()) is not None:
        stats = _stats_from_moments(approx_moments, features)
        if _bounds_are_sufficient(stats, features.index("pickup_distance")):
            return stats
    return _stats_from_moments(pairs.moments(usable_only=True), features)


def _stats_from_moments(
    moments: DataFrame, features: Sequence[str]
) -> dict[int | None, Row]:
    by_key = {(row.label, row.feature): row for row in moments.collect()}
    stats = {label: row for (label, _), row in by_key.items()}
    for label in stats.keys() - {None}:
        fields = {
            alias: [by_key[label, name][alias] for name in features]
            for alias in _STAT_AGGREGATES
        }
        stats[label] = Row(n=stats[label].n, **fields)
    return stats


def _bounds_are_sufficient(stats: dict[int | None, Row], distance_idx: int) -> bool:
    """Check that exact statistics for distant pairs would not change ``_choose_initial_weights``.

    This holds if only the distance separates the labels and label 1 is closer to the boundary.
    """
    if not {0, 1} <= stats.keys():
        return True
    neg, pos = stats[0], stats[1]
    separating = np.flatnonzero(np.less(neg.high, pos.low) | np.less(pos.high, neg.low))
    boundary = (pos.high[distance_idx] + neg.low[distance_idx]) / 2
    return (
        separating.tolist() == [distance_idx]
        and neg.low[distance_idx] < OUTLINE_REACH
        and boundary - pos.mean[distance_idx] <= neg.mean[distance_idx] - boundary
    )


def _choose_initial_weights(solver: NewtonSolver, neg: Row, pos: Row) -> np.ndarray:
    """Initialise the solver along a feature that perfectly separates the labels, if there is one.

    The loss then decreases indefinitely in that direction. Starting from a constant model, Newton's
    method would need dozens of passes to find it, slowed down by the most distant pairs.

    With this initialisation, only pairs near the decision boundary contribute to the Hessian. The
    return value is a damping variance per term, which prevents a step along another feature from
    misclassifying that feature's extreme outliers.
    """
    # After centring, a constant feature is exactly 0, so its coefficient stays 0.
    solver.centre = np.clip(pos.mean, pos.low, pos.high)
    for sign, lower, upper in ((1, neg, pos), (-1, pos, neg)):
        for feature_idx in np.flatnonzero(np.less(lower.high, upper.low)):
            boundary = (lower.high[feature_idx] + upper.low[feature_idx]) / 2
            gap = min(
                boundary - lower.mean[feature_idx], upper.mean[feature_idx] - boundary
            )
            if gap > 0:
                slope = sign * _INITIAL_MARGIN / gap
                solver.trial = np.zeros(len(solver.point))
                solver.trial[[0, feature_idx + 1]] = -slope * boundary, slope
                ranges = np.maximum(neg.high, pos.high) - np.minimum(neg.low, pos.low)
                ranges[feature_idx] = 0
                return np.r_[0, ranges / _INITIAL_MARGIN] ** 2
    return np.zeros(len(solver.point))


def loss_and_derivatives(
    pairs: Pairs, features: Sequence[str], solver: NewtonSolver, weight: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted loss, gradient and Hessian at the solver's trial point in one pass."""
    if isinstance(pairs, UnlistedPairs):
        return pairs.loss_and_derivatives(features, solver, weight)
    terms = range(len(features) + 1)
    feature_centres = zip(terms[1:], features, solver.centre.tolist(), strict=True)
    upper_indices = list(combinations_with_replacement(terms, 2))
    loss, gradient, upper_triangle = (
        pairs.withColumn("margin", PairModel(features, solver.trial).margin())
        .selectExpr(
            "label",
            "margin",
            f"{weight!r}D AS weight",
            "exp(-abs(margin)) AS odds",
            "1D AS x_0",
            *(f"{name} - {centre!r}D AS x_{i}" for i, name, centre in feature_centres),
        )
        .selectExpr(
            "*",
            "weight * (if(margin > 0, 1, odds) / (1 + odds) - label) AS error",
            "weight * odds / ((1 + odds) * (1 + odds)) AS doubt",
        )
        .selectExpr(
            "sum(weight * (log1p(odds) + greatest(margin, 0) - label * margin))",
            f"array({', '.join(f'sum(error * x_{i})' for i in terms)})",
            f"array({', '.join(f'sum(doubt * x_{i} * x_{j})' for i, j in upper_indices)})",
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.triu_indices(len(terms))] = upper_triangle
    return loss, np.array(gradient), hessian + np.triu(hessian, 1).T
