"""Weak supervision: estimate the accuracy of good/bad/abstain rules from their agreement alone."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Each rule triples the number of possible vote patterns, so this limit bounds driver memory.
MAX_RULES = 12

# Prior on each rule's accuracy, as pseudocounts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LabelModel:
    """Label model with independent rule errors and one accuracy per rule (Ratner et al., 2016)."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability of ``GOOD``, given an array with one vote per rule."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_logit(self.good_share)))))


def fit_label_model(df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the ``votes`` column using expectation-maximisation (EM).

    Rows with identical votes are equivalent under the model, so Spark aggregates them to one count
    per vote pattern, and EM iterates over those counts until the likelihood converges. Accuracies
    are clipped to at least 0.5, which also resolves the label-switching ambiguity.
    """
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed, not {n_rules}")
    patterns = sorted(df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns], float).reshape(
        -1, n_rules
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    good_mask, bad_mask = votes == GOOD, votes == BAD

    good_prior = 0.5
    accuracies = np.full(n_rules, _PRIOR_RIGHT / _PRIOR_VOTES)
    prev_objective = -math.inf
    while True:
        log_accuracy = np.log(accuracies)
        log_error = np.log1p(-accuracies)
        log_joint_good = (
            math.log(good_prior) + good_mask @ log_accuracy + bad_mask @ log_error
        )
        log_joint_bad = (
            math.log1p(-good_prior) + good_mask @ log_error + bad_mask @ log_accuracy
        )
        log_marginal = np.logaddexp(log_joint_good, log_joint_bad)
        log_prior = (
            _PRIOR_RIGHT * log_accuracy.sum()
            + (_PRIOR_VOTES - _PRIOR_RIGHT) * log_error.sum()
        )
        objective = (
            counts @ log_marginal + log_prior + math.log(good_prior * (1 - good_prior))
        )
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            return LabelModel(good_prior, tuple(accuracies.tolist()))
        prev_objective = objective

        expected_good = counts * np.exp(log_joint_good - log_marginal)
        n_correct = expected_good @ good_mask + (counts - expected_good) @ bad_mask
        n_votes = counts @ (good_mask | bad_mask)
        accuracies = np.maximum(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), 0.5
        )
        good_prior = float((expected_good.sum() + 1) / (counts.sum() + 2))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
