"""Resample a corpus to match target domain weights, using soft domain assignments.

All document processing uses built-in Spark functions.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.domain_classifier import DomainClassifier
from cabshare.llm.rows import row_key
from cabshare.sources.storage import materialize, releases_intermediates

_LOG = logging.getLogger(__name__)

# A step size of 1 always reduces the loss. Each iteration's line search also tries these multiples
# of the previous best step size.
_STEP_FACTORS = (0.3, 1.0, 3.0, 10.0, 100.0)
_STEPS_PER_CHECKPOINT = 6

# The fit has converged when a step reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 1e-4


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` ``n_copies`` times, as computed by ``mixing_rates``.

    Adds ``domain`` and ``copy_no``, replacing any input columns with those names.
    """
    keyed_docs = docs.select(
        row_key().alias("row_key"),
        F.struct("*").dropFields("domain", "copy_no").alias("row"),
    )
    copy_no = F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy_no")
    return keyed_docs.join(rates.where("n_copies > 0"), "row_key").select(
        "row.*", "domain", copy_no
    )


@releases_intermediates
def mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 8.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates so that each domain's token share matches ``weights``.

    A document sampled at ``rate`` contributes ``rate * n_tokens * posterior`` tokens to each domain.
    Rates between 0 and ``max_rate`` are fitted until every domain's expected total is within
    ``tolerance`` (a fraction of the whole mix) of its target. The mix has ``size`` times as many
    tokens as the corpus. Infeasible targets log a warning and yield the least-squares fit. Missing
    weights default to 0, weights of unknown domains are ignored, and the rest are normalized.

    Returns ``row_key``, ``doc_id``, ``n_rows``, ``n_tokens``, the most likely ``domain`` (ties go to
    the first name), a map of ``posteriors``, ``rate`` and ``n_copies``. ``n_copies`` is the rate
    stochastically rounded using a hash of the row and ``seed``, so it is deterministic across
    reruns and task retries.

    Long texts are never truncated; null and empty texts get a rate of 0. Rows with the same id and
    text share one result, weighted by ``n_rows``; other rows with a duplicate or null id are treated
    as separate documents. If the classifier has no domains, all texts get the same rate.
    """
    if (
        size <= 0
        or max_rate <= 0
        or not all(0 <= w < math.inf for w in weights.values())
    ):
        raise ValueError(
            "size and max_rate must be positive, and no weight may be negative"
        )
    domain_weights = [weights.get(domain, 0) for domain in classifier.domains]
    if domain_weights and not any(domain_weights):
        raise ValueError(f"none of the domains {classifier.domains} has a weight")

    initial_rate = F.when(F.col("n_tokens") > 0, min(size, max_rate)).otherwise(0.0)
    rates = materialize(
        classifier.memberships(docs).withColumn("rate", initial_rate), "memberships"
    )
    if domain_weights:
        targets = [size * weight / sum(domain_weights) for weight in domain_weights]
        rates = _fit_rates(rates, targets, max_rate, tolerance * size)

    domains = F.lit(list(classifier.domains)).cast("array<string>")
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64("row_key", F.lit(seed)), 11
    ) / float(2**53)
    return rates.select(
        "row_key",
        "doc_id",
        "n_rows",
        "n_tokens",
        F.get(domains, top_domain_index).alias("domain"),
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_sample).alias("n_copies"),
    )


def _fit_rates(
    rates: DataFrame, targets: Sequence[float], max_rate: float, tolerance: float
) -> DataFrame:
    """Minimize the sum over domains of (total - target)² / base_share by projected gradient descent.

    Totals, targets and base shares (the totals at rate 1) are fractions of the corpus token count.
    The rates stay distributed: each update is a column expression, and a single aggregation
    evaluates several step sizes at once. Only those aggregates are collected to the driver.
    """
    tokens = F.col("n_rows") * F.col("n_tokens")
    corpus_tokens = rates.agg(F.sum(tokens)).first()[0]
    if not corpus_tokens:
        return rates
    domain_indices = range(len(targets))

    def compute_totals(trial_rates: list[Column]) -> list[list[float]]:
        domain_sums = [
            F.sum(F.col("trial") * tokens * F.col("posteriors")[d])
            for d in domain_indices
        ]
        trials_df = rates.select(
            "*", F.posexplode(F.array(*trial_rates)).alias("trial_no", "trial")
        )
        rows = sorted(trials_df.groupBy("trial_no").agg(*domain_sums).collect())
        return [[total / corpus_tokens for total in row[1:]] for row in rows]

    def compute_loss(totals: list[float]) -> float:
        return sum(
            (totals[d] - targets[d]) ** 2 / base_shares[d] for d in domain_indices
        )

    base_shares, totals = compute_totals([F.lit(1.0), F.col("rate")])
    base_shares = [max(share, tolerance) for share in base_shares]
    step_size = 1.0
    for iteration in count(1):
        if all(abs(totals[d] - targets[d]) <= tolerance for d in domain_indices):
            return rates
        residuals = [(totals[d] - targets[d]) / base_shares[d] for d in domain_indices]
        gradient = sum(
            F.col("posteriors")[d] * residuals[d] for d in domain_indices
        ) * F.signum("n_tokens")
        step_sizes = [1.0, *(step_size * factor for factor in _STEP_FACTORS)]
        trial_rates = [
            F.least(
                F.greatest(F.col("rate") - trial_step * gradient, F.lit(0.0)),
                F.lit(max_rate),
            )
            for trial_step in step_sizes
        ]
        results = zip(compute_totals(trial_rates), step_sizes, trial_rates, strict=True)
        new_totals, step_size, rate = min(
            results, key=lambda result: compute_loss(result[0])
        )
        rates = rates.withColumn("rate", rate)
        max_change = max(abs(new_totals[d] - totals[d]) for d in domain_indices)
        if max_change <= tolerance and compute_loss(new_totals) >= (
            1 - _MIN_IMPROVEMENT
        ) * compute_loss(totals):
            _LOG.warning(
                "the targets %s cannot be met; the closest mix is %s",
                targets,
                new_totals,
            )
            return rates
        totals = new_totals
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates, "rates")
