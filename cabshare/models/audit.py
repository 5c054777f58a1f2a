"""Profile features and check them for label leakage before relying on a fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.functions.numeric import all_finite
from cabshare.models.pair_totals import Pairs, UnlistedPairs
from cabshare.models.training_data import ALL_FEATURES


def audit_features(pairs: Pairs, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Compute moments, label correlation and ``separates`` for each feature of the training pairs.

    ``separates`` is true if the feature's value ranges for the two labels do not overlap, which
    indicates label leakage. All statistics are derived from per-label moments aggregated in a
    single pass. Invalid values are excluded per feature.
    """
    stack_args = ", ".join(f"'{name}', {name}_0, {name}_1" for name in features)
    return (
        _moments_by_label(pairs, features)
        .selectExpr(f"stack({len(features)}, {stack_args}) AS (feature, no, yes)")
        .selectExpr(
            "*",
            "zeroifnull(no.n) + zeroifnull(yes.n) AS n_pairs",
            "zeroifnull(no.n * no.mean) + zeroifnull(yes.n * yes.mean) AS total",
            "zeroifnull(no.n * no.variance) + zeroifnull(yes.n * yes.variance) AS within",
            "if(least(no.low, yes.low) < greatest(no.high, yes.high), yes.mean - no.mean, NULL)"
            " * sqrt(try_divide(double(no.n) * yes.n, no.n + yes.n)) AS between",
        )
        .selectExpr(
            "feature",
            "n_pairs",
            "try_divide(total, n_pairs) AS mean",
            "sqrt(within + zeroifnull(between * between)) AS spread",
            "if(n_pairs > 1, spread / sqrt(n_pairs - 1), NULL) AS stddev",
            "try_divide(between, spread) AS label_correlation",
            "coalesce(no.high < yes.low OR yes.high < no.low, false) AS separates",
        )
        .drop("spread")
    )


def _moments_by_label(pairs: Pairs, features: Sequence[str]) -> DataFrame:
    """Return one row with the moments of each feature and label in ``<feature>_<label>``."""
    keys = [(name, label) for name in features for label in (0, 1)]
    if isinstance(pairs, UnlistedPairs):
        sql = "if(feature = '{0}' AND label = {1}, struct(n, mean, variance, low, high), NULL)"
        return pairs.moments().selectExpr(
            *(f"max({sql.format(n, k)}) AS {n}_{k}" for n, k in keys)
        )
    moments_sql = (
        "named_struct('n', count({0}), 'mean', avg({0}), 'variance', var_pop({0}),"
        " 'low', min({0}), 'high', max({0})) AS {0}"
    )
    return (
        pairs.withColumns(
            {n: F.when(all_finite(n), F.col(n).cast("double")) for n in features}
        )
        .groupBy("label")
        .agg(*(F.expr(moments_sql.format(name)) for name in features))
        .selectExpr(*(f"max(if(label = {k}, {n}, NULL)) AS {n}_{k}" for n, k in keys))
    )
