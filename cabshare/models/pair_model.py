"""The fitted ride-sharing classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.functions.numeric import all_finite, as_column


@dataclass(frozen=True)
class FitSummary:
    """Training statistics of a fitted model. ``training_rows`` includes skipped pairs."""

    training_rows: int
    fitted_pairs: int
    shareable_pairs: int
    log_loss: float
    passes: int

    @property
    def n_classes(self) -> int:
        return (self.shareable_pairs > 0) + (self.shareable_pairs < self.fitted_pairs)


class PairModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A Spark ML logistic regression model over plain numeric columns.

    ``transform`` adds ``margin``, ``probability`` and ``prediction``, all null where a feature is
    invalid. Scoring uses native column expressions, so it runs in the stage that generates the
    pairs and supports streaming. Use ``save`` and ``load`` as for any Spark ML model; ``summary``
    is not saved.
    """

    weights = Param(
        Params._dummy(),
        "weights",
        "the intercept, then the coefficient of each unscaled input column",
        TypeConverters.toListFloat,
    )

    def __init__(
        self,
        features: Sequence[str] = (),
        weights: Sequence[float] = (0.0,),
        summary: FitSummary | None = None,
    ):
        super().__init__()
        self._set(
            inputCols=list(features), weights=[float(weight) for weight in weights]
        )
        self.summary = summary

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients, keyed by 'intercept' and by feature name."""
        names = ["intercept", *self.getInputCols()]
        return dict(zip(names, self.getOrDefault(self.weights), strict=True))

    def margin(self) -> Column:
        """Return the linear score (log-odds) as a column expression."""
        (_, intercept), *coefs = self.terms.items()
        return F.expr(
            " + ".join([f"{intercept!r}D", *(f"{w!r}D * `{n}`" for n, w in coefs)])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.withColumn(
                "margin", F.when(all_finite(*self.getInputCols()), self.margin())
            )
            .withColumn("probability", sigmoid("margin"))
            .withColumn("prediction", F.expr("int(probability > 0.5)"))
        )


def sigmoid(margin: Column | str) -> Column:
    """Convert a linear score to the probability of label 1."""
    return 1 / (1 + F.exp(-as_column(margin)))
