"""Build the labelled trip pairs used to train the classifiers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, PAIR_ID_COLUMNS, POSITION_COLUMNS
from cabshare.functions.numeric import all_finite
from cabshare.operators.joins import cached_self_join
from cabshare.operators.pairs import distance_between, label_pairs

OnInvalid = Literal["skip", "error"]

LEAK_FREE_FEATURES = ("passenger_a", "passenger_b", "trip_a", "trip_b")
# The label is a threshold on the pickup distance, so using it as a feature leaks the target.
ALL_FEATURES = (*LEAK_FREE_FEATURES, "pickup_distance")

INVALID_FEATURE_MESSAGE = "a pair has a null or non-finite feature"


def is_strict(on_invalid: OnInvalid) -> bool:
    """Return whether an invalid feature should fail the job."""
    if on_invalid not in ("skip", "error"):
        raise ValueError(f"on_invalid must be 'skip' or 'error', not {on_invalid!r}")
    return on_invalid == "error"


def has_valid_features() -> Column:
    """Return a predicate for trips whose leak-free features are non-null and finite."""
    return all_finite("passenger_count", "trip_distance")


def training_rows(pairs: DataFrame) -> DataFrame:
    """Select each pair's ids, hour, label and five features. Invalid features pass through."""
    return label_pairs(pairs).selectExpr(
        *PAIR_ID_COLUMNS,
        *HOUR_KEYS,
        "label",
        "passenger_count_a AS passenger_a",
        "passenger_count_b AS passenger_b",
        "trip_distance_a AS trip_a",
        "trip_distance_b AS trip_b",
        "pickup_distance",
    )


@contextmanager
def reusable_training_rows(
    trips: DataFrame, keys: Sequence[str] = HOUR_KEYS
) -> Iterator[DataFrame]:
    """Yield ``training_rows`` for all pairs on ``keys``, caching the join inputs for reuse."""
    projected = trips.select(
        *keys,
        "trip_id",
        "pickup_datetime",
        *POSITION_COLUMNS,
        "passenger_count",
        "trip_distance",
    )
    with cached_self_join(projected.dropna(subset=list(keys)), keys) as pairs:
        yield training_rows(pairs.withColumn("pickup_distance", distance_between()))


def with_feature_array(df: DataFrame, on_invalid: OnInvalid = "skip") -> DataFrame:
    """Add ``features``, an array of the five features as doubles.

    If any feature is invalid, the array is null (``"skip"``) or the job fails (``"error"``).
    """
    features = F.when(
        all_finite(*ALL_FEATURES), F.array(*ALL_FEATURES).cast("array<double>")
    )
    if is_strict(on_invalid):
        message = F.format_string(
            f"{INVALID_FEATURE_MESSAGE}: trips %d and %d", *PAIR_ID_COLUMNS
        )
        features = features.otherwise(F.raise_error(message))
    return df.withColumn("features", features)
