"""Clean raw trips and build the feature table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import INPUT_COLUMNS, POSITION_COLUMNS, ZONE_HOUR_KEYS
from cabshare.functions.geo import Rounding, grid_cell, zone_key
from cabshare.functions.numeric import distance_bucket
from cabshare.functions.times import calendar_date, hour_of_day, parse_time
from cabshare.operators.skew import with_salt
from cabshare.settings import TASK_ROWS

FEATURE_COLUMNS = (
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "pickup_grid_x",
    "pickup_grid_y",
    "pickup_zone",
    "distance_bucket",
)
PAIR_INPUT_COLUMNS = (
    *ZONE_HOUR_KEYS,
    "pickup_latitude",
    "pickup_longitude",
    "trip_distance",
    "passenger_count",
    "pickup_datetime",
)


class MissingColumnsError(ValueError):
    """Raised when the trips are missing required columns."""


def require_input_columns(trips: DataFrame) -> DataFrame:
    """Return ``trips`` unchanged, or raise an error listing every missing required column."""
    present = {name.lower() for name in trips.columns}
    missing = [name for name in INPUT_COLUMNS if name not in present]
    if missing:
        raise MissingColumnsError(
            f"the trips lack required columns: {', '.join(missing)}"
        )
    return trips


def project_trips(trips: DataFrame) -> DataFrame:
    """Select the trip id and the six input columns."""
    return require_input_columns(trips).select("trip_id", *INPUT_COLUMNS)


def is_clean() -> Column:
    """Check that both timestamps and the pickup position are non-null, plausible or not."""
    required = ("pickup_datetime", "dropoff_datetime", *POSITION_COLUMNS)
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null timestamp or pickup position. NaNs, zeros and duplicates are kept."""
    return trips.where(is_clean())


def trip_features(trips: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Add the time, grid and distance features. Unparseable values produce null features."""
    for step in _feature_steps(rounding):
        trips = trips.withColumns(step)
    return trips


def timed_trips(trips: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Return the clean trips with a parseable pickup time, with features. Only these can pair."""
    return trip_features(clean_trips(trips), rounding).where("pickup_ts IS NOT NULL")


def zoned_trips(trips: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Return the ``timed_trips`` that also have a pickup zone."""
    return timed_trips(trips, rounding).where("pickup_zone IS NOT NULL")


def project_pair_inputs(features: DataFrame) -> DataFrame:
    """Select the feature columns used for pairing and training."""
    return features.select("trip_id", *PAIR_INPUT_COLUMNS)


def preview(frame: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` sorted by ``order_by``."""
    return (frame.orderBy(*order_by) if order_by else frame).limit(n)


def repartition_by_keys(
    features: DataFrame,
    keys: Sequence[str] = ZONE_HOUR_KEYS,
    n_partitions: int | None = None,
) -> DataFrame:
    """Hash-partition the trips by ``keys``, using the same assignment as Spark's bucketing.

    Rows with the same key stay together, unless the key is too large for one task. Such a key is
    salted across consecutive partitions.
    """
    n_partitions = n_partitions or int(
        features.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = with_salt(features, keys, TASK_ROWS.of(features))
    partition_id = F.pmod(F.hash(*keys) + F.col("lane"), n_partitions).cast("int")
    return salted.repartitionById(n_partitions, partition_id).drop("lane")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in executor memory or on disk for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@cache
def _feature_steps(rounding: Rounding) -> list[dict[str, Column]]:
    # Wrapping the timestamp in a generator (explode) parses it once per row. As a plain column,
    # Spark would parse it again for every date or hour filter that it pushes down toward the scan.
    return [
        {"pickup_ts": F.explode(F.array(parse_time("pickup_datetime")))},
        {
            "pickup_date": calendar_date("pickup_ts"),
            "pickup_hour": hour_of_day("pickup_ts"),
            "pickup_grid_x": grid_cell("pickup_longitude", rounding),
            "pickup_grid_y": grid_cell("pickup_latitude", rounding),
            "distance_bucket": distance_bucket("trip_distance"),
        },
        {"pickup_zone": zone_key("pickup_grid_x", "pickup_grid_y")},
    ]
