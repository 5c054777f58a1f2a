"""Mileage and fare savings from ride sharing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import PAIR_ID_COLUMNS
from cabshare.functions.numeric import is_finite

_AMOUNT_COLUMNS = {"miles": "trip_distance", "fares": "fare_amount"}


def savings_by_day(trips: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the daily miles and fares of ``timed_trips``, and the amounts saved by ``matches``.

    Each trip must appear in at most one pair of ``matches``. A pair saves the smaller of its two
    distances and, independently, of its two fares. Null, non-finite or negative amounts count as 0.
    """
    ride_assignments = matches.select(
        F.explode(F.array(*PAIR_ID_COLUMNS)).alias("trip_id"),
        F.col("trip_id_a").alias("ride"),
    )
    rides = (
        trips.join(ride_assignments, "trip_id", "left")
        .groupBy("pickup_date", F.coalesce("ride", "trip_id"))
        .agg(
            F.count("*").alias("riders"),
            *(
                F.sum(_positive_or_zero(column)).alias(name)
                for name, column in _AMOUNT_COLUMNS.items()
            ),
            *(
                F.min(_positive_or_zero(column)).alias(f"least_{name}")
                for name, column in _AMOUNT_COLUMNS.items()
            ),
        )
    )
    return rides.groupBy("pickup_date").agg(
        F.sum("riders").alias("n_trips"),
        F.expr("count_if(riders = 2) AS shared_rides"),
        *(F.sum(name).alias(f"total_{name}") for name in _AMOUNT_COLUMNS),
        *(
            F.expr(f"sum(if(riders = 2, least_{name}, 0)) AS saved_{name}")
            for name in _AMOUNT_COLUMNS
        ),
    )


def _positive_or_zero(column: str) -> Column:
    return F.when(is_finite(column) & (F.col(column) > 0), F.col(column)).otherwise(0.0)
