"""Arrival delay metrics for late-arriving source records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.functions.times import MICROS_PER_SECOND, wall_clock_micros

_HOUR, _DAY = 3_600, 86_400

# Inclusive upper bound of each delay band, in seconds.
DELAY_LIMITS = {
    "15m": _HOUR // 4,
    "1h": _HOUR,
    "2h": 2 * _HOUR,
    "6h": 6 * _HOUR,
    "1d": _DAY,
    "7d": 7 * _DAY,
    "30d": 30 * _DAY,
    "90d": 90 * _DAY,
}


def arrival_delay_histogram(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count trips by wall-clock delay from pickup to ``arrived_at``, including empty bands.

    ``trips`` is the output of ``timed_trips``. Trips with no arrival time fall in 'unknown', and
    trips that arrive before their pickup in 'negative'. ``covered_share`` is the fraction of the
    remaining trips that a stream would keep with the band's upper bound as its allowed lateness.
    """
    band_names = ["unknown", "negative", *DELAY_LIMITS, "longer"]
    delay = F.col("delay")
    checks = [
        delay >= 0,
        *(delay > limit * MICROS_PER_SECOND for limit in DELAY_LIMITS.values()),
    ]
    band_index = F.zeroifnull(sum((check.cast("int") for check in checks), F.lit(1)))
    bands = (
        trips.select("trip_id", "pickup_ts")
        .join(arrivals.select("trip_id", "arrived_at"), "trip_id", "left")
        .withColumn(
            "delay", wall_clock_micros("arrived_at") - wall_clock_micros("pickup_ts")
        )
        .groupBy(band_index.alias("band"))
        .agg(
            F.count("*").alias("n"), (F.max(delay) / MICROS_PER_SECOND).alias("longest")
        )
        .agg(F.collect_list(F.struct("band", "n", "longest")).alias("bands"))
    )

    def count_trips_sql(condition: str) -> str:
        return f"aggregate(filter(bands, b -> b.band {condition}), 0L, (sum, b) -> sum + b.n)"

    coverage_sql = f"try_divide({count_trips_sql('BETWEEN 2 AND band')}, {count_trips_sql('>= 2')})"
    return bands.select(
        "bands", F.posexplode(F.lit(band_names)).alias("band", "delay_band")
    ).selectExpr(
        "delay_band",
        f"{count_trips_sql('= band')} AS n_trips",
        "get(filter(bands, b -> b.band = band), 0).longest AS max_delay_seconds",
        f"if(band >= 2, {coverage_sql}, NULL) AS covered_share",
    )
