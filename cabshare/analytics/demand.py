"""Demand reports: join key skew, busiest corridors and pickup hotspots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabshare.columns import POSITION_COLUMNS, ZONE_HOUR_KEYS
from cabshare.functions.geo import (
    is_null_island,
    grid_cell_floor,
    is_valid_position,
    zone_from_position,
)
from cabshare.functions.numeric import sum_or_zero
from cabshare.operators.components import connected_components
from cabshare.operators.pairs import count_candidates
from cabshare.operators.skew import materialize_lookup


def top_skewed_join_keys(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` zone-hours of ``zoned_trips`` by pair count, with their pair share."""
    key_counts = count_candidates(trips, ZONE_HOUR_KEYS).withColumnRenamed(
        "candidate_pairs", "n_pairs"
    )
    sort_order = [F.desc("n_pairs"), *ZONE_HOUR_KEYS]
    return (
        key_counts.where("n_pairs > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("key_rank"),
            *ZONE_HOUR_KEYS,
            "n_trips",
            "n_pairs",
            (F.col("n_pairs") / key_counts.agg(F.sum("n_pairs")).scalar()).alias(
                "pair_share"
            ),
        )
    )


def top_corridors_by_hour(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest inter-zone routes of ``zoned_trips`` for each hour of day."""
    route_keys = ("pickup_zone", "dropoff_zone")
    rank_window = Window.partitionBy("pickup_hour").orderBy(
        F.desc("n_trips"), *route_keys
    )
    return (
        trips.withColumn(
            "dropoff_zone", zone_from_position("dropoff_longitude", "dropoff_latitude")
        )
        .where("pickup_zone != dropoff_zone")
        .groupBy("pickup_hour", *route_keys)
        .agg(
            F.count("*").alias("n_trips"),
            sum_or_zero("passenger_count").alias("passengers"),
        )
        .withColumn("corridor_rank", F.row_number().over(rank_window))
        .where(f"corridor_rank <= {top_n}")
        .select("pickup_hour", "corridor_rank", *route_keys, "n_trips", "passengers")
    )


def pickup_hotspots(
    trips: DataFrame, scale: int = 500, min_trips: int = 3, max_cells: int = 1000
) -> DataFrame:
    """Cluster adjacent dense grid cells of the cleaned ``trips`` into hotspots.

    A cell is dense if it has at least ``min_trips`` trips and at least ``1 / max_cells`` of all
    trips, so there are at most ``max_cells`` dense cells.
    """
    cells = (
        trips.where(
            is_valid_position(*POSITION_COLUMNS) & ~is_null_island(*POSITION_COLUMNS)
        )
        .groupBy(
            grid_cell_floor("pickup_longitude", scale).alias("cell_x"),
            grid_cell_floor("pickup_latitude", scale).alias("cell_y"),
        )
        .agg(F.count("*").alias("n_trips"))
    )
    n_trips = F.col("n_trips")
    total_trips = cells.agg(F.sum("n_trips")).scalar()
    dense_cells = cells.where(
        (n_trips >= min_trips) & (n_trips * max_cells >= total_trips)
    )
    dense_cells = materialize_lookup(dense_cells).selectExpr(
        "*", f"cell_x * {2**32} + cell_y AS node"
    )

    neighbor_offsets = [dx * 2**32 + dy for dx in (0, 1) for dy in (-1, 0, 1)]
    edges = (
        dense_cells.select(
            F.col("node").alias("src"), F.explode(F.lit(neighbor_offsets)).alias("step")
        )
        .selectExpr("src", "src + step AS dst", "0 AS region")
        .join(dense_cells.selectExpr("node AS dst"), "dst")
    )
    hotspot_window = Window.partitionBy("component")
    return (
        connected_components(edges, ["region"])
        .join(dense_cells, "node")
        .withColumn("first", F.min(F.struct("cell_x", "cell_y")).over(hotspot_window))
        .select(
            "cell_x",
            "cell_y",
            "n_trips",
            F.col("first.cell_x").alias("hotspot_x"),
            F.col("first.cell_y").alias("hotspot_y"),
            F.sum("n_trips").over(hotspot_window).alias("hotspot_trips"),
        )
    )
