"""Spatial operators for taxi zones and for trips that have location IDs instead of coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, PAIR_ID_COLUMNS, POSITION_COLUMNS
from cabshare.functions.numeric import all_finite, is_finite
from cabshare.functions.times import calendar_date, hour_of_day, parse_time
from cabshare.operators.joins import ordered_join
from cabshare.operators.skew import materialize_lookup
from cabshare.sources.storage import materialize

# Dimensions of the spatial index: latitude bands by longitude columns.
_NUM_BANDS = 256
_NUM_GRID_COLUMNS = 32


def neighbouring_locations(zones: DataFrame) -> DataFrame:
    """Return ``(location, neighbour)`` for locations that share a vertex, including self-pairs."""
    vertices = _explode_ring_points(zones).where("lon IS NOT NULL AND lat IS NOT NULL")
    location_ids = F.sort_array(F.collect_set("location_id"))
    locations_by_vertex = vertices.groupBy("lon", "lat").agg(location_ids.alias("ids"))
    return (
        locations_by_vertex.select("ids")
        .distinct()
        .select(F.explode("ids").alias("location"), "ids")
        .select("location", F.explode("ids").alias("neighbour"))
        .distinct()
    )


def pairs_adjacent_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return same-hour pairs of location-ID trips that start in the same or adjacent locations.

    Trips from two adjacent locations are joined once, on the busier location's key, regardless of
    which trip starts first. This minimizes replication of trips from the busiest locations.
    """
    pickups = trips.where(
        "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
    ).select(
        "trip_id",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        calendar_date("tpep_pickup_datetime").alias("pickup_date"),
        hour_of_day("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("pulocationid").alias("location"),
    )
    adjacency = materialize_lookup(
        _orient_by_trip_count(neighbouring_locations(zones), pickups)
    )
    replicated = pickups.join(adjacency, "location")
    local = pickups.withColumn("neighbour", F.col("location"))
    crosses_border = F.expr("location_a != location_b")
    pairs = ordered_join(
        replicated, local, [*HOUR_KEYS, "neighbour"], "pickup_ts", crosses_border
    )
    return pairs.select(*PAIR_ID_COLUMNS, *HOUR_KEYS, "location_a", "location_b")


def location_centres(zones: DataFrame) -> DataFrame:
    """Return the ``lon`` and ``lat`` of the centre of each location's bounding box."""

    def midpoint(axis: str) -> Column:
        value = F.when(is_finite(axis), F.col(axis))
        return ((F.min(value) + F.max(value)) / 2).alias(axis)

    return (
        _explode_ring_points(zones)
        .groupBy("location_id")
        .agg(midpoint("lon"), midpoint("lat"))
    )


def unify_layouts(
    coordinate_trips: DataFrame, location_trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Union both trip schemas, using the location's centre for trips without coordinates."""
    common_columns = ("trip_distance", F.col("passenger_count").cast("double"))
    from_coordinates = coordinate_trips.select(
        F.lit("coordinates").alias("layout"),
        "trip_id",
        parse_time("pickup_datetime").alias("pickup_ts"),
        parse_time("dropoff_datetime").alias("dropoff_ts"),
        *POSITION_COLUMNS,
        *common_columns,
    )
    centres = materialize_lookup(
        location_centres(zones).toDF("pulocationid", *POSITION_COLUMNS)
    )
    from_locations = location_trips.join(centres, "pulocationid", "left").select(
        F.lit("locations").alias("layout"),
        "trip_id",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        *POSITION_COLUMNS,
        *common_columns,
    )
    return from_coordinates.unionByName(from_locations)


def assign_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the lowest ``location_id`` that contains the pickup, ``n_locations`` and ``borough``.

    The point-in-polygon test uses ray casting: a pickup is inside a shape if a ray from it crosses
    an odd number of the shape's edges. Each trip joins to one spatial index cell, which holds the
    few edges at its latitude, so trips do not need to be exploded or aggregated.
    """
    edges = materialize(_shape_edges(zones), "map-edges")
    lon_range, lat_range = edges.approxQuantile(["x1", "y1"], [0.01, 0.99], 0.005)

    def lat_bin(latitude: Column) -> Column:
        return _strip(latitude, lat_range, _NUM_BANDS)

    def lon_bin(longitude: Column) -> Column:
        return _strip(longitude, lon_range, _NUM_GRID_COLUMNS)

    boroughs = zones.groupBy("location_id").agg(F.min("borough").alias("borough"))
    bands = F.sequence(lat_bin(F.least("y1", "y2")), lat_bin(F.greatest("y1", "y2")))
    spatial_index = (
        edges.withColumn("band", F.explode(bands))
        .groupBy("location_id", "shape", "band")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            lon_bin(F.min(F.least("x1", "x2"))).alias("west"),
            lon_bin(F.max(F.greatest("x1", "x2"))).alias("east"),
        )
        .join(boroughs, "location_id")
        .withColumn("column", F.explode(F.sequence("west", "east")))
        .groupBy("band", "column")
        .agg(
            F.collect_list(F.struct("location_id", "borough", "edges")).alias("shapes")
        )
    )

    x, y = (F.col(name) for name in POSITION_COLUMNS)

    def crosses_ray(edge: Column) -> Column:
        fraction = F.try_divide(y - edge.y1, edge.y2 - edge.y1)
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            x < edge.x1 + fraction * (edge.x2 - edge.x1)
        )

    containing_shapes = F.filter(
        "shapes", lambda shape: F.size(F.filter(shape.edges, crosses_ray)) % 2 == 1
    )
    matches = F.array_distinct(
        F.transform(containing_shapes, lambda shape: shape.dropFields("edges"))
    )
    cell_keys = {
        "band": F.when(all_finite(*POSITION_COLUMNS), lat_bin(y)),
        "column": lon_bin(x),
    }
    # Materialize the index so Spark knows its size and can choose a broadcast or shuffle join.
    return (
        trips.withColumns(cell_keys)
        .join(materialize(spatial_index, "map-index"), list(cell_keys), "left")
        .withColumn("found", matches)
        .select(
            *trips.columns,
            F.expr("array_min(found).location_id AS location_id"),
            F.expr("coalesce(array_size(found), 0) AS n_locations"),
            F.expr("array_min(found).borough AS borough"),
        )
    )


def _orient_by_trip_count(neighbours: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each pair of adjacent locations with trips once, with the busier as ``neighbour``."""
    ranks = trips.groupBy("location").agg(
        F.struct(F.count("*"), "location").alias("rank")
    )
    return (
        neighbours.join(ranks, "location")
        .join(ranks.toDF("neighbour", "neighbour_rank"), "neighbour")
        .where("rank <= neighbour_rank")
        .select("location", "neighbour")
    )


def _explode_ring_points(zones: DataFrame) -> DataFrame:
    rings = zones.select("location_id", F.explode("rings").alias("ring"))
    return rings.select("location_id", F.inline("ring"))


def _shape_edges(zones: DataFrame) -> DataFrame:
    """Return the non-horizontal edges of every distinct shape whose vertices are all finite."""
    has_finite_vertices = F.forall(
        F.flatten(F.array_compact("rings")),
        lambda point: is_finite(point.lon) & is_finite(point.lat),
    )
    return (
        zones.where(has_finite_vertices)
        .select("location_id", "rings")
        .distinct()
        .selectExpr(
            "location_id", "xxhash64(rings) AS shape", "explode(rings) AS start"
        )
        .where("size(start) > 0")
        .withColumn(
            "end", F.expr("concat(slice(start, 2, size(start)), slice(start, 1, 1))")
        )
        .select("location_id", "shape", F.inline(F.arrays_zip("start", "end")))
        .select("location_id", "shape", "start.lon", "start.lat", "end.lon", "end.lat")
        .toDF("location_id", "shape", "x1", "y1", "x2", "y2")
        .where("y1 != y2")
    )


def _strip(value: Column, extent: list[float], num_bins: int) -> Column:
    """Return the equal-width bin of ``value`` in ``extent``, clamped to the first and last bins."""
    low, high = extent or (0.0, 0.0)
    width = (high - low) / num_bins or 1.0
    return F.greatest(
        F.least((value - low) / width, F.lit(num_bins - 1.0)), F.lit(0.0)
    ).cast("int")
