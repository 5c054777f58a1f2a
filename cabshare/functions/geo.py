"""Geospatial column expressions for grid cells and distances."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabshare.columns import ZONE_SCALE
from cabshare.functions.numeric import as_column

Rounding = Literal["floor", "trunc"]
Coordinate = Column | str

EARTH_RADIUS_METERS = 6_371_000.0
UNKNOWN_DISTANCE = 9999.0

_INT_RANGE = 2.0**31


def grid_cell_floor(coordinate: Coordinate, scale: Column | int = ZONE_SCALE) -> Column:
    """Return the floor of ``coordinate * scale``, or null on NaN or 32-bit integer overflow."""
    scaled = as_column(coordinate) * scale
    return F.when(
        (scaled >= -_INT_RANGE) & (scaled < _INT_RANGE), F.floor(scaled).cast("int")
    )


def grid_cell_trunc(coordinate: Coordinate, scale: Column | int = ZONE_SCALE) -> Column:
    """Truncate ``coordinate * scale`` toward zero, making cell 0 twice as wide as the others."""
    scaled = as_column(coordinate) * scale
    return F.when(
        (scaled > -_INT_RANGE - 1) & (scaled < _INT_RANGE), scaled.cast("int")
    )


def grid_cell(
    coordinate: Coordinate,
    rounding: Rounding = "floor",
    scale: Column | int = ZONE_SCALE,
) -> Column:
    """Return the grid cell index of a coordinate using the given rounding mode."""
    if rounding == "floor":
        return grid_cell_floor(coordinate, scale)
    if rounding == "trunc":
        return grid_cell_trunc(coordinate, scale)
    raise ValueError(f"rounding must be 'floor' or 'trunc', not {rounding!r}")


def zone_key(x: Column | str, y: Column | str) -> Column:
    """Build the zone key 'x_y', longitude cell first; null if either cell is null."""
    return F.concat(
        as_column(x).cast("string"), F.lit("_"), as_column(y).cast("string")
    )


def zone_from_position(
    longitude: Coordinate,
    latitude: Coordinate,
    rounding: Rounding = "floor",
    scale: Column | int = ZONE_SCALE,
) -> Column:
    """Return the zone key of the grid cell that contains a position."""
    return zone_key(
        grid_cell(longitude, rounding, scale), grid_cell(latitude, rounding, scale)
    )


def planar_distance(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the Euclidean distance in degrees, with no correction for latitude.

    ``hypot`` and ``pow`` are avoided because they differ from plain multiplication in the last
    bit, which is enough to move a pair across the sharing radius.
    """
    dlat = as_column(lat1) - as_column(lat2)
    dlon = as_column(lon1) - as_column(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def planar_distance_or_default(
    lat1: Coordinate,
    lon1: Coordinate,
    lat2: Coordinate,
    lon2: Coordinate,
    default: float = UNKNOWN_DISTANCE,
) -> Column:
    """Return ``planar_distance``, or ``default`` if any coordinate is null."""
    return F.coalesce(planar_distance(lat1, lon1, lat2, lon2), F.lit(default))


def is_valid_position(longitude: Coordinate, latitude: Coordinate) -> Column:
    """Return true if longitude and latitude are within their valid ranges; false for NaN."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def is_null_island(longitude: Coordinate, latitude: Coordinate) -> Column:
    """Return true for (0, 0), which a taxi meter reports when it has no GPS fix."""
    return (as_column(longitude) == 0) & (as_column(latitude) == 0)


def to_ecef(
    longitude: Coordinate, latitude: Coordinate
) -> tuple[Column, Column, Column]:
    """Convert to spherical ECEF (x, y, z) in meters, continuous at the poles and antimeridian."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    xy_radius = F.cos(lat) * EARTH_RADIUS_METERS
    return (
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_METERS,
    )


def great_circle_meters(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in meters."""
    diameter = 2 * EARTH_RADIUS_METERS
    return F.asin(F.least(chord / diameter, F.lit(1.0))) * diameter
