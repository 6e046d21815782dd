"""Coordinate validation, grid cells and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, expr, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0088


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return true for in-range coordinates; false or null otherwise, including for NaN."""
    return expr(
        f"{latitude} BETWEEN -90D AND 90D AND {longitude} BETWEEN -180D AND 180D"
    )


def is_fix() -> Column:
    """Check for a valid position other than (0, 0), which trackers send when there is no signal."""
    return is_valid_position() & expr("latitude != 0D OR longitude != 0D")


def map_cell(
    cells_per_degree: int, latitude: str = "latitude", longitude: str = "longitude"
) -> tuple[Column, Column]:
    """Return ``cell_y`` and ``cell_x`` for a valid position. Longitude 180 wraps to -180."""
    wrapped_lon = when(col(longitude) == 180.0, -180.0).otherwise(col(longitude))
    return (
        floor(col(latitude) * cells_per_degree).cast("int").alias("cell_y"),
        floor(wrapped_lon * cells_per_degree).cast("int").alias("cell_x"),
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two positions, given their column names."""
    lat_term = sin(radians(col(lat_b) - col(lat_a)) / 2)
    lon_term = sin(radians(col(lon_b) - col(lon_a)) / 2)
    cos_product = cos(radians(lat_a)) * cos(radians(lat_b))
    return chord_to_arc_km(
        2 * EARTH_RADIUS_KM * sqrt(lat_term**2 + cos_product * lon_term**2)
    )


def to_point(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in km.

    Euclidean distance between these points ranks pairs the same way as great-circle distance,
    with no special handling for the poles or the antimeridian.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_KM


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to great-circle distance, both in km."""
    half_sine = chord_km / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * asin(when(half_sine > 1.0, 1.0).otherwise(half_sine))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to chord length, both in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
