"""Geographic positions as Earth-centred Cartesian coordinates.

Chord length increases monotonically with great-circle distance, so searching in three dimensions
needs no special handling for the poles or the antimeridian.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Coordinates keyed by axis: the result of `cartesian`, or an equivalent struct column.
Point = Mapping[str, Column] | Column


def has_position() -> Column:
    """Check that both coordinates are non-null, in range and not the (0, 0) placeholder."""
    latitude = col("latitude")
    longitude = col("longitude")
    return in_range(latitude, longitude) & ((latitude != 0) | (longitude != 0))


def in_range(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude to x, y and z, in kilometres from the Earth's centre."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM,
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def euclidean_distance_km(point_a: Point, point_b: Point) -> Column:
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance, in kilometres."""
    return asin(chord_km / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)
