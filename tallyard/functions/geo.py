"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    The poles and the antimeridian need no special handling.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def arc_length(chord: Column) -> Column:
    """Convert a straight-line ``chord`` length to great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least(chord / diameter, F.lit(1.0))) * diameter
