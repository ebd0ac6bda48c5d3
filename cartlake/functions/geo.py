"""Geospatial functions for a spherical Earth. A point is a struct of `lat` and `lng` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if either is null."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlng = sin(radians(b["lng"] - a["lng"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(a["lat"])) * cos(radians(b["lat"])) * sin_half_dlng**2
    )
    # Clamp to 1, since floating-point error can push the sum above it for antipodal points.
    half_angle = asin(sqrt(least(haversine, lit(1.0))))
    return when(a.isNotNull() & b.isNotNull(), 2 * EARTH_RADIUS_KM * half_angle)


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert a point to Earth-centred Cartesian x, y and z coordinates in kilometres."""
    lat = radians(point["lat"])
    lng = radians(point["lng"])
    unit_vector = [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)]
    return [component * EARTH_RADIUS_KM for component in unit_vector]
