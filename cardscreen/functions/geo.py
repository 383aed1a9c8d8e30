"""Great-circle distance and travel speed expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import acos, cos, degrees, radians, sin, when

from cardscreen.functions.numbers import clamp

# 60 nautical miles per degree of arc, 1.1515 statute miles per nautical mile, 1.609344 km per mile.
KM_PER_DEGREE = 60 * 1.1515 * 1.609344


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the distance between two ``lat``/``lon`` structs, using the spherical law of cosines.

    The result is exactly 0 for equal coordinates, null if either point is null, and never NaN.
    """
    from_lat = radians(origin.lat)
    to_lat = radians(destination.lat)
    lon_term = cos(from_lat) * cos(to_lat) * cos(radians(origin.lon - destination.lon))
    cosine = sin(from_lat) * sin(to_lat) + lon_term
    arc_degrees = degrees(acos(clamp(cosine, 1.0)))
    is_same_point = (origin.lat == destination.lat) & (origin.lon == destination.lon)
    return when(is_same_point, 0.0).when(~is_same_point, arc_degrees * KM_PER_DEGREE)


def travel_speed(km: Column, seconds: Column) -> Column:
    """Return the speed in km/s: 0 if ``km`` is null or 0, infinity if only ``seconds`` is 0."""
    return (
        when(km.isNull() | (km == 0), 0.0)
        .when(seconds == 0, math.inf)
        .otherwise(km / seconds)
    )


def unit_vector(point: Column) -> list[Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding pole and antimeridian edge cases."""
    lat = radians(point.lat)
    lon = radians(point.lon)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
