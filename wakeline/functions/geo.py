"""Spherical geometry in degrees and nautical miles."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_NM = 3440.065
NM_PER_DEGREE = math.radians(EARTH_RADIUS_NM)


class Position(NamedTuple):
    """A pair of latitude and longitude columns."""

    latitude: Column
    longitude: Column


def position(struct: Column | str | None = None) -> Position:
    """Return the `latitude` and `longitude` fields of `struct`, or the top-level columns by default."""
    if isinstance(struct, Column):
        return Position(struct["latitude"], struct["longitude"])
    prefix = f"{struct}." if struct else ""
    return Position(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180]. Angles already in range are preserved exactly."""
    return angle - rint(angle / 360) * 360


def distance_nm(a: Position, b: Position) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate at centimetre scale."""
    delta_lat = radians(b.latitude - a.latitude)
    delta_lon = radians(wrap_degrees(b.longitude - a.longitude))
    cos_lat_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    haversine = F.pow(sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        sin(delta_lon / 2), 2
    )
    half_arc = asin(sqrt(least(F.abs(haversine), lit(1.0))))
    return when(isnotnull(delta_lat + delta_lon), half_arc * (2 * EARTH_RADIUS_NM))


def bearing(a: Position, b: Position) -> Column:
    """Compute the initial bearing from `a` to `b`, in degrees from north within [-180, 180]."""
    from_latitude = radians(a.latitude)
    to_latitude = radians(b.latitude)
    delta_lon = radians(b.longitude - a.longitude)
    east = sin(delta_lon) * cos(to_latitude)
    north_correction = sin(from_latitude) * cos(to_latitude) * cos(delta_lon)
    return degrees(
        atan2(east, cos(from_latitude) * sin(to_latitude) - north_correction)
    )


def destination_point(start: Position, course: Column, range_nm: Column) -> Position:
    """Return the point `range_nm` from `start` along the great circle with initial bearing `course`."""
    latitude = radians(start.latitude)
    course_rad = radians(course)
    arc = range_nm / EARTH_RADIUS_NM
    northward = sin(arc) * cos(course_rad)
    eastward = sin(arc) * sin(course_rad)
    z = sin(latitude) * cos(arc) + cos(latitude) * northward
    x = cos(latitude) * cos(arc) - sin(latitude) * northward
    return Position(
        degrees(atan2(z, hypot(x, eastward))),
        wrap_degrees(start.longitude + degrees(atan2(eastward, x))),
    )


def interpolate(a: Position, b: Position, fraction: Column) -> Position:
    """Interpolate linearly in degrees from `a` to `b`, taking the shorter direction in longitude."""
    return Position(
        a.latitude + (b.latitude - a.latitude) * fraction,
        wrap_degrees(a.longitude + wrap_degrees(b.longitude - a.longitude) * fraction),
    )


def circle_bounds(centre: Position, radius_nm: Column) -> dict[str, Column]:
    """Return the `south`, `north`, `west` and `east` edges of a circle's bounding box.

    The box may extend past the antimeridian, and spans all longitudes if the circle contains a pole.
    It is padded slightly so that floating-point error cannot exclude a point on the boundary.
    """
    radius_degrees = least(radius_nm / NM_PER_DEGREE + 1e-7, lit(180.0))
    max_delta_lon = asin(
        try_divide(sin(radians(radius_degrees)), cos(radians(centre.latitude)))
    )
    half_width = when(
        F.abs(centre.latitude) + radius_degrees < 89.999, degrees(max_delta_lon)
    ).otherwise(180.0)
    return {
        "south": greatest(centre.latitude - radius_degrees, lit(-90.0)),
        "north": least(centre.latitude + radius_degrees, lit(90.0)),
        "west": centre.longitude - half_width,
        "east": centre.longitude + half_width,
    }
