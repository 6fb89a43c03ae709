"""Coordinates, distances and spatial grids. x is latitude and y is longitude, both in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371
ZONES_PER_DEGREE = 100
CELLS_PER_DEGREE = 1000


class Point(NamedTuple):
    """The names of a position's latitude and longitude columns."""

    x: str
    y: str


STOP = Point("xcoord", "ycoord")
JOB_START = Point("start_xcoord", "start_ycoord")
JOB_END = Point("end_xcoord", "end_ycoord")


def has_gps_fix(point: Point) -> Column:
    """Check that the point is not (0, 0), which devices report when they have no GPS fix."""
    return (col(point.x) != 0) | (col(point.y) != 0)


def planar_distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance in coordinate units."""
    dx = col(b.x) - col(a.x)
    dy = col(b.y) - col(a.y)
    return sqrt(dx * dx + dy * dy)


def great_circle_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat = sin(radians(col(b.x) - col(a.x)) / 2)
    sin_half_dlon = sin(radians(col(b.y) - col(a.y)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a.x)) * cos(radians(b.x)) * sin_half_dlon * sin_half_dlon
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)


def grid_square(
    point: Point, prefix: str, squares_per_degree: int = ZONES_PER_DEGREE
) -> list[Column]:
    """Return the index columns ``<prefix>_x`` and ``<prefix>_y`` of the grid square containing the point.

    The default grid has zones of about a square kilometre.
    """
    return [
        floor(col(point.x) * squares_per_degree).alias(f"{prefix}_x"),
        floor(col(point.y) * squares_per_degree).alias(f"{prefix}_y"),
    ]
