"""Bounding-box checks and distances for latitude/longitude coordinates in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rainfare.functions.expressions import double, is_finite, quoted

# Length of one degree of a great circle on a sphere of the Earth's mean radius.
KM_PER_DEGREE = 111.195


class PointColumns(NamedTuple):
    """The latitude and longitude column names of a point."""

    lat: str
    lon: str


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


WORLD_BOUNDS = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def is_within_bounds(box: BoundingBox, *points: PointColumns) -> Column:
    """Check whether all points are inside the box. Null and NaN count as outside, so the result is never null.

    The predicate is a simple conjunction of comparisons, so it can be pushed down to a Parquet scan.
    """
    bounds = [(box.south, box.north), (box.west, box.east)]
    return expr(
        " AND ".join(
            f"{coord} IS NOT NULL AND {coord} >= {double(low)} AND {coord} <= {double(high)}"
            for point in points
            for coord, (low, high) in zip(map(quoted, point), bounds)
        )
    )


def has_finite_coordinates(point: PointColumns) -> Column:
    """Check whether both coordinates are finite. The result is never null."""
    return expr(
        f"({is_finite(quoted(point.lat))} AND {is_finite(quoted(point.lon))}) IS TRUE"
    )


def manhattan_km(start: PointColumns, end: PointColumns) -> Column:
    """Return the Manhattan distance in kilometres, measuring the east-west component at the mean latitude."""
    lat1, lon1, lat2, lon2 = map(quoted, (*start, *end))
    degrees = f"abs({lat2} - {lat1}) + abs({lon2} - {lon1}) * cos(radians(({lat1} + {lat2}) / 2))"
    return expr(f"{double(KM_PER_DEGREE)} * ({degrees})")


def great_circle_km(start: PointColumns, end: PointColumns) -> Column:
    """Return the great-circle distance in kilometres using the haversine formula."""
    lat1, lon1, lat2, lon2 = (f"radians({quoted(coord)})" for coord in (*start, *end))
    haversine = f"pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2)"
    return expr(f"{double(KM_PER_DEGREE)} * degrees(2 * asin(sqrt({haversine})))")


def rotated_manhattan_km(
    start: PointColumns, end: PointColumns, bearing: float
) -> Column:
    """Return the Manhattan distance in kilometres on a street grid rotated ``bearing`` degrees clockwise from north."""
    lat1, lon1, lat2, lon2 = map(quoted, (*start, *end))
    north = f"({lat2} - {lat1})"
    east = f"({lon2} - {lon1}) * cos(radians(({lat1} + {lat2}) / 2))"
    sine = double(math.sin(math.radians(bearing)))
    cosine = double(math.cos(math.radians(bearing)))
    degrees = f"abs({north} * {cosine} + {east} * {sine}) + abs({east} * {cosine} - {north} * {sine})"
    return expr(f"{double(KM_PER_DEGREE)} * ({degrees})")
