"""Bounding boxes, represented as structs of ``min_lat``, ``max_lat``, ``min_lon`` and ``max_lon`` in degrees.

As in ``geometry``, these functions build Spark SQL expressions from column names or other expressions.
"""

import math
from decimal import Decimal

from hearthmap.domain import Box

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.009

# Builds a box struct from a row's four bound columns.
ROW_BOX_EXPR = "struct(min_lat, max_lat, min_lon, max_lon)"

# Stored coordinates have eight decimal places.
_COORDINATE_STEP = Decimal("1e-8")


def literal_box(box: Box) -> str:
    return f"struct({', '.join(f'{bound}D AS {name}' for name, bound in box._asdict().items())})"


def box_from_degrees(
    width: str | float,
    height: str | float,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> str:
    """Build a box ``width`` degrees wide and ``height`` degrees high around a centre. Coordinates never wrap."""
    half_height = f"double({height}) / 2"
    half_width = f"double({width}) / 2"
    return f"""struct({latitude} - {half_height} AS min_lat, {latitude} + {half_height} AS max_lat,
        {longitude} - {half_width} AS min_lon, {longitude} + {half_width} AS max_lon)"""


def box_from_km(
    width: str | float,
    height: str | float,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> str:
    """Build a box with sides in kilometres, converted using the great-circle distance between points a degree apart."""
    km_per_degree_north = f"{EARTH_RADIUS_KM * math.pi / 180}D"
    km_per_degree_east = (
        f"{2 * EARTH_RADIUS_KM}D * asin(cos(radians({latitude})) * sin(radians(0.5)))"
    )
    return box_from_degrees(
        f"({width}) / ({km_per_degree_east})",
        f"({height}) / {km_per_degree_north}",
        latitude,
        longitude,
    )


def box_contains_point(
    box: str, latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    return f"""({box}.min_lat <= {latitude} AND {latitude} <= {box}.max_lat
        AND {box}.min_lon <= {longitude} AND {longitude} <= {box}.max_lon)"""


def box_within(inner: str, outer: str) -> str:
    corner_checks = [
        box_contains_point(outer, f"{inner}.{bound}_lat", f"{inner}.{bound}_lon")
        for bound in ("min", "max")
    ]
    return f"({' AND '.join(corner_checks)})"


def boxes_overlap(left: str, right: str) -> str:
    return f"""({left}.min_lat <= {right}.max_lat AND {right}.min_lat <= {left}.max_lat
        AND {left}.min_lon <= {right}.max_lon AND {right}.min_lon <= {left}.max_lon)"""


def box_pushdown_predicate(
    box: Box, latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Build a ``box_contains_point`` filter for a literal box and decimal coordinates that supports Parquet pushdown.

    Comparing with a double would cast the column and prevent predicate pushdown. Instead, the bounds are rounded
    inward to the stored decimal precision, which selects the same rows.
    """
    south = _decimal_lower_bound(box.min_lat)
    west = _decimal_lower_bound(box.min_lon)
    north = -_decimal_lower_bound(-box.max_lat)
    east = -_decimal_lower_bound(-box.max_lon)
    return f"({latitude} BETWEEN {south:f} AND {north:f} AND {longitude} BETWEEN {west:f} AND {east:f})"


def _decimal_lower_bound(bound: float) -> Decimal:
    """Return the smallest coordinate at the stored precision that is at least ``bound`` when cast to a double."""
    nearest = Decimal(max(-1000.0, min(bound, 1000.0))).quantize(_COORDINATE_STEP)
    return nearest if float(nearest) >= bound else nearest + _COORDINATE_STEP
