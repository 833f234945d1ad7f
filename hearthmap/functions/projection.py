"""Albers equal-area conic projection, following Snyder, "Map Projections: A Working Manual" (1987), chapter 14."""

import math
from dataclasses import dataclass

# GRS80 ellipsoid parameters.
SEMI_MAJOR_AXIS_M = 6_378_137.0
FLATTENING = 1 / 298.257222101

_E2 = 2 * FLATTENING - FLATTENING**2
_E = math.sqrt(_E2)


def _authalic_q(sine: float) -> float:
    """Compute Snyder's q from the sine of a latitude."""
    return (1 - _E2) * (sine / (1 - _E2 * sine**2) + math.atanh(_E * sine) / _E)


def _sin_degrees(degrees: float) -> float:
    return math.sin(math.radians(degrees))


@dataclass(frozen=True)
class Albers:
    """A projection from degrees to planar metres, defined by its two standard parallels and its origin."""

    first_parallel: float
    second_parallel: float
    origin_latitude: float
    central_meridian: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    def point(self, longitude: str, latitude: str) -> str:
        """Build SQL that projects a point in degrees to a struct of ``x`` and ``y`` in metres."""
        return self._cartesian(*self._polar(longitude, latitude))

    def ring(self, vertices: str) -> str:
        """Build SQL that projects a vertex array to metres, via polar coordinates so each radius is computed once."""
        radius, angle = self._polar("v.x", "v.y")
        polar_coords = (
            f"transform({vertices}, v -> struct({radius} AS radius, {angle} AS angle))"
        )
        return (
            f"transform({polar_coords}, p -> {self._cartesian('p.radius', 'p.angle')})"
        )

    def _cone(self) -> tuple[float, float]:
        """Compute Snyder's constants n and C."""
        sines = _sin_degrees(self.first_parallel), _sin_degrees(self.second_parallel)
        q1, q2 = map(_authalic_q, sines)
        m1_squared, m2_squared = ((1 - sine**2) / (1 - _E2 * sine**2) for sine in sines)
        n = (m1_squared - m2_squared) / (q2 - q1) if q1 != q2 else sines[0]
        return n, m1_squared + n * q1

    def _polar(self, longitude: str, latitude: str) -> tuple[str, str]:
        n, c = self._cone()
        sine = f"sin(radians({latitude}))"
        q = f"{1 - _E2}D * ({sine} / (1 - {_E2}D * pow({sine}, 2)) + atanh({_E}D * {sine}) / {_E}D)"
        radius = f"{SEMI_MAJOR_AXIS_M / n}D * sqrt({c}D - {n}D * {q})"
        return radius, f"{n}D * radians({longitude} - {self.central_meridian}D)"

    def _cartesian(self, radius: str, angle: str) -> str:
        n, c = self._cone()
        apex_y = (
            SEMI_MAJOR_AXIS_M
            / n
            * math.sqrt(c - n * _authalic_q(_sin_degrees(self.origin_latitude)))
            + self.false_northing
        )
        return f"struct({self.false_easting}D + {radius} * sin({angle}) AS x, {apex_y}D - {radius} * cos({angle}) AS y)"


# EPSG:3310, the default projection for measuring distances. It is centred on California: in England it
# overstates east-west distances by about 4% and understates north-south distances by the same amount.
EPSG_3310 = Albers(34.0, 40.5, 0.0, -120.0, false_northing=-4_000_000.0)

# Standard parallels fitted to England and Wales, where the scale error is within 0.1%.
ENGLAND_AND_WALES = Albers(51.0, 55.0, 49.0, -2.0)
