"""Shared domain types and constants for the property market of England and Wales."""

from typing import NamedTuple


class Box(NamedTuple):
    """A bounding box in degrees with inclusive bounds. It is empty if a minimum exceeds its maximum."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Bounding box of mainland England and Wales.
MAINLAND = Box(49.9591, 55.8111, -5.716667, 1.766667)

# Detached, semi-detached, terraced, flat and other.
PROPERTY_TYPES = ("D", "S", "T", "F", "O")

# Countries covered by the published sales data, and the years for which a yearly file exists.
COVERED_COUNTRIES = ("England", "Wales")
PUBLISHED_YEARS = range(1995, 2023)
