"""DuckDB reference queries for the expected output of the ``geometry`` jobs."""

from hearthmap.plans.shared_sql import (
    CENTROIDS,
    KM_PER_DEGREE_EAST,
    KM_PER_DEGREE_NORTH,
    POI_VERTICES,
    USABLE_POSTCODES,
)


def box_edges(width: str, height: str) -> str:
    """Return SQL for the bounds of a box centred on ``latitude`` and ``longitude``, sized in degrees."""
    return f"""latitude::DOUBLE - ({height}) / 2 AS min_lat, latitude::DOUBLE + ({height}) / 2 AS max_lat,
    longitude::DOUBLE - ({width}) / 2 AS min_lon, longitude::DOUBLE + ({width}) / 2 AS max_lon"""


def km_box_edges(width_km: str, height_km: str) -> str:
    return box_edges(
        f"{width_km} / {KM_PER_DEGREE_EAST}", f"{height_km} / {KM_PER_DEGREE_NORTH}"
    )


DEGREE_BOXES = f"SELECT postcode_id, {box_edges('0.1', '0.05')} FROM {USABLE_POSTCODES}"

KM_BOXES = f"SELECT postcode_id, {km_box_edges('6', '4')} FROM {USABLE_POSTCODES}"

REQUEST_BOXES = f"""
WITH placed AS (SELECT * FROM valuation_requests WHERE latitude > -90 AND latitude < 90 AND longitude IS NOT NULL)
SELECT request_id, 'degree' AS unit, {box_edges("0.1", "0.05")} FROM placed
UNION ALL SELECT request_id, 'km', {km_box_edges("6", "4")} FROM placed"""

PROJECT_GEOMETRIES = f"""
SELECT poi_id, piece_no::INTEGER AS piece_no, ring_no::INTEGER AS ring_no, vertex_no::INTEGER AS vertex_no, x_m, y_m
FROM {POI_VERTICES}"""

GEOMETRY_CENTROIDS = f"SELECT * FROM {CENTROIDS}"
