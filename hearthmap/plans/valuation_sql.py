"""DuckDB SQL reference queries for the ``valuation`` jobs, up to the design matrix. Tests fit the models in NumPy."""

from hearthmap.plans.features_sql import OBSERVATIONS, closest, count_within
from hearthmap.plans.geometry_sql import km_box_edges
from hearthmap.plans.shared_sql import (
    BASELINE,
    CENTROIDS,
    DISTANCE,
    IN_BOX,
    TAGSET_MEMBERS,
    ON_MAINLAND,
    pois_intersecting_boxes,
    project_coordinates,
)

REQUEST_STATUS = f"""CASE WHEN {ON_MAINLAND} IS NOT TRUE THEN 'outside_mainland'
    WHEN (property_type IN ('D', 'S', 'T', 'F', 'O')) IS NOT TRUE THEN 'unknown_type'
    WHEN valuation_date IS NULL THEN 'no_date' ELSE 'ok' END"""


def neighbourhoods(
    requests: str = "valuation_requests", sales: str = OBSERVATIONS
) -> str:
    """Build a subquery that returns each valid request with its selected bounding box."""
    return f"""(
    SELECT *, sale_count >= 1000 AS quota_met
    FROM (
        SELECT *, (SELECT count(*) FROM {sales} WHERE {IN_BOX}) AS sale_count
        FROM (
            SELECT *, {km_box_edges("side_km", "side_km")}
            FROM {requests}, (VALUES (2), (3), (4), (6), (9)) sides(side_km) WHERE {REQUEST_STATUS} = 'ok'))
    WHERE quota_met OR side_km = 9 QUALIFY side_km = min(side_km) OVER (PARTITION BY request_id))"""


def _stacked(requests: str, sales: str) -> str:
    return f"""
boxes AS MATERIALIZED {neighbourhoods(requests, sales)},
stacked AS MATERIALIZED (
    SELECT request_id, false AS is_request, sale_id, postcode_id, price, date_of_transfer, property_type,
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, side_km, log_price, log_map
    FROM (SELECT request_id, side_km, min_lat, max_lat, min_lon, max_lon FROM boxes) JOIN {sales} ON {IN_BOX}
    WHERE price > 0
    UNION ALL
    SELECT request_id, true, NULL, NULL, NULL, valuation_date, r.property_type, latitude, longitude, side_km, NULL,
        ln(nullif(mean_price, 0))
    FROM boxes r LEFT JOIN {BASELINE} b
    ON month_start = date_trunc('month', valuation_date) AND b.property_type = r.property_type)"""


def design_matrix_sql(
    requests: str = "valuation_requests", sales: str = OBSERVATIONS
) -> str:
    """Build the design matrix query for the given requests and sales observations."""
    poi_boxes = (
        f"(SELECT request_id, {km_box_edges('2 * side_km', '2 * side_km')} FROM boxes)"
    )
    return f"""
WITH {_stacked(requests, sales)},
c AS (
    SELECT request_id, tagset, x_m, y_m
    FROM {pois_intersecting_boxes(poi_boxes, "request_id")} JOIN {TAGSET_MEMBERS} USING (poi_id) JOIN {CENTROIDS} USING (poi_id)
    WHERE tagset IN ('school', 'station', 'food')),
measured AS (
    SELECT request_id, latitude, longitude, {closest("school", "1000 * side_km")} AS closest_school,
        {closest("station", "1000 * side_km")} AS closest_station, {count_within("food", 500)} AS count_500_food
    FROM (
        SELECT p.*, tagset, {DISTANCE} AS d
        FROM {project_coordinates("(SELECT DISTINCT request_id, side_km, latitude, longitude FROM stacked)")} p
        LEFT JOIN c USING (request_id))
    GROUP BY request_id, latitude, longitude)
SELECT request_id, is_request, sale_id, postcode_id, log_price, closest_school, closest_station, count_500_food,
    log_map, 1::DOUBLE AS const
FROM stacked JOIN measured USING (request_id, latitude, longitude)"""


VALIDATE_REQUESTS = (
    f"SELECT request_id, {REQUEST_STATUS} AS status FROM valuation_requests"
)

GROW_NEIGHBOURHOOD = f"""
SELECT request_id, side_km, quota_met, sale_count, min_lat, max_lat, min_lon, max_lon FROM {neighbourhoods()}"""

APPEND_REQUEST_ROWS = f"""
WITH {_stacked("valuation_requests", OBSERVATIONS)} SELECT * EXCLUDE (side_km, log_price, log_map) FROM stacked"""

DESIGN_MATRIX = design_matrix_sql()
