"""DuckDB reference queries for the expected output of the ``proximity`` jobs."""

from hearthmap.plans.shared_sql import (
    CENTROIDS,
    DISTANCE,
    TAGSET_MEMBERS,
    POI_SEGMENTS,
    TAGSET_DISTANCES,
    USABLE_POSTCODES,
    project_coordinates,
    count_ray_crossings,
)

KNN_CENTROIDS = f"""
SELECT postcode_id, generate_subscripts(shortest, 1)::INTEGER AS rank_no, unnest(shortest) AS distance_m
FROM (
    SELECT postcode_id, min({DISTANCE}, 50) AS shortest
    FROM {project_coordinates(USABLE_POSTCODES)} p, {CENTROIDS} c
    WHERE poi_id IN (SELECT poi_id FROM pois WHERE map_contains(tags, 'amenity')) GROUP BY postcode_id)"""


def _point_segment_distance_sql(point: str, segment: str) -> str:
    """Return SQL for the distance from the start of the segment aliased as ``point`` to ``segment``."""
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    px = f"({point}.x1 - {segment}.x1)"
    py = f"({point}.y1 - {segment}.y1)"
    fraction = f"least(1, greatest(0, ({px} * {dx} + {py} * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0)))"
    return f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"


def _straddles_sql(segment: str, line: str) -> str:
    dx = f"({line}.x2 - {line}.x1)"
    dy = f"({line}.y2 - {line}.y1)"
    sides = [
        f"sign({dx} * ({segment}.y{end} - {line}.y1) - {dy} * ({segment}.x{end} - {line}.x1))"
        for end in (1, 2)
    ]
    return f"{sides[0]} * {sides[1]} < 0"


KNN_GEOMETRIES = f"""
WITH segments AS {POI_SEGMENTS},
a AS (SELECT * FROM segments WHERE poi_id IN (SELECT poi_id FROM {TAGSET_MEMBERS} WHERE tagset = 'school')),
b AS (SELECT * FROM segments WHERE poi_id IN (SELECT poi_id FROM {TAGSET_MEMBERS} WHERE tagset IN ('park', 'water'))),
gaps AS (
    SELECT a.poi_id, b.poi_id AS neighbour_id,
        if({_straddles_sql("a", "b")} AND {_straddles_sql("b", "a")}, 0, least({_point_segment_distance_sql("a", "b")}, {_point_segment_distance_sql("b", "a")})) AS gap
    FROM a, b
    UNION ALL
    SELECT poi_id, other, 0 FROM a, (SELECT DISTINCT poi_id AS other, x1 AS x, y1 AS y FROM b WHERE vertex_no = 0)
    WHERE kind = 'polygon' GROUP BY poi_id, other, x, y HAVING {count_ray_crossings("x", "y")} % 2 = 1
    UNION ALL
    SELECT other, poi_id, 0 FROM b, (SELECT DISTINCT poi_id AS other, x1 AS x, y1 AS y FROM a WHERE vertex_no = 0)
    WHERE kind = 'polygon' GROUP BY poi_id, other, x, y HAVING {count_ray_crossings("x", "y")} % 2 = 1)
SELECT poi_id, row_number() OVER (PARTITION BY poi_id ORDER BY min(gap), neighbour_id)::INTEGER AS rank_no,
    neighbour_id, min(gap) AS distance_m
FROM gaps GROUP BY poi_id, neighbour_id QUALIFY rank_no <= 3"""

NEAREST_POI_DISTANCE = f"""
SELECT postcode_id, tagset, greatest(50, least(5000, min(d))) AS closest_m FROM {TAGSET_DISTANCES} GROUP BY ALL"""

COUNT_POIS_WITHIN = f"""
SELECT postcode_id, tagset, radius_m, least(50, count(*) FILTER (d < radius_m))::INTEGER AS poi_count
FROM {TAGSET_DISTANCES}, (VALUES (500), (2000)) radii(radius_m) GROUP BY ALL"""

_NODES = """(
    SELECT from_node AS node_id, from_lat AS latitude, from_lon AS longitude FROM street_edges
    UNION SELECT to_node, to_lat, to_lon FROM street_edges)"""

# Snap each usable postcode and school to the nearest street node within 500 m. Schools have a null ``postcode_id``.
STREET_ATTACHMENTS = f"""
SELECT postcode_id, (min(({DISTANCE}, node_id)) FILTER ({DISTANCE} <= 500))[2] AS node_id
FROM (
    SELECT postcode_id, NULL AS poi_id, x_m, y_m FROM {project_coordinates(USABLE_POSTCODES)}
    UNION ALL SELECT NULL, poi_id, x_m, y_m FROM {CENTROIDS} JOIN {TAGSET_MEMBERS} USING (poi_id) WHERE tagset = 'school') p
LEFT JOIN {project_coordinates(_NODES)} c ON true
GROUP BY postcode_id, poi_id"""
