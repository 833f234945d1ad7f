"""DuckDB reference queries for the expected output of the ``maps`` jobs."""

from hearthmap.plans.shared_sql import (
    AREA_SALES,
    GEOCODED_SALES,
    TAGSET_MEMBERS,
    USABLE_POSTCODES,
    pois_intersecting_boxes,
    count_ray_crossings,
    build_segments,
    explode_vertices,
)

_AREA_POIS = pois_intersecting_boxes("study_areas", "area_id")

_AREA_EDGES = """(
    SELECT area_id, e.* FROM study_areas JOIN street_edges e
    ON least(from_lat, to_lat) >= min_lat AND greatest(from_lat, to_lat) <= max_lat
        AND least(from_lon, to_lon) >= min_lon AND greatest(from_lon, to_lon) <= max_lon)"""

_AREA_BOUNDARIES = """(
    SELECT area_id, b.* FROM study_areas a JOIN boundaries b
    ON lower(trim(a.place_name, ' ')) = lower(trim(b.place_name, ' ')))"""

SELECT_POIS = f"SELECT area_id, tagset, poi_id, kind, wholly_inside FROM {_AREA_POIS} JOIN {TAGSET_MEMBERS} USING (poi_id)"

AMENITY_FREQUENCY = f"""
SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY poi_count DESC, amenity)::INTEGER AS rank_no
FROM (
    SELECT area_id, tags['amenity'] AS amenity, count(*) AS poi_count
    FROM {_AREA_POIS} JOIN pois USING (poi_id) WHERE amenity IS NOT NULL GROUP BY ALL)"""

SELECT_STREET_EDGES = f"SELECT area_id, edge_id, from_node, to_node, highway, street_name, length_m FROM {_AREA_EDGES}"

MAIN_STREET_NETWORK = f"""
WITH RECURSIVE edges AS {_AREA_EDGES},
arcs AS (
    SELECT area_id, from_node AS node, to_node AS onward FROM edges
    UNION SELECT area_id, to_node, from_node FROM edges),
reached AS (
    SELECT area_id, node, node AS origin FROM arcs GROUP BY area_id, node HAVING node <= min(onward)
    UNION SELECT area_id, onward, origin FROM reached JOIN arcs USING (area_id, node) WHERE onward > origin),
labels AS (SELECT area_id, node AS from_node, min(origin) AS least_node FROM reached GROUP BY ALL),
largest AS (
    SELECT *, count(*) OVER (PARTITION BY area_id) AS network_count
    FROM (SELECT area_id, least_node, count(*) AS node_count FROM labels GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY node_count DESC, least_node) = 1)
SELECT area_id, edge_id, least_node, node_count, network_count
FROM edges JOIN labels USING (area_id, from_node) JOIN largest USING (area_id, least_node)"""

SELECT_BOUNDARIES = f"""
SELECT area_id, place_id, place_name, kind, count(*)::INTEGER AS vertex_count,
    min(y) AS min_lat, max(y) AS max_lat, min(x) AS min_lon, max(x) AS max_lon
FROM {_AREA_BOUNDARIES} JOIN {explode_vertices("boundaries", "place_id")} USING (place_id) GROUP BY ALL"""

PLACE_PRICE_SUMMARY = f"""
WITH covered AS (
    SELECT place_id, postcode_id
    FROM {build_segments(explode_vertices("boundaries", "place_id"), "place_id")},
        (SELECT postcode_id, longitude::DOUBLE AS x, latitude::DOUBLE AS y FROM {USABLE_POSTCODES})
    GROUP BY place_id, postcode_id
    HAVING {count_ray_crossings("x", "y")} % 2 = 1 OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
        AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)))
SELECT place_id, place_name, count(price) AS sale_count, coalesce(sum(price), 0)::BIGINT AS total_price,
    avg(price) AS mean_price
FROM boundaries LEFT JOIN covered USING (place_id) LEFT JOIN {GEOCODED_SALES} USING (postcode_id)
WHERE geometry.kind = 'polygon' GROUP BY ALL"""

_GEOMETRY_SUMMARY_COLUMNS = """geometry.kind, len(flatten(flatten(geometry.pieces)))::INTEGER,
    geometry.pieces[1][1][1].x, geometry.pieces[1][1][1].y, NULL"""

MAP_LAYERS = f"""
SELECT area_id, 'sale' AS layer, sale_id AS item_id, 'point' AS kind, 1 AS vertex_count,
    longitude::DOUBLE AS lon, latitude::DOUBLE AS lat, price
FROM {AREA_SALES}
UNION ALL SELECT area_id, 'street', edge_id, 'line', 2, from_lon, from_lat, NULL FROM {_AREA_EDGES}
UNION ALL SELECT area_id, 'outline', place_id, {_GEOMETRY_SUMMARY_COLUMNS} FROM {_AREA_BOUNDARIES}
UNION ALL SELECT area_id, tagset, poi_id, {_GEOMETRY_SUMMARY_COLUMNS}
FROM ({SELECT_POIS}) JOIN pois USING (poi_id) WHERE tagset IN ('school', 'food', 'park')"""
