"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL is only for verifying results on small datasets. It deliberately uses brute-force cross joins, so that it shares
no grid index, cohort or other optimisation with the Spark jobs.
"""

from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT

SALE_FIELDS = ", ".join(SALES_FORMAT.names)
GAZETTEER_FIELDS = ", ".join(GAZETTEER_FORMAT.names)

IS_USABLE_POSTCODE = "(country IN ('England', 'Wales') AND longitude <> 0)"
ON_MAINLAND = "(latitude BETWEEN 49.9591 AND 55.8111 AND longitude BETWEEN -5.716667 AND 1.766667)"
IN_BOX = "(latitude::DOUBLE BETWEEN min_lat AND max_lat AND longitude::DOUBLE BETWEEN min_lon AND max_lon)"

USABLE_POSTCODES = f"""(
    SELECT db_id AS postcode_id, postcode, status, country, lattitude AS latitude, longitude
    FROM postcode_data WHERE {IS_USABLE_POSTCODE})"""

GEOCODED_SALES = f"(SELECT db_id AS sale_id, * EXCLUDE (db_id, status) FROM pp_data JOIN {USABLE_POSTCODES} USING (postcode))"

AREA_SALES = (
    f"(SELECT area_id, l.* FROM study_areas JOIN {GEOCODED_SALES} l ON {IN_BOX})"
)

BASELINE = """(
    SELECT date_trunc('month', date_of_transfer)::DATE AS month_start, property_type, count(*) AS sale_count,
        sum(price)::BIGINT AS total_price, avg(price) AS mean_price
    FROM pp_data GROUP BY ALL)"""

TAGSET_MEMBERS = """(
    SELECT DISTINCT tagset, poi_id
    FROM (SELECT poi_id, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM pois)
    JOIN tag_sets ON k = tag_key AND (tag_value IS NULL OR v = tag_value))"""

KM_PER_DEGREE_NORTH = "(6371.009::DOUBLE * pi() / 180)"
KM_PER_DEGREE_EAST = (
    "(2 * 6371.009::DOUBLE * asin(cos(radians(latitude::DOUBLE)) * sin(radians(0.5))))"
)


def project_coordinates(
    relation: str, longitude: str = "longitude", latitude: str = "latitude"
) -> str:
    """Return a subquery that adds the EPSG:3310 coordinates ``x_m`` and ``y_m`` to ``relation``."""

    def albers_q(degrees: str) -> str:
        sin_lat = f"sin(radians({degrees}::DOUBLE))"
        return f"(1 - e * e) * ({sin_lat} / (1 - pow(e * {sin_lat}, 2)) - ln((1 - e * {sin_lat}) / (1 + e * {sin_lat})) / (2 * e))"

    def albers_m2(degrees: str) -> str:
        return f"pow(cos(radians({degrees})), 2) / (1 - pow(e * sin(radians({degrees})), 2))"

    return f"""(
    SELECT * EXCLUDE (rho, rho0, theta), rho * sin(theta) AS x_m, rho0 - rho * cos(theta) - 4000000 AS y_m
    FROM (
        SELECT r.*, 6378137 * sqrt(c - n * {albers_q(latitude)}) / n AS rho, 6378137 * sqrt(c) / n AS rho0,
            n * radians({longitude}::DOUBLE + 120) AS theta
        FROM {relation} r, (
            SELECT e, ({albers_m2("34")} - {albers_m2("40.5")}) / ({albers_q("40.5")} - {albers_q("34")}) AS n, {albers_m2("34")} + n * {albers_q("34")} AS c
            FROM (SELECT sqrt(2 / 298.257222101::DOUBLE - pow(298.257222101, -2)) AS e))))"""


def explode_vertices(table: str, key: str) -> str:
    """Return a subquery that explodes a table's geometries into one row per vertex."""
    return f"""(
    SELECT {key}, kind, piece_no, ring_no, generate_subscripts(ring, 1) - 1 AS vertex_no,
        unnest(ring, recursive := true)
    FROM (
        SELECT *, generate_subscripts(piece, 1) - 1 AS ring_no, unnest(piece) AS ring
        FROM (
            SELECT {key}, geometry.kind AS kind, generate_subscripts(geometry.pieces, 1) - 1 AS piece_no,
                unnest(geometry.pieces) AS piece
            FROM {table})))"""


def build_segments(vertices: str, key: str, x: str = "x", y: str = "y") -> str:
    """Return a subquery that pairs each vertex with the next in its ring. The last vertex is paired with itself."""
    return f"""(
    SELECT {key}, kind, piece_no, ring_no, vertex_no, {x} AS x1, {y} AS y1,
        coalesce(lead({x}) OVER ring, {x}) AS x2, coalesce(lead({y}) OVER ring, {y}) AS y2
    FROM {vertices} WINDOW ring AS (PARTITION BY {key}, piece_no, ring_no ORDER BY vertex_no))"""


def count_ray_crossings(x: str, y: str) -> str:
    """Return an aggregate expression that counts the segments crossing a ray cast east from a point."""
    return f"count(*) FILTER ((y1 > {y}) <> (y2 > {y}) AND {x} < x1 + (x2 - x1) * ({y} - y1) / (y2 - y1))"


POI_VERTICES = project_coordinates(explode_vertices("pois", "poi_id"), "x", "y")
POI_SEGMENTS = build_segments(POI_VERTICES, "poi_id", "x_m", "y_m")

CENTROIDS = f"""(
    WITH shifted AS (
        SELECT poi_id, kind, piece_no, ring_no, first(x1) OVER poi AS x0, first(y1) OVER poi AS y0,
            x1 - x0 AS u1, y1 - y0 AS v1, x2 - x0 AS u2, y2 - y0 AS v2,
            u1 * v2 - u2 * v1 AS twice, sqrt(pow(u2 - u1, 2) + pow(v2 - v1, 2)) AS span
        FROM {POI_SEGMENTS} WINDOW poi AS (PARTITION BY poi_id ORDER BY piece_no, ring_no, vertex_no)),
    signed AS (
        SELECT *, sign(sum(twice) OVER (PARTITION BY poi_id, piece_no, ring_no)) AS winding,
            twice * winding * if(ring_no = 0, 1, -1) AS area
        FROM shifted),
    weighted AS (
        SELECT *, kind = 'polygon' AND sum(area) OVER poi > 1e-6 AS has_area,
            CASE WHEN has_area THEN area WHEN sum(span) OVER poi > 0 THEN span ELSE 1 END AS w
        FROM signed WINDOW poi AS (PARTITION BY poi_id))
    SELECT poi_id, kind, x0 + sum(w * (u1 + u2) / if(has_area, 3, 2)) / sum(w) AS x_m,
        y0 + sum(w * (v1 + v2) / if(has_area, 3, 2)) / sum(w) AS y_m
    FROM weighted GROUP BY poi_id, kind, x0, y0)"""

DISTANCE = "sqrt(pow(p.x_m - c.x_m, 2) + pow(p.y_m - c.y_m, 2))"

TAGSET_DISTANCES = f"""(
    SELECT postcode_id, tagset, poi_id, {DISTANCE} AS d
    FROM {project_coordinates(USABLE_POSTCODES)} p, (SELECT * FROM {CENTROIDS} JOIN {TAGSET_MEMBERS} USING (poi_id)) c)"""


def pois_intersecting_boxes(boxes: str, key: str) -> str:
    """Return a subquery that joins each box to the POIs it intersects, clipping segments with the slab method."""

    def clip_to_slab(start: str, end: str, low: str, high: str) -> tuple[str, str]:
        t_bounds = f"({low} - {start}) / ({end} - {start}), ({high} - {start}) / ({end} - {start})"
        t_enter = f"if({start} = {end}, if({start} BETWEEN {low} AND {high}, 0, 2), least({t_bounds}))"
        return t_enter, f"if({start} = {end}, 1, greatest({t_bounds}))"

    (x_enter, x_exit), (y_enter, y_exit) = clip_to_slab(
        "x1", "x2", "min_lon", "max_lon"
    ), clip_to_slab("y1", "y2", "min_lat", "max_lat")
    return f"""(
    SELECT {key}, poi_id, kind,
        bool_and(x1 BETWEEN min_lon AND max_lon AND y1 BETWEEN min_lat AND max_lat) AS wholly_inside
    FROM {boxes}, {build_segments(explode_vertices("pois", "poi_id"), "poi_id")}
    WHERE min_lat <= max_lat AND min_lon <= max_lon
    GROUP BY {key}, poi_id, kind
    HAVING bool_or(greatest(0, {x_enter}, {y_enter}) <= least(1, {x_exit}, {y_exit}))
        OR (kind = 'polygon' AND {count_ray_crossings("min_lon", "min_lat")} % 2 = 1))"""


def exact_percentile(sorted_values: str, percent: int) -> str:
    """Return SQL for the linearly interpolated percentile of a sorted integer list, rounded down."""
    position = f"((len({sorted_values}) - 1) * {percent})"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100) // 100)"
