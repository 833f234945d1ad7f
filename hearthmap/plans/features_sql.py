"""DuckDB reference queries for the jobs in ``features``."""

from hearthmap.plans.maps_sql import SELECT_POIS
from hearthmap.plans.proximity_sql import NEAREST_POI_DISTANCE
from hearthmap.plans.shared_sql import (
    BASELINE,
    CENTROIDS,
    DISTANCE,
    IN_BOX,
    GEOCODED_SALES,
    TAGSET_DISTANCES,
    USABLE_POSTCODES,
    project_coordinates,
)


def closest(tagset: str, max_distance: str = "5000") -> str:
    """Build an aggregate for the clipped minimum distance ``d`` in a tag set; null if the set has no POIs."""
    return f"min(greatest(50, least({max_distance}, d))) FILTER (tagset = '{tagset}')"


def count_within(tagset: str, radius: int) -> str:
    """Build an aggregate for the capped count of a tag set's POIs with ``d < radius``; null if the set has no POIs."""
    tagset_filter = f"tagset = '{tagset}'"
    return f"if(bool_or({tagset_filter}), least(50, count(*) FILTER ({tagset_filter} AND d < {radius})), NULL)::INTEGER"


def _correlation_sql(col_a: str, col_b: str) -> str:
    return f"if(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), corr({col_a}, {col_b}), NULL)"


OBSERVATIONS = f"""(
    SELECT l.*, ln(nullif(price, 0)) AS log_price, ln(nullif(mean_price, 0)) AS log_map
    FROM {GEOCODED_SALES} l JOIN {BASELINE} b
    ON month_start = date_trunc('month', date_of_transfer) AND b.property_type = l.property_type)"""

POI_FEATURES = f"""
WITH measured AS (
    SELECT area_id, postcode_id, {closest("school")} AS closest_school, {count_within("food", 500)} AS count_500_food,
        {count_within("amenity", 2000)} AS count_2000_amenity, {closest("airfield")} AS closest_airfield
    FROM (
        SELECT area_id, postcode_id, tagset, {DISTANCE} AS d
        FROM study_areas JOIN {project_coordinates(USABLE_POSTCODES)} p ON {IN_BOX}
        LEFT JOIN (SELECT area_id, tagset, x_m, y_m FROM ({SELECT_POIS}) JOIN {CENTROIDS} USING (poi_id)) c
        USING (area_id))
    GROUP BY area_id, postcode_id)
SELECT area_id, sale_id, measured.* EXCLUDE (area_id) FROM measured JOIN {GEOCODED_SALES} USING (postcode_id)"""

_CANDIDATE_FEATURES = [
    "log_price",
    "closest_school",
    "count_500_food",
    "count_2000_amenity",
    "closest_airfield",
]

CORRELATED_FEATURES = f"""
SELECT area_id, feature, column_no, {_correlation_sql("v", "log_price")} AS correlation
FROM (
    SELECT area_id, log_price, unnest({_CANDIDATE_FEATURES}) AS feature, unnest([1, 2, 3, 4, 5]) AS column_no,
        unnest([{", ".join(_CANDIDATE_FEATURES)}]) AS v
    FROM ({POI_FEATURES}) JOIN (SELECT db_id, ln(price) AS log_price FROM pp_data WHERE price > 0) ON db_id = sale_id)
GROUP BY area_id, feature, column_no HAVING abs(correlation) > 0.1"""

POSTCODE_FEATURES = f"""
SELECT postcode_id, coalesce(school, 5000) AS closest_school, coalesce(station, 5000) AS closest_station,
    coalesce(food, 0) AS count_500_food
FROM {USABLE_POSTCODES} LEFT JOIN (
    SELECT postcode_id, {closest("school")} AS school, {closest("station")} AS station,
        {count_within("food", 500)} AS food
    FROM {TAGSET_DISTANCES} GROUP BY postcode_id) USING (postcode_id)"""

SALE_FEATURE_TABLE = f"""
SELECT sale_id, postcode_id, district, log_price, log_map, new_build_flag = 'Y' AS new_build,
    closest_school, closest_station, count_500_food
FROM {OBSERVATIONS} JOIN ({POSTCODE_FEATURES}) USING (postcode_id)"""

_CORRELATION_VARIABLES = [
    "log_price",
    "log_map",
    "new_build",
    "closest_school",
    "closest_station",
    "count_500_food",
    "const",
]

CORRELATION_MATRIX = f"""
WITH names AS (SELECT unnest({_CORRELATION_VARIABLES}) AS name),
cells AS (
    SELECT sale_id, postcode_id, unnest({_CORRELATION_VARIABLES}) AS name,
        unnest([{", ".join(f"{name}::DOUBLE" for name in _CORRELATION_VARIABLES)}]) AS v
    FROM (SELECT *, 1 AS const FROM ({SALE_FEATURE_TABLE}))),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.v AS va, b.v AS vb
    FROM cells a JOIN cells b USING (sale_id, postcode_id) WHERE va IS NOT NULL AND vb IS NOT NULL)
SELECT column_a, column_b, count(va) AS pair_rows, {_correlation_sql("va", "vb")} AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b) LEFT JOIN pairs USING (column_a, column_b)
GROUP BY column_a, column_b"""

PRICE_BY_POI_DISTANCE = f"""
SELECT tagset, (floor(closest_m / 250) * 250)::INTEGER AS band_m, count(*) AS sale_count, avg(price) AS mean_price,
    avg(log_price - log_map) AS mean_premium
FROM {OBSERVATIONS} JOIN ({NEAREST_POI_DISTANCE}) USING (postcode_id) WHERE price > 0 GROUP BY ALL"""

SCREEN_AMENITY_KINDS = f"""
WITH c AS (
    SELECT tags['amenity'] AS amenity, x_m, y_m FROM pois JOIN {CENTROIDS} USING (poi_id) WHERE amenity IS NOT NULL),
distances AS (
    SELECT postcode_id, amenity, greatest(50, least(5000, min({DISTANCE}))) AS d
    FROM {project_coordinates(USABLE_POSTCODES)} p, c GROUP BY ALL),
measured AS (
    SELECT amenity, {_correlation_sql("d", "log_price")} AS correlation
    FROM distances JOIN {OBSERVATIONS} USING (postcode_id) WHERE price > 0 GROUP BY amenity)
SELECT amenity, poi_count, correlation, coalesce(abs(correlation) > 0.1, false) AS selected
FROM (SELECT amenity, count(*) AS poi_count FROM c GROUP BY amenity) LEFT JOIN measured USING (amenity)"""
