"""DuckDB reference queries for the jobs in ``extracts``."""

from hearthmap.plans.shared_sql import IN_BOX, GEOCODED_SALES, ON_MAINLAND

_EXTRACT_COLUMNS = "sale_id, postcode_id, price, date_of_transfer, postcode, l.property_type, latitude, longitude"

JOIN_SALES_POSTCODES = f"""
SELECT sale_id, postcode_id, price, date_of_transfer, postcode, property_type, new_build_flag, tenure_type, locality,
    town_city, district, county, country, latitude, longitude,
    latitude::DOUBLE AS latitude_f, longitude::DOUBLE AS longitude_f
FROM {GEOCODED_SALES}"""

PROJECT_TRANSACTIONS = f"""
SELECT sale_id, postcode_id, price, date_of_transfer, property_type, latitude, longitude,
    longitude::DOUBLE AS x, latitude::DOUBLE AS y
FROM {GEOCODED_SALES}"""

FILTER_BBOX = f"SELECT {_EXTRACT_COLUMNS} FROM {GEOCODED_SALES} l WHERE {ON_MAINLAND}"

FILTER_OUTSIDE_BBOX = f"""
SELECT sale_id, postcode_id, postcode, town_city, price, date_of_transfer, latitude, longitude
FROM {GEOCODED_SALES} WHERE NOT {ON_MAINLAND}"""

FILTER_DATE_RANGE = f"""
SELECT {_EXTRACT_COLUMNS} FROM {GEOCODED_SALES} l WHERE date_of_transfer BETWEEN DATE '2007-07-01' AND DATE '2012-06-30'"""

FILTER_PROPERTY_TYPE = (
    f"SELECT {_EXTRACT_COLUMNS} FROM {GEOCODED_SALES} l WHERE property_type = 'D'"
)

AREA_SALES_EXTRACT = f"""
SELECT area_id, {_EXTRACT_COLUMNS}
FROM study_areas a JOIN {GEOCODED_SALES} l ON {IN_BOX}
WHERE coalesce(date_of_transfer >= date_from, true) AND coalesce(date_of_transfer <= date_to, true)
    AND coalesce(l.property_type = a.property_type, true)"""
