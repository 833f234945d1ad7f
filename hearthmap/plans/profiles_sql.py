"""DuckDB reference queries for the expected output of the ``profiles`` jobs."""

from hearthmap.plans.shared_sql import (
    IS_USABLE_POSTCODE,
    GEOCODED_SALES,
    SALE_FIELDS,
    USABLE_POSTCODES,
)
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT


def _profile_sql(
    relation: str, numeric_columns: list[str], groupings: list[str]
) -> str:
    row_count_columns = """'total' AS section, 'rows' AS subject, 'count' AS "label", count(*)::DOUBLE AS amount"""
    queries = [f"SELECT {row_count_columns} FROM {relation}"]
    queries += [
        f"SELECT 'numeric', '{name}', '{statistic.removesuffix('_pop')}', {statistic}({name}::DOUBLE) FROM {relation}"
        for name in numeric_columns
        for statistic in ("min", "max", "avg", "stddev_pop")
    ]
    queries += [
        f"SELECT 'group', '{name}', {name}::VARCHAR, count(*) FROM {relation} GROUP BY {name}"
        for name in groupings
    ]
    return "\nUNION ALL ".join(queries)


NUMERIC_SUMMARY = "\nUNION ALL ".join(
    f"""SELECT '{subject}' AS subject, min(v) AS "min", max(v) AS "max", avg(v) AS "avg", stddev_pop(v) AS "stddev"
    FROM (SELECT {subject.replace("(price)", "(nullif(price, 0))")}::DOUBLE AS v FROM {GEOCODED_SALES})"""
    for subject in ("price", "ln(price)", "latitude", "longitude")
)

GROUP_COUNT = """
SELECT year(date_of_transfer)::INTEGER AS sale_year, property_type, tenure_type, count(*) AS row_count
FROM pp_data GROUP BY ALL"""

SUMMARISE_TABLE = _profile_sql(
    "pp_changes", ["price"], ["record_status", "property_type"]
)

PROFILE_SALES_TABLE = _profile_sql(
    "(SELECT *, year(date_of_transfer) AS year, tenure_type || '|' || new_build_flag AS tenure_new FROM pp_data)",
    ["price", "year"],
    ["property_type", "county", "year", "tenure_new"],
)

PROFILE_POSTCODE_TABLE = "\nUNION ALL ".join(
    "SELECT '{}' AS stage, * FROM ({})".format(
        stage,
        _profile_sql(
            f"(SELECT * FROM postcode_data WHERE {condition})",
            ["easting", "northing", "lattitude", "longitude"],
            ["country", "status", "usertype", "positional_quality_indicator"],
        ),
    )
    for stage, condition in (("raw", "true"), ("clean", IS_USABLE_POSTCODE))
)

MISSING_VALUE_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
    count(*) - count({name}) AS null_rows, count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_rows,
    count(*) FILTER (typeof({name}) <> 'VARCHAR' AND try_cast({name}::VARCHAR AS DOUBLE) = 0) AS zero_rows
    FROM {table}"""
    for table, names in (
        ("pp_data", SALES_FORMAT.names),
        ("postcode_data", GAZETTEER_FORMAT.names),
    )
    for name in names
)

JOIN_COVERAGE_AUDIT = f"""
WITH matched AS (
    SELECT *, (SELECT count(*) FROM {USABLE_POSTCODES} u WHERE u.postcode = s.postcode) AS usable,
        upper(replace(postcode, ' ', '')) IN (SELECT upper(replace(postcode, ' ', '')) FROM {USABLE_POSTCODES}) AS loosely
    FROM pp_data s),
judged AS (
    SELECT *, CASE WHEN usable > 1 THEN 'fanned_out' WHEN usable = 1 THEN 'located'
        WHEN postcode = '' THEN 'no_postcode'
        WHEN postcode NOT IN (SELECT postcode FROM postcode_data) THEN 'unknown_postcode'
        WHEN postcode IN (SELECT postcode FROM postcode_data WHERE country IN ('England', 'Wales')) THEN 'no_longitude'
        ELSE 'other_country' END AS outcome
    FROM matched)
SELECT year(date_of_transfer)::INTEGER AS sale_year, outcome, count(*) AS sale_count, sum(price)::BIGINT AS total_price,
    sum(usable)::BIGINT AS joined_rows, count(*) FILTER (usable = 0 AND loosely) AS repairable
FROM judged GROUP BY ALL"""

REPEATED_TRANSACTIONS = f"""
SELECT transaction_unique_identifier, count(*) AS copies, count(DISTINCT ({SALE_FIELDS})) AS versions,
    min(db_id) AS first_db_id, max(db_id) AS last_db_id,
    arg_min(price, db_id) AS first_price, arg_max(price, db_id) AS last_price
FROM pp_data GROUP BY transaction_unique_identifier HAVING count(*) > 1"""

# The exact counts that ``approx_distinct_profile`` estimates.
EXACT_DISTINCT_PROFILE = """
SELECT county, count(*) AS sale_count, count(DISTINCT transaction_unique_identifier) AS transactions,
    count(DISTINCT postcode) AS postcodes,
    count(DISTINCT (postcode, street, primary_addressable_object_name, secondary_addressable_object_name)) AS addresses
FROM pp_data GROUP BY county"""
