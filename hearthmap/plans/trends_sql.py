"""DuckDB SQL reference queries for the ``trends`` jobs."""

from hearthmap.plans.shared_sql import AREA_SALES, BASELINE, IN_BOX, GEOCODED_SALES

_PERIOD_STARTS = {
    "Y": "date_trunc('year', date_of_transfer)",
    "Q": "date_trunc('quarter', date_of_transfer)",
    "M": "date_trunc('month', date_of_transfer)",
    "W": "date_trunc('week', date_of_transfer)",
    "D": "date_of_transfer",
    "Y-MAR": "make_date(year(date_of_transfer) - (month(date_of_transfer) < 4)::INTEGER, 4, 1)",
    "W-WED": "date_trunc('week', date_of_transfer - 3)::DATE + 3",
}

PERIODIC_AVERAGE = "\nUNION ALL ".join(
    f"""SELECT '{period}' AS period, ({start_expr})::DATE AS period_start, count(*) AS sale_count, avg(price) AS mean_price
    FROM {GEOCODED_SALES} GROUP BY period_start"""
    for period, start_expr in _PERIOD_STARTS.items()
)

PERIODIC_AVERAGE_BY_GROUP = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS group_column, {column} AS group_value, {_PERIOD_STARTS["Q"]}::DATE AS period_start,
    count(*) AS sale_count, avg(price) AS mean_price FROM {GEOCODED_SALES} GROUP BY group_value, period_start"""
    for column in ("property_type", "tenure_type", "county", "town_city")
)

PRICE_TREND_PIVOT = f"""
SELECT area_id, {_PERIOD_STARTS["Y"]}::DATE AS period_start, count(*) AS sale_count, avg(price) AS mean_all,
    {", ".join(f"avg(price) FILTER (property_type = '{code}') AS mean_{code.lower()}" for code in "DSTFO")}
FROM {AREA_SALES} GROUP BY ALL"""

ATTACH_MONTHLY_AVERAGE = f"""
SELECT origin, row_id, month_start, property_type, mean_price AS monthly_average,
    coalesce(sale_count, 0) AS baseline_sales
FROM (
    SELECT 'sale' AS origin, db_id AS row_id, {_PERIOD_STARTS["M"]}::DATE AS month_start, property_type FROM pp_data
    UNION ALL
    SELECT 'request', request_id, date_trunc('month', valuation_date)::DATE, property_type FROM valuation_requests)
LEFT JOIN {BASELINE} USING (month_start, property_type)"""

INSIDE_OUTSIDE_TREND = f"""
SELECT area_id, year(date_of_transfer)::INTEGER AS sale_year,
    count(*) FILTER ({IN_BOX}) AS inside_count, avg(price) FILTER ({IN_BOX}) AS inside_mean,
    count(*) FILTER (NOT {IN_BOX}) AS outside_count, avg(price) FILTER (NOT {IN_BOX}) AS outside_mean
FROM study_areas, {GEOCODED_SALES} GROUP BY ALL"""
