"""DuckDB reference queries for the jobs in ``distributions``."""

from hearthmap.plans.shared_sql import (
    AREA_SALES,
    GEOCODED_SALES,
    ON_MAINLAND,
    exact_percentile,
)


def _auto_bin_count_sql(column: str) -> str:
    value_range = f"(max({column}) - min({column}))"
    iqr = f"(quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25))"
    bin_estimates = (
        f"log2(count(*)) + 1, {value_range} * cbrt(count(*)) / nullif(2 * {iqr}, 0)"
    )
    return f"if({value_range} > 0, ceil(greatest({bin_estimates})), 1)::BIGINT"


_LOG_PRICES_CTE = f"""
logs AS (
    SELECT price_group, ln(price) AS v
    FROM {GEOCODED_SALES}, (SELECT unnest(['all', 'D', 'S', 'T', 'F', 'O']) AS price_group)
    WHERE price > 0 AND price_group IN ('all', property_type)),
axes AS (
    SELECT price_group, count(*) AS n, {_auto_bin_count_sql("v")} AS bins, min(v) < max(v) AS varies,
        min(v) - if(varies, 0, 0.5) AS low, max(v) + if(varies, 0, 0.5) AS high, (high - low) / bins AS width,
        stddev_samp(v) * pow(n, -0.2) AS h
    FROM logs GROUP BY price_group)"""

LOG_PRICE_HISTOGRAM = f"""
WITH {_LOG_PRICES_CTE},
edges AS (
    SELECT *, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM axes))
SELECT price_group, bin_no, bin_low, bin_high,
    count(*) FILTER (v >= bin_low AND (v < bin_high OR bin_no = bins - 1)) AS sale_count
FROM edges JOIN logs USING (price_group) GROUP BY ALL"""

LOG_PRICE_DENSITY = f"""
WITH {_LOG_PRICES_CTE},
curve AS (
    SELECT price_group, point_no::INTEGER AS point_no, n, width, low + (high - low) * point_no / 199 AS log_price,
        avg(exp(-pow((low + (high - low) * point_no / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM axes JOIN logs USING (price_group), range(200) points(point_no) WHERE varies GROUP BY ALL)
SELECT price_group, point_no, log_price, if(height < 1e-12, 0, height) AS density, density * n * width AS scaled_count
FROM curve"""

_PERCENTILE_BOUNDS = (
    f"{exact_percentile('prices', 1)} AS p1, {exact_percentile('prices', 99)} AS p99"
)

PRICE_PERCENTILES = f"""
SELECT area_id, len(prices) AS sale_count, {_PERCENTILE_BOUNDS}
FROM (SELECT area_id, list_sort(list(price)) AS prices FROM {AREA_SALES} GROUP BY area_id)"""

PRICE_OUTLIERS = f"""
WITH sales AS (SELECT db_id, year(date_of_transfer)::INTEGER AS sale_year, property_type, price FROM pp_data),
bounds AS (
    SELECT sale_year, property_type, {_PERCENTILE_BOUNDS}
    FROM (SELECT sale_year, property_type, list_sort(list(price)) AS prices FROM sales GROUP BY ALL))
SELECT sales.*, p1, p99, if(price < p1, 'low', 'high') AS side
FROM sales JOIN bounds USING (sale_year, property_type) WHERE price NOT BETWEEN p1 AND p99"""


def _binned_sales_sql(sales_sql: str, num_bins: int | None) -> str:
    """Build a subquery that bins sales on a grid over the extent of their ``area_id``, in units of 1e-8 degrees."""
    axis_exprs = ", ".join(
        f"""min({axis}) - if(min({axis}) = max({axis}), 50000000, 0) AS low_{axis},
        coalesce(nullif(max({axis}) - min({axis}), 0), 100000000) AS span_{axis},
        {f"{num_bins}::BIGINT" if num_bins else _auto_bin_count_sql(axis)} AS bins_{axis}"""
        for axis in "xy"
    )
    bin_index_exprs = ", ".join(
        f"least(({axis} - low_{axis})::HUGEINT * bins_{axis} // span_{axis}, bins_{axis} - 1)::BIGINT AS i{axis}"
        for axis in "xy"
    )
    return f"""(
    WITH points AS (
        SELECT *, (longitude::DECIMAL(30, 8) * 100000000)::BIGINT AS x,
            (latitude::DECIMAL(30, 8) * 100000000)::BIGINT AS y
        FROM {sales_sql})
    SELECT *, {bin_index_exprs} FROM points JOIN (SELECT area_id, {axis_exprs} FROM points GROUP BY area_id) USING (area_id))"""


def _label(axis: str) -> str:
    bin_centre = f"(low_{axis} * 40 + span_{axis} * (2 * i{axis} + 1))::DECIMAL(20, 0) * 0.00000000025"
    return f"round({bin_centre}, 3)::DECIMAL(6, 3)"


_MAINLAND_SALES = f"(SELECT 0 AS area_id, * FROM {GEOCODED_SALES} WHERE {ON_MAINLAND})"

GRID_AVERAGE_PRICE = f"""
WITH binned AS {_binned_sales_sql(_MAINLAND_SALES, 20)},
cells AS (SELECT * FROM (SELECT DISTINCT low_x, span_x, low_y, span_y FROM binned), range(20) xs(ix), range(20) ys(iy))
SELECT (19 - iy)::INTEGER AS row_no, ix::INTEGER AS col_no, {_label("y")} AS lat_label, {_label("x")} AS lon_label,
    count(price) AS sale_count, avg(price) AS mean_price
FROM cells LEFT JOIN (SELECT ix, iy, price FROM binned) USING (ix, iy) GROUP BY ALL"""

GRID_SALES_VALUE = f"""
SELECT year(date_of_transfer)::INTEGER AS sale_year, ix::INTEGER AS ix, iy::INTEGER AS iy,
    sum(price)::BIGINT AS total_price, count(*) AS sale_count
FROM {_binned_sales_sql(_MAINLAND_SALES, 199)} GROUP BY ALL"""

GRID_SALES_COUNT = f"""
SELECT ix, iy, (low_y + span_y / bins_y * iy) / 1e8 AS min_lat, (low_y + span_y / bins_y * (iy + 1)) / 1e8 AS max_lat,
    (low_x + span_x / bins_x * ix) / 1e8 AS min_lon, (low_x + span_x / bins_x * (ix + 1)) / 1e8 AS max_lon,
    count(*) AS sale_count
FROM {_binned_sales_sql(_MAINLAND_SALES, None)} GROUP BY ALL"""

AREA_PRICE_ATLAS = "\nUNION ALL ".join(
    f"""SELECT area_id, '{panel}' AS panel, ix, iy, bins_x, bins_y, {agg_expr}::DOUBLE AS amount
    FROM {_binned_sales_sql(AREA_SALES, num_bins)} GROUP BY ALL"""
    for panel, num_bins, agg_expr in (
        ("average", 20, "avg(price)"),
        ("value", 19, "sum(price)"),
        ("count", None, "count(*)"),
    )
)
