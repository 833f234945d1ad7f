"""Mean price aggregations over time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    lit,
    log,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from hearthmap.domain import PROPERTY_TYPES
from hearthmap.functions.periods import period_start, sale_year
from hearthmap.operators.areas import area_postcodes, join_totals_to_areas
from hearthmap.operators.joins import join_summary, lookup_join
from hearthmap.operators.transactions import (
    is_sampled,
    geocode_sales,
    geocode_totals,
    roll_up_totals,
    price_totals,
)
from hearthmap.sources.scratch import materialise

# The mean price per month and property type: either a DataFrame like the output of ``monthly_baseline``, or a function
# that adds ``monthly_average`` to a DataFrame with ``month_start`` and ``property_type`` columns.
Baseline = DataFrame | Callable[[DataFrame], DataFrame]

# Baseline size depends on the number of months, not the number of sales. Baselines up to this size are broadcast
# regardless of the session's broadcast threshold.
_BASELINE_SIZE_BYTES = 8 << 20


def periodic_average(
    df: DataFrame,
    periods: str | Sequence[str] = "Y",
    value_col: str = "price",
    date_col: str = "date_of_transfer",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``row_count`` and ``mean`` of ``value_col`` per group, ``period`` and ``period_start``.

    Rows with a null date, value or group key are dropped, and empty periods are omitted. Multiple period granularities
    need only one scan, because each is rolled up from the totals per distinct date.
    """
    periods = [periods] if isinstance(periods, str) else periods
    non_null_df = df.dropna(subset=[value_col, date_col, *groups])
    date_key = (
        period_start(date_col, periods[0]) if len(periods) == 1 else col(date_col)
    )
    totals = non_null_df.groupBy(*groups, date_key.alias("_moment")).agg(
        F.count("*").alias("row_count"),
        F.sum(col(value_col).cast("double")).alias("_total"),
    )
    if len(periods) == 1:
        totals = totals.select(
            *groups, lit(periods[0]).alias("period"), "_moment", "row_count", "_total"
        )
    else:
        period_structs = [
            struct(
                lit(period).alias("period"),
                period_start("_moment", period).alias("_moment"),
            )
            for period in periods
        ]
        totals = (
            totals.select(
                *groups, inline(array(*period_structs)), "row_count", "_total"
            )
            .groupBy(*groups, "period", "_moment")
            .agg(F.sum("row_count").alias("row_count"), F.sum("_total").alias("_total"))
        )
    return totals.selectExpr(
        *groups,
        "period",
        "_moment AS period_start",
        "row_count",
        "_total / row_count AS mean",
    )


def mean_price_by_type(
    totals: DataFrame, keys: Sequence[str], types: Sequence[str] = PROPERTY_TYPES
) -> DataFrame:
    """Pivot ``price_totals`` by property type into ``sale_count``, ``mean_all`` and ``mean_<type>`` columns per key."""

    def mean_for_type(property_type: str) -> Column:
        matches_type = col("property_type") == property_type
        total, count = (
            F.sum(when(matches_type, col(name)))
            for name in ("total_price", "sale_count")
        )
        return (total / count).alias(f"mean_{property_type.lower()}")

    overall_mean = expr("sum(total_price) / sum(sale_count) AS mean_all")
    return totals.groupBy(*keys).agg(
        F.sum("sale_count").alias("sale_count"),
        overall_mean,
        *map(mean_for_type, types),
    )


def monthly_baseline(sales: DataFrame) -> DataFrame:
    """Compute ``sale_count``, ``total_price`` and ``mean_price`` per ``month_start`` and ``property_type``.

    Supports both batch and streaming DataFrames.
    """
    totals = price_totals(
        sales,
        period_start("date_of_transfer", "M").alias("month_start"),
        "property_type",
    )
    return totals.withColumn("mean_price", expr("total_price / sale_count"))


def with_monthly_average(
    df: DataFrame, baseline: Baseline, date_col: str = "date_of_transfer"
) -> DataFrame:
    """Add ``month_start``, the ``monthly_average`` for that month and property type, and its logarithm ``log_map``.

    The average and its logarithm are null when the baseline has no match; ``log_map`` is also null when the average is
    0. If the baseline is a DataFrame with a ``sale_count`` column, that column is added as ``baseline_sales``.
    """
    df = df.withColumn("month_start", period_start(date_col, "M"))
    if isinstance(baseline, DataFrame):
        keys = ["month_start", "property_type"]
        count_exprs = (
            ["sale_count AS baseline_sales"] if "sale_count" in baseline.columns else []
        )
        averages = baseline.selectExpr(
            *keys, "mean_price AS monthly_average", *count_exprs
        )
        df = lookup_join(
            df, averages, keys, "left", broadcast_bytes=_BASELINE_SIZE_BYTES
        )
    else:
        df = baseline(df)
    return df.withColumn("log_map", log("monthly_average"))


def inside_outside_trend(
    sales: DataFrame, gazetteer: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the yearly count and mean price of geocoded sales inside and outside each area's bounding box.

    Outside totals are the national totals minus the inside totals, which avoids joining areas to sales outside them.
    """
    totals = materialise(price_totals(sales, "postcode", sale_year()), "yearly-totals")
    inside_totals = roll_up_totals(
        join_totals_to_areas(totals, area_postcodes(areas, gazetteer)),
        "area_id",
        "sale_year",
    )
    national_totals = roll_up_totals(
        geocode_totals(totals, gazetteer), "sale_year"
    ).selectExpr(
        "collect_list(struct(sale_year, sale_count AS all_count, total_price AS all_price)) AS years"
    )
    return (
        join_summary(areas.select("area_id"), national_totals)
        .select("area_id", inline("years"))
        .join(inside_totals, ["area_id", "sale_year"], "left")
        .fillna(0, ["sale_count", "total_price"])
        .selectExpr(
            "area_id",
            "sale_year",
            "sale_count AS inside_count",
            "mean_price AS inside_mean",
            "all_count - sale_count AS outside_count",
            "try_divide(all_price - total_price, all_count - sale_count) AS outside_mean",
        )
    )


def sampled_trend(sales: DataFrame, gazetteer: DataFrame, one_in: int) -> DataFrame:
    """Estimate the yearly count, mean log price and its standard error from a sample of sales with a positive price."""
    sample = geocode_sales(
        sales.filter(is_sampled("db_id", one_in) & (col("price") > 0)), gazetteer
    )
    sample_size = F.count("*")
    log_price = log("price")
    return sample.groupBy(sale_year()).agg(
        sample_size.alias("sample_rows"),
        (sample_size * one_in).alias("estimated_sales"),
        avg(log_price).alias("mean_log_price"),
        (stddev_samp(log_price) / sqrt(sample_size)).alias("std_error"),
    )
