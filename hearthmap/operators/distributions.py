"""Price distributions: histograms, density curves, percentile bounds, outliers and scatter points."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    lit,
    log,
    sequence,
    when,
)

from hearthmap.domain import PROPERTY_TYPES
from hearthmap.functions.binning import auto_bin_count, bin_edge, bin_index
from hearthmap.functions.hashing import salted_hash
from hearthmap.operators.joins import join_summary, lookup_join, repartition_if_small
from hearthmap.operators.quantiles import (
    interpolate_percentile,
    order_statistics,
    floor_percentile,
    value_counts,
)
from hearthmap.operators.ranking import with_row_number
from hearthmap.sources.scratch import materialise

# Densities below this are reported as 0.
_NEGLIGIBLE_DENSITY = 1e-12


def count_prices_by_group(
    sales: DataFrame, property_types: Sequence[str] = PROPERTY_TYPES
) -> DataFrame:
    """Count each positive price as ``weight`` per ``price_group``: ``all``, and each of the given property types."""
    counts = sales.filter("price > 0").groupBy("property_type", "price").count()
    type_group = when(col("property_type").isin(*property_types), col("property_type"))
    grouped = counts.withColumn(
        "price_group", explode(array(lit("all"), type_group))
    ).dropna(subset="price_group")
    return value_counts(grouped, "price", ["price_group"], "count")


def log_price_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's log-price histogram, including empty bins, from the ``value_counts`` of positive prices."""
    axes = _log_price_axes(counts, keys).select(*keys, "low", "high", "bins")
    axis_cols = [col(name) for name in ("low", "high", "bins")]
    bin_no = col("bin_no")
    binned_counts = lookup_join(counts, axes, keys).withColumn(
        "bin_no", bin_index(log("price"), *axis_cols)
    )
    empty_bins = axes.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin_no", "0L AS weight"
    )
    return (
        empty_bins.unionByName(binned_counts.drop("price"))
        .groupBy(
            *keys,
            bin_no.cast("int").alias("bin_no"),
            bin_edge(*axis_cols, bin_no).alias("bin_low"),
            bin_edge(*axis_cols, bin_no + 1).alias("bin_high"),
        )
        .agg(F.sum("weight").alias("sale_count"))
    )


def log_price_density(
    counts: DataFrame, keys: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel density of log price from the ``value_counts`` of positive prices.

    The bandwidth follows Scott's rule. ``scaled_count`` is the density in the units of ``log_price_histogram``. Groups
    with only one distinct price are omitted.
    """
    axes = (
        _log_price_axes(counts, keys)
        .filter("least < greatest")
        .select(*keys, "n", "low", "high", "bins")
    )
    log_prices = lookup_join(repartition_if_small(counts), axes, keys).withColumn(
        "value", log("price")
    )
    variance = "(sum(weight * pow(value - low, 2)) - pow(sum(weight * (value - low)), 2) / n) / (n - 1)"
    bandwidths = (
        log_prices.groupBy(*keys, "n")
        .agg(expr(f"sqrt({variance}) * pow(n, -0.2) AS h"))
        .drop("n")
    )
    grid_point = bin_edge(col("low"), col("high"), lit(num_points - 1), col("point_no"))
    density = expr("kernel_sum / (n * h)") / math.sqrt(2 * math.pi)
    return (
        join_summary(log_prices, bandwidths, keys)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("log_price", grid_point)
        .groupBy(*keys, "point_no")
        .agg(
            expr(
                "sum(weight * exp(-pow((log_price - value) / h, 2) / 2)) AS kernel_sum"
            ),
            expr("first((high - low) / bins) AS bin_width"),
            *[first(name).alias(name) for name in ("log_price", "n", "h")],
        )
        .withColumn(
            "density", when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        )
        .selectExpr(
            *keys,
            "point_no",
            "log_price",
            "density",
            "density * n * bin_width AS scaled_count",
        )
    )


def price_bounds(
    counts: DataFrame, keys: Sequence[str] = (), percentiles: Sequence[int] = (1, 99)
) -> DataFrame:
    """Compute each group's ``sale_count`` and exact ``p<percentile>`` in whole pounds from price ``value_counts``."""
    bounds = [
        floor_percentile(f"p{percentile}").alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return order_statistics(counts, "price", percentiles, keys).select(
        *keys, col("n").alias("sale_count"), *bounds
    )


def find_price_outliers(
    sales: DataFrame, keys: Sequence[str], low: int = 1, high: int = 99
) -> DataFrame:
    """Return the sales priced strictly outside two percentiles of their group, with those bounds and the ``side``."""
    bounds = price_bounds(value_counts(sales, "price", keys), keys, (low, high)).drop(
        "sale_count"
    )
    side = expr(
        f"CASE WHEN price < p{low} THEN 'low' WHEN price > p{high} THEN 'high' END"
    )
    return (
        join_summary(sales, bounds, keys).withColumn("side", side).dropna(subset="side")
    )


def scatter_points(geocoded_sales: DataFrame) -> DataFrame:
    """Return positive-price sales as map points, with log price scaled to a 0-1 ``shade`` and a ``draw_order``.

    The order is pseudo-random because drawing in load order would plot the latest sales over all the others.
    """
    id_cols = ["sale_id", "postcode_id"]
    points = geocoded_sales.filter("price > 0").selectExpr(
        *id_cols, "double(longitude)", "double(latitude)", "price"
    )
    ordered = with_row_number(
        points, [salted_hash("draw", *id_cols), *id_cols], "draw_order"
    )
    price_range = ordered.selectExpr("min(price) AS least", "max(price) AS greatest")
    shade = "coalesce(try_divide(ln(price / least), ln(greatest / least)), 0) AS shade"
    return join_summary(ordered, price_range).selectExpr(
        *id_cols, "longitude", "latitude", shade, "draw_order"
    )


def _log_price_axes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``low``, ``high`` and number of ``bins``. A single distinct price gets one bin of width 1."""
    low, high = log("least"), log("greatest")
    margin = when(low == high, 0.5).otherwise(0.0)
    bins = auto_bin_count(
        col("n"),
        high - low,
        interpolate_percentile("p75", log) - interpolate_percentile("p25", log),
    )
    axes = order_statistics(counts, "price", (25, 75), keys).withColumns(
        {"low": low - margin, "high": high + margin, "bins": bins}
    )
    return materialise(axes.drop("p25", "p75"), "price-axes")
