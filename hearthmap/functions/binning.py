"""Equal-width binning. Each bin includes its lower edge, and the last bin also includes its upper edge."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cbrt,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    length,
    rint,
    struct,
    try_divide,
    try_multiply,
    when,
)

# Stored coordinates have eight decimal places, so as fixed-point integers (ticks) they bin without rounding error.
TICKS_PER_DEGREE = 100_000_000


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def auto_bin_count(n: Column, span: Column, interquartile_range: Column) -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts for ``n`` values, or 1 if all are equal."""
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(try_divide(span * cbrt(n), 2 * interquartile_range))
    return (
        when(span > 0, greatest(sturges, freedman_diaconis)).otherwise(1).cast("bigint")
    )


def bin_edge(low: Column, high: Column, num_bins: Column, edge_idx: Column) -> Column:
    return when(edge_idx == num_bins, high).otherwise(
        low + edge_idx * ((high - low) / num_bins)
    )


def bin_index(value: Column, low: Column, high: Column, num_bins: Column) -> Column:
    """Return the bin index of a floating-point value, corrected for rounding error to agree with ``bin_edge``."""
    approx_idx = floor((value - low) / (high - low) * num_bins)
    corrected_idx = (
        when(value < bin_edge(low, high, num_bins, approx_idx), approx_idx - 1)
        .when(value >= bin_edge(low, high, num_bins, approx_idx + 1), approx_idx + 1)
        .otherwise(approx_idx)
    )
    return least(corrected_idx, num_bins - 1)


def to_ticks(degrees_col: str) -> Column:
    """Convert a coordinate from degrees to ticks. A double is precise enough and much faster than a decimal."""
    return rint(col(degrees_col).cast("double") * TICKS_PER_DEGREE).cast("bigint")


def make_tick_axis(low: Column, high: Column, num_bins: Column) -> Column:
    """Build a struct of ``low``, ``span`` and ``bins`` for a tick range, padding a zero-width one by half a degree."""
    padding = when(low == high, TICKS_PER_DEGREE // 2).otherwise(0)
    return struct(
        (low - padding).alias("low"),
        (high - low + 2 * padding).alias("span"),
        num_bins.cast("bigint").alias("bins"),
    )


def tick_bin_index(ticks: Column, axis: Column) -> Column:
    """Return the exact bin index on an axis from ``make_tick_axis``, falling back to decimals on 64-bit overflow."""
    offset = ticks - axis["low"]
    products = (
        try_multiply(offset, axis["bins"]),
        offset.cast("decimal(13,0)") * axis["bins"],
    )
    return least(
        coalesce(*[integer_divide(product, axis["span"]) for product in products]),
        axis["bins"] - 1,
    )


def bin_edge_degrees(axis: Column, edge_idx: Column) -> Column:
    return (axis["low"] + axis["span"] / axis["bins"] * edge_idx) / TICKS_PER_DEGREE


def bin_centre_label(axis: Column, bin_idx: Column) -> Column:
    """Return the bin centre in degrees, rounded exactly to three decimal places (half away from zero)."""
    num_half_bins = 2 * axis["bins"]
    scaled_centre = axis["low"] * num_half_bins + axis["span"] * (2 * bin_idx + 1)
    step = num_half_bins * (TICKS_PER_DEGREE // 1000)
    rounding_bias = when(scaled_centre < 0, -step).otherwise(step)
    return (
        integer_divide(2 * scaled_centre + rounding_bias, 2 * step).cast("decimal(9,0)")
        / 1000
    ).cast("decimal(6,3)")
