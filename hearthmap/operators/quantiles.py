"""Exact and approximate percentiles per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from hearthmap.operators.ranking import with_running_total
from hearthmap.sources.scratch import materialise


def value_counts(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Materialise the distinct non-null values per group, with their row count or summed weight as ``weight``."""
    total = F.sum(weight_col) if weight_col else count("*")
    return materialise(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(total.alias("weight")),
        "value-counts",
    )


def order_statistics(
    counts: DataFrame, value_col: str, percents: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``least``, ``greatest`` and one ``p<percent>`` struct per percentile from ``value_counts`` output.

    In a group's sorted, zero-indexed values, a percentile lies at position (n - 1) * percent / 100. Its struct holds
    the bounding values ``below`` and ``above`` that position, and the interpolation fraction in ``hundredths``.
    Unlike Spark's exact ``percentile``, this does not collect all of a group's distinct values in a single task.
    """
    cumulative = with_running_total(
        counts, [value_col], "weight", keys
    ).withColumnRenamed("in_all", "n")

    def value_at(position: str) -> Column:
        return F.max(
            when(
                expr(f"{position} BETWEEN before AND before + weight - 1"),
                col(value_col),
            )
        )

    bounds = [
        struct(
            value_at(f"(n - 1) * {percent} DIV 100").alias("below"),
            value_at(f"((n - 1) * {percent} + 99) DIV 100").alias("above"),
            expr(f"(n - 1) * {percent} % 100").alias("hundredths"),
        ).alias(f"p{percent}")
        for percent in map(_validate_percent, percents)
    ]
    return cumulative.groupBy(*keys, "n").agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest"), *bounds
    )


def interpolate_percentile(
    bounds_col: str, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Linearly interpolate between percentile bounds after applying an increasing ``transform``, such as log."""
    lower = transform(col(f"{bounds_col}.below"))
    upper = transform(col(f"{bounds_col}.above"))
    return lower + (upper - lower) * (col(f"{bounds_col}.hundredths") / 100)


def floor_percentile(bounds_col: str) -> Column:
    """Interpolate between integer percentile bounds using exact arithmetic, rounding the result down."""
    return expr(
        f"{bounds_col}.below + ({bounds_col}.above - {bounds_col}.below) * {bounds_col}.hundredths DIV 100"
    )


def approximate_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    keys: Sequence[str] = (),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return the non-null count ``n`` and an ``estimate`` per group and ``pct``, in a single pass without sorting."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], round(1 / relative_error)
    )
    summary = df.groupBy(*keys).agg(
        count(value_col).alias("n"), estimates.alias("estimate")
    )
    return summary.select(
        *keys, "n", inline(arrays_zip(lit(list(percents)).alias("pct"), "estimate"))
    )


def _validate_percent(percent: int) -> int:
    if percent not in range(101):
        raise ValueError(f"{percent} is not a whole number from 0 to 100")
    return int(percent)
