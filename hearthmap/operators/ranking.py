"""Row numbers and running totals that scale to arbitrarily large groups.

A window function processes each group in a single task. These operators split each group across partitions and process
the partitions independently. Only the per-partition totals go through a group-wide window, to compute their offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hearthmap.operators.joins import join_summary
from hearthmap.sources.scratch import materialise


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``. The keys must not be null."""
    return with_row_number_no_shuffle(
        df.repartitionByRange(*keys, *order_by), order_by, output_col, keys
    )


def with_row_number_no_shuffle(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    keys: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group without shuffling the rows.

    Rows are ordered by ``first_by``, then by their current partition ID, then by ``order_by``.
    """
    slice_keys = [*keys, *first_by, "_slice"]
    sliced = materialise(
        df.sortWithinPartitions(*keys, *first_by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        ),
        "numbered",
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(*first_by, "_slice")
    offsets = (
        sliced.groupBy(slice_keys)
        .agg(count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(
            *slice_keys,
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift")
        )
    )
    joined = join_summary(sliced, offsets, slice_keys)
    return joined.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_col`` excluding the current row (``before``) and the group total (``in_all``)."""
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return with_sliced_running_total(
        materialise(sliced, "sliced"), order_by, value_col, keys
    )


def with_sliced_running_total(
    sliced: DataFrame,
    order_by: Sequence[str | Column],
    value_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_total``, but order rows by an existing ``_slice`` column first, then by ``order_by``."""
    slice_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys)
    total = F.sum("_total")
    offset = total.over(group_window.orderBy("_slice")) - col("_total")
    offsets = sliced.groupBy(slice_keys).agg(F.sum(value_col).alias("_total"))
    offsets = offsets.select(
        *slice_keys, offset.alias("_offset"), total.over(group_window).alias("in_all")
    )
    slice_window = (
        Window.partitionBy(slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = sliced.withColumn(
        "_in_slice", F.sum(value_col).over(slice_window) - col(value_col)
    ).join(offsets, slice_keys)
    return joined.select(
        *sliced.drop("_slice").columns, expr("_offset + _in_slice AS before"), "in_all"
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``rank_col``. Spark also applies the limit before the shuffle."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols``."""
    return get_top_n_rows(
        df, keys, [desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")
