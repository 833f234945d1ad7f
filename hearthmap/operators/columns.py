"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    After ``withColumns``, predicate pushdown inlines a column's whole expression into every filter that references it.
    The optimiser does not inline generator output, so the columns are passed through a single-row generator.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.withColumn("_computed", computed).selectExpr(
        *passthrough_cols, "inline(array(_computed))"
    )
