"""Repeat-sales price index (Bailey, Muth and Nourse, 1963)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    count,
    explode,
    lag,
    lit,
    log,
    max_by,
    year,
)

from hearthmap.domain import PROPERTY_TYPES
from hearthmap.operators.graphs import compute_component_labels
from hearthmap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Composite key for a property: sales that match exactly on all of these columns belong to the same property.
PROPERTY_KEY = (
    "postcode",
    "primary_addressable_object_name",
    "secondary_addressable_object_name",
    "street",
    "property_type",
)


def resale_pairs(sales: DataFrame) -> DataFrame:
    """Return ``property_type``, both years and ``log_change`` for a property's consecutive sales in different years.

    Sales without a price, postcode, or house name or number are dropped. Same-day sales of a property are deduplicated
    to the last one loaded, which bounds each window partition to one row per day however many duplicates there are.
    """
    valid_sales = sales.where(
        "price > 0 AND postcode != '' AND primary_addressable_object_name != ''"
    )
    deduplicated = valid_sales.groupBy(*PROPERTY_KEY, "date_of_transfer").agg(
        max_by("price", "db_id").alias("price")
    )
    property_window = Window.partitionBy(*PROPERTY_KEY).orderBy("date_of_transfer")
    pairs = deduplicated.select(
        "property_type",
        year(lag("date_of_transfer").over(property_window)).alias("earlier_year"),
        year("date_of_transfer").alias("later_year"),
        log(col("price") / lag("price").over(property_window)).alias("log_change"),
    )
    return pairs.where("earlier_year < later_year")


def resale_index(sales: DataFrame) -> DataFrame:
    """Compute ``pair_count`` and ``price_index`` per ``price_group`` (``all`` or a known type) and ``sale_year``.

    Yearly index levels are fitted to ``resale_pairs`` by least squares, with the group's first year as base 100. Years
    not connected to the base year by a chain of pairs have no index. The fit needs only one aggregate per year pair.
    """
    price_groups = array_append(
        array_intersect(array("property_type"), lit(list(PROPERTY_TYPES))), "all"
    )
    totals = (
        resale_pairs(sales)
        .withColumn("price_group", explode(price_groups))
        .groupBy("price_group", "earlier_year", "later_year")
        .agg(count("*").alias("pairs"), F.sum("log_change").alias("log_change"))
    )
    schema = "price_group string, sale_year int, pair_count bigint, price_index double"
    return totals.groupBy("price_group").applyInPandas(_fit_index_levels, schema)


def _fit_index_levels(totals: pd.DataFrame) -> pd.DataFrame:
    years, year_indices = np.unique(
        totals[["earlier_year", "later_year"]], return_inverse=True
    )
    earlier, later = year_indices.reshape(-1, 2).T
    pair_counts, log_changes = np.zeros((2, len(years), len(years)))
    pair_counts[earlier, later] = pair_counts[later, earlier] = totals["pairs"]
    log_changes[later, earlier], log_changes[earlier, later] = (
        totals["log_change"],
        -totals["log_change"],
    )

    connected = np.flatnonzero(
        compute_component_labels(earlier, later, len(years)) == 0
    )[1:]
    log_levels = np.append(0.0, np.full(len(years) - 1, np.nan))
    normal_matrix = np.diag(pair_counts.sum(axis=1)) - pair_counts
    log_levels[connected] = np.linalg.solve(
        normal_matrix[np.ix_(connected, connected)], log_changes.sum(axis=1)[connected]
    )
    columns = {
        "sale_year": years,
        "pair_count": pair_counts.sum(axis=1).astype(int),
        "price_index": 100 * np.exp(log_levels),
    }
    return pd.DataFrame({"price_group": totals["price_group"].iloc[0], **columns})
