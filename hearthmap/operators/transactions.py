"""Geocode sales by postcode, then filter and sample the results."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from hearthmap.domain import COVERED_COUNTRIES, PROPERTY_TYPES, Box
from hearthmap.functions.boxes import box_pushdown_predicate
from hearthmap.functions.geometry import point
from hearthmap.functions.hashing import uniform_hash
from hearthmap.operators.joins import lookup_join
from hearthmap.operators.moments import cohorts, merge_cohorts

DateLike = datetime.date | str

POINT = ("latitude", "longitude")

# Columns of a geocoded sale exposed to analyses: sale attributes, followed by postcode attributes.
TRANSACTION_COLUMNS = (
    "sale_id",
    "postcode_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build_flag",
    "tenure_type",
    "locality",
    "town_city",
    "district",
    "county",
    "country",
    "latitude",
    "longitude",
)


def is_usable_postcode() -> Column:
    """Return whether a gazetteer row can be used for geocoding. Longitude 0 marks an unknown location."""
    return col("country").isin(*COVERED_COUNTRIES) & (col("longitude") != 0)


def usable_postcodes(gazetteer: DataFrame) -> DataFrame:
    """Select ``postcode_id``, ``postcode``, ``country``, ``latitude`` and ``longitude`` from usable gazetteer rows."""
    usable = gazetteer.filter(is_usable_postcode())
    return usable.selectExpr(
        "db_id AS postcode_id",
        "postcode",
        "country",
        "lattitude AS latitude",
        "longitude",
    )


def geocode_sales(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join each sale to every usable gazetteer row with the exact same postcode, renaming ``db_id`` to ``sale_id``."""
    return lookup_join(
        sales.withColumnRenamed("db_id", "sale_id"),
        usable_postcodes(gazetteer),
        "postcode",
    )


def geocode_totals(totals: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Like ``geocode_sales``, for per-postcode aggregates. Aggregating before the join is much cheaper when possible."""
    return lookup_join(totals, usable_postcodes(gazetteer), "postcode", totalled=True)


def cohorts_by_point(
    sales: DataFrame, gazetteer: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Aggregate geocoded sales into one cohort per distinct ``latitude`` and ``longitude``, both cast to double."""
    postcode_cohorts = geocode_totals(
        cohorts(sales, ["postcode"], variables), gazetteer
    )
    return merge_cohorts(cast_coordinates_to_double(postcode_cohorts), POINT, variables)


def cast_coordinates_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns({name: col(name).cast("double") for name in POINT})


def filter_by_box(gazetteer: DataFrame, box: Box, invert: bool = False) -> DataFrame:
    """Keep gazetteer rows inside the bounding box (boundary included), or outside it if ``invert`` is set."""
    in_box = expr(box_pushdown_predicate(Box(*box), "lattitude"))
    return gazetteer.filter(~in_box if invert else in_box)


def filter_by_date_range(
    sales: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Keep sales in the inclusive date range, pruning partitions if the table is partitioned by year."""
    start_date, end_date = (
        datetime.date.fromisoformat(day) if isinstance(day, str) else day
        for day in (start_date, end_date)
    )
    if "sale_year" in sales.columns:
        sales = sales.filter(col("sale_year").between(start_date.year, end_date.year))
    return sales.filter(col("date_of_transfer").between(start_date, end_date))


def filter_by_property_type(sales: DataFrame, property_type: str) -> DataFrame:
    """Keep sales that exactly match ``property_type``, pruning partitions if the table is partitioned by type."""
    if "type_code" in sales.columns:
        sales = sales.filter(col("type_code") == type_code(lit(property_type)))
    return sales.filter(col("property_type") == property_type)


def type_code(property_type: Column) -> Column:
    """Return a partition value safe for case-insensitive file systems: the type itself if known, else ``other``."""
    return when(property_type.isin(*PROPERTY_TYPES), property_type).otherwise("other")


def is_sampled(id_col: str, one_in: Column | float) -> Column:
    """Return whether a sale is in the one-in-n sample. Hashing only the ID makes samples deterministic and nested."""
    return uniform_hash("sample", id_col) * one_in < 1


def transactions(
    sales: DataFrame,
    gazetteer: DataFrame,
    *,
    box: Box | None = None,
    outside: bool = False,
    dates: tuple[DateLike, DateLike] | None = None,
    property_type: str | None = None,
    one_in: float | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return geocoded sales matching all given filters, with coordinates as decimals, doubles and a point geometry.

    ``outside`` inverts the bounding box filter. ``limit`` caps the row count, with no guarantee of which rows are kept.
    """
    if dates is not None:
        sales = filter_by_date_range(sales, *dates)
    if property_type is not None:
        sales = filter_by_property_type(sales, property_type)
    if one_in is not None:
        if one_in < 1:
            raise ValueError("one_in must be at least 1")
        sales = sales.filter(is_sampled("db_id", one_in))
    if box is not None:
        gazetteer = filter_by_box(gazetteer, box, outside)
    geocoded = geocode_sales(sales, gazetteer)
    if limit is not None:
        geocoded = geocoded.limit(limit)
    return geocoded.selectExpr(
        *TRANSACTION_COLUMNS,
        "double(latitude) AS latitude_f",
        "double(longitude) AS longitude_f",
        f"{point('longitude', 'latitude')} AS geometry",
    )


def price_totals(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``sale_count`` and ``total_price`` per key."""
    return sales.groupBy(*keys).agg(
        count("*").alias("sale_count"), F.sum("price").alias("total_price")
    )


def roll_up_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up ``price_totals`` output to coarser keys and derive ``mean_price``."""
    rolled_up = totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("sale_count", "total_price")]
    )
    return rolled_up.withColumn("mean_price", try_divide("total_price", "sale_count"))
