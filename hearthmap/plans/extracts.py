"""Jobs that geocode, filter and sample sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from hearthmap.domain import MAINLAND, Box
from hearthmap.operators.areas import area_postcodes, filter_area_sales, preview_sales
from hearthmap.operators.transactions import DateLike, is_sampled, transactions
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.price_database import PriceDatabase

_IDS = ("sale_id", "postcode_id")
_BRIEF = (
    *_IDS,
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "latitude",
    "longitude",
)


def join_sales_postcodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich sales with country and coordinates, and write the result with a point geometry."""
    return (
        PriceDatabase(spark, target)
        .located_sales.replace(_load_transactions(spark, data_dir))
        .drop("geometry")
    )


def project_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the geocoded sales columns needed for price modelling, with the point geometry as ``x`` and ``y``."""
    coordinate_exprs = [f"geometry.pieces[0][0][0].{axis} AS {axis}" for axis in "xy"]
    return (
        _load_transactions(spark, data_dir)
        .selectExpr(*_BRIEF, *coordinate_exprs)
        .drop("postcode")
    )


def filter_bbox(spark: SparkSession, data_dir: str, box: Box = MAINLAND) -> DataFrame:
    """Return geocoded sales within a bounding box, including its boundary."""
    return _load_transactions(spark, data_dir, box=box).select(*_BRIEF)


def filter_outside_bbox(
    spark: SparkSession, data_dir: str, box: Box = MAINLAND
) -> DataFrame:
    """Return geocoded sales strictly outside a bounding box.

    With the default mainland box, these are sales on islands or with invalid coordinates.
    """
    outside_sales = _load_transactions(spark, data_dir, box=box, outside=True)
    return outside_sales.select(
        *_IDS,
        "postcode",
        "town_city",
        "price",
        "date_of_transfer",
        "latitude",
        "longitude",
    )


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[DateLike, DateLike] = ("2007-07-01", "2012-06-30"),
) -> DataFrame:
    """Return geocoded sales within an inclusive date range."""
    return _load_transactions(spark, data_dir, dates=dates).select(*_BRIEF)


def filter_property_type(
    spark: SparkSession, data_dir: str, property_type: str = "D"
) -> DataFrame:
    """Return geocoded sales that exactly match the given property type."""
    return _load_transactions(spark, data_dir, property_type=property_type).select(
        *_BRIEF
    )


def area_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that match each study area's bounding box, date range and property type filters."""
    dataset = Dataset(spark, data_dir)
    postcodes = area_postcodes(
        dataset.study_areas, dataset.gazetteer, with_filters=True
    )
    sales = dataset.sales.select(
        "db_id", "price", "date_of_transfer", "postcode", "property_type"
    )
    return filter_area_sales(sales, postcodes).select("area_id", *_BRIEF)


def sample_one_in(
    spark: SparkSession, data_dir: str, rates: tuple[int, ...] = (10, 100)
) -> DataFrame:
    """Return deterministic one-in-n samples of geocoded sales, each a subset of the next larger sample."""
    largest_sample = _load_transactions(spark, data_dir, one_in=min(rates))
    sales_by_rate = largest_sample.select(
        explode(lit(list(rates))).alias("one_in"), *_IDS, "price", "date_of_transfer"
    )
    return sales_by_rate.filter(is_sampled("sale_id", col("one_in")))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return a preview of up to ``n`` geocoded sales per study area."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.sales.select("db_id", "postcode", "price", "date_of_transfer")
    preview = preview_sales(sales, dataset.gazetteer, dataset.study_areas, n)
    return preview.select("area_id", "row_no", *_IDS, "price", "date_of_transfer")


def _load_transactions(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return transactions(dataset.sales, dataset.gazetteer, **filters)
