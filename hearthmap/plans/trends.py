"""Jobs that compute price trends over time."""

from pyspark.sql import DataFrame, SparkSession

from hearthmap.functions.periods import period_start
from hearthmap.operators import trends
from hearthmap.operators.areas import area_postcodes, join_totals_to_areas
from hearthmap.operators.resales import resale_index
from hearthmap.operators.transactions import geocode_sales, price_totals
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.scratch import materialise

_AS_PRICES = {"row_count": "sale_count", "mean": "mean_price"}


def periodic_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national mean price per day, week, month, quarter, year and financial year."""
    dataset = Dataset(spark, data_dir)
    geocoded = geocode_sales(
        dataset.sales.select("postcode", "date_of_transfer", "price"), dataset.gazetteer
    )
    averages = trends.periodic_average(
        geocoded, ["Y", "Q", "M", "W", "D", "Y-MAR", "W-WED"]
    )
    return averages.withColumnsRenamed(_AS_PRICES)


def periodic_average_by_group(
    spark: SparkSession, data_dir: str, period: str = "Q"
) -> DataFrame:
    """Compute the mean price per period for each property type, tenure, county and town."""
    dataset = Dataset(spark, data_dir)
    fact_columns = ["date_of_transfer", "price"]
    group_columns = ["property_type", "tenure_type", "county", "town_city"]
    geocoded = geocode_sales(
        dataset.sales.select("postcode", *fact_columns, *group_columns),
        dataset.gazetteer,
    )
    unpivoted = geocoded.unpivot(
        fact_columns, group_columns, "group_column", "group_value"
    )
    averages = trends.periodic_average(
        unpivoted, period, groups=["group_column", "group_value"]
    )
    return averages.drop("period").withColumnsRenamed(_AS_PRICES)


def price_trend_pivot(
    spark: SparkSession, data_dir: str, period: str = "Y"
) -> DataFrame:
    """Compute the mean price per study area and period, both overall and pivoted by property type."""
    dataset = Dataset(spark, data_dir)
    period_start_col = period_start("date_of_transfer", period).alias("period_start")
    totals = price_totals(dataset.sales, "postcode", period_start_col, "property_type")
    area_totals = join_totals_to_areas(
        totals, area_postcodes(dataset.study_areas, dataset.gazetteer)
    )
    return trends.mean_price_by_type(area_totals, ["area_id", "period_start"])


def attach_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale and valuation request to the national mean price for its month and property type."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.sales.selectExpr(
        "'sale' AS origin",
        "db_id AS row_id",
        "date_of_transfer AS day",
        "property_type",
    )
    requests = dataset.requests.selectExpr(
        "'request'", "request_id", "valuation_date", "property_type"
    )
    baseline = materialise(trends.monthly_baseline(dataset.sales), "baseline")
    enriched = trends.with_monthly_average(
        sales.union(requests), baseline, "day"
    ).fillna(0, "baseline_sales")
    return enriched.select(
        "origin",
        "row_id",
        "month_start",
        "property_type",
        "monthly_average",
        "baseline_sales",
    )


def inside_outside_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly mean price inside and outside each study area's bounding box."""
    dataset = Dataset(spark, data_dir)
    return trends.inside_outside_trend(
        dataset.sales, dataset.gazetteer, dataset.study_areas
    )


def sampled_price_trend(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the yearly sale count and typical price from a sample."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.sales.select("db_id", "postcode", "date_of_transfer", "price")
    return trends.sampled_trend(sales, dataset.gazetteer, one_in)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index, which controls for changes in the mix of properties sold."""
    return resale_index(Dataset(spark, data_dir).sales)
