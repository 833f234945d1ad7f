"""Jobs that compute the data for price charts and price maps."""

from pyspark.sql import Column, DataFrame, SparkSession

from hearthmap.domain import MAINLAND
from hearthmap.functions.periods import sale_year
from hearthmap.operators import distributions, grids
from hearthmap.operators.areas import (
    area_postcodes,
    join_sales_to_areas,
    join_totals_to_areas,
)
from hearthmap.operators.quantiles import approximate_percentiles, value_counts
from hearthmap.operators.transactions import (
    filter_by_box,
    geocode_sales,
    geocode_totals,
    price_totals,
)
from hearthmap.sources.database import Database
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.scratch import scratch_scope


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price histograms with automatic binning, for all geocoded sales and for each property type."""
    return distributions.log_price_histogram(
        _load_price_groups(Dataset(spark, data_dir)), ["price_group"]
    )


def log_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the histograms from ``log_price_histogram``."""
    return distributions.log_price_density(
        _load_price_groups(Dataset(spark, data_dir)), ["price_group"]
    )


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st and 99th price percentiles per study area, for use as colour scale bounds."""
    dataset = Dataset(spark, data_dir)
    # A high-volume postcode can have any number of distinct prices, so these totals need the same skew handling as
    # individual sales.
    prices = join_sales_to_areas(
        price_totals(dataset.sales, "postcode", "price"),
        area_postcodes(dataset.study_areas, dataset.gazetteer),
    )
    return distributions.price_bounds(
        value_counts(prices, "price", ["area_id"], "sale_count"), ["area_id"]
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced below the 1st or above the 99th percentile for their year and property type."""
    sales = Dataset(spark, data_dir).sales.select(
        "db_id", sale_year(), "property_type", "price"
    )
    outliers = distributions.find_price_outliers(sales, ["sale_year", "property_type"])
    return outliers.select(*sales.columns, "p1", "p99", "side")


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price percentiles per year and property type in a single pass."""
    sales = Dataset(spark, data_dir).sales.select(sale_year(), "property_type", "price")
    estimates = approximate_percentiles(
        sales, "price", (1, 25, 50, 75, 99), ["sale_year", "property_type"]
    )
    return estimates.selectExpr(
        "sale_year", "property_type", "pct", "n AS sale_count", "estimate"
    )


def shuffled_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced sale as a colour-scaled scatter plot point, with a randomised draw order."""
    dataset = Dataset(spark, data_dir)
    return distributions.scatter_points(
        geocode_sales(
            dataset.sales.select("db_id", "postcode", "price"), dataset.gazetteer
        )
    )


def grid_average_price(
    spark: SparkSession, data_dir: str, bins_across: int = 20
) -> DataFrame:
    """Compute mean mainland prices on a dense, labelled grid with rows numbered from north to south."""
    return grids.build_labelled_heat_map(
        _load_mainland_totals(Dataset(spark, data_dir)), bins_across
    )


def grid_sales_value(
    spark: SparkSession, data_dir: str, edges_across: int = 200
) -> DataFrame:
    """Compute the total value of mainland sales per year and cell, using the same fine grid for all years."""
    totals = _load_mainland_totals(Dataset(spark, data_dir), sale_year())
    cells = grids.build_price_grids(
        totals, {"value": edges_across - 1}, split_by=["sale_year"]
    )
    return cells.selectExpr(
        "sale_year", "int(ix)", "int(iy)", "total_price", "sale_count"
    )


def grid_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mainland sales per grid cell, with automatic binning."""
    cells = grids.build_price_grids(
        _load_mainland_totals(Dataset(spark, data_dir)), {"count": None}
    )
    return cells.select("ix", "iy", *grids.cell_edges(), "sale_count")


def area_price_atlas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write grids of sale count, mean price and total value for each study area, including their cell edges."""
    dataset = Dataset(spark, data_dir)
    table = Database(spark, target).table("price_atlas")
    sort_keys = ["area_id", "panel", "ix", "iy"]
    with scratch_scope(spark):
        totals = join_totals_to_areas(
            price_totals(dataset.sales, "postcode"),
            area_postcodes(dataset.study_areas, dataset.gazetteer),
        )
        atlas = (
            grids.price_atlas(totals, ["area_id"])
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(sort_keys)
        )
        return table.replace(atlas).select(*sort_keys, "bins_x", "bins_y", "amount")


def _load_price_groups(dataset: Dataset) -> DataFrame:
    return distributions.count_prices_by_group(
        geocode_sales(
            dataset.sales.select("postcode", "property_type", "price"),
            dataset.gazetteer,
        )
    )


def _load_mainland_totals(dataset: Dataset, *keys: Column) -> DataFrame:
    return geocode_totals(
        price_totals(dataset.sales, "postcode", *keys),
        filter_by_box(dataset.gazetteer, MAINLAND),
    )
