"""Jobs that build model features for sales and measure their correlation with price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthmap.operators import correlation
from hearthmap.operators.areas import (
    select_area_boxes,
    area_postcodes,
    join_sales_to_areas,
)
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.features import Closest, Count, FeatureSpec, PoiFeatures
from hearthmap.operators.joins import repartition_if_small
from hearthmap.operators.market import Market
from hearthmap.operators.transactions import cohorts_by_point
from hearthmap.sources.database import Database
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.scratch import materialise, scratch_scope, run_concurrently

AREA_FEATURES = (
    Closest("school"),
    Count("food", 500),
    Count("amenity", 2000),
    Closest("airfield"),
)


def standard_market(dataset: Dataset) -> Market:
    """Build a ``Market`` from all sales in a dataset, using the default features and baseline."""
    return Market(dataset.sales, dataset.gazetteer, dataset.pois, dataset.tag_rules)


def poi_features(
    spark: SparkSession, data_dir: str, features: Sequence[FeatureSpec] = AREA_FEATURES
) -> DataFrame:
    """Compute distance and count features for each study area's sales, using POIs that intersect its bounding box."""
    dataset = Dataset(spark, data_dir)
    extractor, postcodes = run_concurrently(
        spark,
        lambda: PoiFeatures(dataset.pois, dataset.tag_rules, features),
        lambda: area_postcodes(dataset.study_areas, dataset.gazetteer),
    )
    postcodes = extractor.within_boxes(
        postcodes, select_area_boxes(dataset.study_areas), "area_id"
    )
    postcodes = materialise(postcodes.drop("latitude", "longitude"), "area-features")
    sales = repartition_if_small(dataset.sales.select("db_id", "postcode"))
    return join_sales_to_areas(sales, postcodes).select(
        "area_id", "sale_id", "postcode_id", *extractor.names
    )


def correlated_features(
    spark: SparkSession, data_dir: str, features: Sequence[FeatureSpec] = AREA_FEATURES
) -> DataFrame:
    """Return the features from ``poi_features`` that correlate with log price in each study area."""
    dataset = Dataset(spark, data_dir)
    extractor = PoiFeatures(dataset.pois, dataset.tag_rules, features)
    boxes = select_area_boxes(dataset.study_areas)
    area_cohorts = join_points_to_boxes(
        materialise(_load_price_cohorts(dataset), "cohorts"), boxes
    ).drop("box")
    features_df = materialise(
        extractor.within_boxes(area_cohorts, boxes, "area_id"), "area-features"
    )
    return correlation.find_correlated_features(
        features_df, ["log_price", *extractor.names], "log_price", ["area_id"]
    )


def sale_feature_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the label and nationwide model features of every geocoded sale for reuse by downstream jobs."""
    table = Database(spark, target).table("sale_features")
    with scratch_scope(spark):
        return table.replace(standard_market(Dataset(spark, data_dir)).feature_table())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nationwide correlation matrix of log price and all sale features."""
    market = standard_market(Dataset(spark, data_dir))
    columns = ["log_price", "log_map", "new_build", *market.feature_names, "const"]
    return correlation.correlation_matrix(
        market.feature_cohorts().withColumn("const", lit(1)), columns
    )


def price_by_poi_distance(
    spark: SparkSession, data_dir: str, band_m: int = 250
) -> DataFrame:
    """Compute mean price and mean premium by distance to the nearest POI in each tag set.

    The premium is relative to the baseline for the sale's month and property type.
    """
    return standard_market(Dataset(spark, data_dir)).premium_by_distance(band_m)


def screen_amenity_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each amenity type, whether the distance to its nearest POI correlates with log price."""
    dataset = Dataset(spark, data_dir)
    correlations = correlation.screen_tag_values(
        _load_price_cohorts(dataset), dataset.pois, "amenity"
    )
    return correlations.withColumnRenamed("tag_value", "amenity")


def _load_price_cohorts(dataset: Dataset) -> DataFrame:
    log_prices = dataset.sales.filter("price > 0").selectExpr(
        "postcode", "ln(price) AS log_price"
    )
    return cohorts_by_point(log_prices, dataset.gazetteer, ["log_price"]).drop(
        "row_count"
    )
