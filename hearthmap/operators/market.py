"""Training data for price models: sales, postcodes and POI features."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, isnotnull, lit, log, when

from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.functions.tags import TagSets
from hearthmap.operators.features import (
    ALL_TAG_SETS,
    Closest,
    Count,
    FeatureSpec,
    PoiFeatures,
    compute_features_by_tag_set,
    parse_features,
)
from hearthmap.operators.joins import lookup_join
from hearthmap.operators.moments import cohorts, cohorts_with_nulls
from hearthmap.operators.regression import dot, fit, build_design_vector
from hearthmap.operators.transactions import DateLike, geocode_totals, usable_postcodes
from hearthmap.operators.trends import Baseline, monthly_baseline, with_monthly_average
from hearthmap.sources.scratch import materialise

STANDARD_FEATURES = (Closest("school"), Closest("station"), Count("food", 500))

# Variables that differ between sales in the same postcode. All other regressors depend only on the location.
SALE_VARIABLES = ("log_map", "log_price")


class Market:
    """Shared inputs for all price models. Derived tables are computed lazily and cached.

    Models predict ``log_price`` from the POI features, ``log_map`` and an intercept. Date and property type affect the
    model only through ``log_map``, the log of the baseline price for that month and type. The default baseline is the
    mean over all of ``sales``, so it includes each sale's own price.
    """

    def __init__(
        self,
        sales: DataFrame,
        gazetteer: DataFrame,
        pois: DataFrame,
        tag_sets: TagSets,
        features: Sequence[FeatureSpec] = STANDARD_FEATURES,
        baseline: Baseline | None = None,
        projection: Albers = EPSG_3310,
    ):
        self.sales = sales
        self.gazetteer = gazetteer
        self.pois = pois
        self.tag_sets = tag_sets
        self.features = parse_features(features)
        self.projection = projection
        self.baseline = (
            materialise(monthly_baseline(sales), "baseline")
            if baseline is None
            else baseline
        )
        self.feature_names = [feature.name for feature in self.features]
        self.regressors = [*self.feature_names, "log_map"]

    def before(self, cutoff_date: DateLike) -> "Market":
        """Return a copy of the market with only the sales before ``cutoff_date``. The baseline is not recomputed."""
        earlier_sales = self.sales.filter(
            col("date_of_transfer") < lit(cutoff_date).cast("date")
        )
        return Market(
            earlier_sales,
            self.gazetteer,
            self.pois,
            self.tag_sets,
            self.features,
            self.baseline,
            self.projection,
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The sales with ``log_price`` and ``log_map``, which are null where the price or baseline respectively is 0."""
        sales = self.sales.withColumnRenamed("db_id", "sale_id")
        return with_monthly_average(sales, self.baseline).withColumn(
            "log_price", log("price")
        )

    @property
    def training_sales(self) -> DataFrame:
        """The observations with non-null ``log_price`` and ``log_map``."""
        return self.observations.dropna(subset=list(SALE_VARIABLES))

    @cached_property
    def postcode_features(self) -> DataFrame:
        """Every usable postcode with its POI features, computed against all POIs nationwide."""
        poi_features = PoiFeatures(
            self.pois, self.tag_sets, self.features, self.projection
        )
        postcodes_with_features = poi_features.everywhere(
            usable_postcodes(self.gazetteer).drop("country")
        )
        return materialise(
            postcodes_with_features.drop("latitude", "longitude"), "postcode-features"
        )

    def feature_table(self) -> DataFrame:
        """Return every geocoded sale with its label and all nationwide features."""
        return lookup_join(
            self.observations, self.postcode_features, "postcode"
        ).select(
            "sale_id",
            "postcode_id",
            "district",
            "log_price",
            "log_map",
            (col("new_build_flag") == "Y").alias("new_build"),
            *self.feature_names,
        )

    def feature_cohorts(self) -> DataFrame:
        """Materialise ``feature_table`` as a few ``cohorts_with_nulls`` per postcode, aggregating before the join."""
        sales = self.observations.withColumn("new_build", col("new_build_flag") == "Y")
        return self._featured(
            cohorts_with_nulls(sales, ["postcode"], [*SALE_VARIABLES, "new_build"])
        )

    def premium_by_distance(self, band_m: int) -> DataFrame:
        """Return the mean price and log premium over the baseline per ``tagset`` and nearest-POI distance band."""
        totals = self.training_sales.groupBy("postcode").agg(
            count("*").alias("sales"),
            F.sum("price").alias("prices"),
            expr("sum(log_price - log_map) AS premiums"),
        )
        points = geocode_totals(totals, self.gazetteer).drop("postcode", "country")
        distances = compute_features_by_tag_set(
            points, self.pois, self.tag_sets, [Closest(ALL_TAG_SETS)], self.projection
        )
        return distances.groupBy(
            "tagset", expr(f"int(floor(value / {band_m}) * {band_m}) AS band_m")
        ).agg(
            F.sum("sales").alias("sale_count"),
            expr("sum(prices) / sum(sales) AS mean_price"),
            expr("sum(premiums) / sum(sales) AS mean_premium"),
        )

    def fit_by(self, keys: Sequence[str] = (), **options) -> DataFrame:
        """Fit one ``model`` on the nationwide features per group of ``keys``, or a single model if there are none."""
        postcode_cohorts = cohorts(
            self.training_sales, [*keys, "postcode"], SALE_VARIABLES
        )
        return fit(
            self._featured(postcode_cohorts),
            keys,
            self.regressors,
            "log_price",
            **options,
        )

    def estimate(self, properties: DataFrame, model: DataFrame, date: str) -> DataFrame:
        """Add a price ``estimate`` from a single-row ``model`` table to rows with features, property type and date."""
        with_baseline = with_monthly_average(properties, self.baseline, date)
        with_coefficients = with_baseline.withColumn(
            "_coefficients", model.select("model.coefficients").scalar()
        )
        estimate = exp(dot(col("_coefficients"), build_design_vector(self.regressors)))
        can_estimate = isnotnull("log_map") & isnotnull("_coefficients")
        return with_coefficients.select(
            *properties.columns, when(can_estimate, estimate).alias("estimate")
        )

    def _featured(self, postcode_cohorts: DataFrame) -> DataFrame:
        return materialise(
            lookup_join(
                postcode_cohorts, self.postcode_features, "postcode", totalled=True
            ),
            "cohorts",
        )
