"""Batch property valuation using local regressions on nearby sales and point-of-interest (POI) features.

Requests with the same coordinates share a *site*, which has one neighbourhood and one model. Models are trained on
sales pre-aggregated into one cohort per point, which avoids duplicating each sale for every nearby request.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from hearthmap.domain import MAINLAND, PROPERTY_TYPES
from hearthmap.functions.boxes import box_contains_point, box_from_km, literal_box
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.operators.features import Closest, PoiFeatures
from hearthmap.operators.joins import lookup_join, repartition_if_small
from hearthmap.operators.market import SALE_VARIABLES, Market
from hearthmap.operators.neighbourhoods import Growth, grow_neighbourhoods
from hearthmap.operators.regression import (
    fit,
    predict_with_intervals,
    build_design_vector,
)
from hearthmap.operators.transactions import (
    POINT,
    cohorts_by_point,
    geocode_sales,
    cast_coordinates_to_double,
)
from hearthmap.operators.trends import Baseline, with_monthly_average
from hearthmap.sources.scratch import materialise, run_concurrently

# POIs are included if they intersect the neighbourhood's bounding box scaled about its centre by this factor.
POI_BOX_SCALE = 2

# A site's distances are clipped at the shorter side of its neighbourhood.
_MAX_DISTANCE = "1000 * least(width_km, height_km) AS max_distance"

_ROW_KEY = ("request_id", "is_request", "sale_id", "postcode_id")

# Side length of the tiles used to co-locate work on nearby points. A neighbourhood overlaps only a few tiles.
_TILE_SIZE_DEGREES = 1 / 16


def map_tile_id() -> Column:
    """Return a hashed ID for the tile that contains the row's coordinates."""
    return xxhash64(*[floor(col(axis) / _TILE_SIZE_DEGREES) for axis in POINT])


def request_status() -> Column:
    """Return ``ok`` for a valid request, or the status code of the first failed validation check."""
    on_mainland = expr(box_contains_point(literal_box(MAINLAND)))
    return (
        when(~on_mainland.eqNullSafe(True), "outside_mainland")
        .when(
            ~col("property_type").isin(*PROPERTY_TYPES).eqNullSafe(True), "unknown_type"
        )
        .when(isnull("valuation_date"), "no_date")
        .otherwise("ok")
    )


class Valuer:
    """Precomputes market data once for reuse across batches of valuation requests.

    ``keep_sales`` materialises the required sales columns for workloads that reread them, such as cross-validation.
    The copy is clustered by postcode, so map-side aggregation combines a postcode's sales before a shuffle instead of
    every task emitting a partial aggregate for it.
    """

    def __init__(
        self,
        market: Market,
        growth: Growth = Growth(),
        confidence: float = 0.95,
        keep_sales: bool = False,
    ):
        self.market = market
        self.growth = growth
        self.confidence = confidence
        self._observations = market.observations.select(
            "sale_id", "postcode", *SALE_VARIABLES
        )
        if keep_sales:
            # Unlike a plain repartition, a rebalance splits a skewed postcode across several tasks.
            by_postcode = self._observations.hint(
                "rebalance", "postcode"
            ).sortWithinPartitions("postcode")
            self._observations = materialise(by_postcode, "observations")

    @cached_property
    def cohorts(self) -> DataFrame:
        """Sales aggregated to one row per point."""
        return materialise(
            cohorts_by_point(self._observations, self.market.gazetteer, SALE_VARIABLES),
            "cohorts",
        )

    def training_sales(self, *columns: str) -> DataFrame:
        """Return the unaggregated sales in ``cohorts`` with sale and postcode IDs, coordinates and ``columns``."""
        sales = (
            self._observations
            if set(columns) <= set(SALE_VARIABLES)
            else self.market.observations
        )
        sales = sales.dropna(subset=list(SALE_VARIABLES)).select(
            "sale_id", "postcode", *columns
        )
        return cast_coordinates_to_double(
            geocode_sales(sales, self.market.gazetteer)
        ).drop("postcode", "country")

    @cached_property
    def poi_features(self) -> PoiFeatures:
        """The POI feature extractor, with distances capped at the shorter side of the largest possible neighbourhood.

        Each site later clips distances at the shorter side of its own bounding box.
        """
        max_distance = (
            1000
            * min(self.growth.width_km, self.growth.height_km)
            * self.growth.scales[-1]
        )
        features = [
            (
                replace(feature, max_distance=max_distance)
                if isinstance(feature, Closest)
                else feature
            )
            for feature in self.market.features
        ]
        return PoiFeatures(
            self.market.pois, self.market.tag_sets, features, self.market.projection
        )

    def prepare(self) -> tuple[DataFrame, PoiFeatures]:
        """Eagerly compute the data shared by all batches instead of deferring it to the first batch."""
        return self.cohorts, self.poi_features

    def models_for(self, requests: DataFrame) -> "LocalModels":
        return LocalModels(self, requests)


class LocalModels:
    """Local regression models for one batch of requests. Each step is computed lazily and cached.

    Requests must have ``latitude``, ``longitude``, ``valuation_date`` and ``property_type``. Other columns are passed
    through to predictions, and reports are keyed by ``request_id``. Training uses sales of every date and type,
    including those after the valuation date, unless the market was filtered with ``Market.before``.
    """

    def __init__(self, valuer: Valuer, requests: DataFrame):
        self.valuer = valuer
        self.market = valuer.market
        self._checked = requests.withColumn("status", request_status())

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        sale_counts = self.valuer.cohorts.withColumnRenamed("row_count", "sale_count")
        return grow_neighbourhoods(
            self._checked.filter("status = 'ok'"), sale_counts, self.valuer.growth
        )

    @cached_property
    def requests(self) -> DataFrame:
        """All requests with their ``status`` and, for valid requests, their neighbourhood columns."""
        return self._with_site(self.neighbourhoods)

    @cached_property
    def members(self) -> DataFrame:
        """One row per site and cohort of training sales in its neighbourhood."""
        return join_points_to_boxes(
            repartition_if_small(self._trainable), self._sites.drop(*POINT)
        ).drop("box")

    @property
    def _trainable(self) -> DataFrame:
        return self.valuer.cohorts.filter("weight > 0").drop("row_count")

    @cached_property
    def _sites(self) -> DataFrame:
        poi_box = expr(
            box_from_km(f"{POI_BOX_SCALE} * width_km", f"{POI_BOX_SCALE} * height_km")
        )
        sites = with_columns_evaluated_once(
            self.neighbourhoods, {"poi_box": poi_box}
        ).withColumn("site_tile", map_tile_id())
        return sites.selectExpr(
            "site_id", "site_tile", *POINT, "box", "poi_box", _MAX_DISTANCE
        )

    def _measure(self, cohorts: DataFrame) -> DataFrame:
        """Compute POI features for each site's ``cohorts`` and its own point together, so they are consistent."""

        def join_points_to_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
            sites = sites.withColumnRenamed("box", "poi_box").withColumnRenamed(
                "neighbourhood", "box"
            )
            members = join_points_to_boxes(
                points.filter("site_id IS NULL").drop("site_id"), sites
            )
            combined_df = members.unionByName(points.join(sites, "site_id"))
            return combined_df.drop("box").withColumnRenamed("poi_box", "box")

        spark = self._checked.sparkSession
        sites, extractor = run_concurrently(
            spark, lambda: self._sites, lambda: self.valuer.poi_features
        )
        points = cohorts.unionByName(
            sites.select("site_id", *POINT), allowMissingColumns=True
        )
        boxes = sites.selectExpr(
            "site_id",
            "site_tile",
            "box AS neighbourhood",
            "poi_box AS box",
            "max_distance",
        )
        distance_cols = [
            feature.name
            for feature in self.market.features
            if isinstance(feature, Closest)
        ]
        clipped_cols = {
            name: when(isnotnull(name), least(name, "max_distance"))
            for name in distance_cols
        }
        return (
            extractor.within_wide_boxes(points, "site_id", boxes, join_points_to_sites)
            .withColumns(clipped_cols)
            .drop("max_distance")
        )

    @cached_property
    def _measured(self) -> DataFrame:
        return materialise(self._measure(self._trainable).drop("site_tile"), "featured")

    @cached_property
    def member_features(self) -> DataFrame:
        """The ``members`` with only their POI features and ``weight``. Not materialised, so read it only once."""
        return self._measure(self._trainable.select(*POINT, "weight")).filter(
            "weight IS NOT NULL"
        )

    @property
    def training_cohorts(self) -> DataFrame:
        """The ``members`` with their site-specific POI features."""
        return self._measured.filter("weight IS NOT NULL")

    @property
    def site_features(self) -> DataFrame:
        return self._measured.filter("weight IS NULL").select(
            "site_id", *self.market.feature_names
        )

    @cached_property
    def _fitted_sites(self) -> DataFrame:
        regressors = self.market.regressors
        confidence = self.valuer.confidence
        fitted_models = fit(
            self.training_cohorts,
            ["site_id"],
            regressors,
            "log_price",
            confidence=confidence,
        )
        sites = self.neighbourhoods.join(self.site_features, "site_id")
        return materialise(sites.join(fitted_models, "site_id", "left"), "models")

    @property
    def models(self) -> DataFrame:
        """The fitted ``model`` for each site that has training sales."""
        return self._fitted_sites.select("site_id", "model").dropna()

    def per_request(self, site_df: DataFrame, *request_columns: str) -> DataFrame:
        """Join site-level rows to each valid request at that site, replacing ``site_id`` with ``request_id``."""
        valid_requests = self.requests.filter("status = 'ok'").select(
            "site_id", "request_id", *request_columns
        )
        return lookup_join(valid_requests, site_df, "site_id").drop("site_id")

    def request_models(self) -> DataFrame:
        """Return each request with its neighbourhood, features and ``model``, ready for ``predict_request_prices``."""
        return self._with_site(self._fitted_sites).drop("site_id")

    def predictions(self) -> DataFrame:
        """Return each request with its neighbourhood, ``training_rows`` and the ``predict_request_prices`` columns."""
        predictions_df = predict_request_prices(
            self.request_models(),
            array(*self.market.feature_names),
            self.market.baseline,
        )
        training_rows = when(isnotnull("quota_met"), coalesce("model.n", lit(0)))
        return predictions_df.withColumn("training_rows", training_rows).drop("model")

    def comparables(self) -> DataFrame:
        """Return the training sales per ``request_id``, plus an unpriced request row flagged by ``is_request``."""
        sale_cols = ["price", "date_of_transfer", "property_type"]
        request_df = self.requests.filter("status = 'ok'").withColumnRenamed(
            "valuation_date", "date_of_transfer"
        )
        return self._stacked(self.members, [], sale_cols, request_df).select(
            *_ROW_KEY, *sale_cols, *POINT
        )

    def design_matrix(self) -> DataFrame:
        """Return the rows of ``comparables`` with the label and all model terms.

        Fitting does not use this table, which is as large as all neighbourhoods combined. It is intended for
        inspection and for training other types of model.
        """
        market = self.market
        request_df = self.per_request(
            self.site_features, "valuation_date", "property_type"
        )
        request_df = with_monthly_average(request_df, market.baseline, "valuation_date")
        combined_df = self._stacked(
            self.training_cohorts,
            market.feature_names,
            list(SALE_VARIABLES),
            request_df,
        )
        return combined_df.select(
            *_ROW_KEY, "log_price", *market.regressors, lit(1.0).alias("const")
        )

    def _with_site(self, sites: DataFrame) -> DataFrame:
        sites_with_status = sites.withColumn("status", lit("ok"))
        join_keys = [*POINT, "status"]
        joined_df = lookup_join(self._checked, sites_with_status, join_keys, "left")
        return joined_df.select(*self._checked.columns, *sites.drop(*join_keys).columns)

    def _stacked(
        self,
        members: DataFrame,
        point_cols: list[str],
        sale_cols: list[str],
        request_df: DataFrame,
    ) -> DataFrame:
        points = materialise(
            self.per_request(members.select("site_id", *POINT, *point_cols)),
            "request-points",
        )
        training_df = lookup_join(
            repartition_if_small(self.valuer.training_sales(*sale_cols)), points, POINT
        )
        request_df = request_df.withColumn("is_request", lit(True))
        return training_df.withColumn("is_request", lit(False)).unionByName(
            request_df, allowMissingColumns=True
        )


def predict_request_prices(
    request_models: DataFrame, features: Column, baseline: Baseline
) -> DataFrame:
    """Predict the price of each row of ``request_models`` on its ``valuation_date`` from its POI ``features`` array.

    An ``ok`` status may become ``no_baseline`` or ``too_few_sales``. Rows that stay ``ok`` get ``mean``, its confidence
    interval ``mean_ci_*`` and the prediction interval ``obs_ci_*``. All are back-transformed from the log scale, so
    ``mean`` estimates the median price and ``mean_se`` is a multiplicative factor rather than an amount.
    """
    status = (
        when(col("status") != "ok", col("status"))
        .when(isnull("log_map"), "no_baseline")
        .when(isnull("model.t_critical"), "too_few_sales")
        .otherwise("ok")
    )
    log_prediction = predict_with_intervals(
        col("model"),
        concat(features.cast("array<double>"), build_design_vector(["log_map"])),
    )
    return (
        with_monthly_average(request_models, baseline, "valuation_date")
        .withColumn("status", status)
        .withColumn("_log", when(col("status") == "ok", log_prediction))
        .selectExpr(
            *[f"`{name}`" for name in request_models.columns],
            "exp(_log.fitted) AS mean",
            "exp(_log.std_error) AS mean_se",
            "exp(_log.fitted - _log.mean_margin) AS mean_ci_lower",
            "exp(_log.fitted + _log.mean_margin) AS mean_ci_upper",
            "exp(_log.fitted - _log.obs_margin) AS obs_ci_lower",
            "exp(_log.fitted + _log.obs_margin) AS obs_ci_upper",
        )
    )
