"""Evaluation of the local price models: residual diagnostics, cross-validation and backtests."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    pmod,
    stddev_samp,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hearthmap.functions.hashing import salted_hash
from hearthmap.operators.joins import join_summary, lookup_join, repartition_if_small
from hearthmap.operators.market import SALE_VARIABLES, Market
from hearthmap.operators.moments import cohorts, moments, pool_moments
from hearthmap.operators.neighbourhoods import Growth
from hearthmap.operators.regression import goodness_of_fit, solve, sum_squared_errors
from hearthmap.operators.transactions import (
    POINT,
    DateLike,
    geocode_sales,
    geocode_totals,
    cast_coordinates_to_double,
)
from hearthmap.operators.trends import Baseline, with_monthly_average
from hearthmap.operators.valuation import LocalModels, Valuer, map_tile_id
from hearthmap.sources.scratch import materialise, run_concurrently

# Log prices are centred on this value, the log of about 160,000 pounds, to avoid losing precision in the power sums.
_TYPICAL_LOG_PRICE = 12

# The target number of sales per hash bucket (``pile``) at one point, and the number of slices into which each site's
# buckets are grouped when ordering them for fold assignment.
_PILE_SIZE = 50_000
_SLICES = 16

_PILE = (*POINT, "pile")

# Steps that sort one row per site and bucket get one task per this many sites, so that the sorts do not spill to disk.
_SITES_PER_TASK = 1000


def diagnostics(local_models: LocalModels, min_rows: int = 1) -> DataFrame:
    """Return ``goodness_of_fit`` and residual skewness and kurtosis per request with at least ``min_rows`` training sales.

    At a given point the residual is linear in ``log_map`` and ``log_price``. Its power sums can therefore be derived
    from the point's sums of products of those two columns, which avoids joining individual sales to the models.
    """
    exponents = [(i, j) for i in range(5) for j in range(5 - i)]
    x, y = (f"({name} - {_TYPICAL_LOG_PRICE})" for name in SALE_VARIABLES)
    power_sums = local_models.market.training_sales.groupBy("postcode").agg(
        *[
            expr(f"sum({' * '.join(['1D', *[x] * i, *[y] * j])}) AS s{i}{j}")
            for i, j in exponents
        ]
    )
    power_sums = cast_coordinates_to_double(
        geocode_totals(power_sums, local_models.market.gazetteer)
    ).groupBy(*POINT)
    power_sums = materialise(
        power_sums.agg(*[F.sum(f"s{i}{j}").alias(f"s{i}{j}") for i, j in exponents]),
        "power-sums",
    )

    def residual_moment(power: int) -> Column:
        terms = [
            f"{math.comb(power, i) * math.comb(power - i, j)} * s{i}{j}"
            f" * pow(-slope, {i}) * pow(level, {power - i - j})"
            for i, j in exponents
            if i + j <= power
        ]
        return expr(f"sum({' + '.join(terms)}) / sum(s00) AS m{power}")

    models = local_models.models.filter(col("model.n") >= min_rows)
    cohort_models = lookup_join(
        local_models.training_cohorts, models.filter("model.rss > 0"), "site_id"
    )
    residual_stats = (
        lookup_join(
            cohort_models.select(
                "site_id", *POINT, *_price_line_coefficients(local_models)
            ),
            power_sums,
            POINT,
            "left",
        )
        .withColumn("level", expr(f"(1 - slope) * {_TYPICAL_LOG_PRICE} - intercept"))
        .groupBy("site_id")
        .agg(*map(residual_moment, (2, 3, 4)))
        .selectExpr(
            "site_id",
            "try_divide(m3, pow(m2, 1.5)) AS skewness",
            "try_divide(m4, m2 * m2) AS kurtosis",
        )
    )
    site_diagnostics = goodness_of_fit(models, ["site_id"]).join(
        residual_stats, "site_id", "left"
    )
    return local_models.per_request(materialise(site_diagnostics, "diagnostics"))


class CrossValidation:
    """K-fold cross-validation of every local model that has at least ``min_rows`` training sales.

    Folds are assigned round-robin. The sales at each point are put in pseudo-random order once for all sites, and split
    into several hash buckets (``pile``) if there are many. Each site orders its buckets by hash and assigns their sales
    to consecutive folds. Sales with the same position in a bucket modulo the fold count (``turn``) then share a fold at
    every site, so they are aggregated into one cohort, and only the absolute errors need individual sales. Fold sizes
    differ by at most one, and the folds depend neither on row order nor on the other requests.

    A bucket is never shuffled or materialised once per site. The sites of a tile compute their fold offsets (``dealt``)
    together, from bucket sizes alone. The offsets are collected into one list per bucket and shuffled to the bucket's
    own tile. Only partial aggregates per site, fold and tile are shuffled back.
    """

    def __init__(self, local_models: LocalModels, folds: int = 5, min_rows: int = 0):
        if folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        self.local = local_models
        self.folds = folds
        self.min_rows = max(min_rows, folds)
        self._regressors = local_models.market.regressors

    def assignments(self) -> DataFrame:
        """Return the 1-based ``fold`` of each ``request_id``'s training sales, with their count in ``training_rows``."""
        sales = materialise(self._shuffled_sales().drop("pile_hash"), "shuffled-sales")
        hot_key_buckets = (
            sales.filter("busy").groupBy(*_PILE).agg(count("*").alias("size"))
        )
        members = self.local.members.select("site_tile", "site_id", *POINT, "weight")
        offsets = self.local.per_request(self._deal(members, hot_key_buckets))
        offsets = materialise(
            offsets.select("request_id", *_PILE, "dealt", "training_rows"), "deals"
        )
        sales_with_offsets = lookup_join(repartition_if_small(sales), offsets, _PILE)
        return sales_with_offsets.select(
            "request_id", "sale_id", "postcode_id", "training_rows", self._fold()
        )

    def fold_errors(self, holdout: bool = True) -> DataFrame:
        """Return ``mae`` and ``mse`` in log units per request and ``fold``, with their means and standard deviations.

        Each fold is predicted by a model trained on the other folds. If ``holdout`` is false, it is predicted by the
        model trained on all rows, which underestimates the error. ``full_mse`` is that model's training error.
        """
        fold_keys = ["site_id", "fold"]
        training_moments = self._training_moments(self._fold_moments)
        fitted = training_moments.select(
            *fold_keys, solve(col("moments"), len(self._regressors)).alias("model")
        )
        site_window = Window.partitionBy("site_id")
        full_model = first(when(col("fold") == 0, col("model")), ignorenulls=True).over(
            site_window
        )
        fold_models = fitted.withColumn("full_model", full_model).filter("fold > 0")
        fold_models = materialise(
            (
                fold_models
                if holdout
                else fold_models.withColumn("model", col("full_model"))
            ),
            "fold-models",
        )
        fold_coefficients = expr(
            "sort_array(collect_list(struct(fold, model.coefficients))) AS fits"
        )
        offsets = self._deals.select("*", inline("sites")).drop("sites")
        offsets = join_summary(
            offsets, fold_models.groupBy("site_id").agg(fold_coefficients), ["site_id"]
        )
        intercepts, slopes = zip(
            *[
                _price_line_coefficients(self.local, f"fits[{idx}]")
                for idx in range(self.folds)
            ]
        )
        coefficient_cols = array(*intercepts).alias("intercepts"), array(*slopes).alias(
            "slopes"
        )
        bucket_models = offsets.select(
            *_PILE, *coefficient_cols, expr("array(struct(site_id, dealt)) AS sites")
        )
        # The (sale, model) pairs are streamed into the aggregation and never materialised.
        errors = (
            self._turns(bucket_models, "sales")
            .selectExpr(
                *fold_keys,
                "intercepts[fold - 1] AS intercept",
                "slopes[fold - 1] AS slope",
                "singles",
            )
            .select(*fold_keys, "intercept", "slope", inline("singles"))
            .withColumn("residual", expr("log_price - intercept - slope * log_map"))
            .groupBy(fold_keys)
            .agg(
                *map(
                    expr,
                    [
                        "count(*) AS test_rows",
                        "avg(abs(residual)) AS mae",
                        "avg(pow(residual, 2)) AS mse",
                    ],
                )
            )
            .join(fold_models, fold_keys)
            .selectExpr(
                *fold_keys,
                "test_rows",
                "model.n AS train_rows",
                f"{_mse('full_model')} AS full_mse",
                "mae",
                "mse",
            )
        )
        summary_cols = {
            f"{prefix}_{metric}": agg_func(metric).over(site_window)
            for metric in ("mae", "mse")
            for prefix, agg_func in (("mean", avg), ("sd", stddev_samp))
        }
        return self.local.per_request(
            materialise(errors.withColumns(summary_cols), "fold-errors")
        )

    def compare(self, feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return ``term_count``, ``train_mse``, ``cv_mse`` and a ``best`` flag per request and ``feature_set``.

        Each set lists the POI features to use in addition to ``log_map`` and the intercept. Ties go to the set listed
        first. All fits and errors are derived from the folds' moments, so extra sets need no extra pass over the data.
        """
        unknown_features = {
            name for names in feature_sets.values() for name in names
        } - set(self.local.market.feature_names)
        if unknown_features:
            raise ValueError(f"unknown features {sorted(unknown_features)}")
        feature_set_structs = [
            struct(
                lit(set_no).alias("set_no"),
                lit(name).alias("feature_set"),
                lit(
                    [feature in names for feature in self.local.market.feature_names]
                    + [True, True]
                ).alias("uses"),
            )
            for set_no, (name, names) in enumerate(feature_sets.items())
        ]
        masked_means = zip_with(
            "moments.means", "uses", lambda mean, is_used: when(is_used, mean)
        )
        fold_moments = materialise(self._fold_moments, "folds")
        held_out = expr(
            "map_from_entries(collect_list(struct(fold, moments))) AS held_out"
        )
        # Joining on ``site_id`` alone keeps all of a site's rows in one partition for the remaining steps.
        scores = (
            self._training_moments(fold_moments)
            .join(
                fold_moments.groupBy("site_id").agg(held_out).hint("merge"), "site_id"
            )
            .select(
                "*",
                try_element_at("held_out", "fold").alias("own"),
                inline(array(*feature_set_structs)),
            )
            .withColumn(
                "model",
                solve(
                    col("moments").withField("means", masked_means),
                    len(self._regressors),
                ),
            )
            .withColumn(
                "error",
                sum_squared_errors(col("model"), col("own"), len(self._regressors)),
            )
            .groupBy("site_id", "set_no", "feature_set")
            .agg(
                expr("max(size(array_compact(model.coefficients))) AS term_count"),
                expr(f"max({_mse('model')}) FILTER (WHERE fold = 0) AS train_mse"),
                expr("sum(error) / sum(own.n) AS cv_mse"),
            )
        )
        # Sets that differ only by a constant feature give the same model. Round so that their scores tie.
        rounded = scores.withColumns(
            {name: F.round(name, 12) for name in ("train_mse", "cv_mse")}
        )
        is_best = (
            F.row_number().over(
                Window.partitionBy("site_id").orderBy("cv_mse", "set_no")
            )
            == 1
        )
        return self.local.per_request(
            materialise(
                rounded.withColumn("best", is_best).drop("set_no"), "feature-sets"
            )
        )

    def _shuffled_sales(self) -> DataFrame:
        """Return the training sales with their bucket (``pile``) and ``turn``. ``busy`` marks multi-bucket points."""
        valuer = self.local.valuer
        id_cols = ["sale_id", "postcode_id"]
        hot_keys = valuer.cohorts.filter(col("weight") > _PILE_SIZE).select(
            *POINT, "weight"
        )
        num_buckets = coalesce(ceil(col("weight") / _PILE_SIZE), lit(1))
        bucket_window = Window.partitionBy("pile_hash", *_PILE)
        row_number = F.row_number().over(
            bucket_window.orderBy(salted_hash("fold", *id_cols), *id_cols)
        )
        sales = join_summary(valuer.training_sales(*SALE_VARIABLES), hot_keys, POINT)
        sales = sales.withColumn(
            "pile", pmod(salted_hash("pile", *id_cols), num_buckets)
        )
        # Spark reuses partitioning on an integer for the per-bucket aggregations, but not on floating-point columns.
        sales = sales.withColumn("pile_hash", F.hash(*_PILE)).repartition("pile_hash")
        return sales.withColumns(
            {"turn": (row_number - 1) % self.folds, "busy": isnotnull("weight")}
        ).drop("weight")

    @cached_property
    def _piles(self) -> DataFrame:
        """One row per bucket, with its ``size`` and arrays of its ``cohorts`` and individual ``sales`` per ``turn``."""
        collected_sales = collect_list(struct(*SALE_VARIABLES)).alias("singles")
        bucket_keys = ["pile_hash", *_PILE, "busy"]
        bucket_cohorts = cohorts(
            self._shuffled_sales(),
            [*bucket_keys, "turn"],
            SALE_VARIABLES,
            collected_sales,
        )
        buckets = bucket_cohorts.groupBy(bucket_keys).agg(
            F.sum("weight").alias("size"),
            collect_list(
                struct(
                    *bucket_cohorts.drop(*bucket_keys, "row_count", "singles").columns
                )
            ).alias("cohorts"),
            collect_list(struct("turn", "singles")).alias("sales"),
        )
        return materialise(buckets.drop("pile_hash"), "piles")

    def _deal(self, members: DataFrame, hot_key_buckets: DataFrame) -> DataFrame:
        """Compute each bucket's fold offset, ``dealt``: the number of sales in the preceding buckets of its site.

        Sites with too few sales are dropped. A point not in ``hot_key_buckets`` has one bucket of size ``weight``.

        The result is partitioned by ``lot``, which is the site's tile, salted if the tile has many sites. This keeps a
        point's rows for neighbouring sites together in the shuffle, where they compress well.
        """
        buckets = join_summary(members, hot_key_buckets.hint("rebalance"), POINT)
        buckets = buckets.withColumns(
            {"pile": zeroifnull("pile"), "size": coalesce("size", "weight")}
        ).drop("weight")
        # Safe to broadcast: at most one row per mainland tile, regardless of the number of sites.
        tiles = self.local.neighbourhoods.groupBy(map_tile_id().alias("site_tile")).agg(
            count("*").alias("site_count")
        )
        salt = pmod(xxhash64("site_id"), ceil(col("site_count") / _SITES_PER_TASK))
        sort_keys = (
            pmod(salted_hash("slice", *_PILE), _SLICES),
            salted_hash("fold", *_PILE),
            *_PILE,
        )
        site_window = Window.partitionBy("lot", "site_id")
        total_size = F.sum("size")
        cumulative_window = site_window.orderBy(*sort_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            buckets.join(broadcast(tiles), "site_tile")
            .withColumn("lot", xxhash64("site_tile", salt))
            .drop(*tiles.columns)
            .repartition(self._partitions, "lot")
            .withColumn("dealt", total_size.over(cumulative_window) - col("size"))
            .withColumn("training_rows", total_size.over(site_window))
            .filter(col("training_rows") >= self.min_rows)
        )

    @cached_property
    def _partitions(self) -> int:
        """An explicit partition count. Offset rows are far larger in memory than in a shuffle, so sizing by bytes is unsafe."""
        sites = self.local.neighbourhoods
        return max(
            int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            sites.count() // _SITES_PER_TASK,
        )

    def _fold(self) -> Column:
        return expr(f"int((dealt + turn) % {self.folds} + 1) AS fold")

    @cached_property
    def _deals(self) -> DataFrame:
        """Buckets with their features, and an array of the ``sites`` in one tile that use them with those same features.

        Each site's offset (``dealt``) is stored modulo the fold count, which is all that fold assignment needs.
        """
        spark = self.local.valuer.cohorts.sparkSession
        members, buckets = run_concurrently(
            spark, lambda: self.local.member_features, lambda: self._piles
        )
        offsets = self._deal(members, buckets.filter("busy").select(*_PILE, "size"))
        sites = expr(
            f"collect_list(struct(site_id, int(dealt % {self.folds}) AS dealt)) AS sites"
        )
        grouped_offsets = offsets.groupBy(
            "lot", *_PILE, *self.local.market.feature_names
        ).agg(sites)
        return materialise(grouped_offsets.drop("lot"), "deals")

    def _turns(self, offsets: DataFrame, array_col: str) -> DataFrame:
        """Explode ``offsets`` to one row per site and ``turn``, with its ``fold`` and the bucket's ``array_col`` entry.

        A join would spread a site's buckets over all tasks, leaving almost nothing to partially aggregate before the
        next shuffle. A union and window keep the result partitioned by ``tile``: each bucket row sorts first, and its
        array is forward-filled into the offset rows that follow.
        """
        unioned = offsets.unionByName(
            self._piles.select(*_PILE, array_col), allowMissingColumns=True
        )
        bucket_window = Window.partitionBy("tile", *_PILE).orderBy(isnotnull("sites"))
        return (
            unioned.withColumn("tile", xxhash64(map_tile_id(), "pile"))
            .repartition(self._partitions, "tile")
            .withColumn(
                array_col,
                first(array_col).over(
                    bucket_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                ),
            )
            .select("*", inline("sites"))
            .select("*", inline(array_col))
            .drop("sites", array_col)
            .select("*", self._fold())
        )

    @cached_property
    def _fold_moments(self) -> DataFrame:
        variables = [*self._regressors, "log_price"]
        return moments(
            self._turns(self._deals, "cohorts"),
            ["site_id", "fold"],
            variables,
            parted_by="tile",
        )

    def _training_moments(self, fold_moments: DataFrame) -> DataFrame:
        """Pool the moments of all other folds for each site and fold. Fold 0 has no rows, so it pools every fold."""
        other_folds = expr(
            f"explode(array_remove(sequence(0, {self.folds}), fold)) AS fold"
        )
        replicated_moments = fold_moments.repartition("site_id").select(
            "site_id", other_folds, "moments"
        )
        return pool_moments(
            replicated_moments, ["site_id", "fold"], len(self._regressors) + 1
        )


def backtest(market: Market, cutoff: DateLike, growth: Growth = Growth()) -> DataFrame:
    """Predict the prices of sales on or after ``cutoff`` using models trained on earlier sales.

    Adds ``log_error`` and ``covered``, which is true if the price falls within the prediction interval.
    """
    held_out = market.sales.filter(
        (col("date_of_transfer") >= lit(cutoff).cast("date")) & (col("price") > 0)
    )
    requests = geocode_sales(held_out, market.gazetteer).selectExpr(
        "sale_id",
        "postcode_id",
        "price",
        "double(latitude)",
        "double(longitude)",
        "date_of_transfer AS valuation_date",
        "property_type",
    )
    predictions = (
        Valuer(market.before(cutoff), growth)
        .models_for(materialise(requests, "held-out"))
        .predictions()
    )
    return predictions.selectExpr(
        "*",
        "ln(try_divide(price, mean)) AS log_error",
        "price BETWEEN obs_ci_lower AND obs_ci_upper AS covered",
    )


def summarise_accuracy(
    backtest_results: DataFrame, baseline: Baseline, by: str = "property_type"
) -> DataFrame:
    """Aggregate ``backtest`` results by a column, with a grand total row in which that column is null.

    ``coverage`` is the fraction of valued sales that fall within their prediction interval. ``bias`` and ``rmse`` are in
    log units, and ``baseline_rmse`` is the RMSE of predicting the monthly average for the same sales.
    """
    metrics = [
        "count(*) AS sale_count",
        "count(log_error) AS valued_count",
        "avg(int(covered)) AS coverage",
        "avg(log_error) AS bias",
        "sqrt(avg(pow(log_error, 2))) AS rmse",
        "sqrt(avg(pow(ln(price) - log_map, 2)) FILTER (WHERE log_error IS NOT NULL)) AS baseline_rmse",
    ]
    return (
        with_monthly_average(backtest_results, baseline, "valuation_date")
        .rollup(by)
        .agg(*map(expr, metrics))
    )


def _mse(model_col: str) -> str:
    return f"{model_col}.rss / {model_col}.n"


def _price_line_coefficients(
    local_models: LocalModels, model_col: str = "model"
) -> list[Column]:
    """Return the ``intercept`` and ``slope`` of a model at a given point, where it is linear in ``log_map``."""
    feature_names = local_models.market.feature_names
    feature_terms = [
        f"coalesce({model_col}.coefficients[{idx}] * `{name}`, 0)"
        for idx, name in enumerate(feature_names)
    ]
    intercept = " + ".join(
        [*feature_terms, f"{model_col}.coefficients[{len(feature_names) + 1}]"]
    )
    return [
        expr(f"{intercept} AS intercept"),
        expr(f"{model_col}.coefficients[{len(feature_names)}] AS slope"),
    ]
