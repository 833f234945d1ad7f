"""Jobs that value the requested properties with local regression models and evaluate those models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmap.operators import evaluation
from hearthmap.operators.evaluation import CrossValidation
from hearthmap.operators.pricing import value_properties
from hearthmap.operators.regression import coefficient_table
from hearthmap.operators.transactions import DateLike
from hearthmap.operators.valuation import LocalModels, Valuer, request_status
from hearthmap.plans.features import standard_market
from hearthmap.sources.database import Database
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.saved_models import revalue, save_models
from hearthmap.sources.scratch import scratch_scope

# Models with fewer training sales than this are excluded from reports.
MIN_TRAINING_ROWS = 1000

_SIDE_KM = "int(width_km) AS side_km"
_INTERVALS = (
    "mean",
    "mean_se",
    "mean_ci_lower",
    "mean_ci_upper",
    "obs_ci_lower",
    "obs_ci_upper",
)


def validate_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign a status to each valuation request and quarantine the invalid ones."""
    validated = Dataset(spark, data_dir).requests.withColumn("status", request_status())
    Database(spark, target).table("rejected_requests").replace(
        validated.filter("status != 'ok'")
    )
    return validated.select("request_id", "status")


def grow_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each valid request's smallest bounding box with at least 1,000 sales, falling back to the largest tried."""
    valid_requests = _fit_local_models(spark, data_dir).requests.filter("status = 'ok'")
    return valid_requests.selectExpr(
        "request_id", _SIDE_KM, "quota_met", "sale_count", "box.*"
    )


def append_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's comparable sales, plus a row with a null price for the request itself."""
    return _fit_local_models(spark, data_dir).comparables()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid request's design matrix, with the same features for its training sales and its own row."""
    return _fit_local_models(spark, data_dir).design_matrix()


def predict_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict and store each request's price and 95% intervals, using its own regression on nearby sales."""
    table = Database(spark, target).table("valuations")
    with scratch_scope(spark):
        valuations = table.replace(_compute_valuations(spark, data_dir))
    return valuations.selectExpr(
        "request_id", "status", _SIDE_KM, "quota_met", "training_rows", *_INTERVALS
    )


def predict_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.8
) -> DataFrame:
    """Return confidence and prediction intervals at the given level for the requests that can be valued."""
    return (
        _compute_valuations(spark, data_dir, confidence=confidence)
        .filter("status = 'ok'")
        .select("request_id", *_INTERVALS)
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's model coefficients, with standard errors, p-values and 95% confidence intervals."""
    local_models = _fit_local_models(spark, data_dir)
    request_models = local_models.per_request(
        local_models.models.filter(col("model.n") >= MIN_TRAINING_ROWS)
    )
    return coefficient_table(
        request_models, ["request_id"], local_models.market.regressors
    )


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit and residual normality statistics for each request's model."""
    return evaluation.diagnostics(_fit_local_models(spark, data_dir), MIN_TRAINING_ROWS)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's training sales into five equal-sized folds in a deterministic pseudo-random order."""
    return _build_cross_validation(spark, data_dir).assignments()


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error metrics of each request's model on each held-out fold."""
    return _build_cross_validation(spark, data_dir).fold_errors()


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare POI feature sets to find the one with the lowest cross-validation error for each request."""
    distance_features = ["closest_school", "closest_station"]
    count_features = ["count_500_food"]
    feature_sets = {
        "baseline": [],
        "distances": distance_features,
        "counts": count_features,
        "full": distance_features + count_features,
    }
    return _build_cross_validation(spark, data_dir).compare(feature_sets)


def backtest_valuations(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2022-10-01"
) -> DataFrame:
    """Value sales on or after ``cutoff`` using only earlier sales, and check prediction interval coverage."""
    results = evaluation.backtest(standard_market(Dataset(spark, data_dir)), cutoff)
    result_columns = [
        "mean AS estimate",
        "obs_ci_lower",
        "obs_ci_upper",
        "log_error",
        "covered",
    ]
    return results.selectExpr(
        "sale_id", "postcode_id", "price", "status", "quota_met", *result_columns
    )


def valuation_accuracy(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2022-10-01"
) -> DataFrame:
    """Summarise backtest coverage and error per property type and overall, with the monthly average as a baseline."""
    market = standard_market(Dataset(spark, data_dir))
    return evaluation.summarise_accuracy(
        evaluation.backtest(market, cutoff), market.baseline
    )


def revalue_from_saved_models(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2022
) -> DataFrame:
    """Save the requests' models, then value each property for every month of ``year`` using only the saved models."""
    database = Database(spark, target)
    with scratch_scope(spark):
        save_models(_fit_local_models(spark, data_dir), database, MIN_TRAINING_ROWS)
    valuations = revalue(
        database, [datetime.date(year, month, 1) for month in range(1, 13)]
    )
    renamed = valuations.withColumnsRenamed(
        {"valuation_date": "month_start", "mean": "estimate"}
    )
    return renamed.select(
        "request_id", "month_start", "estimate", "obs_ci_lower", "obs_ci_upper"
    )


def _compute_valuations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return value_properties(
        dataset.requests,
        dataset.sales,
        dataset.gazetteer,
        dataset.pois,
        dataset.tag_rules,
        **options
    )


def _fit_local_models(
    spark: SparkSession, data_dir: str, keep_sales: bool = False
) -> LocalModels:
    dataset = Dataset(spark, data_dir)
    return Valuer(standard_market(dataset), keep_sales=keep_sales).models_for(
        dataset.requests
    )


def _build_cross_validation(spark: SparkSession, data_dir: str) -> CrossValidation:
    return CrossValidation(
        _fit_local_models(spark, data_dir, keep_sales=True), min_rows=MIN_TRAINING_ROWS
    )
