"""Persist local price models to a database so that a later application can revalue the same properties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from hearthmap.operators.transactions import DateLike
from hearthmap.operators.trends import Baseline
from hearthmap.operators.valuation import LocalModels, predict_request_prices
from hearthmap.sources.database import Database

MODELS_TABLE = "local_models"
BASELINE_TABLE = "local_model_baseline"


def save_models(
    local_models: LocalModels, database: Database, min_rows: int = 1
) -> None:
    """Save each request that has at least ``min_rows`` training sales, with its features and model.

    The baseline is also saved if it is a DataFrame.
    """
    feature_names = local_models.market.feature_names
    eligible_models_df = local_models.request_models().filter(
        col("model.n") >= min_rows
    )
    if isinstance(local_models.market.baseline, DataFrame):
        database.table(BASELINE_TABLE).replace(local_models.market.baseline)
    feature_columns = {
        "feature_names": lit(feature_names).cast("array<string>"),
        "features": array(*feature_names).cast("array<double>"),
    }
    database.table(MODELS_TABLE).replace(
        eligible_models_df.withColumns(feature_columns).drop(*feature_names)
    )


def revalue(
    database: Database,
    valuation_dates: Sequence[DateLike],
    baseline: Baseline | None = None,
) -> DataFrame:
    """Predict the price of every saved property on each valuation date. ``baseline`` overrides the saved baseline."""
    dates_array = array(*[lit(date).cast("date") for date in valuation_dates])
    requests_df = (
        database.table(MODELS_TABLE)
        .read()
        .withColumn("valuation_date", explode(dates_array))
    )
    return predict_request_prices(
        requests_df,
        col("features"),
        database.table(BASELINE_TABLE).read() if baseline is None else baseline,
    )
