"""Jobs that fit national and district-level price models as benchmarks for the local models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from hearthmap.domain import PROPERTY_TYPES
from hearthmap.operators.market import Market
from hearthmap.operators.transactions import DateLike
from hearthmap.plans.features import standard_market
from hearthmap.sources.database import Database
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.scratch import scratch_scope

_RMSE = "sqrt(model.rss / model.n) AS rmse"


def national_price_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save one least-squares model of log price for all sales, and return its coefficients."""
    database = Database(spark, target)
    with scratch_scope(spark):
        saved_model = _fit_and_save_national_model(
            standard_market(Dataset(spark, data_dir)), database
        )
    return saved_model.selectExpr(
        "inline(arrays_zip(terms, model.coefficients)) AS (term, coefficient)",
        "model.n AS training_rows",
        _RMSE,
        "1 - try_divide(model.rss, model.tss) AS r_squared",
    )


def district_price_models(
    spark: SparkSession, data_dir: str, target: str | None = None, min_rows: int = 1000
) -> DataFrame:
    """Fit and save a model for each district with at least ``min_rows`` training rows, to compare location effects."""
    table = Database(spark, target).table("district_models")
    with scratch_scope(spark):
        market = standard_market(Dataset(spark, data_dir))
        models = market.fit_by(["district"], drop_constant=True).select(
            "district",
            col("model.n").alias("training_rows"),
            lit([*market.regressors, "const"]).alias("terms"),
            when(col("model.n") >= min_rows, col("model")).alias("model"),
        )
        saved_models = table.replace(models)
    coefficient_names = ["b_school", "b_station", "b_food", "b_log_map", "b_const"]
    coefficients = [
        f"model.coefficients[{index}] AS {name}"
        for index, name in enumerate(coefficient_names)
    ]
    return saved_models.selectExpr("district", "training_rows", *coefficients, _RMSE)


def postcode_price_surface(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: DateLike = "2022-12-01",
) -> DataFrame:
    """Fit and save the national model, then write its price estimate for every live postcode and property type."""
    data = Dataset(spark, data_dir)
    database = Database(spark, target)
    with scratch_scope(spark):
        market = standard_market(data)
        live_postcodes = data.gazetteer.filter("status = 'live'").selectExpr(
            "db_id AS postcode_id"
        )
        properties = (
            market.postcode_features.join(live_postcodes, "postcode_id", "left_semi")
            .withColumn("property_type", explode(lit(list(PROPERTY_TYPES))))
            .withColumn("day", lit(day).cast("date"))
        )
        surface = market.estimate(
            properties, _fit_and_save_national_model(market, database), "day"
        )
        surface = surface.select("postcode_id", "property_type", "postcode", "estimate")
        return database.table("price_surface").replace(surface)


def _fit_and_save_national_model(market: Market, database: Database) -> DataFrame:
    model = market.fit_by().withColumn("terms", lit([*market.regressors, "const"]))
    return database.table("national_model").replace(model)
