"""Jobs that read sales and postcodes from a price database and write their results back to it."""

from pyspark.sql import DataFrame

from hearthmap.functions.tags import TagSets
from hearthmap.operators.market import Market
from hearthmap.operators.reports import build_area_report
from hearthmap.operators.trends import with_monthly_average
from hearthmap.operators.valuation import Valuer
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.sources.scratch import scratch_scope


def value_requests(
    database: PriceDatabase, requests: DataFrame, pois: DataFrame, tag_sets: TagSets
) -> DataFrame:
    """Overwrite the ``valuations`` table with each request's prediction and ``monthly_average``, and return it."""
    with scratch_scope(database.spark):
        market = Market(
            database.sales.read(), database.gazetteer.read(), pois, tag_sets
        )
        predictions = Valuer(market).models_for(requests).predictions()
        enriched = with_monthly_average(predictions, market.baseline, "valuation_date")
        return database.table("valuations").replace(
            enriched.select(*predictions.columns, "monthly_average")
        )


def report_areas(
    database: PriceDatabase,
    areas: DataFrame,
    pois: DataFrame,
    period: str = "Y",
    k: int = 50,
) -> DataFrame:
    """Overwrite the ``area_reports`` table with the output of ``build_area_report``, sorted by area, and return it."""
    sort_columns = ["area_id", "section", "label"]
    with scratch_scope(database.spark):
        report = build_area_report(
            database.sales.read(), database.gazetteer.read(), areas, pois, period, k
        )
        return database.table("area_reports").replace(
            report.repartitionByRange(*sort_columns).sortWithinPartitions(sort_columns)
        )
