"""Streaming output must match the batch job, even when a failure after a write causes a micro-batch to be replayed."""

import pytest

from hearthmap.functions.periods import sale_year
from hearthmap.operators.trends import monthly_baseline
from hearthmap.plans.extracts import area_sales_extract
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.streaming import sales
from hearthmap.streaming.runtime import read_parquet_stream


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


def test_duplicates_are_dropped_after_restart(spark, data, tmp_path):
    database = PriceDatabase(spark, str(tmp_path / "database"))
    for batch_name in ("first", "again"):
        data.sales.write.parquet(str(tmp_path / "landing" / batch_name))
        sales.deduplicate_sales(
            read_parquet_stream(spark, str(tmp_path / "landing"), "pp_data"), database
        ).awaitTermination()
    assert (
        database.table(sales.DISTINCT_SALES_TABLE).read().count()
        == data.sales.drop("db_id").distinct().count()
    )
