import datetime as dt
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from hearthmap.operators.resales import PROPERTY_KEY, resale_index
from hearthmap.plans.trends import repeat_sales_index
from tests.support import to_sorted_tuples, run_sql

SCHEMA = f"db_id bigint, price bigint, date_of_transfer date, {' string, '.join(PROPERTY_KEY)} string"


def test_index_matches_least_squares_fit_on_individual_sale_pairs(spark, folders):
    price_histories = defaultdict(dict)
    for sale in run_sql(
        folders["sf0.01"], "SELECT * FROM pp_data WHERE price > 0 ORDER BY db_id"
    ).to_pylist():
        if sale["postcode"] and sale["primary_addressable_object_name"]:
            price_histories[tuple(map(sale.get, PROPERTY_KEY))][
                sale["date_of_transfer"]
            ] = sale["price"]
    pairs = [
        (
            property_key[-1],
            earlier.year,
            later.year,
            math.log(prices[later] / prices[earlier]),
        )
        for property_key, prices in price_histories.items()
        for earlier, later in pairwise(sorted(prices))
        if earlier.year < later.year
    ]
    actual = to_sorted_tuples(repeat_sales_index(spark, folders["sf0.01"]))
    for group in ("all", "D", "F"):
        _, earlier, later, log_ratios = map(
            np.array, zip(*[pair for pair in pairs if group in ("all", pair[0])])
        )
        years = np.union1d(earlier, later)
        design = (later[:, None] == years) * 1.0 - (earlier[:, None] == years)
        log_index = np.append(0, np.linalg.lstsq(design[:, 1:], log_ratios)[0])
        expected = np.column_stack(
            [years, np.abs(design).sum(axis=0), 100 * np.exp(log_index)]
        )
        np.testing.assert_allclose(
            [row[1:] for row in actual if row[0] == group], expected
        )


def test_index_handles_corrections_same_year_resales_and_disconnected_years(spark):
    sales = [
        ("1", "d", "2000-01-01", 999),
        ("1", "d", "2000-06-01", 1),
        ("1", "d", "2000-06-01", 100),
        ("1", "d", "2001-01-01", 0),
        ("1", "d", "2002-01-01", 150),
        ("", "d", "2000-01-01", 1),
        ("", "d", "2002-01-01", 9),
        ("2", "F", "2005-01-01", 10),
        ("2", "F", "2006-01-01", 20),
    ]
    rows = [
        (
            db_id,
            price,
            dt.date.fromisoformat(sale_date),
            "A1",
            house_number,
            "",
            "",
            property_type,
        )
        for db_id, (house_number, property_type, sale_date, price) in enumerate(sales)
    ]
    assert to_sorted_tuples(resale_index(spark.createDataFrame(rows, SCHEMA))) == [
        ("F", 2005, 1, 100),
        ("F", 2006, 1, pytest.approx(200)),
        ("all", 2000, 1, 100),
        ("all", 2002, 1, pytest.approx(150)),
        ("all", 2005, 1, None),
        ("all", 2006, 1, None),
    ]
    assert resale_index(spark.createDataFrame([], SCHEMA)).count() == 0
