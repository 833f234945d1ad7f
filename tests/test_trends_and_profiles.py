import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, date_format, lit

from hearthmap.domain import Box
from hearthmap.functions.binning import auto_bin_count, make_tick_axis, tick_bin_index
from hearthmap.functions.periods import period_start
from hearthmap.operators import distributions, grids, profile, trends
from hearthmap.operators.transactions import transactions
from hearthmap.sources.dataset import Dataset
from tests.support import to_sorted_tuples

TOTALS_SCHEMA = (
    "latitude decimal(11,8), longitude decimal(10,8), sale_count long, total_price long"
)


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


def test_period_start_matches_pandas(spark):
    periods = [
        "Y",
        "Y-MAR",
        "Y-JAN",
        "Q",
        "Q-NOV",
        "Q-JAN",
        "M",
        "W",
        "W-WED",
        "W-SAT",
        "D",
    ]
    days = pd.date_range("1999-12-20", "2001-01-10")
    df = spark.createDataFrame([(day,) for day in days.date], "day date")
    actual = to_sorted_tuples(
        df.select("day", *[period_start("day", period) for period in periods])
    )
    assert actual == list(
        zip(days.date, *[days.to_period(period).start_time.date for period in periods])
    )


@pytest.mark.parametrize("period", ["", "Y-", "W-MAR", "M-JAN", "2D", "fortnight"])
def test_invalid_period_raises_value_error(spark, period):
    with pytest.raises(ValueError):
        period_start("day", period)


def test_averages_skip_missing_dates_values_and_groups(spark):
    timestamp = dt.datetime(2020, 1, 1, 12, 30, tzinfo=dt.timezone.utc)
    rows = [(timestamp, value, "a") for value in (1.0, 4.0, math.nan, None)] + [
        (None, 9.0, "a"),
        (timestamp, 9.0, None),
    ]
    averages = trends.periodic_average(
        spark.createDataFrame(rows, ["at", "v", "g"]), "h", "v", "at", ["g"]
    )
    hourly = averages.withColumn("period_start", date_format("period_start", "HH:mm"))
    assert to_sorted_tuples(hourly) == [("a", "h", "12:00", 2, 2.5)]


def test_summaries_use_population_standard_deviation(spark):
    df = spark.createDataFrame(
        [(value,) for value in (2, 4, 4, 4, 5, 5, 7, 9, None)], "v int"
    )
    assert to_sorted_tuples(
        profile.numeric_summary(df.coalesce(1), {"v": col("v")})
    ) == [("v", 2, 9, 5, 2)]
    assert to_sorted_tuples(profile.group_count(df, "v % 2")) == [
        (None, 1),
        (0, 4),
        (1, 4),
    ]


def test_inside_and_outside_box_filters_are_complementary(data):
    def collect_ids(**filters):
        return to_sorted_tuples(
            transactions(data.sales, data.gazetteer, **filters).select(
                "sale_id", "postcode_id"
            )
        )

    skewed_postcode_box = Box(52.2, 52.2, 0.1, 0.1)
    inside = collect_ids(box=skewed_postcode_box)
    outside = collect_ids(box=skewed_postcode_box, outside=True)
    assert (
        inside
        and outside
        and sorted(inside + outside) == collect_ids() == collect_ids(outside=True)
    )


def test_transaction_filters_can_be_combined(data):
    filters = {
        "dates": ("2008-02-28", dt.date(2008, 3, 28)),
        "property_type": "d",
        "one_in": 2,
    }
    filtered_df = transactions(data.sales, data.gazetteer, **filters)
    assert to_sorted_tuples(
        filtered_df.selectExpr("string(date_of_transfer)", "property_type").distinct()
    ) == [
        ("2008-02-28", "d"),
        ("2008-03-28", "d"),
    ]
    repartitioned_df = transactions(
        data.sales.repartition(7), data.gazetteer, **filters
    )
    assert to_sorted_tuples(repartitioned_df.select("sale_id")) == to_sorted_tuples(
        filtered_df.select("sale_id")
    )
    assert transactions(data.sales, data.gazetteer, limit=3, **filters).count() == 3


def test_sturges_rule_is_exact_at_powers_of_two(spark):
    sizes = spark.createDataFrame([(2,), (3,), (2**29,), (2**29 + 1,)], "n long")
    assert to_sorted_tuples(
        sizes.select(auto_bin_count(col("n"), lit(1.0), lit(0.0)))
    ) == [(2,), (3,), (30,), (31,)]


def test_bin_index_is_exact_when_product_exceeds_64_bits(spark):
    span, bins = 10**10 + 1, 10**13
    axis = make_tick_axis(lit(0), lit(span), lit(bins))
    assert to_sorted_tuples(
        spark.range(span - 1, span + 1).select(tick_bin_index(col("id"), axis))
    ) == [
        ((span - 1) * bins // span,),
        (bins - 1,),
    ]


def test_single_distinct_price_yields_one_bin_and_empty_density(spark):
    sales = spark.createDataFrame(
        [("X", 1), ("X", 1), ("D", 0)], ["property_type", "price"]
    )
    counts = distributions.count_prices_by_group(sales)
    assert to_sorted_tuples(
        distributions.log_price_histogram(counts, ["price_group"])
    ) == [("all", 0, -0.5, 0.5, 2)]
    assert distributions.log_price_density(counts, ["price_group"]).isEmpty()


def test_grid_edges_and_labels_use_exact_decimal_arithmetic(spark):
    points = [
        (Decimal("52"), Decimal(lon), 1, 10)
        for lon in ("-0.002", "-0.00100001", "-0.001", "0.001")
    ]
    cells = grids.build_labelled_heat_map(
        spark.createDataFrame(points, TOTALS_SCHEMA), 3
    )
    assert cells.count() == 9
    assert to_sorted_tuples(cells.where("sale_count > 0")) == [
        (1, 0, Decimal("52.000"), Decimal("-0.002"), 2, 10.0),
        (1, 1, Decimal("52.000"), Decimal("-0.001"), 1, 10.0),
        (1, 2, Decimal("52.000"), Decimal("0.001"), 1, 10.0),
    ]
