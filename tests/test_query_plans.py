"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from hearthmap.domain import Box
from hearthmap.operators.transactions import transactions
from hearthmap.plans.catalogue import JOBS
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.lines import filter_accepted, parse_lines
from hearthmap.sources.schemas import SALES_FORMAT
from tests.support import assert_same_rows, get_physical_plan

# Together, these jobs cover every spatial join and every kind of aggregation.
JOBS_WITH_JOINS = [
    "inside_outside_trend",
    "grid_average_price",
    "place_price_summary",
    "knn_geometries",
    "predict_prices",
]


@pytest.mark.parametrize("job", JOBS_WITH_JOINS)
def test_plans_have_no_cartesian_joins_or_row_at_a_time_udfs(
    spark, folders, plans, job
):
    plans.append(get_physical_plan(JOBS[job](spark, folders["awkward"])))
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        ("profile_sales_table", 1),
        ("grid_average_price", 1),
        ("price_trend_pivot", 1),
        ("limit_rows", 2),
        ("correlation_matrix", 2),
        ("cross_validate", 2),
    ],
)
def test_results_match_and_scans_are_bounded_without_auto_broadcast(
    spark, folders, settings, plans, job, most_scans
):
    expected = JOBS[job](spark, folders["awkward"]).toArrow()
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans.clear()
    assert_same_rows(JOBS[job](spark, folders["awkward"]).toArrow(), expected)
    assert 0 < "".join(plans).count("pp_data.parquet") <= most_scans


@pytest.mark.parametrize("job", ["correlation_matrix", "model_diagnostics"])
def test_sales_are_aggregated_by_postcode_before_explode_or_join(
    spark, folders, plans, job
):
    JOBS[job](spark, folders["awkward"]).collect()
    for plan in plans:
        if "pp_data.parquet" in plan:
            below_aggregate = plan.partition("pp_data.parquet")[0].rpartition(
                "HashAggregate"
            )[2]
            assert (
                "Generate" not in below_aggregate
                and "Join [postcode" not in below_aggregate
            )


def test_predicate_pushdown_and_column_pruning(spark, folders, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    data = Dataset(spark, folders["awkward"])
    filters = {
        "box": Box(52, 53, 0.05, 1),
        "dates": ("2008-01-01", "2008-12-31"),
        "property_type": "D",
    }
    plan = get_physical_plan(
        transactions(data.sales, data.gazetteer, **filters).select("price")
    )
    pushed_filters = "".join(re.findall(r"PushedFilters: .*", plan))
    for predicate in (
        "LessThanOrEqual(lattitude,53.0",
        "LessThanOrEqual(date_of_transfer",
        "EqualTo(property_type,D)",
    ):
        assert predicate in pushed_filters
    assert "county" not in plan


def test_filtering_parsed_lines_does_not_reparse_them(spark, folders):
    plan = get_physical_plan(
        filter_accepted(
            parse_lines(Dataset(spark, folders["awkward"]).sale_lines, SALES_FORMAT)
        )
    )
    assert plan.count("regexp_extract_all") == 1
