"""Tests for jobs with more than one valid output, checked against their invariants and error bounds."""

import math

import numpy as np
import pytest

from hearthmap.plans import profiles_sql, proximity_sql, shared_sql, storage_sql
from hearthmap.plans.catalogue import JOBS
from tests.support import (
    TABLE_SETS,
    assert_same_rows,
    run_sql,
    run_concurrently,
    get_selected_cases,
)

pytestmark = pytest.mark.parametrize("tables", TABLE_SETS)

ID_COLUMNS = ["sale_id", "postcode_id"]


def parametrize_job(job: str):
    return pytest.mark.parametrize("job", [job])


@pytest.fixture(scope="module")
def results(request, spark, folders):
    cases = get_selected_cases(request, "job", "tables")
    cases += [
        ("sample_one_in", tables)
        for job, tables in cases
        if job == "sampled_price_trend"
    ]
    return run_concurrently(
        cases, lambda job, tables: JOBS[job](spark, folders[tables])
    )


@pytest.fixture
def result(results, job, tables):
    return results[job, tables].result()


@pytest.fixture
def sql(folders, tables):
    return lambda statement: run_sql(folders[tables], statement)


@pytest.fixture
def located(sql):
    columns = "sale_id, postcode_id, price, date_of_transfer, year(date_of_transfer) AS sale_year"
    coordinates = "latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude"
    return sql(
        f"SELECT {columns}, {coordinates} FROM {shared_sql.GEOCODED_SALES}"
    ).to_pandas()


@parametrize_job("limit_rows")
def test_preview_returns_up_to_five_source_rows_per_area(result, sql):
    preview = result.to_pandas()
    area_sales = sql(f"FROM {shared_sql.AREA_SALES}").to_pandas()
    assert len(
        preview.merge(area_sales).drop_duplicates(["area_id", *ID_COLUMNS])
    ) == len(preview)
    sizes = area_sales.groupby("area_id").size().clip(upper=5)
    expected_row_numbers = [
        (area, n + 1) for area, size in sizes.items() for n in range(size)
    ]
    assert sorted(zip(preview.area_id, preview.row_no)) == expected_row_numbers


@parametrize_job("sample_one_in")
def test_samples_are_unbiased_nested_and_include_all_rows_per_sale(result, located):
    samples = result.to_pandas()
    ids_by_rate = {
        rate: set(samples.sale_id[samples.one_in == rate]) for rate in (10, 100)
    }
    assert ids_by_rate[100] <= ids_by_rate[10]
    sales = located.drop_duplicates("sale_id")
    for rate, ids in ids_by_rate.items():
        rows = samples[samples.one_in == rate].drop(columns="one_in")
        assert len(rows.merge(located)) == len(rows) == located.sale_id.isin(ids).sum()
        for _, group in [
            (None, sales),
            *sales.groupby("sale_year"),
            *sales.groupby(sales.sale_id % 10),
        ]:
            assert (
                abs(group.sale_id.isin(ids).sum() - len(group) / rate)
                <= 5 * math.sqrt(len(group) / rate) + 2
            )


@parametrize_job("sampled_price_trend")
def test_sampled_trend_matches_one_in_ten_sample(result, results, tables, located):
    sample = (
        results["sample_one_in", tables]
        .result()
        .to_pandas()
        .query("one_in == 10 and price > 0")
        .merge(located)
    )
    expected = (
        np.log(sample.price).groupby(sample.sale_year).agg(["count", "mean", "sem"])
    )
    trend = result.to_pandas().set_index("sale_year").sort_index()
    assert list(trend.index) == list(expected.index)
    np.testing.assert_allclose(
        trend[["sample_rows", "mean_log_price", "std_error"]], expected
    )
    assert (trend.estimated_sales == 10 * trend.sample_rows).all()


@parametrize_job("shuffled_price_points")
def test_scatter_points_have_normalised_shade_and_random_draw_order(result, located):
    priced_sales = located[located.price > 0]
    points = result.to_pandas().merge(
        priced_sales, on=[*ID_COLUMNS, "latitude", "longitude"]
    )
    assert sorted(points.draw_order) == list(
        range(1, len(priced_sales) + 1)
    ) and result.num_rows == len(priced_sales)
    log_prices = np.log(points.price)
    np.testing.assert_allclose(
        points.shade,
        (log_prices - log_prices.min()) / (log_prices.max() - log_prices.min()),
        atol=1e-12,
    )
    for name in ("sale_id", "price", "latitude"):
        assert len(points) < 100 or abs(
            points.draw_order.corr(points[name].rank())
        ) < 5 / math.sqrt(len(points))


@parametrize_job("approx_price_percentiles")
def test_approximate_percentiles_are_within_rank_error_bound(result, sql):
    groups = sql(
        "SELECT year(date_of_transfer) y, property_type t, list(price) prices FROM pp_data GROUP BY ALL"
    )
    prices_by_group = {
        (row["y"], row["t"]): np.array(row["prices"]) for row in groups.to_pylist()
    }
    assert sorted(
        zip(
            *(
                result[name].to_pylist()
                for name in ("sale_year", "property_type", "pct")
            )
        )
    ) == [
        (*group, percent)
        for group in sorted(prices_by_group)
        for percent in (1, 25, 50, 75, 99)
    ]
    for row in result.to_pylist():
        prices = prices_by_group[row["sale_year"], row["property_type"]]
        quantile = row["pct"] / 100
        assert row["sale_count"] == len(prices) and row["estimate"] in prices
        assert (prices < row["estimate"]).sum() <= (quantile + 0.001) * len(prices) + 1
        assert (prices <= row["estimate"]).sum() >= (quantile - 0.001) * len(prices) - 1


@parametrize_job("approx_distinct_profile")
def test_distinct_estimates_are_within_five_percent(result, sql):
    estimate = result.to_pandas().set_index("county").sort_index()
    exact = (
        sql(profiles_sql.EXACT_DISTINCT_PROFILE)
        .to_pandas()
        .set_index("county")
        .sort_index()
    )
    assert estimate.sale_count.equals(exact.sale_count)
    assert ((estimate - exact).abs() <= (exact * 0.05).clip(lower=2)).all(axis=None)


@parametrize_job("approx_nearest_pois")
def test_approximate_nearest_pois_are_within_distance_bound(result, sql):
    key_columns = ["postcode_id", "tagset"]
    min_distance_expr = "min(d) OVER (PARTITION BY postcode_id, tagset) AS least_d"
    distances = sql(
        f"SELECT *, {min_distance_expr} FROM {shared_sql.TAGSET_DISTANCES}"
    ).to_pandas()
    actual = result.to_pandas().merge(distances)
    assert (
        result.num_rows
        == len(actual.drop_duplicates(key_columns))
        == len(distances.drop_duplicates(key_columns))
    )
    np.testing.assert_allclose(actual.distance_m, actual.d, atol=1e-5)
    assert (actual.distance_m <= 1.1 * actual.least_d + 50).all()


@parametrize_job("road_distance_to_school")
def test_road_distances_match_bellman_ford(result, sql):
    attachments = sql(proximity_sql.STREET_ATTACHMENTS).to_pylist()
    edges = sql("SELECT * FROM street_edges").to_pylist()
    arcs = [(edge["from_node"], edge["to_node"], edge["length_m"]) for edge in edges]
    arcs += [(end, start, length) for start, end, length in arcs]
    distances = {
        row["node_id"]: 0.0 for row in attachments if row["postcode_id"] is None
    }
    previous = None
    while distances != previous:
        previous = dict(distances)
        for start, end, length in arcs:
            distances[end] = min(
                distances.get(end, math.inf), distances.get(start, math.inf) + length
            )
    expected = [
        row
        | {
            "road_m": (
                None
                if row["node_id"] is None
                else min(max(distances[row["node_id"]], 50), 5000)
            )
        }
        for row in attachments
        if row["postcode_id"] is not None
    ]
    assert_same_rows(result, result.from_pylist(expected, result.schema))


@parametrize_job("merge_sale_changes")
def test_merge_preserves_ids_of_unchanged_sales(result, sql):
    assert_same_rows(result.drop_columns("db_id"), sql(storage_sql.MERGED_SALES))
    merged = result.to_pandas()
    unchanged = merged[merged.origin == "kept"]
    assert merged.db_id.is_unique and len(
        unchanged.merge(sql("SELECT * FROM pp_data").to_pandas())
    ) == len(unchanged)


@parametrize_job("geocode_free_text")
def test_geocoding_returns_match_with_minimum_edit_distance(result, sql):
    normalised_name = "trim(regexp_replace(strip_accents(lower({}.place_name)), ', (england|wales)$', ''))"
    edit_distances = sql(f"""
        SELECT area_id, place_id, levenshtein({normalised_name.format("a")}, {normalised_name.format("b")}) AS edits,
            least(2, length({normalised_name.format("a")}) // 4) AS allowed
        FROM study_areas a, boundaries b WHERE edits <= allowed
        QUALIFY edits = min(edits) OVER (PARTITION BY area_id)""")
    best_matches = {
        (row["area_id"], row["place_id"], row["edits"])
        for row in edit_distances.to_pylist()
    }
    named_areas = sql("SELECT area_id FROM study_areas WHERE place_name IS NOT NULL")
    assert sorted(result["area_id"].to_pylist()) == sorted(
        named_areas["area_id"].to_pylist()
    )
    actual = {
        (row["area_id"], row["place_id"], row["edits"])
        for row in result.to_pylist()
        if row["match"] != "none"
    }
    assert actual <= best_matches and {area for area, _, _ in actual} == {
        area for area, _, _ in best_matches
    }
