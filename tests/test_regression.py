import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hearthmap.functions.student import critical_value, two_sided_p_value
from hearthmap.operators.correlation import find_correlated_features, correlation_matrix
from hearthmap.operators.moments import cohorts, merge_cohorts, moments, pool_moments
from hearthmap.operators.regression import (
    coefficient_table,
    fit,
    goodness_of_fit,
    predict_with_intervals,
    build_design_vector,
)
from hearthmap.sources.scratch import materialise
from tests import least_squares

FEATURES = ["a", "b", "c"]


def make_design_matrices() -> dict[str, pd.DataFrame]:
    rng = np.random.default_rng(5)
    columns = (
        rng.uniform(50, 9000, 60),
        rng.integers(0, 50, 60) * 1.0,
        rng.normal(12, 0.4, 60),
    )
    base_pdf = pd.DataFrame(dict(zip(FEATURES, columns)))
    base_pdf["y"] = base_pdf.c - base_pdf.a / 1e4 + rng.normal(0, 0.2, 60)
    return {
        "plain": base_pdf,
        "saturated": base_pdf.assign(a=2000.0, b=50.0),
        "all zero": base_pdf.assign(b=0.0),
        "collinear": base_pdf.assign(a=base_pdf.b * 100 + 7),
        "barely varying": base_pdf.assign(a=[4999.0] + [5000.0] * 59),
        "absent": base_pdf.assign(a=np.nan),
        "too few": base_pdf.head(3),
    }


def fit_reference_model(pdf: pd.DataFrame) -> least_squares.LeastSquaresFit:
    return least_squares.LeastSquaresFit(
        pdf[FEATURES].dropna(axis=1).assign(const=1), pdf.y
    )


@pytest.fixture(scope="module")
def observations(spark):
    combined_pdf = pd.concat(
        [pdf.assign(design=name) for name, pdf in make_design_matrices().items()]
    )
    return spark.createDataFrame(combined_pdf).repartition(5)


@pytest.fixture(scope="module")
def models(observations):
    return materialise(fit(observations, ["design"], FEATURES, "y"), "models")


def test_coefficients_match_minimum_norm_solution(models):
    for design, model in models.collect():
        expected = fit_reference_model(make_design_matrices()[design])
        assert (model.n, model.rank) == (expected.n, expected.rank), design
        coefficients = [value for value in model.coefficients if value is not None]
        assert coefficients == pytest.approx(
            expected.coefficients, rel=1e-7, abs=1e-13
        ), design
        assert model.rss == pytest.approx(expected.rss, abs=1e-9), design


def test_fits_without_an_intercept(observations):
    for design, model in fit(
        observations, ["design"], FEATURES, "y", intercept=False
    ).collect():
        pdf = make_design_matrices()[design]
        expected = least_squares.LeastSquaresFit(pdf[FEATURES].dropna(axis=1), pdf.y)
        assert [
            value for value in model.coefficients if value is not None
        ] == pytest.approx(expected.coefficients)
        assert (model.rank, model.rss) == (
            expected.rank,
            pytest.approx(expected.rss, abs=1e-8),
        ), design


def test_out_of_sample_predictions_match_reference(models):
    prediction = predict_with_intervals(
        col("model"), build_design_vector([lit(700), lit(3), lit(12.5)])
    )
    for design, result in models.select("design", prediction).collect():
        expected = fit_reference_model(make_design_matrices()[design])
        if expected.df == 0:
            assert result.std_error is None and result.obs_margin is None
        else:
            terms = [3, 12.5, 1] if design == "absent" else [700, 3, 12.5, 1]
            std_error = expected.std_error(terms)
            t = least_squares.critical_value(expected.df)
            margins = t * std_error, t * math.sqrt(
                std_error**2 + expected.rss / expected.df
            )
            assert tuple(result) == pytest.approx(
                (expected.coefficients @ terms, std_error, *margins)
            ), design


def test_coefficient_table_handles_missing_and_all_zero_features(models):
    table = {
        (row.design, row.term): row
        for row in coefficient_table(models, ["design"], FEATURES).collect()
    }
    assert ("absent", "a") not in table
    assert table["all zero", "b"][2:] == (0, 0, None, None, 0, 0)


def test_perfect_fit_has_null_adjusted_r_squared_f_value_and_aic(models):
    metrics = goodness_of_fit(models, ["design"]).where("design = 'too few'").first()
    assert (metrics.df_resid, metrics.r_squared) == (0, 1)
    assert (metrics.adj_r_squared, metrics.f_value, metrics.aic) == (None, None, None)


def test_moments_match_across_rows_cohorts_and_partial_aggregates(observations):
    df = observations.where("design = 'plain'")
    expected = make_design_matrices()["plain"][["b", "c", "y"]]
    variables = list(expected.columns)
    merged_df = merge_cohorts(
        cohorts(df.selectExpr("*", "b % 7 AS lot"), ["lot"], variables), [], variables
    )
    moments_dfs = [
        moments(input_df, [], variables)
        for input_df in (df, cohorts(df, ["b"], ["y", "c"]), merged_df)
    ]
    for moments_df in [
        *moments_dfs,
        pool_moments(moments(df, ["b"], variables), [], 3),
    ]:
        n, means, scatter = moments_df.first().moments
        assert n == 60 and means == pytest.approx(expected.mean().tolist())
        assert scatter == pytest.approx((expected.cov() * 59).to_numpy().ravel())


def test_correlations_use_pairwise_complete_rows(spark):
    pdf = make_design_matrices()["plain"].assign(
        flag=lambda x: x.b > 20, flat=0.1, void=np.nan, name="text"
    )
    pdf.loc[:9, "a"], pdf.loc[5:19, "c"] = np.nan, np.nan
    with_decimals = spark.createDataFrame(pdf).withColumn(
        "exact", col("b").cast("decimal(9,2)")
    )
    actual = correlation_matrix(with_decimals).toPandas()
    expected = pdf.corr(numeric_only=True).sort_index().sort_index(axis=1)
    expected.loc["flat", :] = expected.loc[:, "flat"] = np.nan
    np.testing.assert_allclose(
        actual.pivot(index="column_a", columns="column_b", values="correlation"),
        expected,
    )
    assert actual.set_index(["column_a", "column_b"]).pair_rows[
        [("a", "c"), ("b", "void")]
    ].tolist() == [40, 0]


def test_correlated_features_exclude_constants(observations):
    actual = find_correlated_features(
        observations, ["a", "y", "c"], "y", ["design"]
    ).where("design = 'saturated'")
    assert [(row.feature, row.column_no) for row in actual.collect()] == [
        ("y", 2),
        ("c", 3),
    ]


def test_critical_values_match_published_t_table():
    df = np.array([1, 2, 5, 30, 1000, 1e12])
    expected = [12.706205, 4.302653, 2.570582, 2.042272, 1.962339, 1.959964]
    assert critical_value(0.95, df) == pytest.approx(expected, abs=1e-6)


@settings(deadline=None, database=None)
@given(st.floats(-8, 8), st.integers(1, 50) | st.integers(1, 10**13))
def test_p_values_match_numerical_integration(t, df):
    actual = two_sided_p_value(np.array([t]), np.array([float(df)]))[0]
    assert actual == pytest.approx(least_squares.two_sided_tail(t, df), rel=1e-8)
