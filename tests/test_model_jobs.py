"""Compare the modelling jobs with reference models fitted one at a time in NumPy on design matrices built in SQL."""

import datetime as dt
import math
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hearthmap.plans import features_sql, shared_sql, valuation_sql
from hearthmap.plans.catalogue import JOBS
from tests.least_squares import LeastSquaresFit, critical_value, two_sided_tail
from tests.support import (
    TABLE_SETS,
    assert_same_rows,
    run_sql,
    run_concurrently,
    get_selected_cases,
)

pytestmark = pytest.mark.parametrize("tables", TABLE_SETS)

TERMS = ["closest_school", "closest_station", "count_500_food", "log_map", "const"]
ROW_KEY = ["request_id", "sale_id", "postcode_id"]


def parametrize_job(job: str):
    return pytest.mark.parametrize("job", [job])


@pytest.fixture(scope="module")
def results(request, spark, folders):
    cases = get_selected_cases(request, "job", "tables")
    cases += [
        ("assign_folds", tables)
        for job, tables in cases
        if job in ("cross_validate", "compare_feature_sets")
    ]
    cases += [
        ("backtest_valuations", tables)
        for job, tables in cases
        if job == "valuation_accuracy"
    ]
    return run_concurrently(
        cases, lambda job, tables: JOBS[job](spark, folders[tables])
    )


@pytest.fixture
def result(results, job, tables) -> pa.Table:
    return results[job, tables].result()


@pytest.fixture
def folder(folders, tables) -> str:
    return folders[tables]


@cache
def frame(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas(integer_object_nulls=True)


def records(folder: str, sql: str) -> list[dict]:
    return run_sql(folder, sql).to_pylist()


def assert_matches(result: pa.Table, expected: list[dict]) -> None:
    assert_same_rows(
        result,
        pa.Table.from_pylist(expected, result.schema),
        relative=1e-6,
        absolute=1e-10,
    )


def iter_design_matrices(
    folder: str, sql: str = valuation_sql.DESIGN_MATRIX, min_rows: int = 0
):
    """Yield the id, training rows, request row and available terms for each request with at least `min_rows` training rows."""
    for request_id, rows in frame(folder, sql).groupby("request_id"):
        training, request_row = rows[~rows.is_request], rows[rows.is_request].iloc[0]
        if len(training) >= min_rows:
            yield request_id, training, request_row, [
                term
                for term in TERMS
                if term == "log_map" or pd.notna(request_row[term])
            ]


def valuations(
    folder,
    requests="valuation_requests",
    sales=features_sql.OBSERVATIONS,
    confidence=0.95,
) -> list[dict]:
    neighbourhoods_sql = f"(SELECT request_id, side_km, quota_met FROM {valuation_sql.neighbourhoods(requests, sales)})"
    status_sql = f"SELECT *, {valuation_sql.REQUEST_STATUS} AS status FROM {requests} LEFT JOIN {neighbourhoods_sql} USING (request_id)"
    rows = records(folder, status_sql)
    rows_by_id = {row["request_id"]: row for row in rows}
    for request_id, training, request_row, terms in iter_design_matrices(
        folder, valuation_sql.design_matrix_sql(requests, sales)
    ):
        row = rows_by_id[request_id]
        row["training_rows"] = len(training)
        fit = (
            LeastSquaresFit(training[terms], training.log_price)
            if len(training)
            else None
        )
        if pd.isna(request_row.log_map):
            row["status"] = "no_baseline"
        elif fit is None or fit.df < 1:
            row["status"] = "too_few_sales"
        else:
            row |= fit.intervals(request_row[terms], confidence)
    return rows


def load_log_baseline(folder: str) -> dict[tuple, float]:
    rows = records(folder, f"SELECT * FROM {shared_sql.BASELINE} WHERE mean_price > 0")
    return {
        (row["month_start"], row["property_type"]): math.log(row["mean_price"])
        for row in rows
    }


def iter_design_matrices_with_folds(folder: str, folds: pa.Table):
    fold_by_key = {
        tuple(row[name] for name in ROW_KEY): row["fold"] for row in folds.to_pylist()
    }
    for request_id, training, _, terms in iter_design_matrices(folder, min_rows=1000):
        yield request_id, training, terms, np.array(
            [fold_by_key[key] for key in training[ROW_KEY].itertuples(index=False)]
        )


def compute_holdout_errors(
    training: pd.DataFrame, terms: list[str], folds: np.ndarray
) -> list[np.ndarray]:
    x = training[terms].to_numpy(float)
    y = training.log_price.to_numpy()
    holdout_masks = [folds == fold for fold in range(1, 6)]
    return [
        y[mask] - x[mask] @ LeastSquaresFit(x[~mask], y[~mask]).coefficients
        for mask in holdout_masks
    ]


@parametrize_job("predict_prices")
def test_valuations(result, folder):
    assert_matches(result, valuations(folder))


@parametrize_job("predict_intervals")
def test_intervals_at_non_default_confidence_level(result, folder):
    assert_matches(
        result,
        [row for row in valuations(folder, confidence=0.8) if row["status"] == "ok"],
    )


@parametrize_job("backtest_valuations")
def test_backtest(result, folder):
    holdout_sql = f"""(
        SELECT row_number() OVER (ORDER BY sale_id, postcode_id) AS request_id, sale_id, postcode_id, price,
            latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, date_of_transfer AS valuation_date,
            property_type
        FROM {shared_sql.GEOCODED_SALES} WHERE date_of_transfer >= DATE '2022-10-01' AND price > 0)"""
    training_sql = f"(SELECT * FROM {features_sql.OBSERVATIONS} WHERE date_of_transfer < DATE '2022-10-01')"
    expected = valuations(folder, holdout_sql, training_sql)
    for row in expected:
        if row["status"] == "ok":
            covered = row["obs_ci_lower"] <= row["price"] <= row["obs_ci_upper"]
            row |= {
                "estimate": row["mean"],
                "log_error": math.log(row["price"] / row["mean"]),
                "covered": covered,
            }
    assert_matches(result.drop_columns("covered"), expected)
    # If all training sales have the same price, the interval has zero width and coverage depends on floating-point rounding.
    zero_width_ids = {row["sale_id"] for row in expected if row.get("mean_se") == 1}
    comparable_result = result.filter(
        pa.array(
            [
                sale_id not in zero_width_ids
                for sale_id in result["sale_id"].to_pylist()
            ],
            pa.bool_(),
        )
    )
    assert_matches(
        comparable_result,
        [row for row in expected if row["sale_id"] not in zero_width_ids],
    )


@parametrize_job("valuation_accuracy")
def test_models_outperform_monthly_average_on_holdout_sales(
    result, results, tables, folder
):
    monthly_avg_expr = "avg(price) OVER (PARTITION BY date_trunc('month', date_of_transfer), property_type) AS monthly"
    monthly_averages = frame(
        folder,
        f"SELECT db_id AS sale_id, property_type, {monthly_avg_expr} FROM pp_data",
    )
    sales = (
        results["backtest_valuations", tables]
        .result()
        .to_pandas()
        .merge(monthly_averages)
    )
    assert result.num_rows == sales.property_type.nunique() + (len(sales) > 0)
    for row in result.to_pylist():
        group = (
            sales
            if row["property_type"] is None
            else sales[sales.property_type == row["property_type"]]
        )
        assert (row["sale_count"], row["valued_count"]) == (
            len(group),
            group.log_error.count(),
        )
        if row["valued_count"]:
            expected = (
                group.covered.dropna().mean(),
                group.log_error.mean(),
                math.sqrt((group.log_error**2).mean()),
            )
            assert (row["coverage"], row["bias"], row["rmse"]) == pytest.approx(
                expected
            )
            baseline_errors = (group.price / group.monthly)[
                group.log_error.notna()
            ].map(math.log)
            assert row["baseline_rmse"] == pytest.approx(
                math.sqrt((baseline_errors**2).mean())
            )
        if row["property_type"] is None and row["valued_count"] >= 100:
            assert row["coverage"] > 0.85 and row["rmse"] < row["baseline_rmse"]


@parametrize_job("revalue_from_saved_models")
def test_revaluation(result, folder):
    baseline = load_log_baseline(folder)
    property_types = {
        row["request_id"]: row["property_type"]
        for row in records(folder, "SELECT * FROM valuation_requests")
    }
    expected = []
    for request_id, training, request_row, terms in iter_design_matrices(
        folder, min_rows=1000
    ):
        fit = LeastSquaresFit(training[terms], training.log_price)
        for month in (dt.date(2022, month_number, 1) for month_number in range(1, 13)):
            row = {"request_id": request_id, "month_start": month}
            if (
                log_map := baseline.get((month, property_types[request_id]))
            ) is not None:
                row |= fit.intervals(
                    [
                        log_map if term == "log_map" else request_row[term]
                        for term in terms
                    ]
                )
            expected.append(row | {"estimate": row.get("mean")})
    assert_matches(result, expected)


@parametrize_job("fit_ols")
def test_coefficients(result, folder):
    expected = []
    for request_id, training, _, terms in iter_design_matrices(folder, min_rows=1000):
        fit = LeastSquaresFit(training[terms], training.log_price)
        for term, coefficient, unit_vector in zip(
            terms, fit.coefficients, np.eye(len(terms))
        ):
            std_error = fit.std_error(unit_vector) if training[term].any() else 0.0
            margin = critical_value(fit.df) * std_error
            row = {
                "request_id": request_id,
                "term": term,
                "coefficient": coefficient,
                "std_error": std_error,
            }
            if std_error:
                row |= {
                    "t_value": coefficient / std_error,
                    "p_value": two_sided_tail(coefficient / std_error, fit.df),
                }
            expected.append(
                row
                | {"ci_lower": coefficient - margin, "ci_upper": coefficient + margin}
            )
    assert_matches(result, expected)


@parametrize_job("model_diagnostics")
def test_diagnostics(result, folder):
    expected = []
    for request_id, training, _, terms in iter_design_matrices(folder, min_rows=1000):
        fit = LeastSquaresFit(training[terms], training.log_price)
        row = {
            "request_id": request_id,
            "training_rows": fit.n,
            "model_rank": fit.rank,
            "df_resid": fit.df,
        }
        if fit.tss:
            m2, m3, m4 = (np.mean(fit.residuals**power) for power in (2, 3, 4))
            log_likelihood = -fit.n / 2 * (math.log(2 * math.pi * fit.rss / fit.n) + 1)
            row |= {
                "r_squared": 1 - fit.rss / fit.tss,
                "adj_r_squared": 1 - fit.rss / fit.tss * (fit.n - 1) / fit.df,
                "f_value": (fit.tss - fit.rss) / (fit.rank - 1) / (fit.rss / fit.df),
                "log_likelihood": log_likelihood,
                "aic": 2 * fit.rank - 2 * log_likelihood,
                "bic": fit.rank * math.log(fit.n) - 2 * log_likelihood,
                "skewness": m3 / m2**1.5,
                "kurtosis": m4 / m2**2,
            }
        expected.append(row)
    assert_matches(result, expected)


@parametrize_job("assign_folds")
def test_folds_are_complete_balanced_and_randomised(result, folder):
    assert result.num_rows == sum(
        len(training)
        for _, training, _, _ in iter_design_matrices(folder, min_rows=1000)
    )
    training_sizes = dict(
        zip(result["request_id"].to_pylist(), result["training_rows"].to_pylist())
    )
    for request_id, training, _, folds in iter_design_matrices_with_folds(
        folder, result
    ):
        n = len(training)
        assert training_sizes[request_id] == n
        assert np.bincount(folds).tolist() == [0] + [
            n // 5 + (fold < n % 5) for fold in range(5)
        ]
        for column in (training.sale_id.astype("int64"), training.log_price):
            assert column.nunique() == 1 or abs(
                np.corrcoef(folds, column.rank())[0, 1]
            ) < 6 / math.sqrt(n)


@parametrize_job("cross_validate")
def test_cross_validation_errors(result, results, tables, folder):
    expected = []
    for request_id, training, terms, folds in iter_design_matrices_with_folds(
        folder, results["assign_folds", tables].result()
    ):
        errors = compute_holdout_errors(training, terms, folds)
        maes = [np.abs(fold_errors).mean() for fold_errors in errors]
        mses = [np.square(fold_errors).mean() for fold_errors in errors]
        summary = {
            "request_id": request_id,
            "full_mse": LeastSquaresFit(training[terms], training.log_price).rss
            / len(training),
        }
        summary |= {"mean_mae": np.mean(maes), "sd_mae": np.std(maes, ddof=1)}
        summary |= {"mean_mse": np.mean(mses), "sd_mse": np.std(mses, ddof=1)}
        for fold, fold_errors, mae, mse in zip(range(1, 6), errors, maes, mses):
            split_sizes = {
                "test_rows": len(fold_errors),
                "train_rows": len(training) - len(fold_errors),
            }
            expected.append(
                summary | split_sizes | {"fold": fold, "mae": mae, "mse": mse}
            )
    assert_matches(result, expected)


@parametrize_job("compare_feature_sets")
def test_feature_set_comparison(result, results, tables, folder):
    feature_sets = {
        "baseline": TERMS[3:],
        "distances": TERMS[:2] + TERMS[3:],
        "counts": TERMS[2:],
        "full": TERMS,
    }
    expected = []
    for request_id, training, available_terms, folds in iter_design_matrices_with_folds(
        folder, results["assign_folds", tables].result()
    ):
        rows = []
        for name, candidate_terms in feature_sets.items():
            terms = [term for term in candidate_terms if term in available_terms]
            cv_mse = np.square(
                np.concatenate(compute_holdout_errors(training, terms, folds))
            ).mean()
            train_mse = LeastSquaresFit(training[terms], training.log_price).rss / len(
                training
            )
            rows.append(
                {
                    "feature_set": name,
                    "term_count": len(terms),
                    "train_mse": train_mse,
                    "cv_mse": cv_mse,
                }
            )
        best = min(rows, key=lambda row: round(row["cv_mse"], 10))
        expected += [
            row | {"request_id": request_id, "best": row is best} for row in rows
        ]
    assert_matches(result, expected)


def fit_national_model(folder: str) -> LeastSquaresFit | None:
    training = frame(folder, features_sql.SALE_FEATURE_TABLE).dropna(subset="log_price")
    return (
        LeastSquaresFit(training.assign(const=1)[TERMS], training.log_price)
        if len(training)
        else None
    )


@parametrize_job("national_price_model")
def test_national_model(result, folder):
    expected = []
    if fit := fit_national_model(folder):
        summary = {
            "training_rows": fit.n,
            "rmse": math.sqrt(fit.rss / fit.n),
            "r_squared": 1 - fit.rss / fit.tss,
        }
        expected = [
            summary | {"term": term, "coefficient": value}
            for term, value in zip(TERMS, fit.coefficients)
        ]
    assert_matches(result, expected)


@parametrize_job("district_price_models")
def test_district_models(result, folder):
    column_by_term = dict(
        zip(TERMS, ["b_school", "b_station", "b_food", "b_log_map", "b_const"])
    )
    expected = []
    for district, rows in (
        frame(folder, features_sql.SALE_FEATURE_TABLE)
        .dropna(subset="log_price")
        .groupby("district")
    ):
        row = {"district": district, "training_rows": len(rows)}
        if len(rows) >= 1000:
            terms = [
                term for term in TERMS if term == "const" or rows[term].nunique() > 1
            ]
            fit = LeastSquaresFit(rows.assign(const=1)[terms], rows.log_price)
            row |= dict(zip(map(column_by_term.get, terms), fit.coefficients)) | {
                "rmse": math.sqrt(fit.rss / fit.n)
            }
        expected.append(row)
    assert_matches(result, expected)


@parametrize_job("postcode_price_surface")
def test_price_surface(result, folder):
    fit = fit_national_model(folder)
    baseline = load_log_baseline(folder)
    postcode_features_sql = f"{shared_sql.USABLE_POSTCODES} JOIN ({features_sql.POSTCODE_FEATURES}) USING (postcode_id)"
    live_postcodes_sql = f"SELECT * FROM {postcode_features_sql} WHERE status = 'live'"
    expected = [
        row | {"property_type": code}
        for row in records(folder, live_postcodes_sql)
        for code in "DSTFO"
    ]
    for row in expected:
        if (
            log_map := baseline.get((dt.date(2022, 12, 1), row["property_type"]))
        ) is not None:
            row["estimate"] = math.exp(
                fit.coefficients @ [*map(row.get, TERMS[:3]), log_map, 1]
            )
    assert_matches(result, expected)
