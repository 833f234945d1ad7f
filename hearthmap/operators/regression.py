"""Ordinary least squares regression that fits many models at once from their ``moments`` (sufficient statistics).

A model's variables are its features followed by its label. Its *terms* are the features followed by a constant 1. A
fitted model is a single struct column with everything needed for prediction and reporting, so it can be saved directly.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from hearthmap.functions.student import critical_value, two_sided_p_value
from hearthmap.operators.moments import moments
from hearthmap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# ``coefficients`` is null for each excluded term. ``factor`` holds the rows of a matrix R such that R'R is the
# pseudo-inverse of X'X. ``t_critical`` is null if there are no residual degrees of freedom.
MODEL_TYPE = (
    "struct<n: bigint, rank: int, coefficients: array<double>, factor: array<array<double>>, rss: double, tss: double, "
    "t_critical: double>"
)

# Eigenvalues of the feature correlation matrix below this threshold are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-12

# A residual sum of squares below this fraction of the total is treated as rounding error from a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-13

# P-values below this threshold are reported as 0.
_NEGLIGIBLE_PROBABILITY = 1e-12


def fit(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, **options
) -> DataFrame:
    """Fit one ``model`` per key from observations or cohorts. ``options`` are passed to ``solve``."""
    moments_df = moments(rows, keys, [*features, label])
    return moments_df.select(
        *keys, solve(col("moments"), len(features), **options).alias("model")
    )


def solve(
    moments_col: Column,
    feature_count: int,
    confidence: float = 0.95,
    drop_constant: bool = False,
    intercept: bool = True,
) -> Column:
    """Fit a least squares model to a ``moments`` struct, using the minimum-norm solution if it is rank-deficient.

    Features with a null mean are excluded. ``drop_constant=True`` also excludes zero-variance features, and
    ``intercept=False`` excludes the constant term.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    size = feature_count + 1

    @arrow_udf(MODEL_TYPE)
    def least_squares(n: pa.Array, means: pa.Array, scatter: pa.Array) -> pa.Array:
        n = n.to_numpy()
        means = means.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        scatter = (
            scatter.flatten().to_numpy(zero_copy_only=False).reshape(-1, size, size)
        )
        unused = np.isnan(means) | (
            drop_constant & (np.einsum("mii->mi", scatter) == 0)
        )
        unused[:, -1] = False
        means = np.where(unused, 0, means)
        scatter = np.where(unused[:, :, None] | unused[:, None, :], 0, scatter)
        if not intercept:
            means, scatter = 0 * means, scatter + np.einsum(
                "m,mi,mj->mij", n, means, means
            )
        rank, coefficients, factor, rss = _fit_minimum_norm(
            n, means, scatter, intercept
        )
        excluded_terms = np.column_stack(
            [unused[:, :-1], np.full(len(n), not intercept)]
        )
        dof = n - rank
        fields = {
            "n": n,
            "rank": rank.astype(np.int32),
            "coefficients": _to_list_array(
                pa.array(coefficients.ravel(), mask=excluded_terms.ravel()), size
            ),
            "factor": _to_list_array(
                _to_list_array(pa.array(factor.ravel()), size), size
            ),
            "rss": rss,
            "tss": scatter[:, -1, -1],
            "t_critical": pa.array(
                critical_value(confidence, np.maximum(dof, 1.0)), mask=dof < 1
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic so the optimiser evaluates it once, not inlined in every filter on a model field.
    return least_squares.asNondeterministic()(
        moments_col["n"], moments_col["means"], moments_col["scatter"]
    )


def build_design_vector(features: Sequence[str | Column]) -> Column:
    return array(*features, lit(1.0)).cast("array<double>")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays, skipping null entries (excluded terms)."""
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def predict_with_intervals(model: Column, terms: Column) -> Column:
    """Return a struct of ``fitted``, ``std_error`` and the interval half-widths ``mean_margin`` and ``obs_margin``."""
    variance = _residual_variance(model)
    leverage = aggregate(
        model["factor"], lit(0.0), lambda acc, row: acc + F.pow(dot(row, terms), 2)
    )
    return struct(
        dot(model["coefficients"], terms).alias("fitted"),
        sqrt(variance * leverage).alias("std_error"),
        (model["t_critical"] * sqrt(variance * leverage)).alias("mean_margin"),
        (model["t_critical"] * sqrt(variance * (1 + leverage))).alias("obs_margin"),
    )


def sum_squared_errors(
    model: Column, moments_col: Column, feature_count: int
) -> Column:
    """Compute the model's sum of squared errors on any dataset, using only that dataset's ``moments``."""
    weights = array_append(F.slice(model["coefficients"], 1, feature_count), lit(-1.0))
    bias = dot(weights, moments_col["means"]) + coalesce(
        model["coefficients"][feature_count], lit(0.0)
    )
    outer_product = flatten(
        transform(weights, lambda a: transform(weights, lambda b: a * b))
    )
    return greatest(dot(outer_product, moments_col["scatter"]), lit(0.0)) + moments_col[
        "n"
    ] * F.pow(bias, 2)


def coefficient_table(
    models: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the coefficient, standard error, t-value, two-sided p-value and CI for each model and fitted ``term``."""

    @arrow_udf("double")
    def compute_p_value(t: pa.Array, dof: pa.Array) -> pa.Array:
        null_mask = t.is_null().to_numpy(zero_copy_only=False)
        p_values = two_sided_p_value(
            t.fill_null(0.0).to_numpy(), np.maximum(dof.to_numpy(), 1.0)
        )
        return pa.array(
            np.where(p_values < _NEGLIGIBLE_PROBABILITY, 0.0, p_values), mask=null_mask
        )

    model, term_no = col("model"), col("term_no")
    unscaled_variance = aggregate(
        model["factor"], lit(0.0), lambda acc, row: acc + F.pow(row[term_no], 2)
    )
    return (
        models.select(
            *keys,
            "model",
            posexplode("model.coefficients").alias("term_no", "coefficient"),
        )
        .filter("coefficient IS NOT NULL")
        .withColumn("std_error", sqrt(_residual_variance(model) * unscaled_variance))
        .withColumn("t_value", try_divide("coefficient", "std_error"))
        .select(
            *keys,
            lit([*features, "const"])[term_no].alias("term"),
            "coefficient",
            "std_error",
            "t_value",
            compute_p_value("t_value", expr("model.n - model.rank")).alias("p_value"),
            expr("coefficient - model.t_critical * std_error AS ci_lower"),
            expr("coefficient + model.t_critical * std_error AS ci_upper"),
        )
    )


def goodness_of_fit(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's sample size, rank and fit metrics. Undefined metrics (division by 0, log of 0) are null."""
    log_likelihood = f"(-n / 2 * (ln({2 * math.pi}D * rss / n) + 1))"
    has_intercept = "int(element_at(coefficients, -1) IS NOT NULL)"
    return models.select(*keys, "model.*").selectExpr(
        *keys,
        "n AS training_rows",
        "rank AS model_rank",
        "n - rank AS df_resid",
        "1 - try_divide(rss, tss) AS r_squared",
        f"1 - try_divide(rss * (n - {has_intercept}), tss * (n - rank)) AS adj_r_squared",
        f"try_divide(try_divide(tss - rss, rank - {has_intercept}), try_divide(rss, n - rank)) AS f_value",
        f"{log_likelihood} AS log_likelihood",
        f"2 * rank - 2 * {log_likelihood} AS aic",
        f"rank * ln(n) - 2 * {log_likelihood} AS bic",
    )


def _residual_variance(model: Column) -> Column:
    return try_divide(model["rss"], model["n"] - model["rank"])


def _to_list_array(values: pa.Array, length: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def _fit_minimum_norm(
    n: np.ndarray, means: np.ndarray, scatter: np.ndarray, intercept: bool
) -> tuple[np.ndarray, ...]:
    """Return the rank, coefficients, factor and residual sum of squares for a batch of models.

    Combining distances in metres with a constant term makes X'X too ill-conditioned to invert. Instead, build an
    orthonormal basis for the column space of X from the correlation matrix, expressing each vector as coefficients.
    """
    feature_count = means.shape[1] - 1
    norms = np.sqrt(np.einsum("mii->mi", scatter)[:, :-1])
    has_variance = norms > 0
    scale = has_variance / np.where(has_variance, norms, 1)
    correlation = (
        scatter[:, :-1, :-1] * scale[:, :, None] * scale[:, None, :]
        + np.eye(feature_count) * ~has_variance[:, :, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    independent = eigenvalues > _COLLINEARITY_TOLERANCE

    # Constant features are collinear with the intercept. Find the minimum-norm coefficients that predict a constant 1.
    constants = np.column_stack([means[:, :-1] * ~has_variance, np.ones(len(n))])
    unit_coefs = (
        intercept
        * (constants / np.square(constants).sum(axis=1, keepdims=True))[:, :, None]
    )
    slopes = eigenvectors * scale[:, :, None]
    centred = np.pad(slopes, [(0, 0), (0, 1), (0, 0)]) - unit_coefs * (
        means[:, None, :-1] @ slopes
    )
    whitening_scale = independent / np.sqrt(np.where(independent, eigenvalues, 1))
    basis = np.concatenate(
        [centred * whitening_scale[:, None, :], unit_coefs / np.sqrt(n)[:, None, None]],
        axis=2,
    )
    projections = (scatter[:, -1:, :-1] @ basis[:, :-1, :-1])[:, 0]

    # Null-space components do not affect predictions, so project them out to get the minimum-norm solution.
    null_space = centred * ~independent[:, None, :]
    basis -= null_space @ (np.linalg.pinv(null_space) @ basis)
    coefficients = (
        basis @ np.column_stack([projections, means[:, -1] * np.sqrt(n)])[:, :, None]
    )[:, :, 0]
    tss = scatter[:, -1, -1]
    rss = tss - np.square(projections).sum(axis=1)
    rank = intercept + independent.sum(axis=1) - (~has_variance).sum(axis=1)
    return (
        rank,
        coefficients + 0.0,
        basis.transpose(0, 2, 1),
        np.where(rss > tss * _PERFECT_FIT_TOLERANCE, rss, 0.0),
    )
