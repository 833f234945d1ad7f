"""Per-group means and co-moments: the sufficient statistics for correlations and least-squares fits.

Moments are mergeable, so sales are first pre-aggregated to one *cohort* per location, and later computations over many
overlapping groups read the cohorts. This avoids skew, because even the busiest postcode is a single row.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when, zeroifnull

from hearthmap.operators.joins import join_summary


def cohorts(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pre-aggregate to one row per key, which ``moments`` accepts in place of the raw rows.

    ``row_count`` counts all rows and ``weight`` counts the complete ones, where no variable is null. Over the complete
    rows, each variable is replaced by its mean, and each pair of variables gets a column with its sum of products of
    deviations. Any additional ``aggregates`` are computed in the same pass.
    """
    is_complete = " AND ".join(f"`{name}` IS NOT NULL" for name in variables)
    values = {name: f"if({is_complete}, `{name}`, NULL)" for name in variables}
    means = [
        f"{_stable_mean(value, f'avg({value})')} AS `{name}`"
        for name, value in values.items()
    ]
    scatter = [
        f"if({_is_constant(values[a])} OR {_is_constant(values[b])}, 0, "
        f"covar_pop({values[a]}, {values[b]}) * count_if({is_complete})) AS `{_scatter_column_name(a, b)}`"
        for a, b in combinations_with_replacement(variables, 2)
    ]
    agg_exprs = [
        "count(*) AS row_count",
        f"count_if({is_complete}) AS weight",
        *means,
        *scatter,
    ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs), *aggregates)


def cohorts_with_nulls(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Like ``cohorts``, but keep incomplete rows: those with the same null variables form a cohort with those nulls."""
    not_null_flags = {f"_has_{name}": isnotnull(name) for name in variables}
    filled_df = df.withColumns(
        not_null_flags
        | {name: zeroifnull(col(name).cast("double")) for name in variables}
    )
    means = {
        name: when(col(flag), col(name))
        for flag, name in zip(not_null_flags, variables)
    }
    return (
        cohorts(filled_df, [*keys, *not_null_flags], variables)
        .withColumns(means)
        .drop(*not_null_flags)
    )


def merge_cohorts(
    cohorts_df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Roll up ``cohorts`` to a coarser key in one pass. Suits variables of small magnitude, such as logarithms."""
    totals = {name: f"sum(weight * `{name}`)" for name in variables}
    means = [
        f"{_stable_mean(f'`{name}`', f'try_divide({total}, sum(weight))')} AS `{name}`"
        for name, total in totals.items()
    ]
    scatter = []
    for a, b in combinations_with_replacement(variables, 2):
        between_scatter = f"sum(weight * `{a}` * `{b}`) - try_divide({totals[a]} * {totals[b]}, sum(weight))"
        either_constant = " OR ".join(_is_constant(f"`{name}`") for name in (a, b))
        scatter.append(
            f"sum(`{_scatter_column_name(a, b)}`) + if({either_constant}, 0, {between_scatter}) AS `{_scatter_column_name(a, b)}`"
        )
    agg_exprs = [
        "sum(row_count) AS row_count",
        "sum(weight) AS weight",
        *means,
        *scatter,
    ]
    return cohorts_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def moments(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    parted_by: str | None = None,
) -> DataFrame:
    """Compute a ``moments`` struct per key: ``n``, the ``means`` array and the flattened square ``scatter`` matrix.

    ``df`` holds raw observations, or ``cohorts`` with additional variables that are constant within each cohort. A
    variable must be non-null in all of a group's rows or in none; its entries are null in the latter case. The input is
    scanned twice to centre values on their means, since sums of raw products would suffer catastrophic cancellation.

    Input that is already partitioned by the column ``parted_by`` is scanned once and not shuffled. Only each group's
    partial moments are then shuffled and pooled.
    """
    within_scatter = {
        (i, j): f"`{_scatter_column_name(a, b)}`"
        for (i, a), (j, b) in combinations_with_replacement(enumerate(variables), 2)
        if _scatter_column_name(a, b) in df.columns
    }
    weight = "weight" if "weight" in df.columns else "1L"
    df, values = df.filter(f"{weight} > 0"), [f"double(`{name}`)" for name in variables]
    if parted_by:
        partition_keys = [parted_by, *keys]
        with_means_df = df.select(
            "*",
            *_weighted_means(
                weight, values, f"OVER (PARTITION BY {', '.join(partition_keys)})"
            ),
        )
        return pool_moments(
            _aggregate_centred_sums(
                with_means_df, partition_keys, weight, values, within_scatter
            ),
            keys,
            len(variables),
        )
    means_df = df.groupBy(*keys).agg(*_weighted_means(weight, values))
    return _aggregate_centred_sums(
        join_summary(df, means_df, keys), keys, weight, values, within_scatter
    )


def pool_moments(partials_df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Merge partial ``moments`` of ``size`` variables into one struct per key. Assumes few partials per key."""
    within_scatter = {
        (i, j): f"moments.scatter[{i * size + j}]"
        for i, j in combinations_with_replacement(range(size), 2)
    }
    values = [f"moments.means[{i}]" for i in range(size)]
    over_clause = f"OVER (PARTITION BY {', '.join(keys) or 'true'})"
    return _aggregate_centred_sums(
        partials_df.select("*", *_weighted_means("moments.n", values, over_clause)),
        keys,
        "moments.n",
        values,
        within_scatter,
    )


def _weighted_means(
    weight: str, values: list[str], over_clause: str = ""
) -> list[Column]:
    """Build weighted means as aggregates, or as window functions given ``over_clause``. Exact for constant values."""
    return [
        expr(
            f"if(min({value}) {over_clause} = max({value}) {over_clause}, min({value}) {over_clause}, "
            f"sum({weight} * {value}) {over_clause} / sum({weight}) {over_clause}) AS _mean{i}"
        )
        for i, value in enumerate(values)
    ]


def _aggregate_centred_sums(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    values: list[str],
    within_scatter: Mapping[tuple[int, int], str],
) -> DataFrame:
    def scatter_sql(i: int, j: int) -> str:
        return f"sum({weight} * ({values[i]} - _mean{i}) * ({values[j]} - _mean{j}) + {within_scatter.get((i, j), 0)})"

    matrix_sql = ", ".join(
        scatter_sql(*sorted(pair)) for pair in product(range(len(values)), repeat=2)
    )
    means_sql = ", ".join(f"min(_mean{i})" for i in range(len(values)))
    moments_col = expr(
        f"struct(sum({weight}) AS n, array({means_sql}) AS means, array({matrix_sql}) AS scatter) AS moments"
    )
    return df.groupBy(*keys).agg(moments_col).filter("moments.n > 0")


def _is_constant(value: str) -> str:
    return f"min({value}) = max({value})"


def _stable_mean(value: str, average: str) -> str:
    """Build a mean that is exact for constant values, where rounding error would otherwise add spurious variance."""
    return f"if({_is_constant(value)}, min({value}), {average})"


def _scatter_column_name(a: str, b: str) -> str:
    return "scatter_{}_{}".format(*sorted((a, b)))
