"""Pearson correlations and correlation-based feature selection."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, DecimalType, NumericType

from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.operators.features import Closest
from hearthmap.operators.joins import join_summary
from hearthmap.operators.moments import moments, pool_moments
from hearthmap.operators.neighbours import nearest_neighbours
from hearthmap.operators.pois import (
    with_centroid,
    with_projected_coordinates,
    filter_by_tag,
)
from hearthmap.sources.scratch import materialise

# A feature is selected if its absolute correlation with the target is strictly greater than this.
MIN_CORRELATION = 0.1


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the boolean and numeric columns, excluding decimals, which hold coordinates."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, BooleanType | NumericType)
        and not isinstance(field.dataType, DecimalType)
    ]


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ordered pair ``column_a``, ``column_b``, with ``pair_rows`` and ``correlation``.

    Each pair uses the rows where both columns are non-null. The correlation is null if either is constant in those rows.
    ``df`` holds raw observations or the output of ``cohorts_with_nulls``. It is first aggregated to one set of moments
    per null pattern, so only those few rows are replicated for every pair.
    """
    columns = list(columns or numeric_columns(df))
    num_columns = len(columns)
    pairs = combinations_with_replacement(range(num_columns), 2)
    exploded_pairs = inline(
        expr(f"array({', '.join(f'struct({i} AS i, {j} AS j)' for i, j in pairs)})")
    )
    df = df.withColumns(
        {name: expr(f"nanvl(double(`{name}`), NULL)") for name in columns}
    )
    df = df.withColumn(
        "_gaps", concat(*[expr(f"if(`{name}` IS NULL, '0', '1')") for name in columns])
    )
    submatrix_sql = ", ".join(
        f"moments.scatter[{a} * {num_columns} + {b}]" for a in "ij" for b in "ij"
    )
    pair_moments_sql = f"struct(moments.n, array(moments.means[i], moments.means[j]) AS means, array({submatrix_sql}) AS scatter)"
    partial_moments = (
        moments(df, ["_gaps"], columns)
        .select("moments", exploded_pairs)
        .filter("moments.means[i] IS NOT NULL AND moments.means[j] IS NOT NULL")
        .selectExpr("i", "j", f"{pair_moments_sql} AS moments")
    )
    coefficient = _clamp_correlation(
        "try_divide(moments.scatter[1], sqrt(moments.scatter[0] * moments.scatter[3]))"
    )
    correlations = pool_moments(partial_moments, ["i", "j"], 2).selectExpr(
        "i", "j", "moments.n AS pair_rows", f"{coefficient} AS correlation"
    )
    column_names = lit(columns)
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(exploded_pairs)
        .join(correlations, ["i", "j"], "left")
        .withColumn(
            "ij", expr("explode(array_distinct(array(array(i, j), array(j, i))))")
        )
        .withColumns(
            {
                "column_a": column_names[expr("ij[0]")],
                "column_b": column_names[expr("ij[1]")],
            }
        )
        .select("column_a", "column_b", "pair_rows", "correlation")
        .fillna(0, "pair_rows")
    )


def find_correlated_features(
    df: DataFrame,
    candidates: Sequence[str],
    target: str = "log_price",
    keys: Sequence[str] = (),
    threshold: float = MIN_CORRELATION,
) -> DataFrame:
    """Return, per key, each ``feature`` whose ``correlation`` with the target exceeds the threshold in absolute value.

    ``df`` takes the same form as the input to ``moments``. ``column_no`` is the feature's 1-based index in ``candidates``.
    """
    variables = [target, *[name for name in candidates if name != target]]
    num_variables = len(variables)

    def build_feature_struct(column_no: int, name: str) -> Column:
        idx = variables.index(name)
        coefficient = f"try_divide(moments.scatter[{idx}], sqrt(moments.scatter[0] * moments.scatter[{idx * num_variables + idx}]))"
        correlation = expr(_clamp_correlation(coefficient)).alias("correlation")
        return struct(
            lit(name).alias("feature"), lit(column_no).alias("column_no"), correlation
        )

    feature_structs = array(
        *[
            build_feature_struct(column_no, name)
            for column_no, name in enumerate(candidates, 1)
        ]
    )
    return (
        moments(df, keys, variables)
        .select(*keys, inline(feature_structs))
        .filter(F.abs("correlation") > threshold)
    )


def screen_tag_values(
    geocoded_cohorts: DataFrame,
    pois: DataFrame,
    tag_key: str,
    target: str = "log_price",
    threshold: float = MIN_CORRELATION,
    projection: Albers = EPSG_3310,
) -> DataFrame:
    """For each value of a tag, correlate the target with the clipped distance to the nearest POI with that value.

    Returns ``tag_value``, ``poi_count``, ``correlation`` and ``selected``. There may be thousands of values, nearly all
    outside the search radius of any one location. The sums are therefore taken over each distance minus its upper
    limit, which is zero for those values, so only the values within the radius contribute.
    """
    feature = Closest(tag_key)
    points = materialise(
        with_projected_coordinates(geocoded_cohorts.filter("weight > 0"), projection),
        "cohorts",
    )
    tagged_pois = with_centroid(filter_by_tag(pois, tag_key), projection)
    tagged_pois = materialise(
        tagged_pois.selectExpr("tag_value AS layer", "poi_id AS target_id", "x", "y"),
        "pois",
    )
    target_stats = moments(points, [], [target]).select("moments.*")
    target_stats = materialise(
        target_stats.selectExpr("n", "means[0] AS mean", "scatter[0] AS syy"), "overall"
    )
    neighbours = (
        nearest_neighbours(
            points.select("x", "y", "weight", target), tagged_pois, feature.search
        )
        .select("weight", target, explode("neighbours").alias("layer", "found"))
        .withColumn(
            "gap", feature.measure(col("found.distances")) - feature.max_distance
        )
    )
    sums = (
        join_summary(neighbours, target_stats)
        .groupBy("layer", "n", "syy")
        .agg(
            expr("sum(weight) = n AND min(gap) = max(gap) AS constant"),
            expr("sum(weight * gap * gap) - pow(sum(weight * gap), 2) / n AS sxx"),
            expr(f"sum(weight * gap * ({target} - mean)) AS sxy"),
        )
    )
    return (
        tagged_pois.groupBy("layer")
        .agg(count("*").alias("poi_count"))
        .join(sums, "layer", "left")
        .withColumn(
            "correlation",
            expr(
                f"if(constant, NULL, {_clamp_correlation('try_divide(sxy, sqrt(sxx * syy))')})"
            ),
        )
        .withColumn("selected", coalesce(F.abs("correlation") > threshold, lit(False)))
        .selectExpr("layer AS tag_value", "poi_count", "correlation", "selected")
    )


def _clamp_correlation(coefficient: str) -> str:
    """Clamp to [-1, 1], since floating-point error can push a perfect correlation just outside that range."""
    return f"if(abs({coefficient}) > 1, sign({coefficient}), {coefficient})"
