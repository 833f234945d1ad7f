from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from hearthmap.operators.joins import join_summary, lookup_join
from hearthmap.operators.quantiles import (
    interpolate_percentile,
    order_statistics,
    floor_percentile,
    value_counts,
)
from hearthmap.operators.ranking import (
    get_latest_rows,
    with_row_number_no_shuffle,
    with_row_number,
    with_running_total,
)
from hearthmap.sources.scratch import materialise
from tests.support import to_sorted_tuples, assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark, settings):
    """Return 3,000 rows across several partitions, a third of them with key 0."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000, numPartitions=5)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "id * 7919 % 101 AS value"
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return two skewed join inputs: a DataFrame whose keys are a third 0 and a third null, and a lookup whose keys are nearly all 1."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(60_000).selectExpr("id", key_expr, "map(id, id) AS tags")
    lookup_df = spark.range(30_000).selectExpr(
        "if(id < 40, id DIV 2, 1) AS key", "id AS entry"
    )
    return df, materialise(lookup_df, "lookup")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(lopsided, either_join, how):
    df, lookup_df = lopsided
    joined_df = lookup_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(
        joined_df.drop("tags").toArrow(), expected_df.drop("tags").toArrow()
    )


@pytest.mark.parametrize(
    ("how", "key"), [("inner", 0), ("inner", 1), ("left", 0), ("left", None)]
)
def test_lookup_join_spreads_skewed_key_across_partitions(lopsided, settings, how, key):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(*lopsided, "key", how).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = [
        count
        for _, count in joined_df.where(col("key").eqNullSafe(key))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_lookup_join_spreads_duplicate_rows_and_prunes_unused_columns(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(50_000, numPartitions=20).selectExpr(
        "0L AS key", "1 AS same", "sqrt(id) AS unused"
    )
    joined_df = lookup_join(duplicates_df, spark.range(1).toDF("key"), "key").select(
        spark_partition_id()
    )
    assert joined_df.distinct().count() > 3 and "SQRT" not in get_physical_plan(
        joined_df
    )


def test_lookup_with_underestimated_size_is_not_broadcast(spark, skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "2000000")
    lookup_df = spark.range(100_000).selectExpr(
        "id AS key", "explode(array(1, 2, 3)) AS copy"
    )
    assert "SortMergeJoin" in get_physical_plan(lookup_join(skewed, lookup_df, "key"))
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(skewed, lookup_df.where("copy = 1"), "key")
    )


def test_lookup_join_rejects_join_types_that_duplicate_unmatched_lookup_rows(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, "key", "full")


def test_join_summary_without_keys_avoids_join(skewed):
    with_summary_df = join_summary(skewed, skewed.agg(F.max("id").alias("last")))
    assert "Join" not in get_physical_plan(with_summary_df)
    assert to_sorted_tuples(with_summary_df.groupBy("last").count()) == [(2999, 3000)]


def test_row_numbers_span_partitions(skewed):
    numbered_pdf = with_row_number(
        skewed, [desc("value"), "id"], "n", ["key"]
    ).toPandas()
    sorted_pdf = numbered_pdf.sort_values(["value", "id"], ascending=[False, True])
    assert (
        len(sorted_pdf) == 3000
        and (sorted_pdf.n == sorted_pdf.groupby("key").cumcount() + 1).all()
    )


def test_no_shuffle_row_numbers_are_contiguous_and_ordered_by_leading_column(skewed):
    numbered_rows = to_sorted_tuples(
        with_row_number_no_shuffle(skewed, ["id"], "n", first_by=["key"]).select(
            "n", "key"
        )
    )
    assert [n for n, _ in numbered_rows] == list(range(1, 3001))
    assert [key for _, key in numbered_rows] == sorted(key for _, key in numbered_rows)


def test_running_totals_span_partitions(skewed):
    rows = to_sorted_tuples(
        with_running_total(skewed, ["id"], "value", ["key"]).where("key = 0")
    )
    *preceding_totals, group_total = accumulate((row[2] for row in rows), initial=0)
    assert [row[3:] for row in rows] == [
        (total, group_total) for total in preceding_totals
    ]
    assert [row[:3] for row in rows] == to_sorted_tuples(skewed.where("key = 0"))


def test_get_latest_rows_deduplicates_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 1), ("", 0, 0)], ["key", "major", "minor"]
    )
    assert to_sorted_tuples(get_latest_rows(df, ["key"], ["major", "minor"])) == [
        ("", 0, 0),
        ("a", 2, 1),
    ]


def test_percentiles_match_numpy(spark, skewed):
    df = skewed.union(
        spark.createDataFrame(
            [(0, 98, None), (0, 99, 4_294_967_295)], "id long, key long, value long"
        )
    )
    percents = [0, 1, 33, 50, 99, 100]
    stats_df = order_statistics(
        value_counts(df, "value", ["key"]), "value", percents, ["key"]
    )
    percentiles_df = stats_df.select(
        "key",
        floor_percentile("p33"),
        *[interpolate_percentile(f"p{percent}") for percent in percents],
    )
    groups = df.dropna().toPandas().groupby("key").value
    assert [row[0] for row in to_sorted_tuples(percentiles_df)] == list(groups.groups)
    for key, floored_p33, *values in percentiles_df.collect():
        assert values == pytest.approx(np.percentile(groups.get_group(key), percents))
        assert floored_p33 == int(values[2] + 1e-9)
