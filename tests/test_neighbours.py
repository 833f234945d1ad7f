import math
from itertools import product

import numpy as np
import pytest

from hearthmap.operators.neighbours import (
    CellLimits,
    KnnSearch,
    nearest_neighbours,
    nearly_nearest,
    explode_neighbours,
)
from tests.support import to_sorted_tuples

QUERIES_SCHEMA = "query_id long, scope int, x double, y double"
TARGETS_SCHEMA = "target_id long, scope int, layer string, x double, y double"

# Low enough that even a few hundred points are subdivided into finer cells and distributed across tasks.
TIGHT_CELL_LIMITS = CellLimits(candidates=40, queries=16, negligible_pairs=0)


def generate_skewed_points(seed: int, count: int) -> np.ndarray:
    """Generate points with a third at identical coordinates, a third in a dense cluster nearby and the rest widely scattered."""
    rng = np.random.default_rng(seed)
    group_shape = (count // 3, 2)
    return np.vstack(
        [
            np.full(group_shape, 500.0),
            rng.normal(520, 30, group_shape),
            rng.normal(0, 20_000, group_shape),
        ]
    )


def make_skewed_rows() -> tuple[list[tuple], list[tuple]]:
    queries = [
        (n, n % 2, x, y)
        for n, (x, y) in enumerate(
            [*generate_skewed_points(1, 150).tolist(), (-6e6, 3e6)]
        )
    ]
    targets = [
        (-n, n % 2, "ab"[n % 3 % 2], x, y)
        for n, (x, y) in enumerate(generate_skewed_points(2, 600).tolist())
    ]
    return queries, targets


def brute_force_neighbours(
    queries, targets, searches: dict[str, KnnSearch], scoped: bool
) -> list[tuple]:
    neighbours = []
    for query_id, scope, x, y in queries:
        for layer, search in searches.items():
            candidates = sorted(
                (math.sqrt((x - tx) * (x - tx) + (y - ty) * (y - ty)), target_id)
                for target_id, target_scope, target_layer, tx, ty in targets
                if target_layer == layer and (target_scope == scope or not scoped)
            )
            for rank, (distance, target_id) in enumerate(candidates[: search.k], 1):
                if distance <= search.radius:
                    neighbours.append((query_id, layer, rank, target_id, distance))
    return sorted(neighbours)


def run_neighbour_search(spark, queries, targets, search, **options) -> list[tuple]:
    queries = spark.createDataFrame(queries, QUERIES_SCHEMA)
    targets = spark.createDataFrame(targets, TARGETS_SCHEMA)
    neighbours_df = nearest_neighbours(queries, targets, search, **options)
    return to_sorted_tuples(explode_neighbours(neighbours_df).drop("scope", "x", "y"))


@pytest.mark.parametrize(
    "limits", [CellLimits(), TIGHT_CELL_LIMITS], ids=["default", "tight"]
)
def test_unbounded_search_matches_brute_force(spark, limits):
    searches = {"a": KnnSearch(5), "b": KnnSearch(1)}
    assert run_neighbour_search(
        spark, *make_skewed_rows(), searches, limits=limits
    ) == brute_force_neighbours(*make_skewed_rows(), searches, False)


def test_scoped_radius_search_matches_brute_force(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    searches = {"a": KnnSearch(8, 60), "b": KnnSearch(1, 900)}
    actual = run_neighbour_search(
        spark, *make_skewed_rows(), searches, keys=["scope"], limits=TIGHT_CELL_LIMITS
    )
    assert actual == brute_force_neighbours(*make_skewed_rows(), searches, True)


def test_tolerance_bounds_approximation_error(spark):
    approximate = run_neighbour_search(
        spark,
        *make_skewed_rows(),
        KnnSearch(),
        tolerance=0.25,
        limits=CellLimits(250, 16, 0),
    )
    exact = brute_force_neighbours(
        *make_skewed_rows(), {"a": KnnSearch(), "b": KnnSearch()}, False
    )
    assert [row[:3] for row in approximate] == [row[:3] for row in exact]
    assert all(
        exact_row[4] <= row[4] <= 1.25 * exact_row[4]
        for row, exact_row in zip(approximate, exact)
    )


def test_approximate_search_compares_far_fewer_pairs_on_dense_data(
    spark, stored_tables
):
    def generate_random_points(count: int, seed: int):
        return spark.range(count).selectExpr(
            "id", f"200 * randn({seed}) AS x", f"200 * randn({seed + 100}) AS y"
        )

    def count_compared_pairs(search_fn) -> int:
        stored_tables.clear()
        search_fn(
            generate_random_points(500, 1),
            generate_random_points(20_000, 20).selectExpr(
                "id AS target_id", "'a' AS layer", "x", "y"
            ),
        )
        return dict(stored_tables)["cell-pairs"].selectExpr("sum(q_n * t_n)").first()[0]

    assert 5 * count_compared_pairs(nearly_nearest) < count_compared_pairs(
        lambda *dfs: nearest_neighbours(*dfs, KnnSearch())
    )


def test_shape_search_returns_all_possible_nearest_candidates(spark):
    queries, targets = make_skewed_rows()
    queries_df = spark.createDataFrame(queries, QUERIES_SCHEMA).selectExpr(
        "*", "double(query_id % 3) AS reach"
    )
    targets_df = spark.createDataFrame(targets, TARGETS_SCHEMA).selectExpr(
        "*", "if(target_id % 97 = 0, 9e3, 0) AS reach"
    )
    neighbours_df = explode_neighbours(
        nearest_neighbours(
            queries_df, targets_df, {"a": KnnSearch(2)}, limits=CellLimits(150, 16, 0)
        )
    )
    candidates = set(to_sorted_tuples(neighbours_df.select("query_id", "target_id")))
    all_pairs = brute_force_neighbours(
        queries, targets, {"a": KnnSearch(len(targets))}, False
    )
    second_nearest = {
        query_id: (distance, target_id)
        for query_id, _, rank, target_id, distance in all_pairs
        if rank == 2
    }
    excess_duplicate_ids = sorted(
        n for n, _, layer, x, _ in targets if layer == "a" and x == 500 and n % 97
    )[2:]
    for query_id, _, rank, target_id, distance in all_pairs:
        lower_bound = (
            max(distance - query_id % 3 - 9e3 * (target_id % 97 == 0), 0),
            target_id,
        )
        if rank <= 2 or (
            lower_bound < second_nearest[query_id]
            and target_id not in excess_duplicate_ids
        ):
            assert (query_id, target_id) in candidates


def test_overlapping_shapes_are_distributed_across_tasks(spark):
    targets_df = spark.range(200).selectExpr(
        "id AS target_id", "'a' AS layer", "double(id) AS x", "0D AS y", "1e4 AS reach"
    )
    queries_df = spark.range(5).selectExpr(
        "id AS query_id", "1D AS x", "double(id) AS y", "1D AS reach"
    )
    neighbours_df = nearest_neighbours(
        queries_df,
        targets_df,
        KnnSearch(2),
        limits=CellLimits(candidates=25, queries=2),
    )
    assert to_sorted_tuples(
        explode_neighbours(neighbours_df).select("query_id", "target_id")
    ) == list(product(range(5), range(200)))
    assert max(len(row.neighbours["a"].ids) for row in neighbours_df.collect()) < 50


def test_radius_is_inclusive_with_fewer_targets_than_k(spark):
    targets = [
        (1, 0, "a", 3.0, 4.0),
        (2, 0, "a", -5.0, 0.001),
        (3, 0, "unsearched", 0.0, 0.0),
    ]
    assert run_neighbour_search(
        spark, [(9, 0, 0.0, 0.0)], targets, {"a": KnnSearch(50, 5)}
    ) == [(9, "a", 1, 1, 5.0)]


def test_preserves_queries_without_targets(spark):
    queries_df = spark.createDataFrame([(1, 0, 0.0, 0.0)] * 2, QUERIES_SCHEMA)
    neighbours_df = nearest_neighbours(
        queries_df, spark.createDataFrame([], TARGETS_SCHEMA), KnnSearch(3)
    )
    assert [row.neighbours for row in neighbours_df.collect()] == [{}, {}]


@pytest.mark.parametrize("arguments", [(0, 1.0), (1, 0.0), (1, math.nan)])
def test_rejects_invalid_search_parameters(arguments):
    with pytest.raises(ValueError):
        KnnSearch(*arguments)
