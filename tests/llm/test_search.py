import math

import numpy as np
import pytest

from hearthmap.llm.search import prune_candidate_pairs, find_top_matches
from tests.llm.support import table
from tests.support import to_sorted_tuples, get_physical_plan

INTEGERS = "vec_id bigint, embedding array<bigint>"
FLOATS = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_multiple_query_blocks_match_brute_force_with_ties(spark, metric):
    vectors = np.random.default_rng(0).integers(-3, 4, (3000, 40))
    vectors[::3] = vectors[0]
    corpus_df = table(spark, list(enumerate(vectors.tolist())), INTEGERS)
    matches_df = find_top_matches(
        corpus_df.filter("vec_id % 5 = 0"),
        corpus_df,
        4,
        metric,
        components_per_block=20_000,
    )
    expected = []
    for query_id in range(0, 3000, 5):
        scores = (
            vectors @ vectors[query_id]
            if metric == "inner_product"
            else -((vectors - vectors[query_id]) ** 2).sum(1)
        )
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:5].tolist()
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert to_sorted_tuples(matches_df) == expected
    assert "Join" not in get_physical_plan(matches_df)


def test_pruning_keeps_exactly_the_pairs_at_or_above_threshold():
    rng = np.random.default_rng(1)
    queries, candidates = (
        rng.normal(size=(70, n)) * 0.97 ** np.arange(70)[:, None] for n in (20, 900)
    )
    scores = queries.T @ candidates
    thresholds = np.sort(scores)[:, -5]
    assert set(zip(*prune_candidate_pairs(queries, candidates, thresholds))) == set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.25]),
        (3, []),
        (4, [1.0, 1.0, 9.0]),
        (4, [1.0, 1.0, 9.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [9.0, math.nan]),
        (8, [9.0, math.inf]),
    ]
    corpus_df = table(spark, rows, FLOATS)
    matches_df = find_top_matches(
        corpus_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"),
        corpus_df,
        exclude_self=False,
    )
    assert to_sorted_tuples(matches_df) == [
        (1, 1, 1, 5.0),
        (1, 2, 4, 3.0),
        (1, 3, 2, 0.5),
        (1, 4, 3, 0.0),
    ]


def test_large_integer_scores_are_exact_and_saturate_at_int64_max(spark):
    corpus_df = table(
        spark,
        [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0])],
        INTEGERS,
    )
    matches_df = find_top_matches(corpus_df.filter("vec_id = 0"), corpus_df)
    assert to_sorted_tuples(matches_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 2),
        (0, 3, 1, 2**62 + 1),
    ]


def test_empty_queries_or_corpus_return_no_matches(spark):
    empty_df = table(spark, [], FLOATS)
    single_row_df = table(spark, [(1, [1.0])], FLOATS)
    assert (
        find_top_matches(empty_df, single_row_df).count()
        == find_top_matches(single_row_df, empty_df).count()
        == 0
    )
