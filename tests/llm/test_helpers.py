import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hearthmap.llm.bloom import build_bloom_filter, build_duplicates_filter
from hearthmap.llm.components import components
from hearthmap.llm.documents import sample_by_hash, doc_key, join_doc_results
from hearthmap.llm.tasks import slice_ranges
from hearthmap.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts
from tests.llm.support import plain_words, spaced_words
from tests.support import get_physical_plan


@given(st.lists(st.none() | st.text("aB \t\n.é\x00🦆0", max_size=40), max_size=6))
def test_tokenization_matches_regex_without_hash_collisions(texts):
    for separators, split in (
        (WHITE_SPACE, spaced_words),
        (NOT_ALPHANUMERIC, plain_words),
    ):
        words = TokenizedTexts(
            pa.array(["skipped", *texts], pa.string())[1:], separators
        )
        expected = [word.encode() for text in texts for word in split(text)]
        assert words.strings().to_pylist() == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["a" * 100, None, "b" * 5000, "c", "d"])
    assert list(slice_ranges(texts, 1000)) == [slice(0, 3), slice(3, 5)]
    assert list(slice_ranges(texts[:0])) == []


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    unique_hashes = np.arange(0, 9000)
    cross_task_duplicates = np.arange(9000, 10000)
    within_task_duplicates = np.arange(-50, 0)
    hashes_df = (
        spark.range(10000)
        .union(spark.range(9000, 10000))
        .union(spark.range(100).selectExpr("id DIV 2 - 50"))
    )
    bloom_filter = build_bloom_filter(hashes_df)
    duplicates_filter = build_duplicates_filter(hashes_df)
    assert (
        len(bloom_filter.find(unique_hashes)) == 9000
        and len(bloom_filter.find(unique_hashes + 50000)) < 50
    )
    assert (
        len(
            duplicates_filter.find(
                np.append(cross_task_duplicates, within_task_duplicates)
            )
        )
        == 1050
        and len(duplicates_filter.find(unique_hashes)) < 50
    )


def test_connected_components_handle_chains_and_stars_larger_than_one_task(spark):
    edges_df = (
        spark.range(300)
        .filter("id NOT IN (70, 150)")
        .selectExpr("id AS node", "IF(id < 150, id + 1, 1000) AS hub")
    )
    nodes_by_component = {}
    for node, component in components(edges_df, links_per_task=40).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(71)],
        [*range(71, 151)],
        [*range(151, 300), 1000],
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_unmatched_rows_bypass_shuffle(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    joined_df = join_doc_results(
        docs_df,
        docs_df.filter("doc_id < 3").select(
            doc_key().alias("doc"), docs_df.doc_id.alias("note")
        ),
    )
    assert {(row.row.doc_id, row.note) for row in joined_df.collect()} == {
        (n, n if n < 3 else None) for n in range(100)
    }
    assert "Union" in get_physical_plan(
        joined_df
    ) and "in_bloom_filter" in get_physical_plan(joined_df)


def test_hash_sample_is_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(0, 5000, 1, n_partitions), 100, "id").collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
