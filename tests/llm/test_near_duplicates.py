import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthmap.llm import near_duplicates as module
from hearthmap.llm.arrays import mix64
from hearthmap.llm.minhash import OnePermutation, compute_shingle_sets
from hearthmap.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    collect_row_counts,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    spaced_words,
    table,
)


def shingles(text, size):
    words = spaced_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, size):
    shingle_sets, cluster_ids = [shingles(text, size) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and cluster_ids[a] != cluster_ids[b]
            and 100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            cluster_ids = [
                cluster_ids[a] if cluster_id == cluster_ids[b] else cluster_id
                for cluster_id in cluster_ids
            ]
    for (doc_id, _), doc_shingles, cluster_id in zip(rows, shingle_sets, cluster_ids):
        min_doc_id = min(
            (
                row[0]
                for row, row_cluster_id in zip(rows, cluster_ids)
                if row_cluster_id == cluster_id and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", f"edit{seed}"])
    return " ".join(words)


def test_hashed_shingle_sets_match_reference_sizes_and_overlaps():
    texts = [None, "", "a", "A b", "a  b\n", "a b c d", "b c d a b c d a", "x a b c d"]
    hashed = compute_shingle_sets(pa.array(texts), 4)
    reference = [shingles(text, 4) for text in texts]
    assert [[len(np.intersect1d(a, b)) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher, match_rates = OnePermutation(32, 5), []
    for trial in range(300):
        hashes = mix64(
            np.arange(trial * size + 1, (trial + 1) * size + 1, dtype=np.uint64)
        )
        left = np.sort(hashes[: size * 5 // 6])
        right = np.sort(hashes[size // 6 :])
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(2 / 3, abs=0.015)


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_cluster(spark):
    text = "one two three four five six seven"
    rows = make_edge_case_rows(text) + [
        (900, None),
        (1000, "two words"),
        (1001, "Two\twords "),
        (1002, "two"),
    ]
    docs_df = table(spark, rows)
    assert collect_row_counts(find_near_duplicates(docs_df)) == Counter(
        brute_force_near_duplicates(rows, 5)
    )
    duplicates = Counter(
        [(904, text), (None, text), (2**63 - 1, text.upper()), (1001, "Two\twords ")]
    )
    assert (
        collect_retained_rows(drop_near_duplicates(docs_df), docs_df)
        == Counter(rows) - duplicates
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    word_ranges = [
        (0, 40),
        (0, 50),
        (100, 139),
        (100, 150),
        *[(200 + 4 * step, 240 + 4 * step) for step in range(30)],
    ]
    rows = [
        (50 - i, " ".join(map(str, range(*word_range))))
        for i, word_range in enumerate(word_ranges)
    ]
    actual = collect_row_counts(
        find_near_duplicates(table(spark, rows), NearDedupConfig(shingle_words=1))
    )
    assert (
        actual == Counter(brute_force_near_duplicates(rows, 1))
        and sum(row[-1] for row in actual) == 4
    )


def test_finds_edges_missed_by_star_graphs_without_all_pairs_comparison(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n, apply_random_edits(generate_text(100, 1), 1 + n % 4, n)) for n in range(150)
    ]
    rows += [
        (200 + n, f"{generate_text(60, 2)} {generate_text(20, 1000 + n // 2)} end{n}")
        for n in range(200)
    ]
    # Each pair of these is just below the similarity threshold, unless both were edited at about the same position.
    rows += [
        (500 + n, apply_random_edits(generate_text(55, 3), 1, 500 + n))
        for n in range(150)
    ]
    pair_counts = []
    original_confirmed = module._confirmed

    class SingleBucketHasher(OnePermutation):
        def signature(self, shingles):
            return np.zeros(self.bands * self.rows, np.uint64)

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "hub").distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(module, "OnePermutation", SingleBucketHasher)
    monkeypatch.setattr(module, "_confirmed", confirmed_spy)
    result_df = find_near_duplicates(
        table(spark, rows), NearDedupConfig(shingle_words=4)
    )
    assert collect_row_counts(result_df) == Counter(
        brute_force_near_duplicates(rows, 4)
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 5 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0
