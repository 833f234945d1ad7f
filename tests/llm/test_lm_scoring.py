import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from hearthmap.llm.attention import Adagrad, ModelConfig, AttentionModel, HuffmanTree
from hearthmap.llm.jobs import PIECE_MODEL, language_model_scores, read_table
from hearthmap.llm.lm_scoring import (
    TrainingSchedule,
    score_documents,
    iter_minibatch_slices,
)
from hearthmap.llm.subwords import tokenizer_path
from tests.llm.support import make_edge_case_rows, generate_text, spaced_words, table

MODEL_FILE = tokenizer_path(PIECE_MODEL)
ARCHITECTURE = ModelConfig(width=6, hidden=5, stride=3)


def build_count_tree(ids, offsets):
    tree = HuffmanTree(np.bincount(ids))
    counts = np.zeros(tree.prior.size, int)
    tree.tally(counts, ids, offsets, 1)
    tree.condition(counts)
    return tree


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    base_model = AttentionModel(
        build_count_tree(rng.integers(0, 20, 300), np.array([0, 100, 300])),
        1,
        ARCHITECTURE,
    )
    return base_model.with_weights(rng.normal(0, 0.5, len(base_model.weights)))


def log_probability(model, ids):
    return model.log_probabilities(np.array(ids), np.array([0, len(ids)]))[0]


def assert_matches_baseline(actual_rows, input_rows, is_held_out):
    """Assert that counts and baseline scores match a pure-Python unigram model. The empty string is the EOS token."""
    counts = Counter(
        word
        for doc_id, text in input_rows
        if not is_held_out(doc_id)
        for word in [*spaced_words(text), ""]
    )
    n_train_tokens, expected_rows = counts.total(), []
    for doc_id, text in input_rows:
        token_counts = [counts[word] for word in [*spaced_words(text), ""]]
        base_score = math.fsum(
            math.log10((count + 1) / (n_train_tokens + len(counts) + 1))
            for count in token_counts
        )
        expected_rows.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                n_train_tokens,
                base_score,
            )
        )
    for actual, expected in zip(
        *(
            sorted(rows, key=lambda row: repr(row[:5]))
            for rows in (actual_rows, expected_rows)
        ),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual.base_score == pytest.approx(
            expected[5], rel=1e-9
        )
        assert -math.inf < actual.score < 0


@pytest.mark.parametrize("n_ids", [3, 40, 3000])
def test_count_based_priors_match_full_path_traversal(n_ids):
    ids = np.random.default_rng(3).zipf(1.2, 20_000) % n_ids
    offsets = np.array([0, 1, 500, 20_000])
    base_tree = HuffmanTree(np.bincount(ids))
    previous_ids = np.roll(ids, 1)
    previous_ids[offsets[:-1]] = 1
    order = np.argsort(~base_tree.depth[ids])
    expected = 16 * base_tree.prior.astype(float)
    for _, row, branch in base_tree.steps(previous_ids[order], ids[order]):
        np.add.at(expected, (row, branch), 1)
    expected = np.maximum(expected / expected.sum(axis=1, keepdims=True), 2.0**-64)
    np.testing.assert_allclose(
        build_count_tree(ids, offsets).prior, expected, rtol=1e-6
    )


@pytest.mark.parametrize("length", [0, 2, 3, 7])
def test_next_token_probabilities_sum_to_one_for_any_context_length(
    random_model, length
):
    prefix = list(range(5, 5 + length))
    total = sum(
        math.exp(log_probability(random_model, [*prefix, next_id]))
        for next_id in range(20)
    )
    assert total == pytest.approx(
        math.exp(log_probability(random_model, prefix)), rel=1e-4
    )


def test_context_includes_previous_window_but_not_other_documents(random_model):
    def last_token_log_prob(ids):
        return log_probability(random_model, ids) - log_probability(
            random_model, ids[:-1]
        )

    assert last_token_log_prob([2, 3, 4, 5, 6, 7, 8]) == pytest.approx(
        last_token_log_prob([9, 9, 4, 5, 6, 7, 8]), abs=1e-5
    )
    assert last_token_log_prob([2, 3, 4, 5, 6, 7, 8]) != pytest.approx(
        last_token_log_prob([2, 3, 9, 5, 6, 7, 8]), abs=1e-4
    )
    batched = random_model.log_probabilities(np.arange(2, 11), np.array([0, 4, 4, 9]))
    unbatched = [
        log_probability(random_model, ids) for ids in (range(2, 6), [], range(6, 11))
    ]
    np.testing.assert_allclose(batched, unbatched, rtol=1e-5)


def test_gradients_match_finite_differences(random_model):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 20, 14)
    offsets = np.array([0, 4, 14])
    windows = random_model.windows(ids, offsets, *random_model.window_starts(offsets))
    for name, (rows, gradient) in random_model.gradients(windows).items():
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-3, -1e-3):
            perturbed_model = random_model.with_weights(random_model.weights)
            perturbed_model.parts[name][rows] += step * direction
            losses.append(-perturbed_model.log_probabilities(ids, offsets).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            (gradient * direction).sum(), rel=0.02, abs=0.01
        ), name


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(2)
    first_ids = rng.integers(4, 12, 4000)
    ids = np.stack(
        [first_ids, np.full_like(first_ids, 2), np.full_like(first_ids, 3), first_ids],
        axis=1,
    ).ravel()
    offsets = np.arange(0, len(ids) + 1, 4)
    model = AttentionModel(build_count_tree(ids, offsets), 1, ModelConfig(stride=4))
    optimiser, (doc_indices, starts) = Adagrad(model, 0.2), model.window_starts(offsets)
    for batch in rng.integers(len(doc_indices), size=(400, 32)):
        optimiser.step(model.windows(ids, offsets, doc_indices[batch], starts[batch]))
    assert model.log_probabilities(ids, offsets).mean() > -1.1 * math.log(8)


@pytest.mark.parametrize("n_windows", [0, 1, 31, 100, 50_001])
def test_minibatches_cover_each_window_exactly_once(n_windows):
    windows = range(n_windows)
    assert sorted(
        window
        for batch in iter_minibatch_slices(n_windows)
        for window in windows[batch]
    ) == list(windows)


@pytest.mark.parametrize("seed", range(3))
def test_scores_stay_finite_with_saturated_weights(random_model, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 20, 500)
    offsets = np.array([0, 500])
    model = random_model.with_weights(random_model.weights)
    optimiser = Adagrad(model, 1000)
    for _ in range(5):
        optimiser.step(model.windows(ids, offsets, *model.window_starts(offsets)))
    assert -math.inf < log_probability(model, ids) < 0


def test_edge_case_documents_match_baseline_when_most_words_use_shuffle_join(
    spark, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_edge_case_rows("Shared words") + [
        (n, generate_text(50, n) + " unseen" * (n % 2)) for n in range(20)
    ]
    held_out = (col("doc_id") % 2 == 1) & (col("doc_id") < 903)
    scores_df = score_documents(
        table(spark, rows), MODEL_FILE, held_out, max_common_words=50
    )
    assert_matches_baseline(
        scores_df.collect(),
        rows,
        lambda doc_id: doc_id is not None and doc_id % 2 == 1 and doc_id < 903,
    )


def test_job_matches_baseline_and_training_improves_held_out_score(spark, folders):
    docs_df = read_table(spark, folders["odd"], "documents")
    scored_rows = language_model_scores(spark, folders["odd"]).collect()
    assert_matches_baseline(
        scored_rows,
        docs_df.select("doc_id", "text").collect(),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2,
    )
    held_out = col("doc_id").isin([row.doc_id for row in scored_rows if row.held_out])
    untrained_rows = (
        score_documents(
            docs_df, MODEL_FILE, held_out, schedule=TrainingSchedule(epochs=0)
        )
        .filter("held_out")
        .collect()
    )
    held_out_score = sum(row.score for row in scored_rows if row.held_out)
    assert held_out_score > sum(row.score for row in untrained_rows)

    tokenizer = SentencePieceProcessor(model_file=MODEL_FILE)
    ids_by_split = {True: [], False: []}
    for text, is_held_out in docs_df.select("text", held_out).collect():
        ids_by_split[is_held_out] += tokenizer.encode(
            " ".join(spaced_words(text)), add_eos=True
        )
    assert sum(row.n_subwords for row in scored_rows) == len(ids_by_split[True]) + len(
        ids_by_split[False]
    )
    counts = np.bincount(ids_by_split[False], minlength=len(tokenizer)) + 0.5
    assert (
        held_out_score
        > 0.85 * np.log10(counts[ids_by_split[True]] / counts.sum()).sum()
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(table(spark, []), MODEL_FILE).count() == 0
    (row,) = score_documents(
        table(spark, [(1, "two words")]), MODEL_FILE, lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.perplexity == pytest.approx(
        32_000, rel=1e-4
    )
