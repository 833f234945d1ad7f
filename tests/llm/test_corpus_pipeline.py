from collections import Counter

import corpus_pipeline
from hearthmap.llm.jobs import PIECE_MODEL, read_table
from hearthmap.llm.pieces import decode_pieces
from hearthmap.llm.subwords import tokenizer_path
from hearthmap.sources.scratch import materialise
from tests.llm.support import (
    collect_row_counts,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

MODEL_FILE = tokenizer_path(PIECE_MODEL)


def test_each_stage_removes_only_targeted_content(spark, folders):
    data_dir = folders["sf0.01"]
    footer = generate_text(60, 20)
    duplicate_text = "one two three four five six"
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    # Synthetic abusive text for the toxicity filter.
    toxic_rows = [(1, f"{generate_text(40, 21)} stupid idiot, worthless trash")]
    footer_rows = [(n, f"{generate_text(80, n)}\n{footer}") for n in range(10, 15)]
    near_duplicate_rows = [
        (20, generate_text(200, 22)),
        (21, generate_text(200, 22) + " more"),
    ]
    contaminated_rows = [(30, f"{generate_text(50, 23)} {benchmark_text}")]
    rows = (
        make_edge_case_rows(duplicate_text)
        + toxic_rows
        + footer_rows
        + near_duplicate_rows
        + contaminated_rows
    )
    expected_changes = [
        (toxic_rows, []),
        (footer_rows[:4], [(n, generate_text(80, n)) for n in range(10, 14)]),
        (
            [
                near_duplicate_rows[1],
                (904, duplicate_text),
                (None, duplicate_text),
                (2**63 - 1, duplicate_text.upper()),
            ],
            [],
        ),
        (contaminated_rows, []),
    ]
    docs_df, expected = table(spark, rows), Counter(rows)
    for (name, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        input_df = docs_df
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        expected = expected - Counter(removed) + Counter(added)
        assert collect_retained_rows(docs_df, input_df) == expected, name
    decoded_df = decode_pieces(
        corpus_pipeline.tokenise(spark, docs_df, data_dir), MODEL_FILE
    )
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in expected.elements()
    )


def test_end_to_end_run_retains_most_documents_and_few_toxic_ones(spark, folders):
    tokens_df = corpus_pipeline.run(spark, folders["odd"])
    assert tokens_df.columns == ["doc_id", "n_tokens", "ids", "offsets", "lossless"]
    assert (
        700
        < tokens_df.filter("lossless").count()
        == tokens_df.select("doc_id").distinct().count()
        < 900
    )
    assert (
        tokens_df.join(read_table(spark, folders["odd"], "labels"), "doc_id")
        .filter("toxic = 1")
        .count()
        <= 2
    )


def test_all_stages_handle_empty_input(spark, folders):
    docs_df = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, folders["sf0.001"]).count() == 0
