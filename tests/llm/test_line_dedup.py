import string
from collections import Counter, defaultdict

import pytest

from hearthmap.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    find_repeated_lines,
)
from tests.llm.support import (
    collect_row_counts,
    collect_retained_rows,
    lower,
    make_edge_case_rows,
    generate_text,
    table,
)

BANNER = "Subscribe to our newsletter for all the latest news"
ROWS = make_edge_case_rows(BANNER) + [
    *[
        (
            n,
            f"{generate_text(20, n)}\n \t{BANNER}\r\n\n{'é' * 39}\n{'é' * 40}\n{BANNER}\n",
        )
        for n in range(5)
    ],
    *[
        (n, "This line is in only four documents, so it stays\n" * 3)
        for n in range(10, 14)
    ],
    (20, "É" * 40),
]


def brute_force_deduplicate_lines(rows, select_doc_id):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(string.whitespace)] |= {doc_id} - {None}
    canonical_doc_ids = {
        key: select_doc_id(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_doc_ids.get(lower(line).strip(string.whitespace), doc_id)
            == doc_id
            for line in lines
        ]
        dropped_indices = tuple(i for i, keep in enumerate(keep_mask) if not keep)
        yield doc_id, len(lines), dropped_indices, "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )


@pytest.mark.parametrize(
    "rule, choose",
    [(LineDedupConfig(), min), (LineDedupConfig(keep="last", max_filter_bytes=1), max)],
)
def test_edge_case_documents_match_brute_force_even_with_saturated_bloom_filter(
    spark, rule, choose
):
    assert collect_row_counts(find_repeated_lines(table(spark, ROWS), rule)) == Counter(
        brute_force_deduplicate_lines(ROWS, choose)
    )


def test_drop_repeated_lines_modifies_only_text_column(spark, either_join):
    docs_df = table(spark, ROWS)
    expected = [
        (doc_id, text and result[-1])
        for (doc_id, text), result in zip(
            ROWS, brute_force_deduplicate_lines(ROWS, min)
        )
    ]
    assert collect_retained_rows(drop_repeated_lines(docs_df), docs_df) == Counter(
        expected
    )


def test_updates_length_column_for_documents_with_many_lines(spark):
    docs_df = spark.range(5).selectExpr(
        "id AS doc_id", f"repeat('é\\n{BANNER}\\n', 50000) AS text", "-1L AS n_chars"
    )
    lengths_df = drop_repeated_lines(docs_df, length_column="n_chars").select(
        "doc_id", "n_chars"
    )
    assert dict(lengths_df.collect()) == {
        0: -1,
        1: 100_000,
        2: 100_000,
        3: 100_000,
        4: 100_000,
    }


def test_handles_empty_input(spark):
    assert find_repeated_lines(table(spark, [])).count() == 0
