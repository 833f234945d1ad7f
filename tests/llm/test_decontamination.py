import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hearthmap.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    drop_contaminated,
    winnow,
)
from tests.llm.support import (
    collect_row_counts,
    collect_retained_rows,
    make_edge_case_rows,
    plain_words,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGE = generate_text(40, 10)


def brute_force_decontaminate(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 8))
def test_winnowing_selects_only_minimum_hashes_per_window(hashes, width):
    starts = range(len(hashes) - width + 1)
    expected = {
        i
        for start in starts
        for i in range(start, start + width)
        if hashes[i] == min(hashes[start:][:width])
    }
    assert (
        set(winnow(np.array(hashes, np.uint64), np.ones(len(hashes), bool), width))
        == expected
    )


def test_edge_case_documents_and_items_match_brute_force(spark, either_join):
    words = PASSAGE.split()
    items = [
        (2, PASSAGE),
        (2, PASSAGE),
        (10, " ".join(words[20:])),
        (3, "Short, item!"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, generate_text(15, 11)), (6, "solo")]
    rows = make_edge_case_rows(PASSAGE) + [
        (1, " ".join(words[:12])),
        (2, "; ".join(words[5:18])),
        (3, f"{generate_text(247, 12)} {' '.join(words[:13])}"),
        (4, f"{generate_text(248, 12)} {' '.join(words[:13])}"),
        (5, "a SHORT item, solo and short"),
        (6, generate_text(15, 11)),
    ]
    docs_df = table(spark, rows)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    expected = list(brute_force_decontaminate(rows, items))
    assert [row[-1] for row in expected[-6:]] == [False, True, True, False, True, True]
    assert collect_row_counts(
        detect_contamination(docs_df, benchmark_df).drop("passages")
    ) == Counter(expected)
    clean_rows = [row for row, result in zip(rows, expected) if not result[-1]]
    assert collect_retained_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df
    ) == Counter(clean_rows)


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randint(4, 12)))) for n in range(15)
    ] + [(15, "a " * 20)]
    rows = [
        (n, " ".join(rng.choices("aabc", k=rng.randint(0, 80)))) for n in range(200)
    ]
    report_df = detect_contamination(
        table(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        ContaminationConfig(window=6, gram=2),
    )
    assert collect_row_counts(report_df.drop("passages")) == Counter(
        brute_force_decontaminate(rows, items, window=6)
    )


def test_passages_report_matched_word_offsets(spark):
    docs_df = table(spark, [(1, f"one two {PASSAGE} three solo")])
    (row,) = detect_contamination(
        docs_df, table(spark, [(7, PASSAGE), (8, "solo")], ITEMS_SCHEMA)
    ).collect()
    assert list(map(tuple, row.passages)) == [(2, 42, [7]), (43, 44, [8])]


def test_handles_empty_inputs(spark):
    assert (
        detect_contamination(
            table(spark, []), table(spark, [(1, PASSAGE)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    report_df = detect_contamination(
        table(spark, [(1, PASSAGE)]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_row_counts(report_df) == {(1, 40, 0, (), (), False): 1}
