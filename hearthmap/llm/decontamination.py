"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window of ``window`` words, the k-grams with the minimum hash are selected as fingerprints. Selection depends
only on the window's contents, so a document and a benchmark item that share a window also share a fingerprint in it.
Each fingerprint is stored with its surrounding words. After the join, each candidate match is extended in both
directions while those words are equal, and kept if it is at least one window long. No shared window is missed, and hash
collisions cannot cause false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    size,
    zip_with,
)

from hearthmap.llm.arrays import list_array
from hearthmap.llm.bloom import BloomFilter, build_bloom_filter
from hearthmap.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    exclude_documents,
)
from hearthmap.llm.tasks import Shared, map_slices
from hearthmap.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, ngram_hashes
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.scratch import materialise

_FINGERPRINT_SCHEMA = f"""{DOC_KEY_SCHEMA}, n_words bigint, prints array<struct<
    fingerprint: bigint, span: bigint, position: bigint,
    before: array<binary>, gram: array<binary>, after: array<binary>
>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Criteria for flagging a document as contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window``
    consecutive words of a benchmark item, or the whole item if it is shorter. A document is contaminated if it contains
    at least one window and the matches cover at least ``min_share`` of its words. ``gram`` only affects performance:
    longer k-grams produce more fingerprints but fewer false candidates.
    """

    window: int = 13
    min_share: float = 0.05
    gram: int = 7

    def __post_init__(self):
        if self.window < 1 or self.gram < 1:
            raise ValueError("windows and k-grams need at least one word")


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), the sorted ``item_ids`` of
    the matching items, ``passages`` and ``contaminated``. A passage is a maximal run of matched words, given as
    zero-based word offsets ``start:end`` along with the items it matches.

    Documents and items with no words never match. Duplicate item ids are listed once. Items with a null id are matched
    as usual but omitted from ``item_ids``.
    """
    return _build_contamination_report(docs_df, benchmark_df, config).selectExpr(
        "doc.id AS doc_id", "* EXCEPT (doc)"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that are not contaminated."""
    return exclude_documents(
        docs_df,
        _build_contamination_report(docs_df, benchmark_df, config).filter(
            "contaminated"
        ),
    )


def winnow(
    gram_hashes: np.ndarray, is_window_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of the minimum hash in each window of ``width`` consecutive k-grams, including ties."""
    n_windows = max(len(gram_hashes) - width + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    for shift in range(1, width):
        np.minimum(min_hashes, gram_hashes[shift : shift + n_windows], out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    for shift in range(width):
        is_selected[shift : shift + n_windows] |= is_window_start[:n_windows] & (
            gram_hashes[shift : shift + n_windows] == min_hashes
        )
    return np.flatnonzero(is_selected)


def _build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    item_fingerprints_df = map_slices(
        select_keyed_texts(benchmark_df, "item_id"),
        lambda batch: _fingerprint_batch(batch, config),
        _FINGERPRINT_SCHEMA,
    )
    item_fingerprints_df = materialise(
        item_fingerprints_df.selectExpr("doc.id AS item_id", "inline(prints)")
        .drop("position")
        .distinct(),
        "items",
    )
    spans = [
        span for (span,) in item_fingerprints_df.select("span").distinct().collect()
    ]
    # Almost all corpus fingerprints have no match, so drop them with a Bloom filter before they are stored or shuffled.
    shared_filter = Shared(
        docs_df.sparkSession,
        build_bloom_filter(item_fingerprints_df.select("fingerprint")),
    )
    doc_fingerprints_df = materialise(
        map_slices(
            select_keyed_texts(docs_df),
            lambda batch: _fingerprint_batch(batch, config, spans, shared_filter.value),
            _FINGERPRINT_SCHEMA,
        ),
        "fingerprints",
    )
    passages_df = _merge_overlapping_hits(
        _find_matching_spans(
            doc_fingerprints_df.select("doc", inline("prints")), item_fingerprints_df
        )
    )
    threshold = Fraction(str(config.min_share))
    return (
        doc_fingerprints_df.join(passages_df, "doc", "left")
        .selectExpr(
            "doc",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(array_sort(array_distinct(flatten(passages.item_ids))), array()) AS item_ids",
            "coalesce(passages, array()) AS passages",
        )
        .selectExpr(
            "*",
            f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator} AS contaminated",
        )
    )


def _fingerprint_batch(
    batch: pa.RecordBatch,
    config: ContaminationConfig,
    spans: Sequence[int] = (),
    bloom_filter: BloomFilter | None = None,
) -> dict:
    """Compute winnowing fingerprints for a batch of benchmark items or documents.

    Without ``bloom_filter``, each text is an item and is winnowed at its own window length. With it, each text is a
    document and is winnowed at every length in ``spans``, keeping only the fingerprints that pass the filter.
    """
    words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    text_spans = np.minimum(words.counts, config.window)
    records = [np.empty((3, 0), np.int64)]
    for span in spans if bloom_filter else set(text_spans.tolist()) - {0}:
        gram_size = min(config.gram, span)
        is_window_start = remaining >= span
        if not bloom_filter:
            is_window_start &= np.repeat(text_spans == span, words.counts)
        gram_hashes = ngram_hashes(hashes, gram_size) + span
        selected = winnow(gram_hashes, is_window_start, span - gram_size + 1)
        if bloom_filter:
            selected = selected[bloom_filter.find(gram_hashes[selected])]
        records.append(
            np.stack(
                [
                    selected,
                    gram_hashes[selected].view(np.int64),
                    np.full(len(selected), span),
                ]
            )
        )
    records = np.concatenate(records, axis=1)
    word_idx, fingerprint, span = records[:, np.argsort(records[0])]

    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    position = word_idx - words.bounds[text_idx]
    gram_size = np.minimum(config.gram, span)
    strings = words.strings() if len(word_idx) else pa.array([], pa.binary())

    def gather_words(
        starts: np.ndarray, counts: np.ndarray, direction: int
    ) -> pa.Array:
        steps = np.arange(config.window)
        indices = (starts[:, None] + direction * steps)[steps < counts[:, None]]
        return list_array(strings.take(indices), np.append(0, np.cumsum(counts)))

    fingerprints = {
        "fingerprint": fingerprint,
        "span": span,
        "position": position,
        "before": gather_words(
            word_idx - 1, np.minimum(span - gram_size, position), -1
        ),
        "gram": gather_words(word_idx, gram_size, 1),
        "after": gather_words(
            word_idx + gram_size, np.minimum(span, remaining[word_idx]) - gram_size, 1
        ),
    }
    fingerprints = pa.StructArray.from_arrays(
        list(fingerprints.values()), list(fingerprints)
    )
    return {
        "doc": batch["doc"],
        "n_words": words.counts,
        "prints": list_array(fingerprints, word_idx.searchsorted(words.bounds)),
    }


def _find_matching_spans(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Return the word ranges ``start:end`` where a ``doc`` matches a benchmark item for at least one full window."""

    def common_prefix_length(col_name: str) -> Column:
        is_equal = zip_with(
            col_name,
            f"item_{col_name}",
            lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    item_fingerprints_df = item_fingerprints_df.drop("span").withColumnsRenamed(
        {col_name: f"item_{col_name}" for col_name in ("before", "gram", "after")}
    )
    start = col("position") - common_prefix_length("before")
    end = col("position") + size("gram") + common_prefix_length("after")
    return (
        lookup_join(doc_fingerprints_df, item_fingerprints_df, "fingerprint")
        .filter((col("gram") == col("item_gram")) & (end - start >= col("span")))
        .select("doc", "item_id", start.alias("start"), end.alias("end"))
        .distinct()
    )


def _merge_overlapping_hits(hits_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into ``passages`` and count the words they cover."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits_df.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("doc", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            expr(
                "sort_array(collect_list(struct(start, `end`, array_sort(item_ids) AS item_ids))) AS passages"
            ),
        )
    )
