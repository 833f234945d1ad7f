"""Line-level deduplication of boilerplate shared by many documents, such as banners, menus and legal footers.

A single scan materialises a SHA-256 digest for each long line. Two Bloom filters, of hashes seen once and seen twice,
then select the candidate duplicates. Only candidates are shuffled, to count them exactly by full digest and to choose
the document that keeps each line. An undersized filter increases the shuffle size but never changes the result.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    split,
    when,
)

from hearthmap.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from hearthmap.llm.bloom import MAX_FILTER_BYTES, build_duplicates_filter, might_contain
from hearthmap.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_doc_results,
)
from hearthmap.llm.tasks import map_slices
from hearthmap.llm.words import WHITE_SPACE
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.scratch import materialise


@dataclass(frozen=True)
class LineDedupConfig:
    """Criteria for dropping repeated lines.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_length`` code points and occurs under at least ``min_documents`` distinct
    ids, its lines are dropped from every document except the one with the ``"first"`` (lowest) or ``"last"`` (highest)
    of those ids. Rows with a null id are not counted, and never keep such a line.
    """

    min_length: int = 40
    min_documents: int = 5
    keep: str = "first"
    max_filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "min_documents must be at least 2, and keep either 'first' or 'last'"
            )


def find_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``dropped_lines`` and the remaining ``text`` of each document.

    A null or empty text counts as one empty line. If every line is dropped, the remaining text is empty.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return _rewrite_texts(texts, config).selectExpr(
        "row.doc_id",
        "bigint(size(lines)) AS n_lines",
        "coalesce(dropped_lines, array()) AS dropped_lines",
        "coalesce(kept_text, row.text) AS text",
    )


def drop_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Return all documents with their repeated lines removed. Null texts stay null.

    ``length_column`` names a text length column to recompute for rows whose text changes.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, length("kept_text").cast(docs.schema[length_column].dataType)
        )
    row = when(isnull("kept_text"), col("row")).otherwise(updated_row)
    return _rewrite_texts(docs, config).select(row.alias("row")).select("row.*")


def _rewrite_texts(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each ``row`` with its ``lines``, plus ``dropped_lines`` and ``kept_text`` (null if no line is dropped)."""
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), line -> lines[line])"
    return (
        join_doc_results(docs, _find_lines_to_drop(docs, config))
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "kept_text",
            when(isnotnull("dropped_lines"), array_join(expr(kept_lines_sql), "\n")),
        )
    )


def _find_lines_to_drop(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    schema = f"{DOC_KEY_SCHEMA}, line int, hash bigint, digest binary"
    lines = materialise(
        map_slices(
            select_keyed_texts(docs),
            lambda batch: _digest(batch, config.min_length),
            schema,
        ),
        "lines",
    )
    duplicates_filter = build_duplicates_filter(
        lines.select("hash"), config.max_filter_bytes
    )
    candidates = materialise(
        lines.filter(might_contain(docs.sparkSession, duplicates_filter, "hash")).drop(
            "hash"
        ),
        "suspects",
    )
    keeper_agg = F.min if config.keep == "first" else F.max
    repeated_digests = (
        candidates.select("digest", "doc.id")
        .distinct()
        .groupBy("digest")
        .agg(keeper_agg("id").alias("keeper"), count("id").alias("n_documents"))
        .filter(col("n_documents") >= config.min_documents)
        .drop("n_documents")
    )
    return (
        lookup_join(
            candidates, materialise(repeated_digests, "repeated"), "digest", "left"
        )
        .filter("keeper IS NOT NULL AND NOT doc.id <=> keeper")
        .groupBy("doc")
        .agg(array_sort(collect_set("line")).alias("dropped_lines"))
    )


def _digest(batch: pa.RecordBatch, min_length: int) -> dict:
    lines = pc.split_pattern(batch["text"], "\n")
    offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE.decode()))
    long_line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    doc_indices = offsets_to_row_indices(offsets)[long_line_indices]
    digests = [
        sha256(key).digest()
        for key in keys.take(long_line_indices)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    ]
    return {
        "doc": batch["doc"].take(doc_indices),
        "line": long_line_indices - offsets[doc_indices],
        "hash": np.frombuffer(b"".join(digests), np.int64)[::4],
        "digest": digests,
    }
