"""Synthetic corpora and pure-Python reference helpers for testing the operators."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "lines",
    "kept_text",
    "toxic",
    "kept",
    "contaminated",
    "ids",
    "count",
    "node",
    "odd.name",
)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ré",
        "sa",
        "tü",
        "vo",
        "za",
        "Qui",
        "den",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def make_edge_case_rows(shared_text: str) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, null and duplicate IDs, and exact duplicates.

    Several of the rows contain ``shared_text``.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (
            903,
            f"{generate_text(100_000, 1)}\n{shared_text}\n{generate_text(100_000, 2)}",
        ),
        (904, shared_text),
        (904, shared_text),
        (904, generate_text(30, 3)),
        (None, shared_text),
        (None, generate_text(30, 4)),
        (None, None),
        (-(2**63), "\x00 🦆 É é " + "x" * 5000),
        (2**63 - 1, shared_text.upper()),
    ]


def table(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding an all-null column and columns that hold their own names."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .select("*", *extra_columns, lit(None).cast("int").alias("blank"))
    )


def collect_retained_rows(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Count the (ID, text) pairs a filter retained, asserting that the schema and other columns are unchanged."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[2:] == (*CONFLICTING_COLUMN_NAMES, None) for row in rows)
    return Counter(row[:2] for row in rows)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
