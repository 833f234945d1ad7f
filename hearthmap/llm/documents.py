"""Helpers for building document keys and joining per-document results back to the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from hearthmap.functions.hashing import uniform_hash
from hearthmap.llm.bloom import build_bloom_filter, might_contain
from hearthmap.operators.joins import fits_broadcast, repartition_if_small
from hearthmap.sources.scratch import materialise

DOC_KEY_SCHEMA = "doc struct<id: bigint, hash: bigint>"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def doc_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a join key from a row's ``id`` and a ``hash`` of its id and text.

    The key is never null and distinguishes different texts that share an id.
    """
    doc_id = col(id_column).cast("bigint")
    return struct(
        doc_id.alias("id"), xxhash64(doc_id, text_or_empty(text_column)).alias("hash")
    )


def select_keyed_texts(docs_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ``doc`` key and ``text`` of each row, replacing null text with an empty string."""
    return repartition_small_corpus(
        docs_df.select(doc_key(id_column).alias("doc"), text_or_empty().alias("text"))
    )


def repartition_small_corpus(df: DataFrame) -> DataFrame:
    """Repartition a small single-file corpus, which would otherwise run as one task. Return other inputs unchanged."""
    repartitioned_df = repartition_if_small(df)
    return (
        repartitioned_df if repartitioned_df is df or len(df.inputFiles()) == 1 else df
    )


def join_doc_results(
    df: DataFrame, results_df: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join wide rows to ``results_df``, which has one row per ``doc`` key for a small subset of them.

    The output nests each input row in a ``row`` struct to avoid column name collisions, alongside the columns of
    ``results_df``. If the results are too large to broadcast, a Bloom filter selects the rows that may have a match,
    and only those are shuffled.
    """
    results_df = materialise(results_df, "findings")
    keyed_df = df.select(
        struct("*").alias("row"), (doc_key() if key is None else key).alias("doc")
    )
    if fits_broadcast(results_df):
        return keyed_df.join(broadcast(results_df), "doc", how)
    might_match = might_contain(
        df.sparkSession, build_bloom_filter(results_df.select("doc.hash")), "doc.hash"
    )
    joined_df = keyed_df.filter(might_match).join(
        results_df.hint("shuffle_hash"), "doc", how
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(
            keyed_df.filter(~might_match), allowMissingColumns=True
        )
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``excluded_df``."""
    return join_doc_results(
        docs_df, excluded_df.select("doc").distinct(), "left_anti"
    ).select("row.*")


def sample_by_hash(df: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``key_columns``, so the result is independent of partitioning."""
    sample_hash = uniform_hash("bounded sample", *key_columns)
    return (
        df.filter(sample_hash < (1.2 * size + 50) / max(df.count(), 1))
        .orderBy(sample_hash)
        .limit(size)
    )
