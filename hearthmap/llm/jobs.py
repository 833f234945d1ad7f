"""Predefined jobs over the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

When an operator's output is as large as the corpus, the job returns digests of it, which can be compared across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hearthmap.llm.decontamination import detect_contamination
from hearthmap.llm.licences import scan_licences
from hearthmap.llm.line_dedup import LineDedupConfig, find_repeated_lines
from hearthmap.llm.lm_scoring import score_documents
from hearthmap.llm.near_duplicates import NearDedupConfig, find_near_duplicates
from hearthmap.llm.pieces import encode_pieces
from hearthmap.llm.search import find_top_matches
from hearthmap.llm.subwords import tokenizer_path
from hearthmap.llm.token_store import write_tokens
from hearthmap.llm.toxicity import fit_severity_from_binary_labels, predict_severity
from hearthmap.llm.warc import write_archive
from hearthmap.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Keep each duplicate line only in the last document that contains it.
LINE_RULE = LineDedupConfig(keep="last")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-word benchmark matches, and flag documents with at least 5% overlap."""
    report_df = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last, and hash the cleaned text."""
    return find_repeated_lines(
        read_table(spark, data_dir, "documents"), LINE_RULE
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and predict the expected severity of every document."""
    docs_df = read_table(spark, data_dir, "documents")
    return predict_severity(
        docs_df,
        fit_severity_from_binary_labels(docs_df, read_table(spark, data_dir, "labels")),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, along with the sentences that declare them."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC files in ``target``, then read them back and return each record's metadata."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"),
        target or new_scratch_path(spark, "archive"),
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids, source offsets and decoded text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        model_file,
        packed=True,
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "sha2(offsets, 256) AS offsets_sha256",
        "lossless",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingle sets have at least 80% similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDedupConfig(shingle_words=4)
    )


def exact_top_matches(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Run exact top-k inner product search for ids divisible by ``query_every``, on vectors quantised to 1/1024."""
    quantise_expr = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(1024 * double(x)), NULL)) AS embedding"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantise_expr
    )
    return find_top_matches(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``target``, then read them back and return each document's offset, length and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    output_dir = target or new_scratch_path(spark, "tokens")
    store = write_tokens(
        docs_df, output_dir, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return store.read(packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with language models trained on 6/7 of the corpus, split by a checksum of the id."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return score_documents(
        read_table(spark, data_dir, "documents"), model_file, is_held_out
    )
