"""Pipeline from raw documents to training tokens: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage but the last
preserves its input schema. Null and empty texts pass every filter, exact duplicate rows are removed during near
deduplication, and empty input produces empty output. See ``hearthmap.llm`` for how other edge cases are handled.
"""

import sys
import tempfile
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from hearthmap.llm.decontamination import drop_contaminated
from hearthmap.llm.jobs import LINE_RULE, PIECE_MODEL, read_table
from hearthmap.llm.line_dedup import drop_repeated_lines
from hearthmap.llm.near_duplicates import drop_near_duplicates
from hearthmap.llm.pieces import encode_pieces
from hearthmap.llm.subwords import tokenizer_path
from hearthmap.llm.toxicity import drop_toxic, fit_severity_from_binary_labels
from hearthmap.session import build_session
from hearthmap.sources.scratch import materialise_and_clean_up, set_local_scratch_folder

set_local_scratch_folder(tempfile.gettempdir())

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to a few megabytes, unless the session already configures a batch size.

    Several copies of each batch are held off-heap, while writing whole documents already fills the JVM heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a severity model trained on the labelled documents in ``sf_dir``."""
    model = fit_severity_from_binary_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


@_with_small_arrow_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in one, and update ``n_chars``."""
    return drop_repeated_lines(docs, LINE_RULE, length_column="n_chars")


@_with_small_arrow_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingle sets."""
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, their source offsets, and whether the round trip is lossless."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), round_trip=True).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
