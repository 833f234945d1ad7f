"""Document likelihood scoring with an attention model and a unigram baseline, both trained on the corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from hearthmap.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    offsets_to_row_indices,
)
from hearthmap.llm.attention import Adagrad, ModelConfig, AttentionModel, HuffmanTree
from hearthmap.llm.documents import repartition_small_corpus, text_or_empty
from hearthmap.llm.tasks import (
    Shared,
    aggregate_arrays,
    map_batches,
    map_slices,
    slice_ranges,
)
from hearthmap.llm.words import TokenizedTexts
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.scratch import materialise

# The most frequent words, up to these count and length limits, are broadcast to every task. The rest use a join.
MAX_COMMON_WORDS = 1_000_000
_MAX_COMMON_WORD_BYTES = 32

# Minimum number of gradient steps per batch of documents (given enough windows), and maximum windows per step.
_MIN_STEPS = 32
_WINDOWS_PER_STEP = 1024

# Weight deltas are summed as fixed-point integers in this unit, so the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-16


@dataclass(frozen=True)
class TrainingSchedule:
    """Training schedule for the attention model.

    Each of the ``epochs`` is one pass over every token id of every training document, with the documents split into
    ``lots`` shards. Each task takes gradient steps on its part of a shard, and weights are averaged between shards.
    """

    epochs: int = 1
    lots: int = 3
    step_size: float = 0.15


def score_documents(
    docs: DataFrame,
    model_file: str,
    held_out: Column | None = None,
    model_config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, then score all documents.

    Texts are split into words on ASCII whitespace, with A-Z lowercased and one end token appended; a null or empty
    text has only the end token. Duplicate rows are counted each time they occur. The output columns are ``doc_id``,
    ``held_out``, and:

    * ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` of all training texts.
    * ``base_score``: the log10 unigram probability of the tokens, from exact training counts with add-one smoothing
      and one extra vocabulary entry for unknown tokens.
    * ``score``: the log10 probability of the same tokens under the attention model, encoded as ``n_subwords`` ids by
      the SentencePiece model in ``model_file``, and the ``perplexity`` per id.

    With no training texts, every ``base_score`` is 0 and the attention model predicts a uniform distribution over ids.
    """
    spark = docs.sparkSession
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        is_held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    texts = repartition_small_corpus(texts)
    word_counts = _count_words(texts.filter("NOT held_out").select("text"))
    n_train_tokens, n_distinct, n_end_tokens = word_counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        "coalesce(sum(count) FILTER (WHERE length(word) = 0), 0)",
    ).first()

    tokenizer = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    if min(tokenizer.bos_id(), tokenizer.eos_id()) < 0:
        raise ValueError(f"{model_file} has no begin and end ids")
    is_common = _common_word_predicate(word_counts, max_common_words)
    shared_tokenizer = Shared(spark, tokenizer)
    common_words = map_slices(
        word_counts.filter(is_common),
        lambda batch: {
            "word": batch["word"],
            "count": batch["count"],
            "ids": _encode_subwords(batch["word"], shared_tokenizer.value),
        },
        "word binary, count bigint, ids binary",
        by="word",
    ).toArrow()
    # Sort by frequency so that the most frequently looked-up words share CPU cache lines.
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    common_words = pa.record_batch(
        {
            name: common_words[name].combine_chunks()
            for name in common_words.column_names
        }
    )
    shared_common_words = Shared(spark, common_words)
    encoded = map_batches(
        texts,
        lambda batches: (
            part
            for batch in batches
            for part in _encode(
                batch, shared_tokenizer.value, shared_common_words.value
            )
        ),
        """doc_id bigint, held_out boolean, n_words bigint, n_common bigint, common_logs double,
            rare_words array<binary>, ids binary""",
    )
    encoded = materialise(
        encoded.select(monotonically_increasing_id().alias("row"), "*"), "encoded"
    )

    ids, offsets = _unpack_ids(common_words, len(tokenizer))
    tree = HuffmanTree(
        np.bincount(
            ids,
            common_words["count"].to_numpy().repeat(np.diff(offsets)),
            len(tokenizer),
        )
    )
    model = train_attention(
        encoded.filter("NOT held_out").select("ids"),
        tree,
        tokenizer.bos_id(),
        model_config,
        schedule,
    )
    rare_word_counts = word_counts.filter(~is_common)
    rare_word_stats = (
        lookup_join(
            encoded.select("row", explode("rare_words").alias("word")),
            rare_word_counts,
            "word",
            "left",
        )
        .filter("count > 0")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    scored = score_with_attention(encoded.drop("rare_words"), model).join(
        rare_word_stats, "row", "left"
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("common_logs") + zeroifnull("rare_logs") + math.log10(n_end_tokens + 1)
    )
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_common") + zeroifnull("n_rare") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(n_train_tokens + n_distinct + 1)).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
        F.pow(10, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def id_type(vocabulary_size: int) -> str:
    """Return the NumPy dtype of packed ``ids``: little-endian uint16 if the vocabulary fits, otherwise uint32."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def train_attention(
    df: DataFrame,
    tree: HuffmanTree,
    begin_id: int,
    model_config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> AttentionModel:
    """Train on every row of a materialised table of packed, non-empty ``ids``, and condition ``tree`` on their counts.

    Training is deterministic for the same rows and partitioning. Repartitioning gives a model of similar quality.
    """
    shared_tree = Shared(df.sparkSession, tree)

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in batches:
            for row_slice in slice_ranges(batch["ids"]):
                shared_tree.value.tally(
                    counts,
                    *_unpack_ids(batch[row_slice], shared_tree.value.n_ids),
                    begin_id,
                )

    tree.condition(
        aggregate_arrays(df, accumulate_counts, np.add, (tree.prior.size,), np.int64)
    )
    model = AttentionModel(tree, begin_id, model_config)
    # Shard sizes grow geometrically, because tasks that start from random weights diverge quickly.
    hash_bucket = pmod(xxhash64("ids"), 4 ** (schedule.lots - 1))
    for round_index, (_, shard) in enumerate(
        product(range(schedule.epochs), range(schedule.lots))
    ):
        shard_df = df.filter(hash_bucket.between(4**shard // 4, 4**shard - 1))
        model = _train_and_average(
            shard_df, model, schedule.step_size / math.sqrt(round_index + 1)
        )
    return model


def iter_minibatch_slices(n_windows: int) -> Iterator[slice]:
    """Yield strided minibatch slices that cover each window once. Consecutive minibatches read adjacent memory."""
    minibatch_size = min(max(n_windows // _MIN_STEPS, 1), _WINDOWS_PER_STEP)
    n_steps, remainder = divmod(n_windows, minibatch_size)
    if remainder:
        yield slice(remainder)
    for step in range(n_steps):
        yield slice(remainder + step, None, n_steps)


def score_with_attention(df: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace each row's packed ``ids`` with their count, ``n_subwords``, and their log10 probability, ``score``."""
    shared_model = Shared(df.sparkSession, model)
    passthrough_df = df.drop("ids", "n_subwords", "score")
    passthrough_columns = passthrough_df.columns
    vocabulary_size = model.tree.n_ids

    def score_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = _unpack_ids(batch, vocabulary_size)
        scores = shared_model.value.log_probabilities(ids, offsets) / math.log(10)
        return {name: batch[name] for name in passthrough_columns} | {
            "n_subwords": np.diff(offsets),
            "score": scores,
        }

    schema = passthrough_df.selectExpr(
        "*", "0L AS n_subwords", "0D AS score"
    ).schema.toDDL()
    return map_slices(df, score_batch, schema, by="ids")


def _unpack_ids(
    batch: pa.RecordBatch, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_bytes_and_offsets(batch["ids"])
    ids = data.view(id_type(vocabulary_size))
    return ids, byte_offsets // ids.itemsize


def _train_and_average(
    df: DataFrame, model: AttentionModel, step_size: float
) -> AttentionModel:
    shared_model = Shared(df.sparkSession, model)
    vocabulary_size = model.tree.n_ids

    def train_partition(totals: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        local_model = shared_model.value.with_weights(shared_model.value.weights)
        optimiser = Adagrad(local_model, step_size)
        n_steps = 0
        for batch in batches:
            ids, offsets = _unpack_ids(batch, vocabulary_size)
            text_indices, starts = local_model.window_starts(offsets)
            for minibatch in iter_minibatch_slices(len(text_indices)):
                optimiser.step(
                    local_model.windows(
                        ids, offsets, text_indices[minibatch], starts[minibatch]
                    )
                )
                n_steps += 1
        totals[:-1], totals[-1] = (
            np.rint(
                (local_model.weights - shared_model.value.weights) / _FIXED_POINT_UNIT
            ).astype(int)
            * n_steps,
            n_steps,
        )

    totals = aggregate_arrays(
        df, train_partition, np.add, (len(model.weights) + 1,), np.int64
    )
    return model.with_weights(
        model.weights + totals[:-1] * (_FIXED_POINT_UNIT / max(totals[-1], 1))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return a materialised table of each ``word`` and its ``count``. The empty word represents the end token."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        chunks = [
            TokenizedTexts(batch["text"][row_slice]).strings()
            for row_slice in slice_ranges(batch["text"])
        ]
        words, counts = (
            pa.chunked_array([*chunks, pa.repeat(b"", len(batch))])
            .value_counts()
            .flatten()
        )
        return {"word": words, "count": counts}

    # Words are already nearly distinct within each task, so repartition first to skip the map-side aggregation.
    partial_counts = map_batches(
        texts, lambda batches: map(count_batch, batches), "word binary, count bigint"
    ).repartition("word")
    return materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def _common_word_predicate(word_counts: DataFrame, max_common_words: int) -> Column:
    """Return a predicate that selects at most ``max_common_words`` of the most frequent short words."""
    is_short = length("word") <= _MAX_COMMON_WORD_BYTES
    count_bits = length(F.bin("count"))
    min_bits, cumulative_words = 65, 0
    for bits, n_words in sorted(
        word_counts.filter(is_short).groupBy(count_bits).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) <= max_common_words:
            min_bits = bits
    return is_short & (count_bits >= min_bits)


def _encode_subwords(words: pa.Array, tokenizer: SentencePieceProcessor) -> pa.Array:
    """Encode each word as packed subword ids."""
    id_lists = pa.array(
        tokenizer.encode(words.to_numpy(zero_copy_only=False).tolist(), num_threads=1),
        pa.list_(pa.int32()),
    )
    return binary_array(
        id_lists.values.to_numpy().astype(id_type(len(tokenizer))),
        id_lists.offsets.to_numpy(),
    )


def _encode(
    batch: pa.RecordBatch,
    tokenizer: SentencePieceProcessor,
    common_words: pa.RecordBatch,
) -> Iterator[dict]:
    """Encode each text as subword ids, sum the log counts of its common words and collect its rare words."""
    row_slices = list(slice_ranges(batch["text"]))
    tokenized = [
        (tokens.strings(), tokens.bounds)
        for tokens in (
            TokenizedTexts(batch["text"][row_slice]) for row_slice in row_slices
        )
    ]
    # Look up the whole batch in one call, because each call rebuilds the hash table of common words.
    batch_indices = pc.index_in(
        pa.chunked_array([words for words, _ in tokenized]),
        value_set=common_words["word"],
    ).combine_chunks()
    log_counts = np.append(np.log10(common_words["count"].to_numpy() + 1), 0)
    for row_slice, (words, offsets) in zip(row_slices, tokenized):
        indices = batch_indices[: len(words)]
        batch_indices = batch_indices[len(words) :]
        is_rare = indices.is_null()
        rare_words = words.filter(is_rare)
        rare_offsets = np.flatnonzero(is_rare).searchsorted(offsets)
        encoded_words = pc.replace_with_mask(
            common_words["ids"].take(indices),
            is_rare,
            _encode_subwords(rare_words, tokenizer),
        )
        ids, word_offsets = _unpack_ids(
            pa.record_batch({"ids": encoded_words}), len(tokenizer)
        )
        id_offsets = word_offsets[offsets]
        yield {
            "doc_id": batch["doc_id"][row_slice],
            "held_out": batch["held_out"][row_slice],
            "n_words": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "common_logs": np.bincount(
                offsets_to_row_indices(offsets),
                log_counts[indices.fill_null(-1).to_numpy()],
                len(offsets) - 1,
            ),
            "rare_words": list_array(rare_words, rare_offsets),
            "ids": binary_array(
                np.insert(ids, id_offsets[1:], tokenizer.eos_id()),
                id_offsets + np.arange(len(offsets)),
            ),
        }
