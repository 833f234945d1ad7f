"""Toxicity severity scoring, using ordinal regression on the rates of predictive words and word prefixes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    xxhash64,
)

from hearthmap.llm.arrays import (
    lengths_to_offsets,
    list_array,
    mix64,
    offsets_to_row_indices,
    find_run_starts,
)
from hearthmap.llm.documents import (
    sample_by_hash,
    repartition_small_corpus,
    text_or_empty,
)
from hearthmap.llm.ordinal import CooMatrix, exceedance_probabilities, fit_ordinal
from hearthmap.llm.tasks import map_slices, slice_ranges
from hearthmap.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from hearthmap.sources.scratch import materialise

# Word prefixes of these byte lengths are also features, so that the model generalises to inflected forms.
_PREFIX_LENGTHS = range(4, 8)

# A feature hash is packed into the high bits of an integer, leaving these low bits for the row index within a slice.
_ROW_BITS = 20
_LOOKUP_BITS = 20

# A feature's value is its count per _RATE_SCALE_WORDS words, capped at _MAX_RATE. The word count is smoothed so that a
# single word cannot get a short text flagged as toxic.
_RATE_SCALE_WORDS = 600
_MAX_RATE = 6
_SMOOTHING_WORDS = 300

_SEVERITY_SCHEMA = "expected_severity double, grade int, grade_probabilities array<double>, toxic_probability double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits: sample up to ``max_examples`` labelled documents and select the top ``max_features``."""

    max_examples: int = 30_000
    max_features: int = 1024
    penalty: float = 1.0


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per feature hash, shared by all ``thresholds`` between ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        exceedance = exceedance_probabilities(
            _compute_feature_rates(texts, self.features).times(self.weights),
            self.thresholds,
        )
        grade_probs = exceedance[:, :-1] - exceedance[:, 1:]
        columns = {
            "expected_severity": grade_probs @ self.grades,
            "grade": self.grades[(exceedance[:, 1:] > 0.5).sum(axis=1)].astype(
                np.int32
            ),
            "grade_probabilities": list_array(
                grade_probs.ravel(), np.arange(len(texts) + 1) * len(self.grades)
            ),
            "toxic_probability": grade_probs[:, self.grades > 0].sum(axis=1),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``labels`` (``doc_id``, ``grade``), where grade 0 is clean and higher grades are more severe.

    Labels with nulls or no matching document are ignored. Labels are deduplicated by id and by text, keeping the
    highest grade. With no labels, the model predicts every document as clean.
    """
    features, rates, grades = _build_training_set(docs, labels, config)
    return _fit_model(features, rates, grades, config)


def fit_severity_from_binary_labels(
    docs: DataFrame,
    labels: DataFrame,
    levels: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model to binary ``labels`` (``doc_id``, ``toxic``).

    An initial fit identifies the toxic words. Toxic documents are then binned into grades 1 to ``levels`` by quantile
    of toxic-word density. Grades above 0 therefore measure density rather than human-rated severity.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("grade")
    )
    features, rates, grades = _build_training_set(docs, binary_labels, config)
    if 0 < grades.sum() < len(grades):
        density = rates.times(fit_ordinal(rates, grades, config.penalty)[0])[grades > 0]
        grades[grades > 0] = 1 + np.quantile(
            density, np.arange(1, levels) / levels
        ).searchsorted(density)
    return _fit_model(features, rates, grades, config)


def predict_severity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Predict ``expected_severity``, the median ``grade`` and ``grade_probabilities`` for each ``doc_id``.

    ``toxic_probability`` is the probability of any grade above 0, and ``toxic`` is true if it exceeds
    ``max_probability``. A text with no words scores the same as any text with none of the model's features.
    """
    predictions = repartition_small_corpus(docs).select(
        col("doc_id").cast("bigint"), inline(array(_severity_column(model)))
    )
    return predictions.withColumn("toxic", col("toxic_probability") > max_probability)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return the documents that ``predict_severity`` does not flag as toxic."""
    return repartition_small_corpus(docs).filter(
        _severity_column(model)["toxic_probability"] <= max_probability
    )


def _severity_column(model: SeverityModel) -> Column:
    @arrow_udf(_SEVERITY_SCHEMA)
    def assess_severity(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.assess(texts[span]) for span in slice_ranges(texts)]
        )

    return assess_severity(text_or_empty())


def _fit_model(
    features: np.ndarray, rates: CooMatrix, grades: np.ndarray, config: TrainingConfig
) -> SeverityModel:
    unique_grades, grade_indices = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(rates, grade_indices, config.penalty)
    nonzero = weights != 0
    return SeverityModel(
        features[nonzero],
        weights[nonzero],
        thresholds,
        unique_grades if len(unique_grades) else np.zeros(1, int),
    )


def _build_training_set(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, CooMatrix, np.ndarray]:
    """Return the selected features, their rates per example, and the grades. No text is collected to the driver."""
    labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    labels = materialise(
        labels.groupBy("doc_id").agg(F.max("grade").alias("grade")), "labels"
    )
    sample = sample_by_hash(labels, config.max_examples, "doc_id")
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = materialise(
        examples.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
    )
    if examples.count() > config.max_examples:
        examples = materialise(
            sample_by_hash(examples, config.max_examples, "text"), "examples"
        )
    features = _select_top_features(examples, config.max_features)

    def vectorise_batch(batch: pa.RecordBatch) -> dict:
        rates = _compute_feature_rates(batch["text"], features)
        offsets = rates.rows.searchsorted(np.arange(len(batch) + 1))
        columns = list_array(rates.columns, offsets)
        values = list_array(rates.values, offsets)
        return {
            "order": batch["order"],
            "grade": batch["grade"],
            "columns": columns,
            "values": values,
        }

    schema = "`order` bigint, grade int, columns array<int>, `values` array<float>"
    table = (
        map_slices(
            examples.withColumn("order", xxhash64("text")), vectorise_batch, schema
        )
        .toArrow()
        .sort_by("order")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = offsets_to_row_indices(
        lengths_to_offsets(columns.value_lengths().to_numpy())
    )
    rates = CooMatrix(
        rows,
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(features)),
    )
    return features, rates, table["grade"].to_numpy().astype(int)


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most overrepresented in toxic examples, by likelihood-ratio test."""
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("grade") > 0)).first()
    if n_toxic in (0, n_examples):
        return np.empty(0, np.int64)

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        hashes, rows = _extract_feature_hashes(
            TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
        )
        pairs = np.sort(hashes << _ROW_BITS | rows)
        pairs = pairs[find_run_starts(pairs)]
        starts = find_run_starts(pairs >> _ROW_BITS)
        offsets = np.append(starts, len(pairs))
        toxic_cumsum = lengths_to_offsets(
            (batch["grade"].to_numpy() > 0)[pairs & (1 << _ROW_BITS) - 1]
        )
        return {
            "feature": pairs[starts] >> _ROW_BITS,
            "n": np.diff(offsets),
            "toxic": np.diff(toxic_cumsum[offsets]),
        }

    base_rate = n_toxic / n_examples
    n = col("n")
    toxic = col("toxic")
    clean = col("n") - col("toxic")
    log_likelihood_ratio = toxic * log(toxic / n / base_rate) + coalesce(
        clean * log(clean / n / (1 - base_rate)), lit(0)
    )
    top_features = (
        map_slices(examples, count_doc_frequencies, "feature bigint, n int, toxic int")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter((toxic > 1) & (toxic > n * base_rate))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _extract_feature_hashes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and word prefix, and the row index of the text containing each."""
    prefixes = words.heads()
    word_rows = offsets_to_row_indices(words.bounds)
    hashes, rows = [words.hashes()], [word_rows]
    for prefix_length in _PREFIX_LENGTHS:
        long_words = np.flatnonzero(words.lengths >= prefix_length)
        hashes.append(
            mix64(prefixes[long_words] << 64 - 8 * prefix_length | prefix_length)
        )
        rows.append(word_rows[long_words])
    return (np.concatenate(hashes) >> _ROW_BITS + 1).view(np.int64), np.concatenate(
        rows
    )


def _compute_feature_rates(texts: pa.Array, features: np.ndarray) -> CooMatrix:
    """Return a sparse matrix of the rate of each feature in each text. ``features`` must be sorted."""
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    hashes, hash_rows = _extract_feature_hashes(words)
    lookup_mask = (1 << _LOOKUP_BITS) - 1
    is_candidate = np.zeros(lookup_mask + 1, bool)
    is_candidate[features & lookup_mask] = True
    candidates = np.flatnonzero(is_candidate[hashes & lookup_mask])
    feature_indices = np.minimum(
        features.searchsorted(hashes[candidates]), len(features) - 1
    )
    flat_indices = (hash_rows[candidates] * len(features) + feature_indices)[
        features[feature_indices] == hashes[candidates]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    values = np.minimum(
        counts * _RATE_SCALE_WORDS / (words.counts[rows] + _SMOOTHING_WORDS), _MAX_RATE
    )
    return CooMatrix(rows, columns, values, (len(texts), len(features)))
