"""Language identification using sparse multinomial logistic regression.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Weights are
trained by follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad
Click Prediction", 2013). Temperature scaling on a holdout set converts the scores to calibrated
probabilities (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from logkiln.llm.arrays import SLICE_BYTES, Characters, iter_slices
from logkiln.llm.frames import sanitize_utf8, count_features, deterministic_uniform
from logkiln.runtime import written_out

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 3

_FEATURE_BITS = 18
FEATURES = 2**_FEATURE_BITS

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW = 2 * SLICE_BYTES
_CALIBRATION_PERIOD = 5
_TEMPERATURES = np.geomspace(0.01, 100, 401)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size and optimiser hyperparameters.

    ``sample_rows`` caps the texts used for training and calibration, with equal quotas by language.
    """

    sample_rows: int = 4000
    epochs: int = 2
    learning_rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.1


class _SparseVectors(NamedTuple):
    """Sparse text vectors in coordinate (COO) format, sorted by text index."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def _window_counts(
    code_points: np.ndarray, text_keys: np.ndarray, start: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``text_key | feature`` keys and counts of n-grams starting in a window."""
    window = slice(start, start + _WINDOW + LONGEST_NGRAM - 1)
    code_points = code_points[window]
    text_keys = text_keys[window]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * _ODD_MULTIPLIER
        hashes ^= hashes >> 15
        features = (hashes * _ODD_MULTIPLIER) >> (32 - _FEATURE_BITS)
        is_valid = text_keys[offset:] == text_keys[: len(hashes)]
        is_valid[_WINDOW:] = False
        keys.append((text_keys[offset:] | features)[is_valid])
    return np.unique(np.concatenate(keys), return_counts=True)


def _ngram_counts(texts: pa.Array) -> _SparseVectors:
    code_points, offsets = Characters.of(texts)
    # A slice has few enough texts to pack the text index and feature into 32 bits for fast sorting.
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    keys, counts = _window_counts(code_points, text_keys, 0)
    for start in range(_WINDOW, len(code_points), _WINDOW):
        window_keys, window_counts = _window_counts(code_points, text_keys, start)
        keys, inverse = np.unique(np.append(keys, window_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, window_counts))
    keys = keys.astype(np.intp)
    return _SparseVectors(keys >> _FEATURE_BITS, keys & (FEATURES - 1), counts)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    text, feature, counts = _ngram_counts(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[feature]
    return _SparseVectors(
        text, feature, values / np.sqrt(np.bincount(text, values**2))[text]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per language and one column per active feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, batch: pa.Array) -> np.ndarray:
        feature_to_column = np.full(FEATURES, -1)
        feature_to_column[self.features] = np.arange(len(self.features))
        logits = []
        for texts in iter_slices(batch):
            vectors = _tf_idf(texts, self.idf)
            column = feature_to_column[vectors.feature]
            is_active = column >= 0
            text, column, value = (
                vectors.text[is_active],
                column[is_active],
                vectors.value[is_active],
            )
            scores = [
                np.bincount(text, value * row[column], len(texts))
                for row in self.weights
            ]
            logits.append(np.column_stack(scores))
        return np.concatenate(logits, dtype=np.float64)

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely ``language`` and its probability as ``score``."""
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))

        @arrow_udf("struct<language: string, score: double>")
        def predict_language(batch: pa.Array) -> pa.Array:
            probabilities = _softmax(self.logits(batch) / self.temperature)
            has_letter = pc.match_substring_regex(batch, r"\pL").fill_null(False)
            top_language = pa.array(self.languages).take(probabilities.argmax(axis=1))
            language = pc.if_else(has_letter, top_language, UNDETERMINED)
            score = pc.if_else(has_letter, probabilities.max(axis=1), 0.0)
            return pa.StructArray.from_arrays([language, score], ["language", "score"])

        return predict_language(sanitize_utf8(text))


def _inverse_document_frequencies(docs: DataFrame, documents: int) -> np.ndarray:
    counts = count_features(docs, lambda texts: _ngram_counts(texts).feature, FEATURES)
    return (1 + np.log((1 + documents) / (1 + counts))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, class_sizes: dict[str, int], rows: int
) -> DataFrame:
    """Sample up to ``rows`` distinct texts, with ``label``, a ``draw`` hash and ``set_aside``.

    ``set_aside`` flags the calibration holdout. Languages with very few texts have no holdout.
    """
    label = array_position(lit(list(class_sizes)), col("lang")).cast("int") - 1
    class_size = lit(list(map(float, class_sizes.values())))[col("label")]
    uniform = deterministic_uniform(lit("language sample"), col("doc_id"), col("text"))
    is_holdout = (col("draw") % _CALIBRATION_PERIOD == 0) & (
        class_size > 2 * _CALIBRATION_PERIOD
    )
    return (
        labelled.withColumn("label", label)
        .filter(uniform * class_size < rows / len(class_sizes))
        .select("label", sanitize_utf8(), xxhash64("text").alias("draw"))
        .distinct()
        .orderBy("draw", "label")
        .limit(rows)
        .withColumn("set_aside", is_holdout)
    )


class _FtrlState:
    """FTRL-Proximal optimiser state, from which the weights are computed in closed form."""

    def __init__(self, num_classes: int, config: TrainingConfig) -> None:
        self._training = config
        self._pull = np.zeros((FEATURES, num_classes), np.float32)
        self._squares = np.zeros((FEATURES, num_classes), np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights, exactly zero where accumulated gradients are within the L1 penalty."""
        config, z = self._training, self._pull[features]
        inverse_rate = (
            config.smoothing + np.sqrt(self._squares[features])
        ) / config.learning_rate
        return (np.clip(z, -config.l1, config.l1) - z) / (inverse_rate + config.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        old_sum_sq = self._squares[features]
        self._squares[features] = new_sum_sq = old_sum_sq + gradient**2
        sigma = (
            np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)
        ) / self._training.learning_rate
        self._pull[features] += gradient - sigma * weights

    def active_features(self) -> np.ndarray:
        return np.flatnonzero((np.abs(self._pull) > self._training.l1).any(axis=1))


def _fit_weights(
    examples: DataFrame, num_classes: int, idf: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier and return the active features and their weights.

    The optimiser is sequential, so a single task processes the bounded sample in pseudorandom order.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = _FtrlState(num_classes, config)
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for texts in iter_slices(batch["text"]):
                text, features, values = _tf_idf(texts, idf)
                boundaries = np.searchsorted(text, np.arange(1, len(texts)))
                for vector in zip(
                    np.split(features, boundaries), np.split(values, boundaries)
                ):
                    optimizer.learn(*vector, next(labels))
        active = optimizer.active_features()
        weights = pa.array(list(optimizer.weights(active)), pa.list_(pa.float32()))
        yield pa.record_batch({"feature": active, "weights": weights})

    epochs = examples.withColumn("epoch", explode(lit(list(range(config.epochs)))))
    ordered = epochs.coalesce(1).sortWithinPartitions(
        "epoch", xxhash64("epoch", "draw"), "label"
    )
    fitted = ordered.mapInArrow(
        train_partition, "feature long, weights array<float>"
    ).toArrow()
    weights = pc.list_flatten(fitted["weights"]).to_numpy().reshape(-1, num_classes)
    return fitted["feature"].to_numpy(), np.ascontiguousarray(weights.T)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to 0.
    """
    num_rows, num_classes = logits.shape
    targets = (1 + num_rows * np.eye(num_classes)[labels]) / (num_rows + num_classes)
    shifted_logits = logits - logits.max(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = shifted_logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    @arrow_udf("array<double>")
    def compute_logits(batch: pa.Array) -> pa.Array:
        return pa.array(list(model.logits(batch)), pa.list_(pa.float64()))

    scored = examples.select("label", compute_logits("text").alias("logits")).toArrow()
    if not scored.num_rows:
        return model
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(scored.num_rows, -1)
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and non-empty text.

    Document frequencies are computed over all such rows. Weights are fitted on a deduplicated
    sample capped by ``config``, about a fifth of which is held out for temperature scaling.
    ``doc_id`` only seeds the sample. If no rows qualify, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    class_sizes = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not class_sizes:
        return LanguageModel(
            (), np.ones(FEATURES), np.empty(0, np.int64), np.empty((0, 0))
        )

    idf = _inverse_document_frequencies(labelled, sum(class_sizes.values()))
    sample = written_out(_stratified_sample(labelled, class_sizes, config.sample_rows))
    is_holdout = col("set_aside")
    features, weights = _fit_weights(
        sample.filter(~is_holdout), len(class_sizes), idf, config
    )
    return _calibrate(
        LanguageModel(tuple(class_sizes), idf, features, weights),
        sample.filter(is_holdout),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, language, score)`` for every row, predicted from its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. Rows are scored independently, so null ids
    and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    predicted = docs.select("doc_id", model.predict(col("text")).alias("prediction"))
    return predicted.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Filter to rows for which ``identify`` detects a language scoring at least ``min_score``."""
    prediction = model.predict(col("text"))
    return docs.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
