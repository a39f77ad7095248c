"""Score document quality with count-based heuristics and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word unigrams, word bigrams and character
trigrams. Margins are converted to probabilities by Platt scaling on held-out rows (Platt,
"Probabilistic outputs for support vector machines", 1999), so a fixed threshold keeps its meaning
when the model is retrained.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    group_values_by_row,
    apply_text_udf,
    is_run_start,
    make_struct_array,
)
from blotter.llm.hashing import (
    hash_to_bucket,
    combine_hashes,
    sliding_uint64,
    find_words,
    hash_words,
)
from blotter.llm.text_counts import COUNT_COLUMNS, IS_WORD_BYTE, compute_text_counts
from blotter.llm.training import TrainingSample, draw_sample, prior_logit, sigmoid

_HASH_BITS = 18
_CHAR_NGRAM_SIZE = 3
_NGRAMS_PER_CHUNK = 1 << 16

_EPOCHS = 8
_LEARNING_RATE = 2.0
_FOLDS = 3

_SparseRows = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket. Weights and bias include the calibration."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, buckets, values = _extract_features(texts)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[buckets] * values, len(texts))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit and calibrate a model on `labels`, which has `doc_id` and `quality` (1 is good).

    Trains on a sample capped at `max_documents` and `max_bytes`. See `draw_sample` for how null,
    duplicate and conflicting labels are handled. If either class is missing, the model predicts a
    constant probability, which is 0.5 when there are no labels.
    """
    sample = draw_sample(
        docs,
        labels.select("doc_id", "quality"),
        _features_column,
        max_documents,
        max_bytes,
    )
    return _fit(sample)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the `compute_text_counts` columns, `base_failed`, `kept` and `probability`.

    A text fails the base rules if it has too few words or too many of them in repeated phrases, so
    null and empty texts fail. Other texts are kept if they meet the probability threshold. Each row
    is scored only on its full text; null or duplicate ids and other columns have no effect.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return make_struct_array(
            **compute_text_counts(texts), probability=model.probabilities(texts)
        )

    fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    metrics = apply_text_udf(
        compute_metrics, col("text"), f"struct<{fields}, probability double>"
    )
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * col("n_words")
    )
    should_keep = ~base_failed & (col("probability") >= thresholds.min_probability)
    return (
        docs.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            should_keep.alias("kept"),
            "probability",
        )
    )


def _hash_ngrams(
    items: np.ndarray, offsets: np.ndarray, n: int
) -> Iterator[np.ndarray]:
    """Yield chunks of n-grams, each packed into one integer as its text index and hash bucket."""
    for start in range(0, len(items) - n + 1, _NGRAMS_PER_CHUNK):
        chunk = items[start : start + _NGRAMS_PER_CHUNK + n - 1].astype(np.uint64)
        sizes = np.diff(np.clip(offsets, start, start + len(chunk)))
        rows, count = np.repeat(np.arange(len(sizes)), sizes), len(chunk) - n + 1
        hashes = combine_hashes(*(chunk[shift : shift + count] for shift in range(n)))
        packed = rows[:count] << _HASH_BITS | hash_to_bucket(hashes, _HASH_BITS)
        yield packed[rows[:count] == rows[n - 1 :]]


def _extract_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    rows, starts, lengths = find_words(IS_WORD_BYTE[data], offsets)
    word_hashes = hash_words(sliding_uint64(data), starts, lengths)
    for n in (1, 2):
        yield from _hash_ngrams(word_hashes, np.searchsorted(starts, offsets), n)
    # Consecutive duplicate words also share bucket 0, to capture repetition regardless of the word.
    yield rows[~is_run_start(rows, word_hashes)] << _HASH_BITS
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    yield from _hash_ngrams(
        code_points,
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        _CHAR_NGRAM_SIZE,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (text index, bucket, square root of relative frequency)."""
    if len(texts) == 1:
        # A very long text gets its own batch. Count its n-grams incrementally to limit memory use.
        histogram = sum(
            np.bincount(chunk, minlength=1 << _HASH_BITS)
            for chunk in _extract_ngrams(texts)
        )
        ngrams = np.flatnonzero(histogram)
        counts = histogram[histogram > 0]
    else:
        ngrams, counts = np.unique(
            np.concatenate(list(_extract_ngrams(texts))), return_counts=True
        )
    rows, buckets = np.divmod(ngrams, 1 << _HASH_BITS)
    return rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _features_column(text: Column) -> Column:
    return apply_text_udf(
        _features_to_arrow, text, "struct<buckets array<int>, values array<float>>"
    )


def _features_to_arrow(texts: pa.Array) -> pa.Array:
    rows, buckets, values = _extract_features(texts)
    return make_struct_array(
        buckets=group_values_by_row(rows, buckets.astype(np.int32), len(texts)),
        values=group_values_by_row(rows, values.astype(np.float32), len(texts)),
    )


def _fit(sample: TrainingSample) -> QualityModel:
    """Train one model per fold, average their weights, and calibrate on out-of-fold margins."""
    if len(set(sample.labels)) < 2:
        return QualityModel(np.zeros(1 << _HASH_BITS, np.float32), prior_logit(sample))
    rows = [
        tuple(field.values.to_numpy() for field in row.values())
        for row in sample.features
    ]
    folds = np.arange(len(rows)) % _FOLDS
    margins = np.zeros(len(rows))
    mean_weights = np.zeros(1 << _HASH_BITS)
    for fold in range(_FOLDS):
        weights = _run_sgd(rows, sample.labels, np.flatnonzero(folds != fold))
        for row in np.flatnonzero(folds == fold):
            buckets, values = rows[row]
            margins[row] = weights[buckets] @ values
        mean_weights += weights / _FOLDS
    slope, bias = _calibrate(margins, sample)
    return QualityModel((slope * mean_weights).astype(np.float32), float(bias))


def _run_sgd(
    rows: _SparseRows, labels: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Minimize log loss by stochastic gradient descent, regularized by early stopping."""
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        for row in rng.permutation(train_indices):
            buckets, values = rows[row]
            active_weights = weights.take(buckets)
            error = float(sigmoid(active_weights @ values) - labels[row])
            weights.put(buckets, active_weights - learning_rate * error * values)
    return weights


def _calibrate(margins: np.ndarray, sample: TrainingSample) -> np.ndarray:
    """Fit the Platt scaling slope and bias using Newton's method with a capped step size."""
    n_negative, n_positive = np.bincount(sample.labels)
    targets = np.where(
        sample.labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(params @ inputs)
        gradient = inputs @ (sample.weights * (predicted - targets))
        hessian = (inputs * sample.weights * predicted * (1 - predicted)) @ inputs.T
        step = np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
        params -= step / max(1, 2 * np.abs(step).max())
    return params
