"""Toxicity scoring with a factorization machine over hashed terms.

Based on Rendle, "Factorization Machines" (ICDM 2010). Each term has a weight and a latent vector,
and each pair of terms in a text adds the dot product of their vectors to the log-odds. This lets
the model learn that a word is harmless alone but abusive alongside the mention of a group.

A term is a lowercased word or one of its stems. A term that repeats in a text yields one extra
term. Features are binary regardless of text length, so an insult is not diluted in a long document.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.llm.batches import (
    CHUNK_BYTES,
    flatten_bytes,
    group_values_by_row,
    apply_text_udf,
    ranges,
    is_run_start,
)
from blotter.llm.hashing import hash_to_bucket, sliding_uint64, find_words, hash_words
from blotter.llm.training import TrainingSample, draw_sample, prior_logit, sigmoid

THRESHOLD = 0.5

_HASH_BITS = 22
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_WORD_SEPARATOR_PATTERN = re.compile(rb"[^0-9a-z\x80-\xff]|\Z")

# Stems are formed by stripping suffixes of these byte lengths, subject to a minimum stem length.
_SUFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_STEM_LENGTH = 4

# A term is selected if it is among the most frequent (these may matter only in interactions), or
# if its likelihood-ratio statistic against the label reaches this threshold (p < 0.005).
_N_COMMON_TERMS = 128
_MIN_EVIDENCE = 8.0

_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATES = {"bias": 0.05, "weights": 0.1, "factors": 0.01}

# Lower bound on the random per-text keep probability for dropout. Without dropout, co-occurring
# insults would split one weight between them, and none would be enough to flag a text alone.
_MIN_KEEP_PROBABILITY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine. Row i of `weights` and `factors` is for hash `terms[i]`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic.

        Null or empty text is scored using only the bias.
        """
        return apply_text_udf(self._score_batch, text, "double")

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        rows, hashes = _extract_terms(texts)
        term_ids = (
            pc.index_in(pa.array(hashes), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        rows, term_ids = rows[term_ids >= 0], term_ids[term_ids >= 0]

        def sum_per_text(term_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, term_values[term_ids], len(texts))

        # Sum of pairwise products = (square of the sum - sum of squares) / 2.
        linear = self.weights - (self.factors**2).sum(axis=1) / 2
        quadratic = sum(sum_per_text(factor) ** 2 for factor in self.factors.T) / 2
        return pa.array(sigmoid(self.bias + sum_per_text(linear) + quadratic))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rank: int = 8,
    max_terms: int = 4096,
    max_documents: int = 20_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Fit a factorization machine to `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    The training sample is capped by `max_documents` and `max_bytes`. See `draw_sample` for how
    null, duplicate and conflicting labels are handled. With no labels, nothing is classified as
    toxic. A `rank` of 0 gives a purely additive model.
    """
    sample = draw_sample(
        docs, labels.select("doc_id", "toxic"), _terms_column, max_documents, max_bytes
    )
    return _fit(sample, rank, max_terms)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Scores depend only on `text`."""
    return docs.filter(model.score(col("text")) < threshold)


def _iter_lowercase_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lowercased `flatten_bytes` output in chunks split at word boundaries.

    This avoids having to process a long text all at once.
    """
    (data, offsets), start = flatten_bytes(pc.utf8_lower(texts)), 0
    while start < len(data):
        stop = _WORD_SEPARATOR_PATTERN.search(data, start + CHUNK_BYTES).start()
        yield data[start:stop], np.clip(offsets, start, stop) - start
        start = stop


def _hash_words_and_stems(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, including duplicates."""
    in_word = _IS_WORD_BYTE[data]
    # These UTF-8 lead bytes start Latin-1 symbols and Unicode general punctuation and symbols.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    rows, starts, lengths = find_words(in_word, offsets)
    blocks = sliding_uint64(data)
    terms = [(rows, hash_words(blocks, starts, lengths))]
    for suffix_length in _SUFFIX_LENGTHS:
        stemmable = np.flatnonzero(lengths - suffix_length >= _MIN_STEM_LENGTH)
        # Invert stem hashes so a harmless word does not collide with an identically spelled stem.
        stem_hashes = ~hash_words(
            blocks, starts[stemmable], lengths[stemmable] - suffix_length
        )
        terms.append((rows[stemmable], stem_hashes))
    rows, hashes = map(np.concatenate, zip(*terms))
    return rows, hash_to_bucket(hashes, _HASH_BITS)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct term. The hash's low bit flags a repeat."""
    pairs = np.zeros(0, np.int64)
    for chunk in _iter_lowercase_chunks(texts):
        rows, hashes = _hash_words_and_stems(*chunk)
        pairs = np.sort(np.concatenate([pairs, rows << _HASH_BITS | hashes]) & ~1)
        pairs |= ~is_run_start(pairs)
        pairs = pairs[is_run_start(pairs)]
    return pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1


def _terms_column(text: Column) -> Column:
    return apply_text_udf(_terms_to_arrow, text, "array<int>")


def _terms_to_arrow(texts: pa.Array) -> pa.Array:
    rows, terms = _extract_terms(texts)
    return group_values_by_row(rows, terms.astype(np.int32), len(texts))


def _select_terms(sample: TrainingSample, max_terms: int) -> np.ndarray:
    def count_docs_per_term(label: int) -> np.ndarray:
        counts = np.zeros(1 << _HASH_BITS, np.int32)
        for terms in sample.features.filter(sample.labels == label):
            counts[terms.values.to_numpy()] += 1
        return counts

    clean_counts = count_docs_per_term(0)
    toxic_counts = count_docs_per_term(1)
    candidates = np.flatnonzero(clean_counts + toxic_counts >= 2)
    class_sizes = np.bincount(sample.labels, minlength=2)[:, None]
    doc_freqs = np.stack([clean_counts[candidates], toxic_counts[candidates]])
    g_statistic = np.zeros(len(candidates))
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = observed.sum(axis=0) * class_sizes / len(sample.labels)
        ratio = np.maximum(observed, 1) / np.maximum(expected, 1e-9)
        g_statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    g_statistic[np.argsort(-doc_freqs.sum(axis=0), kind="stable")[:_N_COMMON_TERMS]] = (
        np.inf
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_terms]
    return np.sort(candidates[top_indices[g_statistic[top_indices] >= _MIN_EVIDENCE]])


def _fit(sample: TrainingSample, rank: int, max_terms: int) -> ToxicityModel:
    """Minimise the regularised log loss with Adam and dropout on random mini-batches."""
    n_rows = len(sample.labels)
    if not n_rows:
        return ToxicityModel(
            np.zeros(0, np.int64), -np.inf, np.zeros(0), np.zeros((0, rank))
        )
    terms = _select_terms(sample, max_terms)
    hash_to_id = np.full(1 << _HASH_BITS, -1, np.int32)
    hash_to_id[terms] = np.arange(len(terms))
    encoded_rows = (hash_to_id[row.values.to_numpy()] for row in sample.features)
    term_ids = [row[row >= 0] for row in encoded_rows]
    lengths = np.array([len(row) for row in term_ids])
    starts, term_ids = np.cumsum(lengths) - lengths, np.concatenate(term_ids)

    rng = np.random.default_rng(0)
    params = {
        "bias": np.array([prior_logit(sample)], np.float32),
        "weights": np.zeros(len(terms), np.float32),
        "factors": rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32),
    }
    first_moments = {name: np.zeros_like(values) for name, values in params.items()}
    second_moments = {name: np.zeros_like(values) for name, values in params.items()}
    batches = rng.choice(n_rows, (_STEPS, _BATCH_SIZE), p=sample.weights / n_rows)
    for step, rows in enumerate(batches, start=1):
        features = np.zeros((len(rows), len(terms)), np.float32)
        batch_indices = np.repeat(np.arange(len(rows)), lengths[rows])
        keep_probs = rng.uniform(_MIN_KEEP_PROBABILITY, 1, len(rows))
        keep_mask = rng.random(len(batch_indices)) < keep_probs[batch_indices]
        features[batch_indices, term_ids[ranges(starts[rows], lengths[rows])]] = (
            keep_mask
        )
        lr_scale = (1 - step / _STEPS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in _compute_gradients(
            features, sample.labels[rows], n_rows, **params
        ).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            direction = first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            params[name] -= _LEARNING_RATES[name] * lr_scale * direction
    bias, weights, factors = (values.astype(np.float64) for values in params.values())
    return ToxicityModel(terms, float(bias[0]), weights, factors)


def _compute_gradients(
    features: np.ndarray,
    labels: np.ndarray,
    n_rows: int,
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute gradients of the mean batch loss, with L1 (weights) and L2 (factors) penalties."""
    factor_sums = features @ factors
    linear = weights - (factors**2).sum(axis=1) / 2
    logits = bias + features @ linear + (factor_sums**2).sum(axis=1) / 2
    errors = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    weight_grads = errors @ features
    factor_grads = (
        features.T @ (errors[:, None] * factor_sums) - weight_grads[:, None] * factors
    )
    return {
        "bias": errors.sum(keepdims=True),
        "weights": weight_grads + 0.3 * np.sign(weights) / n_rows,
        "factors": factor_grads + 10 * factors / n_rows,
    }
