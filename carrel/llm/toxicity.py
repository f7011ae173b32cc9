"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each weight has its own learning rate, and an L1 penalty leaves most weights at exactly zero, so the broadcast
model is small and sparse (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from carrel.llm.frames import broadcast_model, make_text_udf, with_struct_fields
from carrel.llm.kernels.arrays import GOLDEN_GAMMA, sigmoid, mix64, segment_unique
from carrel.llm.kernels.batches import from_list_array, stack_list_array
from carrel.llm.kernels.words import ALPHANUMERIC, split_words
from carrel.llm.labelled import sample_features

# Word prefixes of these byte lengths are extra unigram features, so the model generalizes across inflections.
# Stem length varies by word, so all lengths are included and the L1 penalty selects the informative ones.
_STEM_BYTES = range(3, 9)

# Words are paired at these distances: 1 gives bigrams, the others skip-grams.
_SKIPGRAM_DISTANCES = (1, 2, 3)

_PSEUDO_COUNT = 8


class ToxicityModel(NamedTuple):
    """A sparse model: the non-zero ``weights`` and their indices (``features``) among ``2**hash_bits`` features."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray
    intercept: float


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. A weight's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.

    Training cycles through the examples for ``updates`` steps, and for at least one full epoch.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.1
    updates: int = 15_000


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    hash_bits: int = 22,
    ftrl: FtrlConfig = FtrlConfig(),
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents with a ``label`` (1: toxic), and at most ``max_bytes`` of text.

    See ``sample_features`` for how rows are sampled. With no labelled rows, every text scores 0.5.
    """

    def extract_feature_lists(texts: list[bytes]) -> dict[str, object]:
        return {"hashed": stack_list_array(extract_hashed_features(texts, hash_bits))}

    features_col = make_text_udf(extract_feature_lists, "hashed array<int>")("text")[
        "hashed"
    ]
    sample = sample_features(
        docs, labels, features_col, octet_length("text"), max_rows, max_bytes
    )
    weights = fit_ftrl(
        *from_list_array(sample.features), sample.labels, 1 << hash_bits, ftrl
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        hash_bits,
        nonzero_indices,
        weights[nonzero_indices],
        weights[-1] + sample.prior_correction,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic.

    Null texts and texts without words are scored by the intercept alone. Features are binary and are not
    normalized by text length. Scores depend only on the text, so identical texts get identical scores.
    """
    model_broadcast = broadcast_model(docs, model)

    def score_batch(texts: list[bytes]) -> dict[str, object]:
        hash_bits, features, weights, intercept = model_broadcast.value
        dense_weights = np.zeros(1 << hash_bits, np.float32)
        dense_weights[features] = weights
        margins = [
            dense_weights.take(indices).sum(dtype=float)
            for indices in extract_hashed_features(texts, hash_bits)
        ]
        return {"score": sigmoid(np.array(margins) + intercept)}

    return with_struct_fields(docs, make_text_udf(score_batch, "score double")("text"))


def extract_hashed_features(texts: list[bytes], hash_bits: int) -> list[np.ndarray]:
    """Return each text's distinct hashed features: lowercased words, their prefixes, bigrams and skip-grams."""
    words = split_words(
        [text.decode(errors="replace").lower().encode() for text in texts], ALPHANUMERIC
    )
    hashes = words.hashes()
    words_after = (
        np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes)) - 1
    )

    def hash_word_pairs(distance: int) -> np.ndarray:
        pair_hashes = mix64(
            hashes * GOLDEN_GAMMA + np.roll(hashes, -distance) + np.uint64(distance)
        )
        return np.where(words_after >= distance, pair_hashes, hashes)

    feature_groups = [
        hashes,
        *map(words.hashes, _STEM_BYTES),
        *map(hash_word_pairs, _SKIPGRAM_DISTANCES),
    ]
    features = np.column_stack(
        [
            (group >> np.uint64(64 - hash_bits)).astype(np.int32)
            for group in feature_groups
        ]
    )
    return segment_unique(features.ravel(), words.offsets * len(feature_groups))


def fit_ftrl(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Return the weights of ``num_features`` binary features, followed by the intercept, which has no L1 penalty."""
    feature_values = np.append(
        _compute_log_count_ratios(features, offsets, labels, num_features),
        np.float32(1),
    )
    z_accum = np.zeros(num_features + 1, np.float32)
    n_accum = np.zeros(num_features + 1, np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.append(z[:-1] - z[:-1].clip(-ftrl.l1, ftrl.l1), z[-1])
        return -thresholded_z / ((ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2)

    for example in np.resize(
        np.arange(len(labels)), max(ftrl.updates, len(labels)) if len(labels) else 0
    ).tolist():
        indices = np.append(
            features[offsets[example] : offsets[example + 1]], num_features
        )
        z, n, x = z_accum[indices], n_accum[indices], feature_values[indices]
        weights = compute_weights(z, n)
        gradient = float(sigmoid(float(weights @ x)) - labels[example]) * x
        n_accum[indices] = new_n = n + gradient**2
        z_accum[indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / ftrl.alpha * weights
        )
    return compute_weights(z_accum, n_accum) * feature_values


def _compute_log_count_ratios(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the two classes, used as its value in training.

    This keeps the weights of uninformative words near zero, which matters when labels are scarce (Wang and
    Manning, "Baselines and bigrams", 2012).
    """
    counts = np.zeros((2, num_features), np.float32)
    for label, indices in zip(labels, np.split(features, offsets[1:-1])):
        counts[label, indices] += 1
    counts *= (counts.sum() + 1) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.abs(np.log((counts[1] + _PSEUDO_COUNT) / (counts[0] + _PSEUDO_COUNT)))
