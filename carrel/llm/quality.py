"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

Each line is described by surface features, such as its fractions of uppercase letters, symbols and repeated
words, plus the features of the previous and next lines. Forward-backward gives each line's probability of
being good, and a document's quality score is the mean of these probabilities, weighted by line length.

Only documents have labels, so each training line inherits its document's label. The sampled documents are
concatenated in random order, which gives the CRF transitions between good and bad text to learn from.
"""

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, octet_length, replace

from carrel.llm.frames import make_text_udf, with_struct_fields
from carrel.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    distinct,
    segment_ids,
    segment_sums,
)
from carrel.llm.kernels.batches import from_list_array, to_list_array
from carrel.llm.kernels.chain_crf import fit_crf, forward_backward
from carrel.llm.kernels.words import split_words
from carrel.llm.labelled import sample_features

# Byte classes: lowercase or non-ASCII, uppercase, digit, whitespace, sentence end, inner punctuation, other symbol.
_BYTE_CLASS_PATTERN = re.compile(
    rb"""([a-z\x80-\xff])|([A-Z])|(\d)|(\s)|([.?])|([,;:'"()-])|(.)"""
)
_BYTE_CLASS_TABLE = bytes(
    _BYTE_CLASS_PATTERN.match(bytes([value])).lastindex - 1 for value in range(256)
)
_NUM_BYTE_CLASSES = max(_BYTE_CLASS_TABLE) + 1
_NUM_LINE_FEATURES = 2 * _NUM_BYTE_CLASSES + 10

_MAX_CHAIN_LINES = 64

# Prior log-odds that a line is good.
_PRIOR_LOG_ODDS = 2.0


class QualityModel(NamedTuple):
    """CRF parameters: feature ``weights`` for the previous, current and next line, and adjacent-label ``coupling``."""

    weights: np.ndarray
    coupling: float


class LineFeatures(NamedTuple):
    """Feature vectors (``shapes``), byte ``lengths`` and per-text ``offsets`` of the non-blank lines."""

    shapes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    l2: float = 0.01,
    max_rows: int = 10_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF on at most ``max_rows`` documents with a ``label`` (1: good), and at most ``max_lines`` lines.

    See ``sample_features`` for how rows are sampled. With no labelled rows, all lines are presumed good.
    """

    def extract_flat_features(texts: list[bytes]) -> dict[str, object]:
        lines = extract_line_features(texts)
        return {
            "shapes": to_list_array(
                lines.shapes.ravel(), lines.offsets * _NUM_LINE_FEATURES
            )
        }

    features_col = make_text_udf(extract_flat_features, "shapes array<float>")("text")[
        "shapes"
    ]
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    sample = sample_features(docs, labels, features_col, n_lines, max_rows, max_lines)
    values, offsets = from_list_array(sample.features)
    line_features = values.reshape(-1, _NUM_LINE_FEATURES).astype(float)
    text_ids = segment_ids(offsets // _NUM_LINE_FEATURES)
    features = np.hstack(
        [_shift_within_text(line_features, text_ids, shift) for shift in (-1, 0, 1)]
    )

    prior = np.zeros(3 * _NUM_LINE_FEATURES + 1)
    prior[_NUM_LINE_FEATURES] = _PRIOR_LOG_ODDS
    chain_offsets = np.append(
        np.arange(0, len(text_ids), _MAX_CHAIN_LINES), len(text_ids)
    )
    params = fit_crf(features, sample.labels[text_ids], chain_offsets, prior, l2)
    return QualityModel(params[:-1].reshape(3, _NUM_LINE_FEATURES), float(params[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores``, each non-blank line's probability of being good, and their weighted mean, ``score``.

    Texts are never truncated. A null or blank ``text`` has no lines and scores 0. Scores depend only
    on the text, so identical texts get identical scores.
    """
    return with_struct_fields(docs, _quality_column(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, without adding columns."""
    return docs.filter(_quality_column(model)["score"] >= min_score)


def _quality_column(model: QualityModel) -> Column:
    def score_batch(texts: list[bytes]) -> dict[str, object]:
        features, lengths, offsets = extract_line_features(texts)
        text_ids = segment_ids(offsets)
        emissions = sum(
            _shift_within_text(
                (features * model.weights[1 + shift]).sum(axis=1), text_ids, shift
            )
            for shift in (-1, 0, 1)
        )
        line_scores = forward_backward(emissions, offsets, model.coupling).marginals
        doc_scores = segment_sums(line_scores * lengths, offsets) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        return {
            "line_scores": to_list_array(line_scores, offsets),
            "score": doc_scores.clip(0, 1),
        }

    return make_text_udf(score_batch, "line_scores array<double>, score double")("text")


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Compute each line's features. The first is a constant 1; the rest are fractions or on a similar scale."""
    words = split_words(texts)
    newline_positions = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_offsets = distinct(np.searchsorted(words.starts, newline_positions))
    line_ids = segment_ids(line_offsets)
    n_words = np.diff(line_offsets)
    starts = words.starts[line_offsets[:-1]]
    ends = words.ends[line_offsets[1:] - 1]
    lengths = ends - starts

    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(byte_classes)
    )
    bin_ids = (
        np.repeat(np.arange(len(segment_lengths)) * _NUM_BYTE_CLASSES, segment_lengths)
        + byte_classes
    )
    byte_fractions = (
        np.bincount(
            bin_ids, minlength=len(segment_lengths) * _NUM_BYTE_CLASSES
        ).reshape(-1, _NUM_BYTE_CLASSES)[1::2]
        / lengths[:, None]
    )

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_mask, line_offsets) / n_words

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        return word_fraction(
            ~mark_run_starts(
                np.sort(
                    line_ids.view(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
                )
            )
        )

    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    prev_hashes = np.where(mark_run_starts(line_ids), 0, np.roll(hashes, 1))
    adjacent_dup_fraction = word_fraction(hashes == prev_hashes)
    bigram_dup_fraction = duplicate_fraction(prev_hashes * GOLDEN_GAMMA + hashes)
    features = [
        np.ones(len(lengths)),
        byte_fractions,
        np.sqrt(byte_fractions),
        np.log(lengths) / 8,
        1 / n_words,
        np.log(lengths / n_words) / 3,
        word_fraction(word_lengths <= 3),
        word_fraction(word_lengths >= 20),
        adjacent_dup_fraction,
        np.sqrt(adjacent_dup_fraction),
        duplicate_fraction(hashes),
        bigram_dup_fraction,
    ]
    return LineFeatures(
        np.column_stack(features).astype(np.float32),
        lengths,
        np.searchsorted(line_offsets, words.offsets),
    )


def _shift_within_text(
    values: np.ndarray, text_ids: np.ndarray, shift: int
) -> np.ndarray:
    """Return, for each line, the values ``shift`` lines ahead in the same text, zero-padded at text boundaries."""
    shifted = np.roll(values, -shift, axis=0)
    if shift:
        shifted[np.roll(mark_run_starts(text_ids), min(-shift, 0))] = 0
    return shifted
