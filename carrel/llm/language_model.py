"""Document scoring with a hidden Markov language model (HMM), trained on the full corpus with Baum-Welch.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are identified
by 64-bit hashes. The most frequent tokens each have their own emission symbol. All others share one symbol,
whose probability is split in proportion to their corpus counts, with some mass reserved for unknown tokens.
This keeps the HMM parameters small enough to broadcast, while the counts stay in a distributed table.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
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
)

from carrel.llm.frames import (
    broadcast_model,
    sum_over_partitions,
    make_text_udf,
    with_struct_fields,
)
from carrel.llm.kernels.arrays import lengths_to_offsets, concat_ranges, segment_sums
from carrel.llm.kernels.batches import (
    CHUNK_BYTES,
    iter_row_chunks,
    iter_text_chunks,
    to_list_array,
)
from carrel.llm.kernels.hidden_markov import HiddenMarkov
from carrel.llm.kernels.words import split_words
from carrel.scratch import temporary_tables, write_scratch_with_metrics, write_scratch

# Additive smoothing constant, applied to every known token and to one extra entry for unknown tokens.
PSEUDO_COUNT = 0.5

# Training splits texts into segments of this many tokens and uses all of them. Scoring never splits a text.
_SEGMENT_TOKENS = 128

# Tokens below this count carry too little information about the states to get their own symbol.
_MIN_SYMBOL_COUNT = 3

# Expected counts are summed in fixed point at this resolution, so the result is independent of summation order.
_COUNT_RESOLUTION = 1 / 4096


class Vocabulary(NamedTuple):
    """The most frequent tokens sorted by hash, with their counts and symbols.

    The last entry represents all out-of-vocabulary (OOV) tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 for OOV tokens."""
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        indices = np.searchsorted(self.tokens[:-1], unique_tokens)
        return np.where(
            (self.tokens[indices] == unique_tokens) & (indices < len(self.tokens) - 1),
            indices,
            -1,
        )[inverse]


class LanguageModel(NamedTuple):
    """A trained HMM with its vocabulary and token counts.

    ``rare_counts`` has ``token`` and ``count`` for the tokens that do not fit in ``vocabulary``.
    ``symbol_mass`` is the sum of the counts and pseudo-counts of each symbol's tokens.
    """

    states: HiddenMarkov
    vocabulary: Vocabulary
    symbol_mass: np.ndarray
    train_tokens: int
    rare_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    symbols: int = 1 << 15,
    cached_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count the tokens in ``text``, then run ``iterations`` Baum-Welch passes over the full corpus.

    The HMM has at most ``symbols`` emission symbols. Counts for up to ``cached_tokens`` tokens are
    broadcast; the rest are joined at scoring time. Null texts are treated as empty, and duplicate rows are
    counted. If the input is empty, every token is unknown and has probability 1.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
    counts, metrics = write_scratch_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count("*"),
    )
    min_cached_count = _find_count_threshold(counts, cached_tokens)
    vocabulary = _build_vocabulary(
        counts.filter(col("count") >= min_cached_count).toArrow(), min(symbols, 1 << 16)
    )
    symbol_mass = np.bincount(vocabulary.symbols, vocabulary.counts + PSEUDO_COUNT)
    symbol_mass[-1] = (
        metrics["tokens"]
        + PSEUDO_COUNT * (metrics["distinct"] + 1)
        - symbol_mass[:-1].sum()
    )

    encode_udf = make_text_udf(
        partial(_encode, vocabulary=broadcast_model(docs, vocabulary)), "symbols binary"
    )
    hmm = _initialize_hmm(states, symbol_mass / symbol_mass.sum())
    with temporary_tables(docs.sparkSession):
        encoded = write_scratch(
            texts.select(encode_udf("text")["symbols"].alias("symbols"))
        )
        for _ in range(iterations):
            hmm = _smoothed_m_step(_compute_expected_counts(encoded, hmm), symbol_mass)
    return LanguageModel(
        hmm,
        vocabulary,
        symbol_mass,
        metrics["tokens"],
        counts.filter(col("count") < min_cached_count),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full ``text`` for each row.

    ``score`` comes from the HMM, and ``base_score`` from a smoothed unigram baseline. Null and empty texts
    contain only the end token. Rows are scored independently, even if their id is null or duplicated.
    Other columns are ignored, and empty input gives an empty result.
    """
    tables = broadcast_model(docs, (model.states, model.vocabulary, model.symbol_mass))
    score_udf = make_text_udf(
        partial(_score, tables=tables),
        "n_tokens bigint, n_known bigint, base_score double, score double, unlisted array<bigint>",
        4 * CHUNK_BYTES,
    )
    scored = with_struct_fields(docs.select("doc_id", "text"), score_udf("text")).drop(
        "text"
    )
    scored = write_scratch(scored.withColumn("row", monotonically_increasing_id()))

    # OOV tokens were scored as unknown. Correct the scores for those that appear in rare_counts.
    corrections = (
        scored.select("row", explode("unlisted").alias("token"))
        .join(model.rare_counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("gain"),
        )
    )
    return scored.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(found, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes and per-text offsets. The end token is 0."""
    words = split_words(texts, fold_case=True)
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], 0
    ), lengths_to_offsets(words.counts + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_chunks = (_tokenize(texts)[0] for _, texts in iter_row_chunks(batches))
    while buffered_chunks := list(islice(token_chunks, 16)):
        yield pa.record_batch(
            list(np.unique(np.concatenate(buffered_chunks), return_counts=True)),
            ["token", "count"],
        )


def _find_count_threshold(counts: DataFrame, max_tokens: int) -> int:
    """Return the smallest power of two such that at most ``max_tokens`` tokens have a count at or above it."""
    cumulative_tokens = 0
    for bit_length, num_tokens in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        cumulative_tokens += num_tokens
        if cumulative_tokens > max_tokens:
            return 1 << bit_length
    return 1


def _build_vocabulary(frequent_tokens: pa.Table, max_symbols: int) -> Vocabulary:
    frequent_tokens = frequent_tokens.sort_by("token")
    tokens, counts = (
        np.append(np.asarray(frequent_tokens[name]), 0) for name in ("token", "count")
    )
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    shared_symbol = min(max_symbols - 1, np.count_nonzero(counts >= _MIN_SYMBOL_COUNT))
    return Vocabulary(tokens, counts, np.minimum(rank, shared_symbol).astype(np.uint16))


def _encode(texts: list[bytes], vocabulary: Broadcast) -> dict[str, object]:
    tokens, offsets = _tokenize(texts)
    symbols = vocabulary.value.symbols[vocabulary.value.entries(tokens)]
    return {
        "symbols": [sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])]
    }


def _initialize_hmm(states: int, frequencies: np.ndarray) -> HiddenMarkov:
    """Create an HMM with strong self-transitions, and emissions randomly perturbed to break symmetry between states."""
    noise = np.random.default_rng(0).lognormal(size=(states, len(frequencies)))
    return HiddenMarkov(
        np.ones(states), np.eye(states) + 0.02 / states, frequencies * noise
    ).normalized()


def _compute_expected_counts(encoded: DataFrame, hmm: HiddenMarkov) -> HiddenMarkov:
    broadcast_hmm = broadcast_model(encoded, hmm)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for batch in batches:
            for _, sequences in iter_text_chunks(batch["symbols"], CHUNK_BYTES // 2):
                offsets = lengths_to_offsets(
                    [len(sequence) // 2 for sequence in sequences]
                )
                num_segments = -(-np.diff(offsets) // _SEGMENT_TOKENS)
                starts = np.repeat(
                    offsets[:-1], num_segments
                ) + _SEGMENT_TOKENS * concat_ranges(
                    np.zeros_like(num_segments), num_segments
                )
                symbols = np.frombuffer(b"".join(sequences), np.uint16)
                counts = broadcast_hmm.value.expected_counts(
                    symbols, starts, np.diff(starts, append=offsets[-1])
                )
                totals += np.rint(
                    np.concatenate(counts, axis=None) / _COUNT_RESOLUTION
                ).astype(np.int64)

    param_offsets = lengths_to_offsets([param.size for param in hmm])
    totals = np.split(
        sum_over_partitions(encoded, param_offsets[-1], accumulate_counts)
        * _COUNT_RESOLUTION,
        param_offsets[1:-1],
    )
    broadcast_hmm.destroy()
    return hmm._make(counts.reshape(param.shape) for counts, param in zip(totals, hmm))


def _smoothed_m_step(counts: HiddenMarkov, symbol_mass: np.ndarray) -> HiddenMarkov:
    """Run the Baum-Welch M-step with smoothing.

    Each symbol's mass is split across states by expected count, plus one pseudo-count spread by state occupancy.
    """
    occupancy = counts.emission.sum(axis=1, keepdims=True) + 1
    smoothed_counts = counts.emission + occupancy / occupancy.sum()
    emission = symbol_mass * smoothed_counts / smoothed_counts.sum(axis=0)
    return HiddenMarkov(
        counts.start + PSEUDO_COUNT, counts.transition + PSEUDO_COUNT, emission
    ).normalized()


def _score(texts: list[bytes], tables: Broadcast) -> dict[str, object]:
    hmm, vocabulary, symbol_mass = tables.value
    tokens, offsets = _tokenize(texts)
    indices = vocabulary.entries(tokens)
    symbols = vocabulary.symbols[indices]
    in_vocabulary = indices >= 0
    log_count_sums = segment_sums(
        np.log10(vocabulary.counts + PSEUDO_COUNT)[indices], offsets
    )
    n_tokens = np.diff(offsets)
    n_known = segment_sums(in_vocabulary, offsets, np.int64)
    return {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": log_count_sums - n_tokens * np.log10(symbol_mass.sum()),
        "score": hmm.log10_likelihoods(symbols, offsets)
        + log_count_sums
        - segment_sums(np.log10(symbol_mass)[symbols], offsets),
        "unlisted": to_list_array(
            tokens[~in_vocabulary], lengths_to_offsets(n_tokens - n_known)
        ),
    }
