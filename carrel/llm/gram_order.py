"""A global ordering of the word n-grams in a corpus, rarest first.

Minimizers and prefix filters give exact results under any ordering that is consistent across tasks. A
good ordering only improves performance, by keeping boilerplate from becoming a join key. Approximate
counts are therefore sufficient: they cover all documents but use a fixed number of hashed counters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrel.llm.frames import sum_over_partitions
from carrel.llm.kernels.batches import iter_row_chunks
from carrel.llm.kernels.words import TokenizedTexts, split_words

_NUM_COUNTERS = 1 << 20
_LEVEL_BITS, _USAGE_BITS = 4, 8


class NgramOrder(NamedTuple):
    """Quantized n-gram and word frequencies for each hashed counter.

    A level 0 n-gram is indistinguishable from hash collision noise; a level n one exceeds that baseline
    by up to about 4**n occurrences. ``word_usage`` holds the base-2 logarithm of each word count.
    """

    length: int
    gram_levels: np.ndarray
    word_usage: np.ndarray

    def shuffled_keys(self, words: TokenizedTexts) -> np.ndarray:
        """Return a sort key per n-gram: by frequency level, then by hash so that adjacent keys are uncorrelated."""
        ngram_hashes = words.gram_hashes(words.hashes(), self.length)
        return _prepend_bits(
            self.gram_levels[_counter_index(ngram_hashes)], _LEVEL_BITS, ngram_hashes
        )

    def rarity_keys(self, words: TokenizedTexts) -> np.ndarray:
        """Return a sort key per n-gram: by frequency level, then by the rarity of its words."""
        word_hashes = words.hashes()
        ngram_hashes = words.gram_hashes(word_hashes, self.length)
        log_count_sums = words.fold_grams(
            self.word_usage[_counter_index(word_hashes)].astype(np.uint16),
            self.length,
            1,
        )
        secondary_keys = _prepend_bits(
            np.minimum(log_count_sums, (1 << _USAGE_BITS) - 1),
            _USAGE_BITS,
            ngram_hashes,
        )
        return _prepend_bits(
            self.gram_levels[_counter_index(ngram_hashes)], _LEVEL_BITS, secondary_keys
        )


def get_frequency_levels(keys: np.ndarray) -> np.ndarray:
    """Extract the frequency level from each n-gram sort key."""
    return keys >> np.uint64(64 - _LEVEL_BITS)


def build_ngram_order(docs: DataFrame, ngram_size: int, fold_case: bool) -> NgramOrder:
    """Build the ordering from the word and n-gram counts of ``text``. It takes 2 MiB regardless of corpus size."""

    def add_counts(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        ngram_counts, word_counts = counts.reshape(2, _NUM_COUNTERS)
        for _, texts in iter_row_chunks(batches):
            words = split_words(texts, fold_case=fold_case)
            word_hashes = words.hashes()
            np.add.at(
                ngram_counts,
                _counter_index(words.gram_hashes(word_hashes, ngram_size)),
                1,
            )
            np.add.at(word_counts, _counter_index(word_hashes), 1)

    ngram_counts, word_counts = sum_over_partitions(
        docs.select("text"), 2 * _NUM_COUNTERS, add_counts
    ).reshape(2, -1)
    q1, median, q3 = np.quantile(ngram_counts, [0.25, 0.5, 0.75])
    excess = np.maximum(ngram_counts - median - 3 * (q3 - q1) - 1, 0)
    levels = np.minimum(np.ceil(np.log2(1 + excess) / 2), (1 << _LEVEL_BITS) - 1)
    return NgramOrder(
        ngram_size, levels.astype(np.uint8), np.log2(1 + word_counts).astype(np.uint8)
    )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _prepend_bits(prefix: np.ndarray, num_bits: int, keys: np.ndarray) -> np.ndarray:
    return prefix.astype(np.uint64) << np.uint64(64 - num_bits) | keys >> np.uint64(
        num_bits
    )
