"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carrel.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables of the byte values that count as word bytes: all but ASCII whitespace, or letters, digits and non-ASCII.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value >= 128 for value in range(256))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Word i is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes``. Words are read in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        head_blocks = (
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(head_blocks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        word_indices = np.repeat(long_words, n_tail_blocks)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks - byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as small integers, which are equal if and only if the words are."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return (
            words_and_separators.take(np.arange(0, len(words_and_separators), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def gram_offsets(self, n: int) -> np.ndarray:
        """Return the offsets that group n-grams by text. A text with at least one but fewer than n words has one."""
        counts = self.counts
        return lengths_to_offsets(np.maximum(counts - n + 1, counts > 0))

    def fold_grams(
        self, values: np.ndarray, n: int, base: np.uint64 | int
    ) -> np.ndarray:
        """For each n-gram, evaluate the polynomial in ``base`` whose coefficients are the values of its words."""
        padded_starts = self.offsets + np.arange(len(self.offsets)) * n
        padded = np.zeros(padded_starts[-1] + n, values.dtype)
        padded[concat_ranges(padded_starts[:-1], self.counts)] = values
        acc = padded[:-n].copy()
        for shift in range(1, n):
            acc *= base
            acc += padded[shift : shift - n]
        return acc[concat_ranges(padded_starts[:-1], np.diff(self.gram_offsets(n)))]

    def gram_hashes(self, word_hashes: np.ndarray, n: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram."""
        return mix64(self.fold_grams(word_hashes, n, GOLDEN_GAMMA))


def split_words(
    texts: Sequence[bytes], word_bytes: bytes = NON_SPACE, fold_case: bool = False
) -> TokenizedTexts:
    """Tokenize UTF-8 texts into maximal runs of ``word_bytes``. If ``fold_case`` is set, lowercase A-Z first."""
    data = b"\n".join([b"", *texts, b" " * 8])
    data = data.lower() if fold_case else data
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )
