"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bit vector. An n-gram's vector is the XOR of its letter vectors, each
rotated by its position (binding). A text's profile is the sum of its n-gram vectors, with bits read as +1
and -1 (bundling), and a language's prototype is the sum of its texts' profiles. A text is assigned to the
prototype with the highest cosine similarity (Joshi et al., "Language geometry using random indexing", 2016).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from carrel.llm.frames import broadcast_model, make_text_udf, with_struct_fields
from carrel.llm.kernels.arrays import GOLDEN_GAMMA, mark_run_starts, mix64, run_offsets
from carrel.llm.kernels.batches import iter_row_chunks

UNDETERMINED = "und"

CHAR_NGRAM_SIZE = 3

# Normalized profiles are summed in fixed point at this resolution, so the result is independent of summation order.
_PROFILE_RESOLUTION = 2.0**-20


class LanguageProfiles(NamedTuple):
    """The trained languages in sorted order, with one L2-normalized row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 1024
) -> LanguageProfiles:
    """Train one prototype per ``lang`` from the full ``text`` of every row, weighting all texts equally.

    Rows with no language or no letters are skipped; duplicates are counted. ``dimensions`` must be a multiple
    of 64. To bound the data collected to the driver, more than ``max_languages`` languages raise ``ValueError``.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
            for rows, texts in iter_row_chunks([batch]):
                for language, profile in zip(
                    rows["lang"].to_pylist(), compute_text_profiles(texts, dimensions)
                ):
                    if profile is not None:
                        partial_sums[language] += (
                            profile / _PROFILE_RESOLUTION
                        ).astype(np.int64)
            if partial_sums:
                yield pa.record_batch(
                    {"lang": list(partial_sums), "profile": list(partial_sums.values())}
                )

    totals = (
        docs.select(col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(sum_profiles, "lang string, profile array<bigint>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(totals) > max_languages * dimensions:
        raise ValueError(f"The documents have more than {max_languages} languages")
    prototypes = np.asarray(totals["value"], float).reshape(-1, dimensions)
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        totals["lang"][::dimensions].to_pylist(), prototypes / np.maximum(norms, 1)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language closest to the full ``text``, and ``score``, its cosine similarity clipped at 0.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` has no languages.
    Ties go to the language that sorts first. Predictions depend only on the text, so equal texts get equal results.
    """
    broadcast_profiles = broadcast_model(docs, profiles)

    def predict(texts: list[bytes]) -> dict[str, object]:
        languages, prototypes = broadcast_profiles.value
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, profile in enumerate(
            compute_text_profiles(texts, prototypes.shape[1]) if languages else []
        ):
            if profile is not None:
                similarities = prototypes @ profile
                predictions[i], scores[i] = (
                    languages[similarities.argmax()],
                    similarities.max(),
                )
        return {"lang_pred": predictions, "score": scores.clip(0, 1)}

    return with_struct_fields(
        docs, make_text_udf(predict, "lang_pred string, score double")("text")
    )


def compute_text_profiles(
    texts: list[bytes], dimensions: int
) -> Iterator[np.ndarray | None]:
    """Yield the L2-normalized profile of each text, or None if it has no letters.

    Each n-gram is weighted by ``1 + floor(log2(count))``, so a repeated word cannot dominate the profile.
    """
    padded_texts = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    alphabet, code_point_to_id = _build_alphabet(code_points)
    is_letter = np.array([chr(code).isalpha() for code in alphabet])
    rotated_vectors = [
        np.roll(_build_letter_vectors(alphabet, dimensions), pos, axis=1)
        for pos in range(CHAR_NGRAM_SIZE)
    ]
    id_bits = len(alphabet).bit_length()
    letter_ids = code_point_to_id.astype(
        np.uint32 if id_bits * CHAR_NGRAM_SIZE <= 32 else np.uint64
    ).take(code_points)

    for encoded_text in np.split(
        letter_ids, np.cumsum(list(map(len, padded_texts)))[:-1]
    ):
        if not is_letter.take(encoded_text.astype(np.intp)).any():
            yield None
            continue
        num_ngrams = len(encoded_text) - CHAR_NGRAM_SIZE + 1
        ngrams = np.sort(
            sum(
                encoded_text[pos : pos + num_ngrams] << id_bits * pos
                for pos in range(CHAR_NGRAM_SIZE)
            )
        )
        offsets = run_offsets(mark_run_starts(ngrams))[int(ngrams[0] == 0) :]
        ngrams = np.repeat(
            ngrams[offsets[:-1]].astype(np.intp), np.frexp(np.diff(offsets))[1]
        )
        ngram_vectors = rotated_vectors[0].take(ngrams & (1 << id_bits) - 1, axis=0)
        for pos in range(1, CHAR_NGRAM_SIZE):
            ngram_vectors ^= rotated_vectors[pos].take(
                ngrams >> id_bits * pos & (1 << id_bits) - 1, axis=0
            )
        profile = len(ngram_vectors) - 2.0 * _count_set_bits(ngram_vectors)
        yield profile / max(np.linalg.norm(profile), 1)


def _build_alphabet(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet and a lookup table from code point to alphabet index.

    The alphabet is the space followed by the letters and marks in the input. All other code points map to 0.
    """
    distinct_codes = np.flatnonzero(np.bincount(code_points)).tolist()
    alphabet = np.array(
        [
            ord(" "),
            *(
                code
                for code in distinct_codes
                if unicodedata.category(chr(code))[0] in "LM"
            ),
        ]
    )
    code_point_to_id = np.zeros(distinct_codes[-1] + 1, np.int64)
    code_point_to_id[alphabet] = np.arange(len(alphabet))
    return alphabet, code_point_to_id


def _build_letter_vectors(alphabet: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bit vector per letter, packed into 64-bit lanes.

    Vectors are hashes of the code point, so they are identical across tasks.
    """
    num_lanes = dimensions // 64
    return mix64(
        (alphabet[:, None] * num_lanes + np.arange(num_lanes)).astype(np.uint64)
        * GOLDEN_GAMMA
    )


def _count_set_bits(vectors: np.ndarray) -> np.ndarray:
    """Count how many vectors have each bit set.

    Eight one-byte counters are summed per 64-bit addition, in chunks of 255 vectors to avoid overflow.
    """
    counts = np.zeros(64 * vectors.shape[1], np.int64)
    for start in range(0, len(vectors), 255):
        bits = np.unpackbits(vectors[start : start + 255].view(np.uint8), axis=1)
        counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
    return counts
