"""Exact substring deduplication by super-k-mer partitioning: remove passages found in an earlier document.

A window's minimiser is the smallest of its short n-grams under a corpus-wide ordering. Identical windows
share a minimiser, and adjacent windows usually do. Each run of windows with the same minimiser is therefore
shuffled to that minimiser's bucket as a single compressed string, so each word is shuffled about three
times instead of once per window. Sorting within the bucket finds exact duplicates; hashes are used only
for partitioning. See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).

Three measures limit bucket skew, even when a passage appears in a third of all documents. Frequent n-grams
sort last in the ordering. Each task shuffles a frequent string only once and resolves later copies map-side.
A window that contains only very frequent n-grams gets its own bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
)

from carrel.llm.frames import (
    row_key,
    broadcast_model,
    make_text_udf,
    temp_column_name,
    with_struct_fields,
)
from carrel.llm.gram_order import NgramOrder, get_frequency_levels, build_ngram_order
from carrel.llm.kernels.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from carrel.llm.kernels.batches import (
    CHUNK_BYTES,
    byte_lengths,
    slice_by_size,
    from_list_array,
    iter_row_chunks,
    rebatch_by_key,
)
from carrel.llm.kernels.words import TokenizedTexts, split_words
from carrel.operators.joins import ROW_BYTES, lookup
from carrel.scratch import write_scratch_with_metrics

MINIMISER_WORDS = 4

# Minimisers at or above this frequency level (more than 4**7 occurrences) are too frequent to be bucket keys.
CROWDED_LEVEL = 8

# Size limit of each task's cache of frequent strings. An evicted string is simply shuffled again.
_MEMORY_BYTES = 16 << 20

# Size of the compression dictionary and of its training sample. These affect only the shuffle size.
_DICTIONARY_BYTES = 4 << 10
_DICTIONARY_TEXTS = 2000
_DICTIONARY_TEXT_CHARS = 1000

# ``recurs`` lists the distances, in words, to later occurrences of the same run in the same text.
_SPAN_COLUMNS = ["doc_id", "text_hash", "recurs", "start", "n_words"]
_SPAN_SCHEMA = "doc_id bigint, text_hash int, recurs array<int>, start int, n_words int"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, separated by ASCII whitespace. Windows are matched
    against the original input, before any removal. Replaces ``text``, preserving whitespace outside
    the removed spans, and adds ``n_words`` (before removal) and ``n_removed``.

    Null, empty and short texts are unchanged, and texts are never truncated. Repeats within a
    document are kept. Rows that share an id are not deduplicated against each other. Rows with a
    null id are unchanged and do not affect other rows. An empty input gives an empty result.
    """
    joined_df, result_name = _with_dedup_result(docs, window)
    return with_struct_fields(joined_df, col(result_name)).drop(result_name)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows whose words are all removed."""
    joined_df, result_name = _with_dedup_result(docs, window)
    result = col(result_name)
    remaining_df = joined_df.filter(
        (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    )
    return remaining_df.withColumn("text", result["text"]).drop(result_name)


def _with_dedup_result(docs: DataFrame, window: int) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct of deduplicated ``text``, ``n_words`` and ``n_removed``, and its column name."""
    key_name = temp_column_name()
    result_name = temp_column_name()
    spans, metrics = write_scratch_with_metrics(
        find_repeated_spans(docs, window)
        .groupBy(struct("doc_id", "text_hash").alias(key_name))
        .agg(flatten(collect_set(array("start", "n_words"))).alias(result_name)),
        size=coalesce(F.sum(3 * ROW_BYTES + 4 * F.size(result_name)), lit(0)),
    )
    joined_df = lookup(
        docs.withColumn(key_name, row_key()), spans, key_name, max_bytes=metrics["size"]
    ).drop(key_name)
    # Mark the UDF non-deterministic so that Spark does not evaluate it again for a filter on its result.
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    ).asNondeterministic()
    return (
        joined_df.withColumn(
            result_name, remove_spans_udf("text", result_name, isnull("text"))
        ),
        result_name,
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the spans to remove, which may overlap: ``doc_id``, ``text_hash``, ``start`` (0-based word), ``n_words``."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = (
        docs.filter(isnotnull("doc_id"))
        .select(row_key().alias("row"), "text")
        .select("row.*", "text")
    )
    order = broadcast_model(
        docs, build_ngram_order(texts, min(MINIMISER_WORDS, window), fold_case=False)
    )
    dictionary = _build_compression_dictionary(texts)
    pack_runs = partial(
        _pack_runs,
        window=window,
        order=order,
        dictionary=dictionary,
        crowded_level=CROWDED_LEVEL,
    )
    return (
        texts.mapInArrow(pack_runs, f"{_SPAN_SCHEMA}, bucket bigint, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_in_buckets, window=window, dictionary=dictionary),
            _SPAN_SCHEMA,
        )
        .withColumn(
            "shift", expr("explode(array_prepend(coalesce(recurs, array()), 0))")
        )
        .selectExpr("doc_id", "text_hash", "start + shift AS start", "n_words")
    )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary so that strings of a few hundred bytes compress well. It is empty for a tiny corpus."""
    prefixes_df = texts.select(
        substring("text", 1, _DICTIONARY_TEXT_CHARS).cast("binary")
    ).dropna()
    try:
        samples = [bytes(row[0]) for row in prefixes_df.take(_DICTIONARY_TEXTS)]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _assign_window_buckets(
    words: TokenizedTexts, window: int, order: NgramOrder, crowded_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text window offsets, each window's bucket, and whether its minimiser is frequent."""
    keys = order.shuffled_keys(words)
    grams_per_window = window - order.length + 1
    window_counts = np.maximum(words.counts - window + 1, 0)
    first_grams = concat_ranges(words.gram_offsets(order.length)[:-1], window_counts)

    minima, width = keys, 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    buckets = minima[first_grams]

    levels = get_frequency_levels(buckets)
    hot_windows = np.flatnonzero(levels >= crowded_level)
    prefix_sums = np.cumsum(np.insert(keys, 0, 0))
    buckets[hot_windows] = (
        prefix_sums[first_grams[hot_windows] + grams_per_window]
        - prefix_sums[first_grams[hot_windows]]
    )
    return lengths_to_offsets(window_counts), buckets.view(np.int64), levels > 0


def _pack_runs(
    batches: Iterator[pa.RecordBatch],
    window: int,
    order: Broadcast,
    dictionary: bytes,
    crowded_level: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing a bucket. Known duplicate runs are merged and have a null ``packed``."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level=1, dict_data=zstd_dict, write_dict_id=False
    ).compress
    min_doc_id_cache: dict[bytes, int] = {}
    for rows, texts in iter_row_chunks(batches):
        words = split_words(texts)
        window_offsets, buckets, is_frequent = _assign_window_buckets(
            words, window, order.value, crowded_level
        )
        text_ids = segment_ids(window_offsets)
        doc_ids = rows["doc_id"].to_numpy()[text_ids]
        starts = np.arange(len(text_ids)) - window_offsets[text_ids]
        runs = run_offsets(mark_run_starts(text_ids, buckets))
        first_word = words.offsets[text_ids[runs[:-1]]] + starts[runs[:-1]]
        bounds = zip(
            words.starts[first_word].tolist(),
            words.ends[first_word + np.diff(runs) + window - 2].tolist(),
        )
        strings = [words.data[begin:end] for begin, end in bounds]

        text_ids = text_ids[runs[:-1]]
        is_frequent = is_frequent[runs[:-1]]
        is_duplicate = _mark_seen_earlier(
            strings, doc_ids[runs[:-1]], is_frequent, min_doc_id_cache
        )
        is_recurrence, distances = _find_recurrences(
            strings, text_ids, runs, np.flatnonzero(is_frequent & ~is_duplicate)
        )
        merged_offsets = run_offsets(
            mark_run_starts(text_ids, is_duplicate) | ~is_duplicate
        )
        emitted_runs, end_runs = (
            merged_offsets[:-1][~is_recurrence[merged_offsets[:-1]]],
            merged_offsets[1:][~is_recurrence[merged_offsets[:-1]]],
        )
        first_window = runs[emitted_runs]
        packed = [
            None if is_duplicate[run] else compress(strings[run])
            for run in emitted_runs.tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first_window],
                "text_hash": rows["text_hash"].take(text_ids[emitted_runs]),
                "recurs": pa.array(
                    map(distances.get, emitted_runs.tolist()), pa.list_(pa.int32())
                ),
                "start": starts[first_window].astype(np.int32),
                "n_words": (runs[end_runs] - first_window + window - 1).astype(
                    np.int32
                ),
                "bucket": np.where(
                    is_duplicate[emitted_runs],
                    doc_ids[first_window],
                    buckets[first_window],
                ),
                "packed": pa.array(packed, pa.binary()),
            }
        )


def _find_recurrences(
    strings: list[bytes],
    text: np.ndarray,
    positions: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, dict[int, list[int]]]:
    """Flag candidate runs that repeat within their text, and map each first occurrence to its repeats' distances."""
    is_recurrence = np.zeros(len(strings), bool)
    distances = {}
    first_runs = {}
    for run, text_id in zip(candidates.tolist(), text[candidates].tolist()):
        first_run = first_runs.setdefault((text_id, strings[run]), run)
        if first_run != run:
            is_recurrence[run] = True
            distances.setdefault(first_run, []).append(
                int(positions[run] - positions[first_run])
            )
    return is_recurrence, distances


def _mark_seen_earlier(
    strings: list[bytes],
    doc_ids: np.ndarray,
    is_frequent: np.ndarray,
    min_doc_id_cache: dict[bytes, int],
) -> np.ndarray:
    """Flag the frequent strings that this task has already seen with a smaller ``doc_id``, and cache the others."""
    if sum(map(len, min_doc_id_cache)) > _MEMORY_BYTES:
        min_doc_id_cache.clear()
    seen = np.zeros(len(strings), bool)
    for run, doc_id in zip(
        np.flatnonzero(is_frequent).tolist(), doc_ids[is_frequent].tolist()
    ):
        min_doc_id_cache[strings[run]] = min_doc_id = min(
            min_doc_id_cache.get(strings[run], doc_id), doc_id
        )
        seen[run] = min_doc_id < doc_id
    return seen


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in runs sorted by bucket. Single-document buckets are not decompressed."""
    decompress = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.select(_SPAN_COLUMNS).filter(batch["packed"].is_null())
        sizes = byte_lengths(batch["packed"])
        packed_rows = np.flatnonzero(sizes)
        bucket_offsets = run_offsets(
            mark_run_starts(batch["bucket"].to_numpy()[packed_rows])
        )
        doc_ids = batch["doc_id"].to_numpy()[packed_rows]
        is_multi_doc = np.minimum.reduceat(
            doc_ids, bucket_offsets[:-1]
        ) < np.maximum.reduceat(doc_ids, bucket_offsets[:-1])
        starts = bucket_offsets[:-1][is_multi_doc]
        counts = np.diff(bucket_offsets)[is_multi_doc]
        for chunk in slice_by_size(
            segment_sums(sizes[packed_rows], bucket_offsets, np.int64)[is_multi_doc],
            CHUNK_BYTES // 4,
        ):
            runs = batch.take(packed_rows[concat_ranges(starts[chunk], counts[chunk])])
            yield _find_duplicate_windows(
                runs,
                split_words(list(map(decompress, runs["packed"].to_pylist()))),
                window,
            )


def _find_duplicate_windows(
    runs: pa.RecordBatch, words: TokenizedTexts, window: int
) -> pa.RecordBatch:
    """Return the spans of windows that also occur in a run with a smaller ``doc_id``."""
    window_counts = words.counts - window + 1
    run_ids = segment_ids(lengths_to_offsets(window_counts))
    first_word = concat_ranges(words.offsets[:-1], window_counts)
    ranks = _rank_windows(words.ids(), window)[first_word]
    doc_ids = runs["doc_id"].to_numpy()[run_ids]
    min_doc_ids = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)

    is_duplicate = doc_ids > min_doc_ids[ranks]
    span_offsets = run_offsets(mark_run_starts(run_ids, is_duplicate))
    is_duplicate_span = is_duplicate[span_offsets[:-1]]
    first_window = span_offsets[:-1][is_duplicate_span]
    lengths = np.diff(span_offsets)[is_duplicate_span]
    starts = (
        runs["start"].to_numpy()[run_ids[first_window]]
        + first_word[first_window]
        - words.offsets[run_ids[first_window]]
    )
    keys = runs.select(_SPAN_COLUMNS[:-2]).take(run_ids[first_window]).columns
    return pa.record_batch(
        [*keys, starts.astype(np.int32), (lengths + window - 1).astype(np.int32)],
        _SPAN_COLUMNS,
    )


def _rank_windows(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Rank the window at every position, so that two windows share a rank if and only if they are identical.

    Each sort ranks longer sequences by packing the ranks of as many shorter ones as fit into 63 bits.
    """
    ranks, width = word_ids.astype(np.int64), 1
    while width < window:
        bits = int(ranks.max() + 1).bit_length()
        next_width = min(window, width * (63 // bits))
        keys = np.zeros(len(ranks) - (next_width - width), np.int64)
        for shift in (*range(0, next_width - width, width), next_width - width):
            keys = keys << bits | ranks[shift : shift + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        width = next_width
    return ranks


def _remove_spans(
    texts: list[bytes], spans: pa.Array, is_null: pa.Array
) -> dict[str, object]:
    """Remove the words in ``spans``, given as flattened (start, length) pairs, and the whitespace after each word."""
    words = split_words(texts)
    span_values, offsets = from_list_array(spans)
    span_starts = words.offsets[segment_ids(offsets // 2)] + span_values[0::2]
    size = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(span_starts, minlength=size)
        - np.bincount(span_starts + span_values[1::2], minlength=size)
    )
    is_removed = coverage[:-1] > 0

    n_removed = segment_sums(is_removed, words.offsets, np.int64)
    for text_id in np.flatnonzero(n_removed).tolist():
        word_slice = slice(words.offsets[text_id], words.offsets[text_id + 1])
        transitions = (
            words.starts[word_slice][np.diff(is_removed[word_slice], prepend=False)]
            - words.text_starts[text_id]
        )
        bounds = [0, *transitions.tolist(), len(texts[text_id])]
        remaining_text = b"".join(
            texts[text_id][begin:end] for begin, end in zip(bounds[0::2], bounds[1::2])
        )
        texts[text_id] = (
            remaining_text.rstrip()
            if is_removed[word_slice.stop - 1]
            else remaining_text
        )
    deduplicated_texts = pa.array(texts, pa.binary(), mask=np.asarray(is_null)).view(
        pa.string()
    )
    return {"text": deduplicated_texts, "n_words": words.counts, "n_removed": n_removed}
