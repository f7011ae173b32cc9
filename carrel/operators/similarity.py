"""Fuzzy text join on trigram Jaccard similarity, using MinHash locality-sensitive hashing (LSH)."""

import random
from math import ceil, comb, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from carrel.operators.joins import lookup, selective_join, repartition_across_cluster
from carrel.scratch import write_scratch_with_metrics

# MinHash values are computed in blocks, and each band samples a different subset of one block's values.
# Reusing values saves most of the hashing; blocks keep the generated code small enough to compile.
BLOCK_SIZE = 20
BANDS_PER_BLOCK = 12

# Use the largest band size at which a pair at the threshold still collides with at least this probability.
MIN_BAND_AGREEMENT = 0.1
MAX_BAND_SIZE = 10

_BITMAP_WORDS = 2
_BYTES_PER_BUCKET = 56


def find_similar_texts(
    probes_df: DataFrame,
    texts_df: DataFrame,
    threshold: float,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return distinct pairs of ``probes_df.probe`` and ``texts_df.text`` with ``similarity`` of at least ``threshold``.

    Candidate pairs come from MinHash LSH and are then verified, so every similarity is exact. The number
    of bands bounds the false negative rate at ``miss_rate`` for pairs at the threshold; more similar
    pairs are missed far less often. Texts shorter than three characters never match.
    """
    bands, num_blocks = choose_bands(threshold, miss_rate)
    probes_df, metrics = write_scratch_with_metrics(
        _distinct_with_hash_key(probes_df, "probe"), count=count("*")
    )
    texts_df = _distinct_with_hash_key(texts_df, "text")
    bucket_bytes = metrics["count"] * num_blocks * len(bands) * _BYTES_PER_BUCKET
    probe_buckets_df = _build_lsh_buckets(probes_df, "probe", bands, num_blocks)
    text_buckets_df = _build_lsh_buckets(texts_df, "text", bands, num_blocks)
    # Each differing bitmap bit implies a trigram found in only one text, and the threshold limits how many of
    # those a pair can have. This prunes most false positives before the shuffle without dropping true matches.
    hamming_expr = " + ".join(
        f"bit_count(probe_bits_{word} ^ text_bits_{word})"
        for word in range(_BITMAP_WORDS)
    )
    candidates_df = (
        selective_join(text_buckets_df, probe_buckets_df, "bucket", bucket_bytes)
        .filter(
            expr(hamming_expr)
            <= F.ceil(
                expr("probe_size + text_size") * ((1 - threshold) / (1 + threshold))
            )
        )
        .select("probe_key", "text_key")
        .distinct()
    )

    trigrams_struct = f"struct({_trigrams_expr('probe')} AS probe_grams, {_trigrams_expr('text')} AS text_grams)"
    return (
        lookup(candidates_df.join(probes_df, "probe_key", "left"), texts_df, "text_key")
        .selectExpr("probe", "text", f"inline(array({trigrams_struct}))")
        .selectExpr(
            "*",
            "explode(array(size(array_intersect(probe_grams, text_grams)))) AS shared",
        )
        .selectExpr(
            "probe",
            "text",
            "shared / (size(probe_grams) + size(text_grams) - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def choose_bands(threshold: float, miss_rate: float) -> tuple[list[list[int]], int]:
    """Return one block's bands, as lists of MinHash indices, and the number of blocks needed to meet ``miss_rate``."""
    if not MIN_BAND_AGREEMENT <= threshold <= 1:
        raise ValueError(
            f"The threshold must be from {MIN_BAND_AGREEMENT} to 1, not {threshold}"
        )
    band_size = max(
        size
        for size in range(1, MAX_BAND_SIZE + 1)
        if threshold**size >= MIN_BAND_AGREEMENT
    )
    # Probability that no band in a block collides, summed over the number of MinHash values the pair shares.
    block_miss_rate = sum(
        comb(BLOCK_SIZE, num_matches)
        * threshold**num_matches
        * (1 - threshold) ** (BLOCK_SIZE - num_matches)
        * (1 - comb(num_matches, band_size) / comb(BLOCK_SIZE, band_size))
        ** BANDS_PER_BLOCK
        for num_matches in range(BLOCK_SIZE + 1)
    )
    rng = random.Random(0)
    bands = [rng.sample(range(BLOCK_SIZE), band_size) for _ in range(BANDS_PER_BLOCK)]
    return bands, ceil(log(miss_rate, block_miss_rate)) if block_miss_rate else 1


def _distinct_with_hash_key(df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(column)
        .distinct()
        .selectExpr(column, f"xxhash64({column}) AS {column}_key")
    )


def _trigrams_expr(column: str) -> str:
    return f"array_distinct(regexp_extract_all({column}, '(?s)(?=(...))'))"


def _build_lsh_buckets(
    df: DataFrame, column: str, bands: list[list[int]], num_blocks: int
) -> DataFrame:
    """Return one ``bucket`` per text and band, with the text's trigram count and trigram bitmap.

    Texts are repartitioned by key first, so the MinHash aggregation needs no further shuffle.
    """
    key_col = f"{column}_key"
    minhashes_sql = ", ".join(
        f"min(xxhash64(salted ^ {seed}))" for seed in range(BLOCK_SIZE)
    )
    bands_sql = ", ".join(f"array({', '.join(map(str, band))})" for band in bands)
    band_values_sql = ", ".join(
        f"minima[band[{index}]]" for index in range(len(bands[0]))
    )
    prefilter_aggs = {f"{column}_size": "count(*)"}
    for word in range(_BITMAP_WORDS):
        in_word_expr = f"bigint(pmod(gram >> 6, {_BITMAP_WORDS}) = {word})"
        prefilter_aggs[f"{column}_bits_{word}"] = (
            f"bit_or({in_word_expr} << int(gram & 63))"
        )
    return (
        repartition_across_cluster(df, key_col)
        .selectExpr(key_col, f"explode({_trigrams_expr(column)}) AS trigram")
        .selectExpr(key_col, "xxhash64(trigram) AS gram")
        .selectExpr("*", f"explode(sequence(1, {num_blocks})) AS block")
        .selectExpr("*", "xxhash64(gram, block) AS salted")
        .groupBy(key_col, "block")
        .agg(
            expr(f"array({minhashes_sql}) AS minima"),
            *(expr(sql).alias(name) for name, sql in prefilter_aggs.items()),
        )
        .selectExpr("*", f"explode(array({bands_sql})) AS band")
        .selectExpr(key_col, *prefilter_aggs, f"xxhash64({band_values_sql}) AS bucket")
    )
