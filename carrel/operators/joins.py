"""Joins, unions and row expansions that stay balanced under key skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from carrel.session import get_cluster_parallelism

# Size limit for explicit broadcasts, which are used only when the data size has been measured.
BROADCAST_BYTES = 64 << 20

# Estimated size of a broadcast row with a few numeric columns.
ROW_BYTES = 32

BLOOM_FILTER_WORDS = BROADCAST_BYTES // ROW_BYTES

# Maximum number of keys that ``filter_by_keys`` pushes down to the table scan.
PUSHED_KEYS = 1000

# Maximum number of copies of an input row that ``fan_out`` generates per block.
FAN_OUT_BLOCK_SIZE = 4096


def can_broadcast(size_in_bytes: int) -> bool:
    """Return whether data of this measured size is small enough to broadcast."""
    return size_in_bytes <= BROADCAST_BYTES


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table aggregated by the join key.

    ``lookup_df`` is broadcast if ``max_bytes``, a measured upper bound on its size, is small enough.
    Otherwise Spark picks the join strategy at runtime and can split skewed partitions.
    """
    if max_bytes is not None and can_broadcast(max_bytes):
        return rows.join(broadcast(lookup_df), on, how)
    return rows.join(
        force_shuffle(lookup_df, *([on] if isinstance(on, str) else on)), on, how
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows that match ``keys``, whose first column must be an integer or string.

    If that column has few distinct values, they are pushed down so the reader can skip pages without a match.
    """
    key_col = keys.columns[0]
    values = [
        value
        for (value,) in keys.select(key_col).dropna().distinct().take(PUSHED_KEYS + 1)
    ]
    if len(values) <= PUSHED_KEYS:
        literals = (
            (
                f"{value}L"
                if isinstance(value, int)
                else f"string(X'{value.encode().hex()}')"
            )
            for value in values
        )
        table = table.filter(
            f"{key_col} IN ({', '.join(literals)})" if values else "false"
        )
        if len(keys.columns) == 1:
            return table
    return lookup(table, keys.distinct(), keys.columns, "left_semi")


def force_shuffle(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a hash of ``keys`` so that no downstream join or aggregation can reuse the partitioning.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for it and nothing
    depends on its output partitioning. Unlike a round-robin shuffle, this one is deterministic: each row
    goes to the same partition when a task is retried.
    """
    return rows.repartition(xxhash64(*keys))


def flag_matches(rows: DataFrame, keys: DataFrame, column: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``column`` is in ``keys``, a single column of distinct values."""
    flagged = rows.join(
        keys.toDF(column).selectExpr(column, f"true AS {name}"), column, "left"
    )
    return flagged.selectExpr(*rows.columns, f"{name} IS NOT NULL AS {name}")


def selective_join(
    rows: DataFrame, other: DataFrame, key: str, other_bytes: int
) -> DataFrame:
    """Inner join exploded ``rows`` to ``other``, of measured size ``other_bytes``, when few rows are expected to match.

    A small ``other`` is broadcast. Otherwise only rows that pass a Bloom filter are shuffled. The join
    strategy is explicit because Spark's size estimates ignore rows added by an explode, so it might broadcast them.
    """
    if can_broadcast(other_bytes):
        return rows.join(broadcast(other), key)
    return bloom_prefilter(rows, other, key).join(other.hint("merge"), key)


def bloom_prefilter(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``other``, plus false positives. Use only to reduce data before a shuffle.

    The keys are broadcast as a blocked Bloom filter: a table of 64-bit words in which each key sets three
    bits of one word. The table size is capped, so adding keys only raises the false positive rate.
    """
    hash_expr = f"xxhash64({key})"
    word_index = expr(f"pmod({hash_expr} >> 18, {BLOOM_FILTER_WORDS}) AS _word")
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = other.groupBy(word_index).agg(expr(f"bit_or({mask}) AS _bits"))
    candidates = (
        rows.select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
        .filter(f"(({mask}) & ~_bits) = 0")
    )
    return candidates.drop("_word", "_bits")


def repartition_across_cluster(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster, before work that is expensive relative to its input size.

    The partition count is explicit, so AQE does not coalesce the partitions.
    """
    return rows.repartition(get_cluster_parallelism(rows.sparkSession), *keys)


def repartition_if_few_files(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if there are too few input files to use the whole cluster. Large inputs are not shuffled."""
    return (
        repartition_across_cluster(rows, key)
        if len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def fan_out(rows: DataFrame, key: str, count: Column, name: str) -> DataFrame:
    """Repeat each row ``count`` times and number the copies from 1 in column ``name``.

    Each row, identified by ``key``, is first split into blocks that are repartitioned across the cluster, so a
    row with a count in the billions is expanded by many tasks.
    """
    blocks = (
        rows.withColumn("_copies", count.cast("bigint"))
        .filter("_copies > 0")
        .selectExpr(
            "*", f"explode(sequence(1, _copies, {FAN_OUT_BLOCK_SIZE})) AS _first"
        )
    )
    copy_number_expr = f"explode(sequence(_first, least(_first + {FAN_OUT_BLOCK_SIZE - 1}, _copies))) AS {name}"
    return (
        repartition_across_cluster(blocks, key, "_first")
        .selectExpr("*", copy_number_expr)
        .drop("_copies", "_first")
    )
